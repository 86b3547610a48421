"""An FM-index over one shard's word ids. All operations are vectorised over arrays of queries."""

import numpy as np

from halfstar.llm.arrays import find_runs

SAMPLE_STEP = 16
NO_SYMBOL = -1


class BitVector:
    """A packed bit vector with a cumulative popcount for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with each level's left children before its right ones.

    Levels branch on the least significant bit first, so the symbols are in ascending order after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            goes_right = symbols & (1 << level) != 0
            left = np.compress(~goes_right, symbols)
            self._levels.append((BitVector(goes_right), len(left)))
            symbols = np.concatenate([left, np.compress(goes_right, symbols)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's count before its position plus the total count of smaller symbols (the LF mapping).

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, (bits, left_size) in enumerate(self._levels):
            goes_right = (
                bits[positions] if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                goes_right, left_size + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a text of positive symbols, with a suffix array sampled every 16 positions."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix-array row and occurrence count, using backward search.

        Each phrase is a row of symbols that must all occur in the text, left-padded with :data:`NO_SYMBOL`.
        """
        ranges = np.tile([[0], [self._size]], len(phrases))
        active = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            active = active[
                (symbols[active] != NO_SYMBOL) & (ranges[0, active] < ranges[1, active])
            ]
            ranges[:, active] = self._preceding.rank(ranges[:, active], symbols[active])
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix-array row by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.rank(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. The text must end in a unique 0 sentinel."""
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 8)
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << bits_per_symbol | padded[shift : shift + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_indices = np.argsort(keys)
        order[slots] = suffixes = suffixes[sort_indices]
        run_starts, run_ends = find_runs(keys[sort_indices])
        rank[suffixes] = np.repeat(slots[run_starts], run_ends - run_starts)
        is_tied = np.repeat(run_ends - run_starts > 1, run_ends - run_starts)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
