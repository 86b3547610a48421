"""A broadcast vocabulary of frequent terms. Each worker builds its hash index once and reuses it across batches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import GOLDEN_RATIO_64, mix64

# Terms shorter than this are packed into two 64-bit integers, with the length in the last byte.
KEY_BYTES = 16
# Number of terms per lookup chunk, sized to keep the working arrays in the CPU cache.
CHUNK_TERMS = 2**14
SLOTS_PER_TERM = 4
# Bit masks, indexed by term length, that select the term's bytes in each half of the key.
_LOW_MASKS, _HIGH_MASKS = (
    (255 * np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)).view("<u8").T.copy()
)


@dataclass
class Vocabulary:
    """A ``table`` with one row per ``term``. Terms are binary or 64-bit integers, and never null."""

    table: pa.Table

    def encode(self, terms: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each term's row index and the distinct out-of-vocabulary terms, indexed from ``len(table)``."""
        indices = np.full(len(terms), -1)
        if len(self.table):
            for start in range(0, len(terms), CHUNK_TERMS):
                indices[start : start + CHUNK_TERMS] = self._slotted_rows(
                    terms.slice(start, CHUNK_TERMS)
                )
        misses = np.flatnonzero(indices < 0)
        encoded, (overflow_indices, overflow_terms) = (
            terms.take(misses).dictionary_encode(),
            self._unslotted,
        )
        matches = (
            overflow_indices.take(pc.index_in(encoded.dictionary, overflow_terms))
            .fill_null(-1)
            .to_numpy()
        )
        is_oov = matches < 0
        indices[misses] = np.where(
            is_oov, len(self.table) - 1 + is_oov.cumsum(), matches
        )[encoded.indices.to_numpy()]
        return indices, encoded.dictionary.filter(is_oov)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash index: one row index per slot, and the packed key of each row."""
        low, high, _ = _keys(self.table["term"].combine_chunks())
        slots = np.zeros(2 ** (SLOTS_PER_TERM * len(low)).bit_length(), np.int32)
        slots[_hash_slot(low, high, len(slots))] = np.arange(len(low))
        return slots, np.column_stack([low, high])

    @cached_property
    def _unslotted(self) -> tuple[pa.Array, pa.Array]:
        """Row indices and values of overflow terms: those too long to pack or displaced by a hash collision."""
        terms = self.table["term"].combine_chunks()
        indices = (
            np.flatnonzero(self._slotted_rows(terms) < 0)
            if len(terms)
            else np.arange(0)
        )
        return pa.array(indices), terms.take(indices)

    def _slotted_rows(self, terms: pa.Array) -> np.ndarray:
        """Probe the hash index and return each term's row index, or -1 on a miss."""
        (slots, keys), (low, high, fits_in_key) = self._slots, _keys(terms)
        indices = slots.take(_hash_slot(low, high, len(slots)))
        stored_low, stored_high = keys.take(indices, axis=0).T
        return np.where(
            fits_in_key & (stored_low == low) & (stored_high == high), indices, -1
        )

    def __getstate__(self) -> dict:
        return {"table": self.table}


def _keys(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the low and high halves of each term's packed key, and whether the term fits without truncation."""
    if pa.types.is_integer(terms.type):
        return (
            terms.to_numpy().astype(np.uint64),
            np.zeros(len(terms), np.uint64),
            np.ones(len(terms), bool),
        )
    _, offsets, data = terms.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(terms.type) else np.int32
    )
    bounds = offsets[terms.offset : terms.offset + len(terms) + 1].astype(np.intp)
    padded = data[bounds[0] : bounds[-1]].to_pybytes() + bytes(KEY_BYTES)
    sliding_windows = np.ndarray(
        len(padded) - KEY_BYTES + 1, f"V{KEY_BYTES}", padded, strides=1
    )
    low, high = sliding_windows[bounds[:-1] - bounds[0]].view("<u8").reshape(-1, 2).T
    lengths = np.minimum(np.diff(bounds), KEY_BYTES)
    high = high & _HIGH_MASKS.take(lengths) | lengths.astype(np.uint64) << np.uint64(56)
    return low & _LOW_MASKS.take(lengths), high, lengths < KEY_BYTES


def _hash_slot(low: np.ndarray, high: np.ndarray, num_slots: int) -> np.ndarray:
    return (
        mix64(low + high * GOLDEN_RATIO_64) >> np.uint64(65 - num_slots.bit_length())
    ).view(np.int64)
