"""Vectorised word tokenisation for a batch of texts."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    iter_slices,
    segment_ids_and_positions,
)

# Default word separators, matching bytes.split().
WHITESPACE = b" \t\n\x0b\x0c\r"
SPACE = ord(" ")


class Words:
    """A batch of texts split into words on ``separators``. With ``lower``, ASCII letters are lowercased.

    ``starts`` and ``ends`` are word offsets and ``text_starts`` are text offsets into one shared buffer. Text ``i``
    has ``counts[i]`` words, starting at word index ``bounds[i]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        table = bytes.maketrans(separators, b" " * len(separators))
        self.data = b" ".join([b"", *texts, b""]).translate(
            table.lower() if lower else table
        )
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(word_boundaries, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def array(self) -> pa.Array:
        return binary_array(
            self.data.translate(None, b" "), sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        encoded = self.array().dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return distinct_hashes[encoded.indices.to_numpy()]

    def shingles(self, length: int) -> tuple[np.ndarray, Iterable[bytes]]:
        """Build space-joined shingles of ``length`` words. A shorter text yields one shingle, if it has any words.

        Returns the source text index of each shingle, and the shingles.
        """
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[self.ends] = True
        normalised = data[keep_mask].tobytes()
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        lengths = np.minimum(self.counts, length)
        text_ids, positions = segment_ids_and_positions(
            np.where(lengths > 0, self.counts - lengths + 1, 0)
        )
        first_word = self.bounds[text_ids] + positions
        return text_ids, iter_slices(
            normalised, offsets[first_word], offsets[first_word + lengths[text_ids]] - 1
        )
