"""Minimizer-based filtering that limits the search for repeated windows to candidate text segments.

A *window* is a fixed number of consecutive units (bytes or words). Its *seed* is its minimizer: the shorter,
fixed-length n-gram inside it with the smallest hash. Equal windows therefore have equal seeds. Adjacent windows usually
share a seed, and the text that such windows cover is a *segment*. A segment whose seed occurs nowhere else contains no
repeat, so only a few seeds per window length are shuffled, along with the text that may be repeated.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, isnotnull, struct

from halfstar.llm.arrays import find_runs, mix64
from halfstar.llm.corpus import Corpus, map_blocks
from halfstar.llm.spans import Span
from halfstar.operators.skew import SALT, HotKeys

# Text that repeats with a short period has the same seed throughout, so its segments are split after this many windows.
LONG_SEGMENT_LENGTH = 512
POSITION_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """The segments of a block of texts.

    ``start`` and ``end`` are unit offsets within the text at index ``owner``; ``anchor`` is the seed's offset in the
    block. ``periodic`` flags segments that contain their seed more than once, and so may have internal repeats.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    seed: np.ndarray
    periodic: np.ndarray


def rolling_reduce(
    combine: Callable, values: np.ndarray, length: int, units_per_value: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``length`` units by doubling. Each input value covers ``units_per_value`` units."""
    while units_per_value < length:
        step = min(units_per_value, length - units_per_value)
        values = combine(values[:-step], values[step:])
        units_per_value = units_per_value + step
    return values


def seed_hashes(
    values: np.ndarray, length: int, units_per_value: int = 1
) -> np.ndarray:
    """Hash the ``length`` units starting at each position."""
    return mix64(
        rolling_reduce(
            lambda left, right: mix64(left) + right, values, length, units_per_value
        )
    )


def find_segments(
    hashes: np.ndarray, text_offsets: np.ndarray, window: int, seed_length: int
) -> Segments:
    """Assign each window of the texts delimited by ``text_offsets`` to one segment, given their :func:`seed_hashes`."""
    sort_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchors = rolling_reduce(np.minimum, sort_keys, window - seed_length + 1).astype(
        np.uint32
    )
    sizes = np.diff(text_offsets)
    n_windows = np.maximum(sizes - window + 1, 0)
    in_one_text = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_windows, sizes - n_windows]).ravel(),
    )
    run_starts, run_ends = find_runs(anchors, in_one_text[: len(anchors)])
    run_starts, run_ends = (
        run_starts[in_one_text[run_starts]],
        run_ends[in_one_text[run_starts]],
    )

    run_anchors = anchors[run_starts]
    text_ids = np.searchsorted(text_offsets, run_starts, "right") - 1
    seeds = hashes[run_anchors].view(np.int64)
    starts = run_starts - text_offsets[text_ids]
    ends = run_ends - text_offsets[text_ids] + window - 1
    first, stop = find_runs(text_ids, seeds, starts // LONG_SEGMENT_LENGTH)
    return Segments(
        text_ids[first],
        starts[first],
        ends[stop - 1],
        run_anchors[first],
        seeds[first],
        stop - first > 1,
    )


def collect_per_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect the other columns' distinct values into one array per ``row``. The text length bounds the array size."""
    return df.groupBy("row").agg(
        collect_set(struct(df.drop("row").columns)).alias(output_col)
    )


def extract_segments(
    corpus: Corpus,
    text: Column,
    locations: DataFrame,
    slice_text: Callable[[bytes, Sequence[Span]], list[bytes]],
) -> DataFrame:
    """Extract the text of the segments at ``locations`` (row, seed, start, end). Returns row, seed, start and text."""

    def extract_block(block: pa.RecordBatch) -> list:
        seeds, starts, ends = block["sites"].flatten().flatten()
        spans = list(zip(starts.to_numpy().tolist(), ends.to_numpy().tolist()))
        segments = []
        for full_text, count in zip(
            block["text"].to_pylist(), block["sites"].value_lengths().to_pylist()
        ):
            segments += slice_text(
                full_text, spans[len(segments) : len(segments) + count]
            )
        return [
            block["row"].take(block["sites"].value_parent_indices()),
            seeds,
            starts,
            segments,
        ]

    locations_by_doc = collect_per_document(
        locations.select("row", "seed", "start", "end"), "sites"
    )
    texts = (
        corpus.joined(locations_by_doc)
        .select("row", text.alias("text"), "sites")
        .filter(isnotnull("sites"))
    )
    return map_blocks(
        texts, extract_block, "row bigint, seed bigint, start int, text binary"
    )


def sort_by_seed(segments: DataFrame, seeds: DataFrame) -> DataFrame:
    """Partition and sort segments by seed. Skewed seeds are flagged as ``hot`` and salted across many tasks.

    :param seeds: a table of the segments' seeds that is cheap to scan.
    """
    hot_keys = HotKeys.find(seeds, "seed", wide=True)
    return (
        hot_keys.cluster(hot_keys.mark(segments, "hot"))
        .sortWithinPartitions("seed")
        .drop(SALT)
    )


class SeedGroups(NamedTuple):
    """A block of :func:`sort_by_seed` output, reduced to the segments that need window-by-window comparison.

    ``copied`` flags rows whose full text is duplicated within the block, and ``is_first`` flags the first occurrence
    of each text. ``rows`` holds the first row index of each text to compare, and ``copies`` its occurrence count.
    ``is_open`` flags those whose seed may have more segments in other blocks.
    """

    copied: np.ndarray
    is_first: np.ndarray
    rows: np.ndarray
    copies: np.ndarray
    is_open: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> "SeedGroups":
        text_codes = block["text"].dictionary_encode().indices.to_numpy()
        _, first_rows, counts = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        copies = counts[text_codes]
        is_first = first_rows[text_codes] == np.arange(len(block))
        seeds = block["seed"].to_numpy()
        may_span_blocks = (
            block["hot"].to_numpy(False) | (seeds == seeds[0]) | (seeds == seeds[-1])
        )
        rows = np.flatnonzero(
            is_first & (may_span_blocks | np.isin(seeds, seeds[copies == 1]))
        )
        return cls(copies > 1, is_first, rows, copies[rows], may_span_blocks[rows])
