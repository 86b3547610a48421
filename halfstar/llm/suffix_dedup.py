"""Exact substring deduplication with suffix arrays.

Documents are added to a :class:`~halfstar.llm.suffix_index.SuffixIndex` in batches. Its merge scans find suffixes that
share a prefix. Only in the segments around those matches are all suffixes then sorted on the full repeat length, which
gives the exact byte offsets of each repeat.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, isnotnull, isnull, length, lit, when

from halfstar.llm.arrays import (
    sizes_to_offsets,
    find_runs,
    iter_slices,
    segment_ids_and_positions,
)
from halfstar.llm.corpus import MEGABYTE, Corpus, map_blocks, per_text, stored_steps
from halfstar.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    outside,
    to_span_lists,
    total_length,
)
from halfstar.llm.stretches import (
    SeedGroups,
    extract_segments,
    collect_per_document,
    sort_by_seed,
)
from halfstar.llm.suffix_index import SuffixIndex, sliding_byte_view
from halfstar.sources.scratch import materialise

# Memory limit for a block's suffixes once they are expanded to full-length sort keys.
SORT_BYTES = 100 * MEGABYTE


def remove_repeated_bytes(
    docs: DataFrame, text: str = "text", min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurs at more than one position.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All occurrences are
    removed, so duplicate documents and rows lose their entire text unless it is shorter than ``min_bytes``. Repeats are
    detected in the input, not in the text left after removal. The number of ``batches`` doesn't affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (the maximal removed byte ranges), ``kept_bytes`` and
    ``kept_text``. The latter also drops any character split by a span boundary, so it is valid UTF-8. A null text is
    treated as the empty string.
    """
    corpus = Corpus.of(docs).numbered(batches)
    utf8 = corpus.utf8(text)
    with stored_steps(docs.sparkSession) as retained_tables:
        repeats = materialise(
            collect_per_document(
                _find_repeated_spans(corpus, utf8, min_bytes, batches), "repeats"
            )
        )
        retained_tables.append(repeats)

    has_repeats = isnotnull("repeats")
    schema = f"spans {SPANS_TYPE}, bytes binary, text string"
    deduplicated = per_text(
        _remove_spans,
        schema,
        when(has_repeats, utf8).otherwise(lit(b"")),
        col("repeats"),
    )
    return corpus.result(
        corpus.joined(repeats.frame).withColumn("cut", deduplicated),
        n_bytes=length(utf8).cast("bigint"),
        n_removed=total_length("cut.spans"),
        removed_spans="cut.spans",
        kept_bytes=when(has_repeats, col("cut.bytes")).otherwise(utf8),
        kept_text=when(has_repeats, col("cut.text")).otherwise(utf8.cast("string")),
    )


def _find_repeated_spans(
    corpus: Corpus, text: Column, min_bytes: int, batches: int
) -> DataFrame:
    """Return possibly overlapping spans (row, start, end) that cover exactly the repeated substrings."""
    index = SuffixIndex(corpus.rows.sparkSession, min_bytes)
    texts = corpus.rows.withColumn("text", text)
    matches = reduce(
        DataFrame.union,
        [index.add(texts.filter(col("batch") == n)).frame for n in range(batches)],
    )
    index.discard()

    segments = extract_segments(
        corpus,
        text,
        matches,
        lambda data, spans: [data[start:end] for start, end in spans],
    )
    extend = partial(_extend_matches, min_bytes=min_bytes)
    schema = "row bigint, start int, end int, digest binary"
    candidates = materialise(
        map_blocks(
            sort_by_seed(segments, matches), extend, schema, SORT_BYTES // min_bytes
        )
    ).frame

    block_count = count("*").over(Window.partitionBy("digest"))
    cross_block_repeats = (
        candidates.filter(isnotnull("digest"))
        .withColumn("blocks", block_count)
        .filter("blocks > 1")
    )
    return (
        candidates.filter(isnull("digest"))
        .union(cross_block_repeats.drop("blocks"))
        .drop("digest")
    )


def _extend_matches(block: pa.RecordBatch, min_bytes: int) -> list:
    """Find repeats in a block of matching segments by sorting all suffixes on their first ``min_bytes`` bytes.

    Confirmed repeats are returned as spans with a null digest. A seed that may continue in other blocks can't be
    resolved locally, so each of its distinct substrings is also returned, with a 128-bit digest for comparison across
    blocks.
    """
    groups = SeedGroups.of(block)
    sizes = pc.binary_length(block["text"]).to_numpy()
    data = b"".join(block["text"].take(groups.rows).to_pylist())
    segment_ids, offsets = segment_ids_and_positions(sizes[groups.rows] - min_bytes + 1)
    positions = sizes_to_offsets(sizes[groups.rows])[segment_ids] + offsets
    substrings = pa.py_buffer(sliding_byte_view(data, f"S{min_bytes}")[positions])
    substrings = pa.Array.from_buffers(
        pa.binary(min_bytes), len(positions), [None, substrings]
    )
    ranks = pc.rank(substrings, tiebreaker="dense").to_numpy().astype(np.int64)
    is_repeated = np.bincount(ranks, groups.copies[segment_ids])[ranks] > 1

    first, stop = find_runs(segment_ids, is_repeated)
    is_partial_repeat = is_repeated[first] & (groups.copies[segment_ids[first]] == 1)
    first = first[is_partial_repeat]
    stop = stop[is_partial_repeat]
    pending = np.flatnonzero(groups.is_open[segment_ids])
    pending = pending[np.unique(ranks[pending], return_index=True)[1]]
    digests = list(
        map(
            xxhash.xxh3_128_digest,
            iter_slices(data, positions[pending], positions[pending] + min_bytes),
        )
    )

    dupes = np.flatnonzero(groups.copied)
    rows = np.concatenate(
        [dupes, groups.rows[segment_ids[first]], groups.rows[segment_ids[pending]]]
    )
    starts = block["start"].to_numpy()[rows] + np.concatenate(
        [np.zeros_like(dupes), offsets[first], offsets[pending]]
    )
    lengths = np.concatenate(
        [sizes[dupes], stop - first + min_bytes - 1, np.full(len(pending), min_bytes)]
    )
    return [
        block["row"].take(rows),
        starts,
        starts + lengths,
        [None] * (len(rows) - len(digests)) + digests,
    ]


def _remove_spans(texts: list[bytes], repeats: pa.ListArray) -> list:
    spans = [merge_spans(text_spans) for text_spans in to_span_lists(repeats)]
    slices_per_text = list(map(outside, texts, spans))
    decoded = [
        "".join(part.decode(errors="ignore") for part in slices)
        for slices in slices_per_text
    ]
    return [spans, [b"".join(slices) for slices in slices_per_text], decoded]
