"""Phrase-level deduplication with sharded Aho-Corasick automata.

1. Split every document into segments (see :mod:`halfstar.llm.stretches`) and count their seeds.
2. For each repeated seed, compare its windows word for word. Runs of duplicate windows are the confirmed passages.
3. Shard the passages by seed and compile each shard into an automaton.
4. Scan the documents with the automata, segment by segment, and remove every occurrence of a passage.

A segment can only contain passages with the same seed. It is therefore routed to that seed's shard only, or skipped if
the seed is unique, which keeps the work linear in the corpus size regardless of the number of shards.
"""

import math
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from halfstar.llm.arrays import find_runs, iter_slices, segment_ids_and_positions
from halfstar.llm.corpus import MEGABYTE, Corpus, map_blocks, per_text, stored_steps
from halfstar.llm.spans import (
    SPANS_TYPE,
    Span,
    merge_spans,
    outside,
    to_span_lists,
    total_length,
)
from halfstar.llm.stretches import (
    SeedGroups,
    extract_segments,
    find_segments,
    collect_per_document,
    seed_hashes,
    sort_by_seed,
)
from halfstar.llm.words import Words
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import ScratchTable, materialise

SEED_WORDS = 8
SHARDS_PER_TASK = 4
# Maximum amount of text scanned by one replica of an automaton.
LANE_BYTES = 16 * MEGABYTE


def remove_repeated_phrases(
    docs: DataFrame,
    text: str = "text",
    window: int = 35,
    automaton_bytes: int = MEGABYTE // 2,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, so duplicate texts and rows
    lose all their words unless they have fewer than ``window``. Windows are matched against the original input only.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal runs of removed words) and ``kept_text`` (the remaining
    words, joined by single spaces). A null text has no words and an empty ``kept_text``.

    :param automaton_bytes: approximate limit on passage bytes per automaton. Memory usage is about 100 times this.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    corpus = Corpus.of(docs).numbered()
    with stored_steps(docs.sparkSession) as retained_tables:
        segments = _find_repeated_seed_segments(corpus, corpus.utf8(text), window)
        passages = _find_duplicate_passages(segments.frame, window)
        repeats = materialise(
            collect_per_document(
                _find_occurrences(passages, segments, automaton_bytes), "repeats"
            )
        )
        retained_tables.append(repeats)

    deduped = per_text(
        _remove_spans,
        f"n_words bigint, spans {SPANS_TYPE}, text binary",
        corpus.utf8(text),
        col("repeats"),
    )
    return corpus.result(
        corpus.joined(repeats.frame).withColumn("cut", deduped),
        n_words="cut.n_words",
        n_removed=total_length("cut.spans"),
        removed_spans="cut.spans",
        kept_text=col("cut.text").cast("string"),
    )


def _find_repeated_seed_segments(
    corpus: Corpus, text: Column, window: int
) -> ScratchTable:
    seed_words = min(SEED_WORDS, window)

    def locate_segments(block: pa.RecordBatch) -> list:
        words = Words(block["text"].to_pylist())
        segments = find_segments(
            seed_hashes(words.hashes(), seed_words), words.bounds, window, seed_words
        )
        return [
            block["row"].take(segments.owner),
            segments.seed,
            segments.start,
            segments.end,
            segments.periodic,
        ]

    def extract_spans(text_bytes: bytes, spans: list[Span]) -> list[bytes]:
        words = text_bytes.split()
        return [b" ".join(words[start:end]) for start, end in spans]

    with stored_steps(corpus.rows.sparkSession) as retained_tables:
        schema = "row bigint, seed bigint, start int, end int, periodic boolean"
        segments_df = materialise(
            map_blocks(
                corpus.rows.select("row", text.alias("text")), locate_segments, schema
            )
        ).frame
        seeds_df = segments_df.groupBy("seed").agg(
            ((count("*") > 1) | bool_or("periodic")).alias("recurs")
        )
        candidates_df = attach(
            segments_df, Lookup.store(seeds_df.filter("recurs"), "seed")
        ).filter("recurs")
        retained_tables.append(
            _materialise_with_size(
                extract_segments(corpus, text, candidates_df, extract_spans)
            )
        )
    return retained_tables[0]


def _find_duplicate_passages(stretches: DataFrame, window: int) -> ScratchTable:
    """Find distinct passages (seed, text) made up of duplicate windows. Their occurrences cover all such windows."""
    count_fn = partial(_count_passages, window=window)
    counts_df = map_blocks(
        sort_by_seed(stretches, stretches),
        count_fn,
        "seed bigint, text binary, seen int",
        2 * MEGABYTE,
    )
    counts_df = counts_df.groupBy("seed", "text").agg(F.sum("seen").alias("seen"))
    return _materialise_with_size(counts_df.filter("seen > 1").drop("seen"))


def _count_passages(block: pa.RecordBatch, window: int) -> list:
    """Return the passages in a block of segments with their occurrence counts, capped at 2.

    If a seed spans multiple blocks, its windows are emitted individually so that their counts can be summed downstream.
    """
    groups = SeedGroups.of(block)
    words = Words(block["text"].take(groups.rows).to_pylist())
    segment, offset = segment_ids_and_positions(words.counts - window + 1)
    starts = words.starts[words.bounds[segment] + offset]
    ends = words.ends[words.bounds[segment] + offset + window - 1]
    phrase_ids = (
        pa.array(iter_slices(words.data, starts, ends), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate = np.bincount(phrase_ids, groups.copies[segment])[phrase_ids] > 1

    first, last = find_runs(segment, is_duplicate)
    is_confirmed = is_duplicate[first] & ~groups.is_open[segment[first]]
    pending_idx = np.flatnonzero(groups.is_open[segment])
    pending_idx = pending_idx[np.unique(phrase_ids[pending_idx], return_index=True)[1]]
    first = np.concatenate([first[is_confirmed], pending_idx])
    last = np.concatenate([last[is_confirmed] - 1, pending_idx])

    duplicate_rows = np.setdiff1d(np.flatnonzero(groups.is_first), groups.rows)
    return [
        block["seed"].take(
            np.concatenate([duplicate_rows, groups.rows[segment[first]]])
        ),
        [
            *block["text"].take(duplicate_rows).to_pylist(),
            *iter_slices(words.data, starts[first], ends[last]),
        ],
        np.concatenate([np.full(len(duplicate_rows), 2), 1 + is_duplicate[first]]),
    ]


def _find_occurrences(
    passages: ScratchTable, stretches: ScratchTable, automaton_bytes: int
) -> DataFrame:
    """Match segments against their shards' automata. Return (row, start, end), with offsets in words.

    To handle skew, a shard with too many passages is split into *parts*, and one with too many segments is salted into
    *lanes*, so even a phrase shared by a third of the corpus does not overload a task.
    """
    min_shards = SHARDS_PER_TASK * get_shuffle_partitions(passages.frame.sparkSession)
    num_shards = max(
        min_shards, math.ceil(2 * passages.metrics["size"] / automaton_bytes)
    )
    lane_bytes = min(LANE_BYTES, 2 * stretches.metrics["size"] // num_shards + 1)
    shard = pmod(F.hash("seed"), lit(num_shards))
    patterns = passages.frame.withColumn("shard", shard)
    texts = stretches.frame.withColumn("shard", shard)

    def count_splits(df: DataFrame, split_bytes: int, output_col: str) -> DataFrame:
        return df.groupBy("shard").agg(
            ceil(F.sum(F.length("text")) / split_bytes).cast("int").alias(output_col)
        )

    def salt_and_replicate(
        df: DataFrame, row_hash: Column, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted_df = (
            attach(df, split_counts)
            .filter(isnotnull("parts"))
            .withColumn(salt_col, pmod(row_hash, col(f"{salt_col}s")))
        )
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        ).drop("parts", "lanes")

    split_counts = count_splits(patterns, automaton_bytes, "parts").join(
        count_splits(texts, lane_bytes, "lanes"), "shard"
    )
    split_counts = Lookup.store(split_counts, "shard")
    patterns = salt_and_replicate(
        patterns.drop("seed"), F.hash("text"), "part", "lane"
    ).groupBy("shard", "part", "lane")
    texts = salt_and_replicate(
        texts.drop("seed"), F.hash("row", "start"), "lane", "part"
    ).groupBy("shard", "part", "lane")
    return patterns.cogroup(texts).applyInArrow(
        _match_passages, "row bigint, start int, end int"
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    # Latin-1 maps bytes to characters one to one. Padding with spaces restricts matches to word boundaries.
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage in passages["text"].to_pylist():
        automaton.add_word(f" {passage.decode('latin-1')} ", passage.count(b" ") + 1)
    automaton.make_automaton()

    def find_spans(text: bytes) -> list[Span]:
        matches = (
            automaton.iter(f" {text.decode('latin-1')} ") if len(automaton) else ()
        )
        match_ends = (
            (text.count(b" ", 0, end_idx - 1) + 1, length)
            for end_idx, length in matches
        )
        return merge_spans((end - length, end) for end, length in match_ends)

    encoded = stretches["text"].combine_chunks().dictionary_encode()
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    spans = pa.array(map(find_spans, encoded.dictionary.to_pylist()), span_type).take(
        encoded.indices
    )
    matched_segments = stretches.select(["row", "start"]).take(
        spans.value_parent_indices()
    )
    starts, ends = (
        offsets.to_numpy() + matched_segments["start"].to_numpy()
        for offsets in spans.flatten().flatten()
    )
    return pa.table({"row": matched_segments["row"], "start": starts, "end": ends})


def _materialise_with_size(df: DataFrame) -> ScratchTable:
    return materialise(df, size=coalesce(F.sum(F.length("text")), lit(0)))


def _remove_spans(texts: list[bytes], repeats: pa.ListArray) -> list:
    words = [text.split() for text in texts]
    spans = [merge_spans(doc_spans) for doc_spans in to_span_lists(repeats)]
    kept_texts = [
        b" ".join(b" ".join(run) for run in runs if run)
        for runs in map(outside, words, spans)
    ]
    return [list(map(len, words)), spans, kept_texts]
