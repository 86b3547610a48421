"""Detect and remove benchmark passages from training text, using one FM-index per corpus shard.

Each task indexes its documents one shard at a time and searches each index for the benchmark phrases, so the corpus
is never shuffled. The phrases are broadcast in size-bounded blocks, with one pass over the corpus per block.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from halfstar.llm.arrays import segment_ids_and_positions
from halfstar.llm.corpus import MEGABYTE, Corpus, map_blocks, per_text, stored_steps
from halfstar.llm.fm_index import NO_SYMBOL, FMIndex
from halfstar.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    outside,
    to_span_lists,
    total_length,
)
from halfstar.llm.words import Words
from halfstar.sources.scratch import materialise

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Sentinel appended to each indexed document so that matches can't cross document boundaries. Word ids start after it.
DOCUMENT_END = 1


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    shard_bytes: int = 2 * MEGABYTE,
    phrase_block_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Remove every occurrence of a benchmark phrase: ``window`` consecutive words of an item, or all of a shorter one.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased, so matching ignores ASCII
    case, spacing and punctuation. Adds these columns:

    * ``n_words``, ``n_hit`` (words inside a match), ``contaminated`` and ``removed_spans`` (merged, as word offsets);
    * ``item_ids``: the ids of the items with a phrase in the document, as distinct sorted strings;
    * ``kept_text``: the text with each span removed, from the start of its first word to the end of its last word.

    Null texts in either table are treated as empty. Items with the same id are merged; a null id becomes ``""``.
    """
    spark, corpus = docs.sparkSession, Corpus.of(docs)
    hits_schema = (
        f"n_words bigint, spans {SPANS_TYPE}, items array<string>, kept binary"
    )
    df = corpus.rows.withColumn(
        "hits", lit(None).cast(f"struct<spans: {SPANS_TYPE}, items: array<string>>")
    )
    with stored_steps(spark) as retained_tables:
        total_bytes = coalesce(F.sum(length("phrase") + octet_length("item")), lit(1))
        phrases = materialise(
            _extract_phrases(Corpus.of(benchmark), item_id, item_text, window),
            size=total_bytes,
        )
        num_blocks = math.ceil(phrases.metrics["size"] / phrase_block_bytes)
        for block_id in range(num_blocks):
            if block_id:
                retained_tables.append(materialise(df))
                df = retained_tables[-1].frame
            if block_id > 1:
                retained_tables.pop(0).discard()
            block = phrases.frame.filter(
                pmod(xxhash64("phrase", "item"), lit(num_blocks)) == block_id
            ).toArrow()
            search = partial(
                _search_shard,
                spark.sparkContext.broadcast(_encode_phrases(block, window)),
            )
            input_columns = corpus.utf8(text), col("hits.spans"), col("hits.items")
            df = df.withColumn(
                "hits",
                per_text(search, hits_schema, *input_columns, block_bytes=shard_bytes),
            )

    return corpus.result(
        df,
        n_words="hits.n_words",
        n_hit=total_length("hits.spans"),
        contaminated=size("hits.spans") > 0,
        removed_spans="hits.spans",
        item_ids="hits.items",
        kept_text=coalesce("hits.kept", corpus.utf8(text)).cast("string"),
    )


def _extract_phrases(
    benchmark: Corpus, item_id: str, text: str, window: int
) -> DataFrame:
    """Return the distinct (item, phrase) pairs, with each phrase's words joined by single spaces."""

    def extract_shingles(block: pa.RecordBatch) -> list:
        item_indices, shingles = Words(
            block["text"].to_pylist(), SEPARATORS, lower=True
        ).shingles(window)
        return [block["item"].take(item_indices), list(shingles)]

    item_col = coalesce(benchmark.column(item_id).cast("string"), lit(""))
    items_df = benchmark.rows.select(
        item_col.alias("item"), benchmark.utf8(text).alias("text")
    )
    return map_blocks(
        items_df, extract_shingles, "item string, phrase binary"
    ).distinct()


def _encode_phrases(
    block: pa.Table, window: int
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return a block's vocabulary, its distinct phrases as left-padded rows of word ids, and each phrase's items."""
    phrases = block.group_by("phrase").aggregate([("item", "list")])
    words = Words(phrases["phrase"].to_pylist())
    encoded = words.array().dictionary_encode()
    phrase_indices, positions = segment_ids_and_positions(words.counts)
    word_ids = np.full((len(phrases), window), NO_SYMBOL, np.int32)
    word_ids[phrase_indices, window - words.counts[phrase_indices] + positions] = (
        encoded.indices.to_numpy()
    )
    return encoded.dictionary, word_ids, phrases["item_list"].combine_chunks()


def _search_shard(
    phrases: Broadcast,
    texts: list[bytes],
    spans_so_far: pa.Array,
    items_so_far: pa.Array,
) -> list:
    """Search the texts for one block of phrases and merge the matches with those from previous blocks."""
    vocabulary, word_ids, items_by_phrase = phrases.value
    words = Words(texts, SEPARATORS, lower=True)
    spans = to_span_lists(spans_so_far)
    phrases_by_doc = defaultdict(set)
    for doc_index, start, end, phrase_index in zip(
        *_find_occurrences(words, vocabulary, word_ids)
    ):
        spans[doc_index].append((start, end))
        phrases_by_doc[doc_index].add(phrase_index)

    items = [previous_items or [] for previous_items in items_so_far.to_pylist()]
    for doc_index, matched in phrases_by_doc.items():
        spans[doc_index] = merge_spans(spans[doc_index])
        items[doc_index] = sorted(
            {
                *items[doc_index],
                *items_by_phrase.take(list(matched)).flatten().to_pylist(),
            }
        )

    def remove_spans(doc_index: int) -> bytes:
        word_slice = slice(words.bounds[doc_index], words.bounds[doc_index + 1])
        starts, ends = (
            offsets[word_slice] - words.text_starts[doc_index]
            for offsets in (words.starts, words.ends)
        )
        return b"".join(
            outside(
                texts[doc_index],
                [(starts[start], ends[end - 1]) for start, end in spans[doc_index]],
            )
        )

    return [
        words.counts,
        spans,
        items,
        [
            remove_spans(doc_index) if hits else None
            for doc_index, hits in enumerate(spans)
        ],
    ]


def _find_occurrences(
    words: Words, vocabulary: pa.Array, word_ids: np.ndarray
) -> list[list[int]]:
    """Index a shard and locate the phrases in it. Return four columns: document index, start, end and phrase index."""
    encoded = words.array().dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + DOCUMENT_END + 1,
            words.bounds[1:],
            DOCUMENT_END,
        )
    )

    # Words missing from the shard map to DOCUMENT_END. Padding (-1) indexes the last entry, so it stays NO_SYMBOL.
    word_to_symbol = (
        pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        + DOCUMENT_END
        + 1
    )
    symbols = np.append(word_to_symbol, NO_SYMBOL)[word_ids]
    candidates = np.flatnonzero((symbols != DOCUMENT_END).all(axis=1))
    first_rows, counts = index.search(symbols[candidates])
    candidate_indices, offsets = segment_ids_and_positions(counts)
    positions = index.locate(first_rows[candidate_indices] + offsets)

    doc_starts = words.bounds + np.arange(len(words.bounds))
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    phrase_indices = candidates[candidate_indices]
    starts = positions - doc_starts[doc_indices]
    ends = starts + (word_ids[phrase_indices] != NO_SYMBOL).sum(axis=1)
    return [column.tolist() for column in (doc_indices, starts, ends, phrase_indices)]
