"""Compare phrase-level and byte-level deduplication with brute-force window counting."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from halfstar.llm.arrays import sizes_to_offsets
from halfstar.llm.corpus import STEP_SETTINGS
from halfstar.llm.phrase_dedup import remove_repeated_phrases
from halfstar.llm.stretches import find_segments, seed_hashes
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.suffix_index import SuffixIndex, merge_scan
from halfstar.session import unless_set
from tests.llm.texts import (
    edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
    flag_spans,
    generate_text,
)
from tests.support import physical_plan


def repeated_flags(sequences: list, window: int) -> list[list[bool]]:
    ngrams = [
        [
            sequence[start : start + window]
            for start in range(len(sequence) - window + 1)
        ]
        for sequence in sequences
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    flags = [[False] * len(sequence) for sequence in sequences]
    for doc_ngrams, doc_flags in zip(ngrams, flags):
        for start in (
            start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1
        ):
            doc_flags[start : start + window] = [True] * window
    return flags


def assert_phrases_removed(rows: list, window: int) -> None:
    words_per_doc = [tuple((row.text or "").encode().split()) for row in rows]
    for row, words, flags in zip(
        rows, words_per_doc, repeated_flags(words_per_doc, window)
    ):
        expected_text = b" ".join(
            word for word, is_duplicate in zip(words, flags) if not is_duplicate
        ).decode()
        assert (row.n_words, row.n_removed, row.kept_text) == (
            len(words),
            sum(flags),
            expected_text,
        )
        assert list(map(tuple, row.removed_spans)) == flag_spans(flags)


def assert_bytes_removed(rows: list, window: int) -> None:
    texts = [(row.text or "").encode() for row in rows]
    for row, text, flags in zip(rows, texts, repeated_flags(texts, window)):
        expected_bytes = bytes(
            byte for byte, is_duplicate in zip(text, flags) if not is_duplicate
        )
        assert (row.n_bytes, row.n_removed, bytes(row.kept_bytes)) == (
            len(text),
            sum(flags),
            expected_bytes,
        )
        assert list(map(tuple, row.removed_spans)) == flag_spans(flags)


def overlapping_repeat_rows() -> list[tuple]:
    """Return documents that share one phrase, padded from a small vocabulary to create repeats of varying length."""
    rng = random.Random(5)
    phrase = generate_text(0, 28)

    def generate_padding() -> str:
        return " ".join(rng.choices(["xx", "yyy", "z"], k=rng.randint(0, 12)))

    return [
        (doc_id, f"{generate_padding()} {phrase} {generate_padding()}")
        for doc_id in range(900)
    ]


def test_phrase_dedup_handles_edge_cases(awkward):
    rows = remove_repeated_phrases(awkward).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert_phrases_removed(rows, 35)


def test_phrase_dedup_handles_skewed_seed_with_split_automata(
    spark, tiny_batches, no_broadcasts
):
    rows = remove_repeated_phrases(
        make_documents_df(spark, overlapping_repeat_rows()), automaton_bytes=20_000
    ).collect()
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)
    assert_phrases_removed(rows, 35)


def test_phrase_dedup_respects_word_boundaries(spark):
    texts = ["a b c", "a b c", "aa b c", "a b cc", "x a b c y"]
    result = collect_by_doc_id(
        remove_repeated_phrases(
            make_documents_df(spark, list(enumerate(texts))), window=3
        )
    )
    assert [result[doc_id].kept_text for doc_id in range(5)] == [
        "",
        "",
        "aa b c",
        "a b cc",
        "x y",
    ]


def test_byte_dedup_handles_edge_cases(awkward):
    rows = remove_repeated_bytes(awkward).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert_bytes_removed(rows, 200)


def test_byte_dedup_handles_skewed_seed(spark, tiny_batches, no_broadcasts):
    rows = remove_repeated_bytes(
        make_documents_df(spark, overlapping_repeat_rows()), batches=2
    ).collect()
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_bytes for row in rows)
    assert_bytes_removed(rows, 200)


def test_byte_dedup_enforces_min_length_and_drops_partial_utf8_characters(spark):
    long_text, short_text = (
        bytes(random.Random(size).choices(range(97, 123), k=size)).decode()
        for size in (199, 198)
    )
    # é and è share their first UTF-8 byte, so the repeats are 200 and 199 bytes long.
    texts = [f"1{long_text}é!", f"2{long_text}è?", f"3{short_text}é", f"4{short_text}è"]
    result = collect_by_doc_id(
        remove_repeated_bytes(
            make_documents_df(spark, list(enumerate(texts))), batches=1
        )
    )
    assert [result[doc_id].n_removed for doc_id in range(4)] == [200, 200, 0, 0]
    assert (bytes(result[0].kept_bytes), result[0].kept_text) == (b"1\xa9!", "1!")


def test_index_levels_merge_geometrically_and_scan_without_shuffle(spark):
    texts = [generate_text(seed, 1300) for seed in range(5)]
    texts.append(texts[0][:1000])
    corpus_df = make_documents_df(spark, list(enumerate(texts))).selectExpr(
        "doc_id AS row", "binary(text) AS text"
    )
    index = SuffixIndex(spark)
    match_dfs = [
        index.add(corpus_df.filter(col("row") == row_id)).frame
        for row_id in range(len(texts))
    ]
    assert [{match.row for match in df.collect()} for df in match_dfs] == [
        set()
    ] * 5 + [{0, 5}]

    tiers = [level.tier for level in index.levels]
    assert len(tiers) == 3 and tiers == sorted(set(tiers), reverse=True)
    with unless_set(spark, STEP_SETTINGS):
        plan = physical_plan(merge_scan(index.levels[-1], index.levels[0]))
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    index.discard()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1),
    st.integers(2, 12),
    st.integers(1, 12),
)
def test_each_window_belongs_to_one_segment_and_equal_windows_share_seed(
    texts, window, seed_length
):
    seed_length = min(seed_length, window)
    hashes = seed_hashes(
        np.array([token for text in texts for token in text], np.uint64), seed_length
    )
    segments = find_segments(
        hashes, sizes_to_offsets([len(text) for text in texts]), window, seed_length
    )
    covered_windows, seed_by_window = [], {}
    for doc_index, start, end, seed in zip(
        segments.owner, segments.start, segments.end, segments.seed
    ):
        for pos in range(start, end - window + 1):
            covered_windows.append((doc_index, pos))
            assert (
                seed_by_window.setdefault(
                    tuple(texts[doc_index][pos : pos + window]), seed
                )
                == seed
            )
    assert covered_windows == [
        (doc_index, pos)
        for doc_index, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_rejects_windows_too_short_to_index(spark, awkward):
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_phrases(awkward, window=1)
    with pytest.raises(ValueError, match="at least"):
        SuffixIndex(spark, min_bytes=4)
