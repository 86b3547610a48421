import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.decontamination import remove_benchmark_passages
from halfstar.llm.fm_index import NO_SYMBOL, FMIndex, suffix_array
from tests.llm.texts import edge_case_rows, make_documents_df, flag_spans, generate_text

SYMBOLS = st.sampled_from([1, 2, 3, 300])
BENCHMARK_ITEMS = [
    (10, generate_text(1, 60)),
    (9, " ".join(generate_text(2, 150).split()[65:80])),
    (9, "To be, OR not"),
    (None, "one"),
    (11, "la " * 12),
    (12, None),
    (13, "?!"),
    (14, generate_text(999, 30)),
    (100, generate_text(1, 60)),
]


def reference_tokenise(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=150),
    st.integers(1, 4),
    st.lists(SYMBOLS, min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(segment, repeats, phrase):
    text = [300, *segment * repeats]
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text))
    [range_start], [match_count] = index.search(
        np.array([[NO_SYMBOL] * (4 - len(phrase)) + phrase])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert (
        sorted(index.locate(np.arange(range_start, range_start + match_count)))
        == expected
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 2_000, "phrase_block_bytes": 2_500}]
)
def test_results_match_brute_force_search(spark, awkward, sizes):
    item_ids_by_phrase = {}
    for item_id, words in (
        (item_id, reference_tokenise(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_phrase.setdefault(tuple(words[start : start + 10]), set()).add(
                "" if item_id is None else str(item_id)
            )

    rows = remove_benchmark_passages(
        awkward, make_benchmark_df(spark, BENCHMARK_ITEMS), **sizes
    ).collect()
    assert len(rows) == len(edge_case_rows()) and 5 < sum(
        row.contaminated for row in rows
    ) < len(rows)
    for row in rows:
        words = reference_tokenise(row.text)
        hit_mask, expected_item_ids = [False] * len(words), set()
        for phrase_length in {len(phrase) for phrase in item_ids_by_phrase}:
            for start in range(len(words) - phrase_length + 1):
                if matched_ids := item_ids_by_phrase.get(
                    tuple(words[start : start + phrase_length])
                ):
                    hit_mask[start : start + phrase_length] = [True] * phrase_length
                    expected_item_ids |= matched_ids
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            sum(hit_mask),
            sorted(expected_item_ids),
        )
        assert list(map(tuple, row.removed_spans)) == flag_spans(hit_mask)
        assert reference_tokenise(row.kept_text) == [
            word for word, is_hit in zip(words, hit_mask) if not is_hit
        ]
        assert row.contaminated or row.kept_text == (row.text or "")


def test_phrases_do_not_match_across_documents(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "Né: alpha"), (2, "beta alpha"), (3, "Né: ALPHA-beta, end")],
        partitions=1,
    )
    rows = (
        remove_benchmark_passages(
            docs_df, make_benchmark_df(spark, [(1, "alpha beta")])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == ["Né: alpha", "beta alpha", "Né: , end"]


def test_empty_benchmark_flags_no_documents(spark, awkward):
    assert (
        remove_benchmark_passages(awkward, make_benchmark_df(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
