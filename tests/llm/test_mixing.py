import math
from collections import Counter

import numpy as np
import pytest

from halfstar.llm.mixing import Temperature, mix_sources
from tests.llm.texts import edge_case_rows, make_documents_df
from tests.support import collect_multiset

SIZES = {1_000_000: 1, 50_000: 3, 2_000: 2}
SOURCES = {"web": 900, "books": 150, None: 60, "rare": 12}


def sampling_weights(temperature: Temperature) -> np.ndarray:
    return (
        np.repeat(list(SIZES), list(SIZES.values())) ** temperature.exponent
        / temperature.normaliser
    )


def skewed_rows() -> list[tuple]:
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        (doc_id, "word " * (5 + doc_id % 17), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy_or_epoch_limit():
    weights = sampling_weights(Temperature.solve(SIZES, 1_000_000, 0.9, None))
    assert weights.sum() == pytest.approx(1) and -weights @ np.log(
        weights
    ) == pytest.approx(0.9 * math.log(6))
    for entropy in (0.9, None):
        assert sampling_weights(Temperature.solve(SIZES, 1_000_000, entropy, 4))[
            -1
        ] * 1_000_000 == pytest.approx(8_000)
    assert (
        Temperature.solve(SIZES, 1_000_000, 0.01, 4).exponent
        == Temperature.solve({5: 1}, 5, 1.0, 1).exponent
        == 1
    )
    with pytest.raises(ValueError, match="epochs"):
        Temperature.solve(SIZES, 10_000_000, 0.9, 4)


def test_each_source_fills_token_budget_regardless_of_partitioning(spark):
    settings = {"target_entropy": 0.8, "max_epochs": None, "block_tokens": 100}
    mixture_df = mix_sources(make_documents_df(spark, skewed_rows()), **settings)
    rows = mixture_df.collect()
    tokens_by_source = Counter()
    for _, text, _, source in skewed_rows():
        tokens_by_source[source] += len(text.split())
    for source, n_tokens in tokens_by_source.items():
        source_rows = [row for row in rows if row.source == source]
        weight = n_tokens ** source_rows[0].exponent / sum(
            count ** source_rows[0].exponent for count in tokens_by_source.values()
        )
        budget = round(weight * tokens_by_source.total())
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert source_rows[0].source_weight == pytest.approx(weight)
        assert budget - 21 < sum(row.n_tokens for row in source_rows) <= budget
        assert set(sample_counts.values()) <= {
            budget // n_tokens,
            budget // n_tokens + 1,
        }
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)

    epoch0_blocks, epoch1_blocks = (
        {
            row.doc_id: row.block
            for row in rows
            if (row.source, row.epoch) == (None, epoch)
        }
        for epoch in (0, 1)
    )
    assert (
        len(epoch0_blocks) == len(epoch1_blocks) == SOURCES[None]
        and epoch0_blocks != epoch1_blocks
    )
    assert (
        len(
            {(epoch0_blocks[doc_id], epoch1_blocks[doc_id]) for doc_id in epoch0_blocks}
        )
        == len(set(epoch0_blocks.values()))
        == len(set(epoch1_blocks.values()))
    )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert collect_multiset(
            mix_sources(
                make_documents_df(spark, skewed_rows()[::-1], partitions=7), **settings
            )
        ) == collect_multiset(mixture_df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_explicit_token_counts_and_budget_on_edge_cases(awkward):
    total_chars = sum(len(text or "") for _, text in edge_case_rows())
    mixture_df = mix_sources(awkward, tokens="n_chars", budget=2 * total_chars)
    assert collect_multiset(mixture_df.select("doc_id", "text")) == Counter(
        2 * [row for row in edge_case_rows() if row[1]]
    )
