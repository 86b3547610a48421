import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, rank

from halfstar.operators.ranking import (
    exact_quantiles,
    top_k,
    with_descending_ranks,
    with_exclusive_cumsum,
)
from halfstar.operators.summaries import log_histogram, aggregate_by_group_size
from tests.support import collect_multiset

QUANTILE_PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small tables keep multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exclusive_cumsum_spans_partitions(spark, many_ranges):
    cumsum_df = with_exclusive_cumsum(
        spark.range(500), [desc("id")], col("id"), "before"
    )
    assert dict(cumsum_df.collect()) == {
        row_id: sum(range(row_id + 1, 500)) for row_id in range(500)
    }


def test_descending_ranks_match_global_window_rank(spark, many_ranges):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 4D, id % 41 / 8) AS score")
    expected_df = df.withColumn("place", rank().over(Window.orderBy(desc("score"))))
    assert collect_multiset(
        with_descending_ranks(df, place=col("score"))
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize(
    "values",
    [[4.0], [1.0, 2.0], [0.5, 4.0, 4.0, 4.0, 5.0, 5.0], np.sin(np.arange(2_502) // 2)],
)
def test_quantiles_are_exact_for_small_and_large_inputs(spark, many_ranges, values):
    df = spark.createDataFrame(
        [(float(value),) for value in values] + [(None,)], "score double"
    )
    quantiles, counts = zip(*exact_quantiles(df, "score", QUANTILE_PROBABILITIES))
    assert quantiles == pytest.approx(
        np.quantile(values, QUANTILE_PROBABILITIES), abs=1e-12
    )
    assert list(counts) == [
        sum(value <= quantile for value in values) for quantile in quantiles
    ]


def test_empty_input_returns_no_quantiles(spark):
    assert exact_quantiles(spark.range(0), "id", QUANTILE_PROBABILITIES) == []


def test_top_k_returns_all_rows_when_k_exceeds_row_count(spark):
    assert set(collect_multiset(top_k(spark.range(2), [desc("id")], 5))) == {
        (1, 1),
        (2, 0),
    }


def test_log_histogram_puts_equal_group_sizes_in_one_bin(spark):
    totals_df = spark.createDataFrame(
        [("user", 3, 6.0), ("user", 3, 12.0)],
        "kind string, reviews bigint, total double",
    )
    assert set(
        collect_multiset(
            log_histogram(aggregate_by_group_size(totals_df, "kind"), "kind")
        )
    ) == {("user", 0, 3.0, 2, 3.0)}
