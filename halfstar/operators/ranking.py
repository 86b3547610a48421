"""Running totals, ranks, quantiles and top-k without sorting a whole table in a single partition."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    exists,
    get,
    lit,
    row_number,
    spark_partition_id,
)

from halfstar.functions.sql import array_from_exprs
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialise

MAX_COLLECTED_VALUES = 1_000


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, place: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows in the given order, numbered from 1. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(row_number().over(Window.orderBy(*order_by)).alias(place), "*")


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[Column], weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``weight`` over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned into roughly equal parts. Each partition computes its own running sum, which is
    then offset by the total of the preceding partitions. Only one total per partition is collected.
    """
    partitioned_df = (
        df.withColumn("_weight", weight)
        .repartitionByRange(*order_by)
        .withColumn("_range", spark_partition_id())
    )
    partitioned_df = materialise(partitioned_df).frame
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum("_weight")).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_cumsum = F.sum("_weight").over(running_window) - col("_weight")
    global_cumsum = (
        get(array_from_exprs(f"{offset}L" for offset in offsets), "_range")
        + local_cumsum
    )
    return partitioned_df.withColumn(output_col, global_cumsum).drop(
        "_range", "_weight"
    )


def with_descending_ranks(df: DataFrame, **scores: Column) -> DataFrame:
    """Add a rank column per named score: 1 plus the number of rows with a higher score. Ties share a rank.

    Only distinct scores are sorted, so a score shared by most rows does not cause skew.
    """

    def build_rank_lookup(name: str) -> Lookup:
        key = f"_{name}_score"
        counts_df = scored_df.groupBy(key).count()
        ranked_df = with_exclusive_cumsum(counts_df, [desc(key)], col("count"), name)
        return Lookup.store(ranked_df.select(key, (col(name) + 1).alias(name)), key)

    scored_df = df.withColumns(
        {f"_{name}_score": score for name, score in scores.items()}
    )
    rank_lookups = map_concurrently(df.sparkSession, build_rank_lookup, scores)
    return attach(scored_df, *rank_lookups).select(*df.columns, *scores)


class Quantile(NamedTuple):
    """A value and the number of rows less than or equal to it."""

    value: float
    rows_up_to: int


def try_collect_frequencies(df: DataFrame, column: str) -> Counter | None:
    """Collect value counts, excluding null and NaN. Return None if there are too many distinct values."""
    collected = _value_counts(df, column).take(MAX_COLLECTED_VALUES + 1)
    return Counter(dict(collected)) if len(collected) <= MAX_COLLECTED_VALUES else None


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    frequencies: Counter | None = None,
) -> list[Quantile]:
    """Return linearly interpolated quantiles with their cumulative row counts, ignoring null and NaN.

    Quantiles are computed from the frequency table. For a low-cardinality column such as a rating, the table is
    collected unless the caller supplies ``frequencies``. For a continuous score, it is searched on the executors.
    Return an empty list if the column has no values.
    """
    if frequencies is None:
        frequencies = try_collect_frequencies(df, column)
    if frequencies is None:
        row_count, cumulative_counts = _find_bracketing_values(
            _value_counts(df, column), probabilities
        )
    elif frequencies:
        values, counts = zip(*sorted(frequencies.items()))
        row_count, cumulative_counts = sum(counts), list(
            map(Quantile, values, accumulate(counts))
        )
    else:
        return []

    def interpolate_quantile(position: float) -> Quantile:
        lower = next(
            entry
            for entry in cumulative_counts
            if math.floor(position) < entry.rows_up_to
        )
        upper = next(
            entry
            for entry in cumulative_counts
            if math.ceil(position) < entry.rows_up_to
        )
        return Quantile(
            lower.value + (upper.value - lower.value) * (position % 1), lower.rows_up_to
        )

    return [interpolate_quantile(p * (row_count - 1)) for p in probabilities]


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.dropna(subset=column).groupBy(col(column).alias("value")).count()


def _find_bracketing_values(
    counts_df: DataFrame, probabilities: Sequence[float]
) -> tuple[int, list[Quantile]]:
    """Return the total row count and only the values that bracket each quantile in a large frequency table."""
    cumulative_df = with_exclusive_cumsum(
        counts_df, [asc("value")], col("count"), "start"
    )
    row_count = cumulative_df.agg(F.sum("count")).first()[0]
    start = col("start")
    end = col("start") + col("count")
    target_positions = array(
        [lit(math.floor(p * (row_count - 1))).cast("bigint") for p in probabilities]
    )
    is_bracketing = exists(
        target_positions, lambda position: (start <= position + 1) & (position < end)
    )
    return row_count, sorted(
        Quantile(*row)
        for row in cumulative_df.filter(is_bracketing).select("value", end).collect()
    )
