"""Grouped counts, means and derived summary statistics.

Groups are represented as *totals*: a row count ``reviews`` and a score sum ``total``. Totals are additive, so
they can be rolled up to a coarser grain without rescanning the source rows.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    log10,
    percentile,
    rint,
    struct,
    when,
)

HISTOGRAM_BINS = 30
# Values are compared at this many decimals, so that floating-point error can't change a bin or a rank.
COMPARISON_DECIMALS = 9


def labelled_union(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, appending a column with each row's source table name."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, lit(name)) for name, df in tables.items()),
    )


def totals_by(df: DataFrame, *keys: Column | str, score: str = "rating") -> DataFrame:
    """Compute the row count and score sum per group. Null keys form their own group."""
    return df.groupBy(*keys).agg(
        count("*").alias("reviews"), F.sum(score).alias("total")
    )


def roll_up(
    totals_df: DataFrame, *keys: Column | str, members: str = "members"
) -> DataFrame:
    """Aggregate totals to a coarser grain, counting the input groups in the ``members`` column."""
    sums = (F.sum("reviews").alias("reviews"), F.sum("total").alias("total"))
    return totals_df.groupBy(*keys).agg(count("*").alias(members), *sums)


def with_mean(totals_df: DataFrame) -> DataFrame:
    """Replace each group's ``total`` with its ``mean_rating``."""
    return totals_df.withColumn("mean_rating", col("total") / col("reviews")).drop(
        "total"
    )


def frequency_table(df: DataFrame, score: str = "rating") -> DataFrame:
    """Return each value of a discrete scale with its ``reviews``, its ``share`` and the ``overall_mean``."""
    global_window = Window.partitionBy()
    total_reviews = F.sum("reviews").over(global_window)
    return totals_by(df.filter(isnotnull(score)), score, score=score).select(
        score,
        "reviews",
        (col("reviews") / total_reviews).alias("share"),
        (F.sum("total").over(global_window) / total_reviews).alias("overall_mean"),
    )


def scale_summary(
    df: DataFrame, high_threshold: float, score: str = "rating"
) -> DataFrame:
    """Summarise a discrete scale in one row: mean, exact median, range, and low, high, whole and half shares."""
    value, reviews = col(score), col("reviews")

    def share_where(condition: Column) -> Column:
        return F.sum(when(condition, reviews).otherwise(0)) / F.sum(reviews)

    return totals_by(df.filter(value.isNotNull()), score, score=score).agg(
        coalesce(F.sum(reviews), lit(0)).alias("reviews"),
        (F.sum("total") / F.sum(reviews)).alias("mean_rating"),
        percentile(value, 0.5, reviews).alias("median_rating"),
        F.min(value).alias("min_rating"),
        F.max(value).alias("max_rating"),
        share_where(value < high_threshold).alias("share_low"),
        share_where(value >= high_threshold).alias("share_high"),
        share_where(value == rint(value)).alias("share_whole"),
        share_where(value != rint(value)).alias("share_half"),
    )


def macro_average(totals_df: DataFrame, by: str, *extra_aggs: Column) -> DataFrame:
    """Compute ``group_count`` and ``macro_mean``, the unweighted mean of group means, per value of ``by``."""
    macro_mean = avg(col("total") / col("reviews")).alias("macro_mean")
    return totals_df.groupBy(by).agg(
        count("*").alias("group_count"), macro_mean, *extra_aggs
    )


def extreme_groups(totals_df: DataFrame, by: str, *keys: str) -> DataFrame:
    """Return the groups with the fewest and most reviews and the lowest and highest mean, per value of ``by``.

    Ties are broken by the smallest ``keys``.
    """
    sort_keys = {
        "fewest_reviews": col("reviews"),
        "most_reviews": -col("reviews"),
        "lowest_mean": col("mean_rating"),
        "highest_mean": -col("mean_rating"),
    }
    group = struct(*keys, "reviews", "mean_rating")
    extreme_exprs = [
        struct(
            lit(name).alias("extreme"),
            F.min(struct(sort_key, group.alias("group")))["group"].alias("group"),
        )
        for name, sort_key in sort_keys.items()
    ]
    extremes_df = (
        with_mean(totals_df).groupBy(by).agg(array(extreme_exprs).alias("winners"))
    )
    return extremes_df.select(by, inline("winners")).select(by, "extreme", "group.*")


def aggregate_by_group_size(totals_df: DataFrame, by: str) -> DataFrame:
    """Aggregate groups that have the same number of ``reviews``.

    Each output row holds the group count (``members``) and the sum and sum of squares of the group means. Distinct
    sizes sum to at most the row count n, so there are fewer than sqrt(2n): a few million for ten trillion rows.
    """
    mean = col("total") / col("reviews")
    return totals_df.groupBy(by, "reviews").agg(
        count("*").alias("members"),
        F.sum(mean).alias("mean_sum"),
        F.sum(mean * mean).alias("mean_squares"),
    )


def log_histogram(
    group_sizes_df: DataFrame, by: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build a log-scale histogram of group sizes per value of ``by`` from :func:`aggregate_by_group_size` output.

    Bins have equal width and are centred on multiples of that width. The smallest and largest sizes are
    ``bins - 1`` widths apart. If all sizes are equal, there is a single bin centred on that size.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {bins}")
    window = Window.partitionBy(by)
    log_size = log10("reviews")
    width = col("width")
    bin_index = when(width == 0, 0).otherwise(
        ceil(F.round(log_size / width - 0.5, COMPARISON_DECIMALS))
    )
    centre = when(width == 0, col("reviews")).otherwise(F.pow(10.0, col("bin") * width))
    return (
        group_sizes_df.withColumn(
            "width",
            (F.max(log_size).over(window) - F.min(log_size).over(window)) / (bins - 1),
        )
        .withColumn("bin", bin_index)
        .groupBy(by, "bin", centre.alias("centre_reviews"))
        .agg(
            F.sum("members").alias("members"),
            (F.sum("mean_sum") / F.sum("members")).alias("mean_of_means"),
        )
    )
