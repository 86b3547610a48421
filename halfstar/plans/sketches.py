"""Approximate distinct counts for datasets too large to count exactly on every run.

Tasks shuffle HyperLogLog sketches of a few kilobytes instead of the raw ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from halfstar.functions.calendar import utc_year
from halfstar.plans.features import per_single_genre
from halfstar.session import unless_set
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import read_ratings_and_movies

# 2^14 registers give a standard error of 0.8%, so a 5% error would be six standard errors.
SKETCH_BITS = 14
# Pre-aggregate the per-task sketches into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256
# A task holds one sketch per genre and year. By default, Spark falls back to sort-based aggregation above 128 keys.
SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact rating count and approximate distinct users, movies, user-movie pairs and genre combinations."""
    ratings, movies = read_ratings_and_movies(spark, data_dir)
    rated_movies = movies.filter(isnotnull("genres")).join(
        ratings.select("movie_id").distinct(), "movie_id"
    )
    sketches = {
        "users": _build_hll_sketch("user_id"),
        "movies": _build_hll_sketch("movie_id"),
        "pairs": _build_hll_sketch("user_id", "movie_id"),
    }
    partial_aggregates = (
        with_merge_group(ratings)
        .groupBy("group")
        .agg(
            count("*").alias("reviews"),
            *(sketch.alias(name) for name, sketch in sketches.items())
        )
    )
    profile = partial_aggregates.agg(
        coalesce(F.sum("reviews"), lit(0)).alias("reviews"),
        *(_estimate_distinct_count(name).alias(name) for name in sketches)
    )
    return profile.withColumn(
        "genre_combinations",
        rated_movies.agg(hll_sketch_estimate(_build_hll_sketch("genres"))).scalar(),
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact review counts and approximate distinct users by genre and period (review year, 'unknown' or 'all').

    The 'all' estimate comes from the union of the yearly sketches, so a user active in several years counts once.
    """
    genre_ratings = per_single_genre(*read_ratings_and_movies(spark, data_dir))
    by_year = with_merge_group(genre_ratings).groupBy(
        "genre", utc_year(col("rated_at")).alias("year"), "group"
    )
    by_year = by_year.agg(
        count("*").alias("reviews"), _build_hll_sketch("user_id").alias("sketch")
    )
    periods = array(coalesce(col("year").cast("string"), lit("unknown")), lit("all"))
    reach = (
        by_year.withColumn("period", explode(periods))
        .groupBy("genre", "period")
        .agg(
            F.sum("reviews").alias("reviews"),
            _estimate_distinct_count("sketch").alias("users"),
        )
    )
    with unless_set(spark, SKETCH_AGG_SETTINGS):
        return materialise(reach).frame


def with_merge_group(rows: DataFrame) -> DataFrame:
    """Add a ``group`` column, derived from the partition id, for pre-aggregating sketches."""
    return rows.withColumn("group", spark_partition_id() % MERGE_GROUPS)


def _build_hll_sketch(*columns: str) -> Column:
    return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
