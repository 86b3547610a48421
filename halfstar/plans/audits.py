"""Data quality and leakage checks to run before relying on means or error metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from halfstar.functions.catalogue import release_year
from halfstar.functions.stars import invalid_rating_reason
from halfstar.operators.splits import mark_cold_keys
from halfstar.operators.summaries import labelled_union
from halfstar.sources.tables import read_table, read_valid_ratings

HOLDOUT_TABLES = ("probe_ratings", "quiz_ratings")


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the unfiltered ratings that would distort means, joins or model keys.

    A single scan is aggregated by distinct row, then by user-movie pair, then by movie. Only the per-movie
    counts are joined to the catalogue.
    """
    ratings_df = read_table(spark, data_dir, "ratings")
    row_checks = {
        "all_rows": lit(True),
        "null_rating": invalid_rating_reason() == "null_rating",
        "off_scale": invalid_rating_reason() == "off_scale",
        "null_time": isnull("rated_at"),
    }
    distinct_df = ratings_df.groupBy(ratings_df.columns).agg(
        F.count("*").alias("copies")
    )
    pair_counts_df = distinct_df.groupBy("user_id", "movie_id").agg(
        *(
            _sum_where("copies", condition).alias(name)
            for name, condition in row_checks.items()
        ),
        F.sum(col("copies") - 1).alias("repeated_row"),
        (F.sum("copies") - 1).alias("repeated_pair"),
    )
    count_cols = [*row_checks, "repeated_row", "repeated_pair"]
    movie_counts_df = pair_counts_df.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    catalogue_df = read_table(spark, data_dir, "movies").select(
        "movie_id",
        release_year().isNull().alias("lacks_year"),
        (coalesce("genres", lit("")) == "").alias("lacks_genres"),
    )
    counts = {name: _sum_where(name, lit(True)) for name in count_cols} | {
        "unlisted_movie": _sum_where("all_rows", isnull("lacks_year")),
        "no_release_year": _sum_where("all_rows", col("lacks_year")),
        "no_genres": _sum_where("all_rows", col("lacks_genres")),
    }
    totals_df = movie_counts_df.join(catalogue_df, "movie_id", "left").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return totals_df.unpivot([], list(counts), "check_name", "row_count")


def holdout_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cold-start, leaked and shared rows in each hold-out table.

    A row is *cold* if its movie or user is absent from training, *leaked* if its user-movie pair occurs in
    training, and *shared* if the pair occurs in the other hold-out. The three tables are unioned and aggregated
    by pair, which avoids the fan-out that duplicate pairs would cause in a join.
    """
    ratings_df = read_valid_ratings(spark, data_dir)
    holdouts_df = labelled_union(
        {name: read_valid_ratings(spark, data_dir, name) for name in HOLDOUT_TABLES},
        "holdout",
    )
    combined_df = mark_cold_keys(
        holdouts_df, ratings_df, ("movie_id", "user_id")
    ).unionByName(ratings_df, allowMissingColumns=True)
    pairs_df = combined_df.groupBy("user_id", "movie_id").agg(
        *(count_if(col("holdout") == name).alias(name) for name in HOLDOUT_TABLES),
        *(
            bool_or(flag).alias(flag)
            for flag in ("cold_movie_id", "cold_user_id", "cold")
        ),
        bool_or(isnull("holdout")).alias("in_training"),
    )

    def build_metrics(holdout: str, other_holdout: str) -> Column:
        conditions = {
            "reviews": lit(True),
            "cold_movie_rows": col("cold_movie_id"),
            "cold_user_rows": col("cold_user_id"),
            "cold_rows": col("cold"),
            "leaked_rows": col("in_training"),
            "shared_rows": col(other_holdout) > 0,
        }
        counts = (
            _sum_where(holdout, condition).alias(name)
            for name, condition in conditions.items()
        )
        return struct(lit(holdout).alias("holdout"), *counts)

    holdout_metrics = array(
        build_metrics(*HOLDOUT_TABLES), build_metrics(*reversed(HOLDOUT_TABLES))
    )
    return pairs_df.agg(holdout_metrics.alias("findings")).select(inline("findings"))


def _sum_where(column: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))
