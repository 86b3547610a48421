"""Descriptive statistics of the ratings: overall, and by movie, user, genre and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from halfstar.functions.calendar import REVIEW_PERIODS
from halfstar.functions.catalogue import release_year, series_name
from halfstar.functions.sql import double
from halfstar.models.ladder import DEFAULT_LAMBDA
from halfstar.operators import summaries
from halfstar.operators.ranking import with_descending_ranks
from halfstar.operators.summaries import (
    COMPARISON_DECIMALS,
    roll_up,
    totals_by,
    with_mean,
)
from halfstar.plans import dimensions
from halfstar.plans.dimensions import (
    GROUP_DIMENSIONS,
    PROFILE_COLUMNS,
    aggregate_by_dimensions,
    group_value,
    aggregate_by_movie,
)
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import read_ratings_and_movies, read_valid_ratings


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the rating count and distinct counts of rating values, movies, users, genres and years."""
    totals = aggregate_by_dimensions(
        *read_ratings_and_movies(spark, data_dir), list(PROFILE_COLUMNS)
    )
    return dimensions.build_dataset_profile(totals)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value, along with the global mean."""
    return summaries.frequency_table(read_valid_ratings(spark, data_dir))


def rating_summary(
    spark: SparkSession, data_dir: str, high_from: float = 3.0
) -> DataFrame:
    """Compute the mean, exact median, range and proportions of low, high, whole-star and half-star ratings."""
    return summaries.scale_summary(read_valid_ratings(spark, data_dir), high_from)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, review count and mean rating of each rated movie."""
    return dimensions.compute_movie_stats(*read_ratings_and_movies(spark, data_dir))


def best_and_worst_movies(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the highest- and lowest-rated movies. Their low review counts motivate regularisation."""
    return dimensions.get_top_and_bottom_movies(movie_stats(spark, data_dir), count)


def shrunken_movie_ranking(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Rank movies by raw mean and by regularised mean, which demotes high-rated outliers with few reviews.

    The regularised mean is the mean after adding ``lam`` pseudo-ratings equal to the global mean.
    """
    totals = aggregate_by_movie(*read_ratings_and_movies(spark, data_dir)).drop(
        "genres"
    )
    materialised = materialise(totals, mean=F.sum("total") / F.sum("reviews"))
    movie_means = materialised.frame.selectExpr(
        "movie_id",
        "title",
        "reviews",
        "total / reviews AS mean_rating",
        f"(total + {double(lam)} * {double(materialised.metrics['mean'])}) / (reviews + {double(lam)}) AS shrunk_rating",
    )
    return with_descending_ranks(
        movie_means,
        plain_rank=F.round("mean_rating", COMPARISON_DECIMALS),
        shrunk_rank=F.round("shrunk_rating", COMPARISON_DECIMALS),
    )


def sequel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of the earliest movie and its sequels for each series with at least two rated movies."""
    movie_totals = aggregate_by_movie(
        *read_ratings_and_movies(spark, data_dir)
    ).withColumn("series", series_name())
    by_series = movie_totals.filter(isnotnull("series")).groupBy("series")
    by_series = by_series.agg(
        F.count("*").alias("movies"),
        F.sum("reviews").alias("reviews"),
        F.sum("total").alias("total"),
        F.min(struct(release_year(), "movie_id", "reviews", "total")).alias("opener"),
    )
    return by_series.filter(col("movies") > 1).selectExpr(
        "series",
        "movies",
        "opener.movie_id AS first_movie_id",
        "opener.reviews AS first_reviews",
        "opener.total / opener.reviews AS first_mean",
        "reviews - opener.reviews AS sequel_reviews",
        "(total - opener.total) / (reviews - opener.reviews) AS sequel_mean",
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean rating for each user."""
    return with_mean(totals_by(read_valid_ratings(spark, data_dir), "user_id"))


def genre_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct user and movie counts, review count and mean rating for each individual genre."""
    return dimensions.compute_genre_stats(*read_ratings_and_movies(spark, data_dir))


def top_rated_genres(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the individual genres with the highest mean rating, regardless of review count."""
    return dimensions.best_genres(genre_overview(spark, data_dir), count)


def genre_combination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie count, review count and mean rating by genre combination, the genre model's grouping key."""
    return with_mean(
        roll_up(
            aggregate_by_movie(*read_ratings_and_movies(spark, data_dir)),
            "genres",
            members="movies",
        )
    )


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and mean rating by release year; titles without a year are grouped under null."""
    movie_totals = aggregate_by_movie(*read_ratings_and_movies(spark, data_dir))
    return with_mean(roll_up(movie_totals, release_year().alias("release_year"))).drop(
        "members"
    )


def review_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and mean rating by UTC review year, week and hour. Includes a zero-based week index."""
    totals = aggregate_by_dimensions(
        read_valid_ratings(spark, data_dir), None, REVIEW_PERIODS
    )
    period = col("number").cast("int")
    zero_based_week = when(col("dimension") == "review_week", period - 1)
    return with_mean(totals).select(
        "dimension",
        period.alias("period"),
        zero_based_week.alias("week_from_zero"),
        "reviews",
        "mean_rating",
    )


def macro_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the macro average (unweighted mean of group means) for each dimension.

    A difference from the global mean indicates that mean rating is correlated with group size.
    """
    # Every rating has a movie, so derive the global mean from the movie totals to avoid an extra scan.
    weighted_mean = (F.sum("total") / F.sum("reviews")).alias("own_mean")
    means = summaries.macro_average(
        _non_null_group_totals(spark, data_dir), "dimension", weighted_mean
    )
    overall_mean = F.max(when(col("dimension") == "movie", col("own_mean"))).over(
        Window.partitionBy()
    )
    return means.withColumn("overall_mean", overall_mean).drop("own_mean")


def group_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups with the minimum and maximum review count and mean rating in each dimension."""
    extremes = summaries.extreme_groups(
        _non_null_group_totals(spark, data_dir), "dimension", "number", "text"
    )
    return extremes.select(
        "dimension", "extreme", group_value().alias("value"), "reviews", "mean_rating"
    )


def _non_null_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = aggregate_by_dimensions(
        *read_ratings_and_movies(spark, data_dir), GROUP_DIMENSIONS
    )
    return totals.filter(isnotnull("number") | isnotnull("text"))
