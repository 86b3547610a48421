"""Plot data for the popularity and time trend charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from halfstar.functions.calendar import utc_year
from halfstar.operators.smoothing import trend_at_points, trend_bands, trend_curves
from halfstar.operators.spline import PointSumColumns, with_spline
from halfstar.operators.summaries import (
    HISTOGRAM_BINS,
    labelled_union,
    log_histogram,
    aggregate_by_group_size,
    totals_by,
    with_mean,
)
from halfstar.plans.dimensions import TIME_DIMENSIONS, aggregate_by_dimensions
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import read_ratings_and_movies, read_valid_ratings

MEMBER_DIMENSIONS = ("movie", "user")
TIME_SERIES_KEYS = ("dimension", "measure")


def review_count_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return log-scale histograms of review counts per movie and per user."""
    return popularity_rating_bins(spark, data_dir, bins).drop("mean_of_means")


def popularity_rating_bins(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Bin movies and users by review count and return each bin's macro-average rating."""
    return log_histogram(_load_popularity_classes(spark, data_dir), "dimension", bins)


def popularity_rating_spline(
    spark: SparkSession, data_dir: str, shrink_slope: bool = True
) -> DataFrame:
    """Fit splines of mean rating against review count, for movies and for users, with 95% confidence bands.

    Returns one row per dimension and observed review count, with the number of ``members`` and their
    ``mean_of_means``, so that points, curve and band can be plotted from one table. Members are weighted equally.
    With ``shrink_slope``, the curve is flat where popularity does not predict the rating.
    """
    return fit_popularity_splines(
        _load_popularity_classes(spark, data_dir), shrink_slope
    )


def time_trend_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed trends of review volume and mean rating by release year and by review year, week and hour."""
    return trend_curves(
        _load_time_series(spark, data_dir), TIME_SERIES_KEYS, "period", "value"
    )


def time_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time trends with 95% confidence bands, to distinguish real drift from noise."""
    return trend_bands(
        _load_time_series(spark, data_dir), TIME_SERIES_KEYS, "period", "value"
    )


def movie_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mean rating and its smoothed trend for each movie rated in at least seven distinct years."""
    dated_ratings = read_valid_ratings(spark, data_dir).filter(isnotnull("rated_at"))
    yearly_stats = with_mean(
        totals_by(
            dated_ratings, "movie_id", utc_year(col("rated_at")).alias("review_year")
        )
    )
    return trend_at_points(yearly_stats, ["movie_id"], "review_year", "mean_rating")


def fit_popularity_splines(classes: DataFrame, shrink_slope: bool = True) -> DataFrame:
    """Compute :func:`popularity_rating_spline` from movie and user statistics aggregated by review count."""
    classes = materialise(classes).frame
    columns = PointSumColumns(
        x="reviews", count="members", total="mean_sum", squares="mean_squares"
    )
    per_dimension = (
        classes.filter(col("dimension") == name) for name in MEMBER_DIMENSIONS
    )
    fit_spline = partial(with_spline, columns=columns, shrink_slope=shrink_slope)
    movies, users = map_concurrently(classes.sparkSession, fit_spline, per_dimension)
    return movies.unionByName(users).selectExpr(
        "dimension",
        "reviews",
        "members",
        "mean_sum / members AS mean_of_means",
        "fit",
        "std_error",
        "fit - half_width AS band_lower",
        "fit + half_width AS band_upper",
    )


def build_time_series(totals: DataFrame) -> DataFrame:
    """Unpivot totals to one row per dimension, measure and non-null period. Weeks are zero-based for review volume."""
    points = with_mean(totals).unpivot(
        ["dimension", "number"], ["reviews", "mean_rating"], "measure", "value"
    )
    is_zero_based = (col("dimension") == "review_week") & (col("measure") == "reviews")
    period = col("number") - is_zero_based.cast("int")
    return points.filter(isnotnull("number")).select(
        *TIME_SERIES_KEYS, period.alias("period"), "value"
    )


def _load_popularity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_valid_ratings(spark, data_dir)
    totals_by_dimension = {
        name: totals_by(ratings, col(f"{name}_id").alias("id"))
        for name in MEMBER_DIMENSIONS
    }
    return aggregate_by_group_size(
        labelled_union(totals_by_dimension, "dimension"), "dimension"
    )


def _load_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_time_series(
        aggregate_by_dimensions(
            *read_ratings_and_movies(spark, data_dir), TIME_DIMENSIONS
        )
    )
