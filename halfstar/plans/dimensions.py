"""Rating aggregates for each analysis dimension, and the summary tables derived from them.

Dimensions that depend only on the movie (genres, release year) are rolled up from per-movie aggregates, so the
catalogue is joined to one row per movie rather than to every rating.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from halfstar.functions.calendar import REVIEW_PERIODS, review_periods
from halfstar.functions.catalogue import explode_genres, split_genres, release_year
from halfstar.operators.ranking import top_k
from halfstar.operators.summaries import labelled_union, roll_up, totals_by, with_mean
from halfstar.plans.features import per_single_genre

TIME_DIMENSIONS = ("release_year", *REVIEW_PERIODS)
GROUP_DIMENSIONS = ("movie", "user", "genres", "genre", *TIME_DIMENSIONS)
PROFILE_COLUMNS = {
    "rating": "rating_values",
    "movie": "movies",
    "user": "users",
    "genre": "genres",
    "genres": "genre_combinations",
    "release_year": "release_years",
    "review_year": "review_years",
}


def aggregate_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by movie and join title and genres, which are null for movies not in the catalogue."""
    return totals_by(ratings, "movie_id").join(movies, "movie_id", "left")


def aggregate_by_dimensions(
    ratings: DataFrame, movies: DataFrame | None, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate ratings by each requested dimension: 'rating' or any of ``GROUP_DIMENSIONS``.

    The group key is stored in ``number`` or ``text`` so that each type keeps its natural sort order. Both are
    null for the null-key group.
    """

    def select_requested(group_exprs: Mapping[str, Column]) -> list[Column]:
        return [
            group_exprs[dimension]
            for dimension in dimensions
            if dimension in group_exprs
        ]

    genre_array = coalesce(split_genres(), array(lit(None)))
    movie_groups = select_requested(
        {
            "movie": array(_group_struct("movie", number=col("movie_id"))),
            "genres": array(_group_struct("genres", text=col("genres"))),
            "genre": transform(
                genre_array, lambda genre: _group_struct("genre", text=genre)
            ),
            "release_year": array(_group_struct("release_year", number=release_year())),
        }
    )
    periods = {
        name: period for name, period in review_periods().items() if name in dimensions
    }

    aggregates = []
    if movie_groups:
        aggregates.append(
            _aggregate_groups(
                aggregate_by_movie(ratings, movies), concat(*movie_groups)
            )
        )
    low_cardinality_groups = {
        name: _group_struct(name, number=col(name)) for name in periods
    }
    if "rating" in dimensions:
        low_cardinality_groups["rating"] = _group_struct("rating", text=col("rating"))
    if low_cardinality_groups:
        aggregates.append(
            _aggregate_groups(
                totals_by(ratings.withColumns(periods), *low_cardinality_groups),
                array(*low_cardinality_groups.values()),
            )
        )
    if "user" in dimensions:
        aggregates.append(
            _explode_groups(
                totals_by(ratings, "user_id"),
                array(_group_struct("user", number=col("user_id"))),
            )
        )
    return reduce(DataFrame.unionByName, aggregates)


def group_value() -> Column:
    """Return the group key from :func:`aggregate_by_dimensions` as a string column."""
    return coalesce(col("number").cast("string"), "text")


def build_dataset_profile(totals: DataFrame) -> DataFrame:
    """Return one row with the rating count and distinct counts, given totals for the ``PROFILE_COLUMNS`` dimensions.

    Null counts as a distinct value in every dimension except release year.
    """
    dimension = col("dimension")
    filtered_totals = totals.filter((dimension != "release_year") | isnotnull("number"))
    review_count = coalesce(F.sum(when(dimension == "rating", col("reviews"))), lit(0))
    distinct_counts = (
        count_if(dimension == name).alias(column)
        for name, column in PROFILE_COLUMNS.items()
    )
    return filtered_totals.agg(review_count.alias("reviews"), *distinct_counts)


def compute_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the title, review count and mean rating of each rated movie."""
    return with_mean(aggregate_by_movie(ratings, movies)).select(
        "movie_id", "title", "reviews", "mean_rating"
    )


def get_top_and_bottom_movies(movie_stats: DataFrame, count: int) -> DataFrame:
    """Return the top movies by descending mean rating and ascending ID, and the bottom movies ranked in reverse."""
    rankings = {
        "best": top_k(movie_stats, [desc("mean_rating"), asc("movie_id")], count),
        "worst": top_k(movie_stats, [asc("mean_rating"), desc("movie_id")], count),
    }
    return labelled_union(rankings, "side").select(
        "side", "place", *movie_stats.columns
    )


def compute_genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute distinct user and movie counts, review count and mean rating for each individual genre.

    Only the distinct user count needs row-level ratings; the other metrics are rolled up from per-movie totals.
    """
    exploded = aggregate_by_movie(ratings, movies).select(
        "movie_id", "reviews", "total", explode_genres().alias("genre")
    )
    genre_totals = roll_up(
        roll_up(exploded, "movie_id", "genre"), "genre", members="movies"
    )
    user_counts = (
        per_single_genre(ratings, movies)
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("users"))
    )
    by_genre = genre_totals.unionByName(user_counts, allowMissingColumns=True).groupBy(
        "genre"
    )
    return with_mean(
        by_genre.agg(
            *(
                F.max(name).alias(name)
                for name in ("users", "movies", "reviews", "total")
            )
        )
    )


def best_genres(genre_stats: DataFrame, count: int) -> DataFrame:
    """Return the genres with the highest mean rating, breaking ties by name."""
    return top_k(genre_stats, [desc("mean_rating"), asc_nulls_last("genre")], count)


def _group_struct(
    dimension: str, number: Column | None = None, text: Column | None = None
) -> Column:
    return struct(
        lit(dimension).alias("dimension"),
        lit(number).cast("bigint").alias("number"),
        lit(text).cast("string").alias("text"),
    )


def _explode_groups(totals: DataFrame, groups: Column) -> DataFrame:
    return totals.select(inline(groups), "reviews", "total")


def _aggregate_groups(totals: DataFrame, groups: Column) -> DataFrame:
    return roll_up(_explode_groups(totals, groups), "dimension", "number", "text").drop(
        "members"
    )
