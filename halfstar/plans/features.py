"""Row-level ratings enriched with movie catalogue attributes."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.calendar import review_periods
from halfstar.functions.catalogue import explode_genres, release_year
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.tables import read_table, read_valid_ratings


def with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Join the movie's full ``genres`` string, which is null for movies not in the catalogue."""
    return attach(
        ratings, Lookup.measure(movies.select("movie_id", "genres"), "movie_id")
    )


def per_single_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each rating into one row per entry in its movie's genre list, adding a ``genre`` column."""
    return with_genres(ratings, movies).select(
        *ratings.columns, explode_genres().alias("genre")
    )


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all ratings, including invalid ones, with title, genres and the four time keys used by the models."""
    catalogue = read_table(spark, data_dir, "movies").withColumn(
        "release_year", release_year()
    )
    enriched_ratings = attach(
        read_table(spark, data_dir, "ratings"), Lookup.measure(catalogue, "movie_id")
    )
    return enriched_ratings.withColumns(review_periods())


def ratings_by_single_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid rating and genre. Ratings without genres are kept with a null ``genre``."""
    return per_single_genre(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
