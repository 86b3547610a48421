"""Ingest raw text files into typed tables. Malformed lines are quarantined instead of failing the job."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull, when

from halfstar.operators.lookup import Lookup, attach
from halfstar.sources import delimited
from halfstar.sources.outputs import OutputFolder, Release
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import LINE_COLUMNS, MOVIE_COLUMNS, read_table, table_path


def ingest_ratings(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a ratings file into the 'ratings' table, writing invalid lines to 'quarantine' with a rejection reason."""
    release = OutputFolder.for_job(spark, "ingest_ratings", output_dir).draft()
    write_rating_lines(
        release, delimited.read_rating_lines(spark, path), "ratings", "quarantine"
    )
    return release.commit().table("ratings")


def ingest_movies(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a catalogue file into the 'movies' table, one row per line, and count the non-numeric ids."""
    movies = delimited.parse_movies(delimited.read_lines(spark, path)).select(
        *MOVIE_COLUMNS
    )
    metrics = {"movies": {"unconverted_ids": count_if(isnull("movie_id"))}}
    return (
        OutputFolder.for_job(spark, "ingest_movies", output_dir)
        .publish({"movies": movies}, metrics)
        .table("movies")
    )


def write_rating_lines(
    release: Release,
    lines: DataFrame,
    valid_table: str,
    quarantine_table: str,
    **metrics: Column
) -> dict[str, Any]:
    """Write valid and rejected rating lines to separate tables in one scan. Extra columns go to the valid table."""
    quarantine_columns = [*LINE_COLUMNS, "reason"]
    routed = lines.withColumn(
        "kind", when(isnull("reason"), valid_table).otherwise(quarantine_table)
    )
    return release.write_apart(
        routed,
        "kind",
        {
            valid_table: lines.drop(*quarantine_columns).columns,
            quarantine_table: quarantine_columns,
        },
        **metrics
    )


def write_catalogue(release: Release, path: str) -> None:
    """Write a catalogue file to 'catalogue', deduplicated by id, and its invalid lines to 'movie_quarantine'."""
    lines = delimited.read_lines(release.spark, path)
    catalogue = delimited.get_latest_movies(lines)
    rejected = delimited.rejected_movie_lines(lines)
    release.write({"catalogue": catalogue, "movie_quarantine": rejected})


def get_raw_input_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the raw ratings and the raw catalogue in a data directory."""
    return table_path(data_dir, "rating_lines"), table_path(data_dir, "movie_lines")


@scratch_scope()
def load_delivery(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Join a ratings file to the titles and genres in a catalogue file and write the result to 'rated_movies'.

    Title and genres are null for movies missing from the catalogue; the manifest counts these rows as
    ``unlisted_ratings``. Invalid lines go to 'rating_quarantine' and 'movie_quarantine'.
    """
    release = OutputFolder.for_job(spark, "load_rated_movies", output_dir).draft()
    write_catalogue(release, movies_path)
    catalogue = Lookup.measure(release.table("catalogue"), "movie_id")
    lines = attach(delimited.read_rating_lines(spark, ratings_path), catalogue)
    unmatched_count = count_if(isnull("reason") & isnull("title"))
    metrics = write_rating_lines(
        release,
        lines,
        "rated_movies",
        "rating_quarantine",
        unlisted_ratings=unmatched_count,
    )
    release.metrics["rated_movies"].update(metrics)
    return release.commit().table("rated_movies")


def load_rated_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a data directory's raw inputs into one stored table of ratings with titles and genres."""
    return load_delivery(spark, *get_raw_input_paths(data_dir), output_dir)


def rating_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid raw rating line with its line number and rejection reason, so that it can be fixed."""
    return delimited.rejected_rating_lines(read_table(spark, data_dir, "rating_lines"))
