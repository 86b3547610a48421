"""Tests for reading delimited text files from disk. The corrupt lines are synthetic."""

import gzip
from collections import Counter

from halfstar.plans import ingest, ingest_sql
from halfstar.sources import delimited
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.tables import RATING_COLUMNS, conform_to_schema
from tests.odd_data import CORRUPT_RATING_LINES
from tests.support import assert_matches_sql, collect_multiset, write_raw_input_files


def test_ingest_ratings_casts_types_and_quarantines_corrupt_lines(
    spark, odd_dir, tmp_path
):
    path, _ = write_raw_input_files(odd_dir, tmp_path)
    for _ in range(2):
        ratings = ingest.ingest_ratings(spark, path, tmp_path / "out")
    assert_matches_sql(ratings, ingest_sql.PARSED_RATINGS, odd_dir)
    quarantine = OutputFolder(spark, str(tmp_path / "out")).table("quarantine")
    assert Counter(row.line for row in quarantine.collect()) == Counter(
        CORRUPT_RATING_LINES
    )
    assert quarantine.filter("reason IS NULL").isEmpty()


def test_ingest_movies_keeps_all_lines_and_counts_invalid_ids(spark, odd_dir, tmp_path):
    _, path = write_raw_input_files(odd_dir, tmp_path)
    assert_matches_sql(
        ingest.ingest_movies(spark, path, tmp_path / "out"),
        ingest_sql.PARSED_MOVIES,
        odd_dir,
    )
    assert (
        OutputFolder(spark, str(tmp_path / "out"))
        .latest()
        .metrics["movies"]["unconverted_ids"]
        == 3
    )


def test_rejection_reason_is_first_failed_check(spark):
    expected = {
        " \r": "blank",
        "::": "field_count",
        "x::x::x::x": "user_id",
        "1:::2::x::x": "movie_id",
        "1::2::4.25::x": "rating",
        "1::2::4.50::12345678901": "rated_at",
    }
    lines = spark.createDataFrame(
        list(enumerate([*expected, "1::2::4.50::1\r"])), "line_no bigint, line string"
    )
    assert (
        dict(delimited.rejected_rating_lines(lines).select("line", "reason").collect())
        == expected
    )


def test_movie_line_splits_on_first_two_delimiters_only(spark):
    lines = spark.createDataFrame(
        [(1, ' 07 ::"A: B::C (1996)::D\r'), (2, "8")], "line_no bigint, line string"
    )
    assert collect_multiset(delimited.get_latest_movies(lines)) == {
        (7, '"A: B', "C (1996)::D"): 1,
        (8, "", ""): 1,
    }


def test_deduplication_keeps_last_line_across_splits_and_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"{index % 3}::Take {index}::Farce\n" for index in range(3_000))
    )
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"0::Final::Quest"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        latest = collect_multiset(
            delimited.get_latest_movies(delimited.read_lines(spark, str(tmp_path)))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert set(latest) == {
        (0, "Final", "Quest"),
        (1, "Take 2998", "Farce"),
        (2, "Take 2999", "Farce"),
    }


def test_load_reports_unmatched_ratings_and_quarantine_counts(spark, odd_dir, tmp_path):
    unmatched_count = (
        ingest.load_rated_movies(spark, odd_dir, tmp_path)
        .filter("title IS NULL")
        .count()
    )
    release = OutputFolder(spark, str(tmp_path)).latest()
    assert release.metrics["rated_movies"]["unlisted_ratings"] == unmatched_count > 0
    assert (release.rows("rating_quarantine"), release.rows("movie_quarantine")) == (
        len(CORRUPT_RATING_LINES),
        3,
    )


def test_conform_to_schema_renames_and_casts_columns(spark):
    visits = spark.createDataFrame(
        [("4", 9, "3.5", "soon")],
        "guest string, place int, rating string, rated_at string",
    )
    ratings = conform_to_schema(
        visits, RATING_COLUMNS, user_id="guest", movie_id="place"
    )
    assert dict(ratings.dtypes) == RATING_COLUMNS
    assert ratings.first() == (4, 9, 3.5, None)
