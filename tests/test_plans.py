"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from halfstar.models.ladder import LAMBDA_GRID, fit_nested_models
from halfstar.plans import (
    audits,
    exploration,
    features,
    holdouts,
    ingest,
    study,
    trends,
)
from halfstar.session import unless_set
from halfstar.sources import scratch
from halfstar.sources.tables import read_ratings_and_movies, read_table
from tests.support import physical_plan, list_scratch_tables, count_jobs_and_input_rows

SINGLE_QUERY_JOBS = (
    audits.rating_quality_audit,
    exploration.dataset_profile,
    exploration.best_and_worst_movies,
    exploration.sequel_ratings,
    exploration.top_rated_genres,
    exploration.review_time_stats,
    exploration.macro_means,
    exploration.group_extremes,
    trends.popularity_rating_bins,
)


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with unless_set(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every scratch table written during the test."""
    plans, original_write = [], scratch.write_measured

    def capture_plan_and_write(df, *args, **metrics):
        plans.append(physical_plan(df))
        return original_write(df, *args, **metrics)

    monkeypatch.setattr(scratch, "write_measured", capture_plan_and_write)
    return plans


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(exploration.genre_combination_stats(spark, sample_dir))
    read_schemas = set(re.findall("ReadSchema: struct<(.*?)>", plan))
    assert read_schemas == {
        "movie_id:bigint,rating:double",
        "movie_id:bigint,genres:string",
    }
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan


@pytest.mark.parametrize("job", SINGLE_QUERY_JOBS, ids=lambda job: job.__name__)
def test_descriptive_jobs_avoid_python_udfs_and_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        physical_plan(job(spark, sample_dir)),
    )


def test_large_catalogue_join_does_not_reshuffle_aggregates(
    spark, sample_dir, no_broadcasts
):
    plan = physical_plan(exploration.movie_stats(spark, sample_dir))
    assert plan.index("SortMergeJoin") < plan.index("partial_count")
    assert plan.count("Exchange hashpartitioning") == 2


def test_small_catalogue_join_does_not_shuffle_ratings(spark, sample_dir):
    assert "Exchange hashpartitioning" not in physical_plan(
        features.rating_features(spark, sample_dir)
    )


def test_nested_models_fit_full_grid_in_four_passes_and_release_cache(
    spark, sample_dir, stored_plans
):
    fit_nested_models(*read_ratings_and_movies(spark, sample_dir), LAMBDA_GRID)
    assert ["InMemoryTableScan" in plan for plan in stored_plans] == [
        False,
        True,
        True,
        True,
    ]
    assert not any("Sort [user_id" in plan for plan in stored_plans)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    "job",
    [exploration.dataset_profile, exploration.macro_means, exploration.group_extremes],
)
def test_summary_jobs_scan_ratings_once_each_for_movies_users_and_other_dimensions(
    spark, sample_dir, job
):
    assert physical_plan(job(spark, sample_dir)).count("/ratings.parquet") == 3


def test_three_way_split_reads_about_six_times_its_input(spark, sample_dir):
    _, rows_read = count_jobs_and_input_rows(
        spark, lambda: holdouts.three_way_split(spark, sample_dir)
    )
    assert rows_read < 6.3 * read_table(spark, sample_dir, "ratings").count()


def test_ingest_ratings_scans_input_once_for_valid_and_rejected_lines(
    spark, sample_dir
):
    _, rows_read = count_jobs_and_input_rows(
        spark,
        lambda: ingest.ingest_ratings(spark, f"{sample_dir}/rating_lines.parquet"),
    )
    assert rows_read == read_table(spark, sample_dir, "rating_lines").count()


@pytest.mark.parametrize("job", [holdouts.three_way_split, study.full_study])
def test_completed_job_cleans_up_scratch_tables(spark, odd_dir, job):
    tables_before = list_scratch_tables(spark)
    result = job(spark, odd_dir)
    assert list_scratch_tables(spark) == tables_before and result.collect()
