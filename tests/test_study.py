from pathlib import Path

import pytest
from halfstar.plans import study
from halfstar.plans.study import (
    SplitValidationError,
    Study,
    StudySettings,
    validate_splits,
    checksum_aggregates,
)
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.tables import RATING_COLUMNS, to_ddl_schema
from tests.support import write_raw_input_files


def count_releases_by_stage(output_dir):
    return {
        stage.name: len(list(stage.glob("v*"))) for stage in Path(output_dir).iterdir()
    }


def test_changed_inputs_invalidate_cached_release(spark, odd_dir, tmp_path):
    paths = write_raw_input_files(odd_dir, tmp_path)
    folder = OutputFolder(spark, str(tmp_path / "out"))
    first_release = Study(*paths, folder).delivery
    assert Study(*paths, folder).delivery.path == first_release.path
    with open(paths[0], "a") as ratings_file:
        ratings_file.write("1::2::3::4\n")
    assert (
        Study(*paths, folder).delivery.rows("ratings")
        == first_release.rows("ratings") + 1
    )


def test_report_covers_train_test_pool_and_is_republished_on_rerun(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        group_stats = study.exploration_report(spark, sample_dir, tmp_path).toPandas()
    assert count_releases_by_stage(tmp_path) == {"delivery": 1, "sets": 1, "report": 2}
    splits, report = (
        OutputFolder(spark, str(tmp_path / stage)).latest()
        for stage in ("sets", "report")
    )
    profile = report.table("profile").first()
    movie_stats = group_stats[group_stats.dimension == "movie"]
    assert (profile.reviews, profile.movies) == (
        splits.rows("training") + splits.rows("test"),
        len(movie_stats),
    )
    assert (report.rows("best_and_worst_movies"), report.rows("best_genres")) == (
        10,
        10,
    )
    extremes = dict(
        report.table("best_and_worst_movies")
        .where("place = 1")
        .select("side", "mean_rating")
        .collect()
    )
    assert extremes == {
        "best": movie_stats.mean_rating.max(),
        "worst": movie_stats.mean_rating.min(),
    }


@pytest.mark.parametrize(
    ("training", "validation", "message"),
    [
        ([0, 1], [], "exactly once"),
        ([0, 1], [1], "exactly once"),
        ([], [], "exactly once"),
        ([0, 1], [2], "in the pool"),
    ],
)
def test_rejects_invalid_splits(spark, training, validation, message):
    def make_ratings_df(indices):
        ratings = [(1, 1, 4.0, 0), (2, 1, 3.0, 0), (1, 2, 5.0, 0)]
        return spark.createDataFrame(
            [ratings[index] for index in indices], to_ddl_schema(RATING_COLUMNS)
        )

    expected = (
        make_ratings_df([0, 1, 2])
        .agg(*(expr.alias(name) for name, expr in checksum_aggregates().items()))
        .first()
    )
    with pytest.raises(SplitValidationError, match=message):
        validate_splits(
            expected,
            {
                "training": make_ratings_df(training),
                "validation": make_ratings_df(validation),
            },
        )
