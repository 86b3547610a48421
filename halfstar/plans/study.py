"""End-to-end study pipeline, from two raw text files to the best model.

Each stage publishes releases in its own subfolder of the output folder:

    delivery    the parsed ratings with sampling keys for both splits, the catalogue and the quarantined lines
    sets        the training, test and validation splits, with titles and genres
    report      counts and means by dimension, the dataset profile, the top and bottom movies and the top genres
    figures     plot data for the exploratory and tuning figures, including trend lines and confidence bands
    tuning      the tuning curves, the test leaderboard and the models at their tuned lambdas
    validation  the validation leaderboard and the best model

A release records a fingerprint of its inputs. A stage is skipped if its latest committed release has the same
fingerprint, so an interrupted study resumes at the first incomplete stage, and changing a setting reruns only the
stages that depend on it.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    every,
    grouping_id,
    isnotnull,
    when,
    xxhash64,
)

from halfstar.functions.stars import (
    rating_count_metrics,
    rating_frequencies_from_metrics,
)
from halfstar.models import ladder
from halfstar.models.ladder import LAMBDA_GRID, TARGET_RMSE
from halfstar.models.storage import load_model, write_model
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.lottery import Lottery
from halfstar.operators.splits import (
    HOLDOUT_SHARE,
    SUBSETS,
    label_train_test_validation,
)
from halfstar.operators.summaries import labelled_union, with_mean
from halfstar.plans import dimensions
from halfstar.plans.figures import build_figure_layers, build_tuning_layers
from halfstar.plans.holdouts import WARM_KEYS
from halfstar.plans.ingest import (
    get_raw_input_paths,
    write_catalogue,
    write_rating_lines,
)
from halfstar.sources import files
from halfstar.sources.delimited import read_rating_lines
from halfstar.sources.outputs import OutputFolder, Release
from halfstar.sources.scratch import materialise, scratch_scope
from halfstar.sources.tables import RATING_COLUMNS, collect_to_local_df

log = logging.getLogger(__name__)

# Increment when the delivery stage's output changes, so that older releases are not reused.
INGEST_LAYOUT_VERSION = 2
DIGEST_KEYS = ("user_id", "movie_id", "rated_at")
REPORT_DIMENSIONS = ("rating", "movie", "user", "genre", *dimensions.TIME_DIMENSIONS)
REPORT_MOVIES, REPORT_GENRES = 5, 10
MEASURES = ("reviews", "mean_rating")
# The splits that may be used before the final evaluation.
POOL_SUBSETS = ("training", "test")
# Small enough for a sum over 10^14 rows to fit in 64 bits.
CHECKSUM_MODULUS = 65_521


class SplitValidationError(Exception):
    """Raised when the written splits fail an integrity check."""


@dataclass(frozen=True)
class StudySettings:
    """The holdout fraction for each of the two splits (``share``), the lambda ``grid`` and the target RMSE (``goal``)."""

    share: float = HOLDOUT_SHARE
    grid: Sequence[float] = LAMBDA_GRID
    goal: float = TARGET_RMSE


@dataclass(frozen=True)
class Study:
    """Resumable pipeline. Accessing a stage's release runs it and its upstream stages, skipping completed ones."""

    ratings_path: str
    movies_path: str
    folder: OutputFolder
    settings: StudySettings = StudySettings()

    @cached_property
    def delivery(self) -> Release:
        """The 'ratings', 'catalogue', 'rating_quarantine' and 'movie_quarantine' tables."""
        paths = (self.ratings_path, self.movies_path)
        inputs = [
            INGEST_LAYOUT_VERSION,
            paths,
            files.fingerprint(self.folder.spark, *paths),
        ]
        return self._stage("delivery", inputs, self._write_delivery)

    @cached_property
    def sets(self) -> Release:
        """The 'training', 'test' and 'validation' tables, published only if they pass :func:`validate_splits`."""
        return self._stage(
            "sets",
            [self.delivery.notes["made_from"], self.settings.share],
            self._write_sets,
        )

    @cached_property
    def tuning(self) -> Release:
        """The 'tuning_curves' table, the test leaderboard ('board') and the effect tables at its lambdas."""
        return self._stage(
            "tuning",
            [self.sets.notes["made_from"], list(self.settings.grid)],
            self._write_tuning,
        )

    @cached_property
    def validation(self) -> Release:
        """The leaderboard with test and validation RMSE ('board') and its best row ('best_model')."""
        return self._stage(
            "validation",
            [self.tuning.notes["made_from"], self.settings.goal],
            self._write_validation,
        )

    def write_report(self) -> Release:
        """Write summary statistics for training and test. Cheap compared with splitting, so it reruns on every call."""
        stats = with_mean(self._pool_totals).withColumn(
            "value", dimensions.group_value()
        )
        per_dimension = {
            name: stats.filter(col("dimension") == name) for name in REPORT_DIMENSIONS
        }
        movies = per_dimension["movie"].withColumnRenamed("number", "movie_id")
        movies = movies.join(self._catalogue, "movie_id", "left").select(
            "movie_id", "title", *MEASURES
        )
        genres = dimensions.compute_genre_stats(
            self._ratings(*POOL_SUBSETS), self._catalogue
        )
        tables = {
            "best_genres": dimensions.best_genres(genres, REPORT_GENRES),
            "best_and_worst_movies": dimensions.get_top_and_bottom_movies(
                movies, REPORT_MOVIES
            ),
            "profile": dimensions.build_dataset_profile(self._pool_totals),
            **{
                f"by_{name}": df.select("value", *MEASURES)
                for name, df in per_dimension.items()
            },
        }
        return self.folder.subfolder("report").publish(tables)

    def write_figures(self) -> Release:
        """Write the plot data for the exploratory figures (training and test) and the four tuning curves."""
        layers = build_figure_layers(self._pool_totals).unionByName(
            build_tuning_layers(self.tuning.table("tuning_curves"))
        )
        return self.folder.subfolder("figures").publish({"figures": layers})

    def _stage(
        self, name: str, inputs: list, write_fn: Callable[[Release], None]
    ) -> Release:
        """Reuse the stage's latest release if its input fingerprint matches, or create a new one with ``write_fn``."""
        input_fingerprint = hashlib.sha256(json.dumps(inputs).encode()).hexdigest()
        folder = self.folder.subfolder(name)
        release = folder.latest()
        if release and release.notes.get("made_from") == input_fingerprint:
            log.info("stage %s is finished already: %s", name, release.path)
            return release
        release = folder.draft()
        with scratch_scope():
            write_fn(release)
        return release.commit(made_from=input_fingerprint)

    def _ratings(self, *subsets: str) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (self.sets.table(name).select(*RATING_COLUMNS) for name in subsets),
        )

    @property
    def _catalogue(self) -> DataFrame:
        return self.delivery.table("catalogue")

    @cached_property
    def _pool_totals(self) -> DataFrame:
        """Aggregates shared by the report and figures. Hourly totals use training only; the rest also include test."""
        hourly_totals = dimensions.aggregate_by_dimensions(
            self._ratings("training"), None, ["review_hour"]
        )
        other_dimensions = [
            name for name in (*REPORT_DIMENSIONS, "genres") if name != "review_hour"
        ]
        totals = dimensions.aggregate_by_dimensions(
            self._ratings(*POOL_SUBSETS), self._catalogue, other_dimensions
        )
        return materialise(totals.unionByName(hourly_totals)).frame

    def _write_delivery(self, release: Release) -> None:
        write_catalogue(release, self.movies_path)
        lines = _build_sampler(read_rating_lines(release.spark, self.ratings_path)).rows
        metrics = {**rating_count_metrics(), **checksum_aggregates()}
        release.notes["ratings"] = write_rating_lines(
            release, lines, "ratings", "rating_quarantine", **metrics
        )

    def _write_sets(self, release: Release) -> None:
        keyed_ratings = self.delivery.table("ratings")
        metrics = self.delivery.notes["ratings"]
        sampler = _build_sampler(keyed_ratings.select(*RATING_COLUMNS)).stored(
            keyed_ratings, rating_frequencies_from_metrics(metrics)
        )
        labelled = label_train_test_validation(
            sampler, "rating", WARM_KEYS, self.settings.share
        ).drop("drawn_first")
        labelled = attach(labelled, Lookup.measure(self._catalogue, "movie_id"))
        release.write_apart(
            labelled, "subset", dict.fromkeys(SUBSETS, labelled.drop("subset").columns)
        )
        validate_splits(metrics, {name: release.table(name) for name in SUBSETS})

    def _write_tuning(self, release: Release) -> None:
        model = ladder.fit_nested_models(
            self._ratings("training"), self._catalogue, [0, *self.settings.grid]
        )
        curves = collect_to_local_df(
            ladder.nested_model_curves(model, self._ratings("test"))
        )
        release.write(ladder.build_tuning_tables(curves))
        write_model(
            release, model, ladder.get_leaderboard_lambdas(release.table("board"))
        )

    def _write_validation(self, release: Release) -> None:
        model = load_model(
            self.tuning, ladder.STAGES, ladder.movie_keys(self._catalogue)
        )
        test_leaderboard = collect_to_local_df(self.tuning.table("board"))
        leaderboard = collect_to_local_df(
            ladder.evaluate_leaderboard(
                model, test_leaderboard, self._ratings("validation"), self.settings.goal
            )
        )
        release.write(
            {"board": leaderboard, "best_model": leaderboard.filter("is_best")}
        )


def _build_sampler(ratings: DataFrame) -> Lottery:
    return Lottery.by_digest(ratings, DIGEST_KEYS, draws=2)


def checksum_aggregates() -> dict[str, Column]:
    """Return order-independent checksum aggregates for comparing rating datasets. Null ratings are ignored."""
    row_hash = when(isnotnull("rating"), xxhash64(*RATING_COLUMNS))
    return {
        "size": F.count(row_hash),
        "parity": bit_xor(row_hash),
        "residue": F.sum(row_hash % CHECKSUM_MODULUS),
    }


def validate_splits(
    expected_checksums: Mapping[str, int | None], sets: dict[str, DataFrame]
) -> None:
    """Raise unless every rating appears exactly once and every validation user and movie is in training or test.

    Both checks share a single scan of the splits.

    :param expected_checksums: the :func:`checksum_aggregates` values collected when the ratings were written.
    """
    is_cold_start = every(col("subset") == "validation").alias("is_cold")
    by_id = labelled_union(sets, "subset").groupingSets(
        [[key] for key in WARM_KEYS], *WARM_KEYS
    )
    by_id = by_id.agg(
        grouping_id().alias("key"),
        is_cold_start,
        *(expr.alias(name) for name, expr in checksum_aggregates().items()),
    )
    totals = by_id.groupBy("key").agg(
        count_if("is_cold"), F.sum("size"), bit_xor("parity"), F.sum("residue")
    )
    totals = totals.collect()
    if (totals[0][2:] if totals else (0, None, None)) != tuple(
        expected_checksums[name] for name in checksum_aggregates()
    ):
        raise SplitValidationError("the sets don't hold every rating exactly once")
    if cold_start_count := sum(count for _, count, *_ in totals):
        raise SplitValidationError(
            f"{cold_start_count} validation users or movies don't occur in the pool"
        )


@scratch_scope()
def run_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
    explore: bool = False,
) -> DataFrame:
    """Run or resume the study, and return the nine models with their test and validation RMSE.

    :param explore: also write the report and figures, which do not affect the models.
    """
    study = Study(
        str(ratings_path),
        str(movies_path),
        OutputFolder.for_job(spark, "study", output_dir),
        settings,
    )
    if explore:
        study.write_report()
        study.write_figures()
    return study.validation.table("board")


def full_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run the full study on a data directory's raw inputs: split, tune, validate and select the best model."""
    return run_study(spark, *get_raw_input_paths(data_dir), output_dir, settings)


def prepare_study_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every ingested rating with its ``subset``. Sampling uses MD5 hashes, so the splits are reproducible."""
    splits = _study_from_archive(spark, data_dir, output_dir).sets
    return labelled_union({name: splits.table(name) for name in SUBSETS}, "subset")


@scratch_scope()
def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the review count and mean rating by each dimension in the study's figures, excluding validation data.

    Hourly statistics use the training set only; the rest use training and test. The published report also
    contains the 'profile', 'best_and_worst_movies' and 'best_genres' tables for training and test combined.
    """
    report = _study_from_archive(spark, data_dir, output_dir).write_report()
    stats = labelled_union(
        {name: report.table(f"by_{name}") for name in REPORT_DIMENSIONS}, "dimension"
    )
    return stats.select("dimension", "value", *MEASURES)


@scratch_scope()
def study_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the bars, points, trend bands and mean lines of the study's nineteen figures in one table.

    Fifteen figures use the same rows as :func:`exploration_report`, and four are the tuning curves.
    See :mod:`halfstar.plans.figures` for the schema.
    """
    return (
        _study_from_archive(spark, data_dir, output_dir)
        .write_figures()
        .table("figures")
    )


def _study_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Study:
    return Study(
        *get_raw_input_paths(data_dir), OutputFolder.for_job(spark, "study", output_dir)
    )
