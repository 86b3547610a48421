"""Holdout splits for tuning and validation. Splits are deterministic for a given seed, regardless of row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from halfstar.functions.stars import (
    rating_count_metrics,
    rating_frequencies_from_metrics,
)
from halfstar.operators import splits
from halfstar.operators.lottery import Lottery
from halfstar.operators.splits import HOLDOUT_SHARE, SUBSETS
from halfstar.operators.summaries import labelled_union
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import materialise, scratch_scope
from halfstar.sources.tables import read_valid_ratings

# A model cannot estimate effects for movies or users missing from its training data (cold start).
WARM_KEYS = ("movie_id", "user_id")


def rating_strata(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Return the strata bounded by the exact rating quartiles, with their row counts and holdout sample sizes."""
    return splits.strata_table(read_valid_ratings(spark, data_dir), "rating", share)


def stratified_holdout(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE, seed: int = 1
) -> DataFrame:
    """Flag an exact ``share`` (default 10%) of each stratum as ``held_out``, preserving the rating distribution."""
    return splits.stratified_split(
        _build_sampler(spark, data_dir, seed, draws=1), "rating", share
    )


def warm_holdout(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE, seed: int = 1
) -> DataFrame:
    """Sample a stratified validation set, moving rows with an unseen user or movie back to the training pool."""
    return splits.warm_start_split(
        _build_sampler(spark, data_dir, seed, draws=1), "rating", WARM_KEYS, share
    )


@scratch_scope()
def three_way_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT_SHARE,
    seed: int = 1,
) -> DataFrame:
    """Write the tables 'training', 'test' and 'validation', and return every rating with its ``subset``.

    The manifest records each subset's size and, as ``given_back``, the number of cold-start rows reassigned
    from the validation sample.
    """
    labelled = splits.label_train_test_validation(
        _build_sampler(spark, data_dir, seed, draws=2), "rating", WARM_KEYS, share
    )
    reassigned_count = count_if(col("drawn_first") & (col("subset") != "validation"))
    release = OutputFolder.for_job(spark, "three_way_split", output_dir).draft()
    table_columns = dict.fromkeys(SUBSETS, labelled.drop("subset").columns)
    release.commit(
        **release.write_apart(
            labelled, "subset", table_columns, given_back=reassigned_count
        )
    )
    return labelled_union({name: release.table(name) for name in SUBSETS}, "subset")


@scratch_scope()
def return_cold_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move cold-start quiz ratings (those with an unseen user or movie) into the training pool.

    Writes the 'validation' and 'pool' tables. In 'pool', the moved rows have ``subset`` set to 'returned'.
    """
    ratings = read_valid_ratings(spark, data_dir)
    quiz = read_valid_ratings(spark, data_dir, "quiz_ratings")
    flagged = materialise(splits.mark_cold_keys(quiz, ratings, WARM_KEYS)).frame
    cold_start, warm_start = (
        flagged.filter(predicate).select(quiz.columns)
        for predicate in ("cold", "NOT cold")
    )
    tables = {
        "pool": labelled_union({"pool": ratings, "returned": cold_start}, "subset"),
        "validation": warm_start.withColumn("subset", lit("validation")),
    }
    release = OutputFolder.for_job(spark, "return_cold_rows", output_dir).publish(
        tables
    )
    return release.table("pool").unionByName(release.table("validation"))


def _build_sampler(
    spark: SparkSession, data_dir: str, seed: int, draws: int
) -> Lottery:
    sampler = Lottery.seeded(read_valid_ratings(spark, data_dir), seed, draws)
    materialised = materialise(sampler.rows, **rating_count_metrics())
    return sampler.stored(
        materialised.frame, rating_frequencies_from_metrics(materialised.metrics)
    )
