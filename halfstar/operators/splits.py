"""Stratified splits into training, test and validation sets, and hold-outs without cold starts.

A held-out row is *cold* if one of its keys, such as its user, never occurs in the rows left for training. A model
has no information about that key, so such rows would only add noise to a model comparison.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, every, expr, grouping, lit, when

from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.lottery import (
    SAMPLE_KEY_BITS,
    Lottery,
    hash_sample_key,
    quartile_strata,
)
from halfstar.operators.ranking import try_collect_frequencies
from halfstar.session import map_concurrently
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import create_local_df

HOLDOUT_SHARE = 0.1
SUBSETS = ("training", "test", "validation")
STRATA_SCHEMA = {
    "stratum": "int",
    "lower_edge": "double",
    "upper_edge": "double",
    "reviews": "bigint",
    "quota": "bigint",
}


def strata_table(
    df: DataFrame, target_col: str, share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Return each stratum's bounds, row count and sample size (``quota``)."""
    strata = quartile_strata(df, target_col)
    records = [
        (stratum_id, *stratum, stratum.quota(share))
        for stratum_id, stratum in enumerate(strata, start=1)
    ]
    return create_local_df(df.sparkSession, records, STRATA_SCHEMA)


def stratified_split(
    sampler: Lottery, target_col: str, share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Return every row once, with ``held_out`` true for exactly ``share`` of each stratum, rounded up."""
    return sampler.draw(1, target_col, share, "held_out").select(
        *sampler.columns, "held_out"
    )


def mark_cold_keys(
    holdout_df: DataFrame, pool_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``cold_<key>`` flag per key, true if the value is absent from the pool, and ``cold``, true if any is."""
    combined_df = holdout_df.select(*keys, lit(True).alias("_held_out")).union(
        pool_df.select(*keys, lit(False))
    )
    return _mark_cold(holdout_df, combined_df, "_held_out", keys)


def warm_start_split(
    sampler: Lottery, target_col: str, keys: Sequence[str], share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Return every row once, with a ``drawn`` flag for sampled rows and a ``subset`` label.

    A sampled row is 'validation' if each of its keys occurs in the unsampled rows. All other rows are 'pool'.
    """
    df = sampler.draw(1, target_col, share, "drawn").select(*sampler.columns, "drawn")
    subset = when(col("cold"), "pool").otherwise("validation")
    sampled_df = _mark_cold(df.filter("drawn"), df, "drawn", keys).select(
        *df.columns, subset.alias("subset")
    )
    return (
        df.filter("NOT drawn").withColumn("subset", lit("pool")).unionByName(sampled_df)
    )


def label_train_test_validation(
    sampler: Lottery, target_col: str, keys: Sequence[str], share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Label each row with a ``subset`` from :data:`SUBSETS`, flagging the first sample's rows as ``drawn_first``.

    The validation set is sampled as in :func:`warm_start_split`. The test set is a second sample from the
    remaining pool, using the pool's own strata and no cold-start filtering.
    """
    frequencies = (
        try_collect_frequencies(sampler.rows, target_col)
        if sampler.frequencies is None
        else sampler.frequencies
    )
    df = replace(sampler, frequencies=frequencies).draw(
        1, target_col, share, "drawn_first"
    )
    sampled_df = materialise(
        _mark_cold(df.filter("drawn_first"), df, "drawn_first", keys), "cold"
    ).frame
    validation_df, cold_df = (
        sampled_df.filter(condition).select(df.columns)
        for condition in ("NOT cold", "cold")
    )
    if frequencies is not None:
        frequencies = frequencies - try_collect_frequencies(validation_df, target_col)
    pool = replace(
        sampler,
        rows=df.filter("NOT drawn_first").union(cold_df),
        frequencies=frequencies,
    )
    pool = pool.draw(2, target_col, share, "_test").withColumn(
        "subset", expr("if(_test, 'test', 'training')")
    )
    labelled_df = pool.drop("_test").unionByName(
        validation_df.withColumn("subset", lit("validation"))
    )
    return labelled_df.select(*sampler.columns, "drawn_first", "subset")


def split_train_test_validation(
    sampler: Lottery, target_col: str, keys: Sequence[str], share: float = HOLDOUT_SHARE
) -> dict[str, DataFrame]:
    """Return the training, test and validation sets from :func:`label_train_test_validation`, keyed by name."""
    labelled_df = label_train_test_validation(sampler, target_col, keys, share)
    return {
        name: labelled_df.filter(col("subset") == name).drop("subset")
        for name in SUBSETS
    }


def assign_subset_by_hash(
    keys: Sequence[str], seed: int, share: float = HOLDOUT_SHARE
) -> Column:
    """Assign a subset by hashing the keys, in roughly the proportions of :func:`split_train_test_validation`.

    Exact sample sizes require the full dataset. Hashing suits streaming, where a row's subset must never change.
    """
    normalised_hash = hash_sample_key(lit(seed), *keys) / 2**SAMPLE_KEY_BITS
    training, test, validation = SUBSETS
    return (
        when(normalised_hash < share, validation)
        .when(normalised_hash < share + (1 - share) * share, test)
        .otherwise(training)
    )


def _mark_cold(
    holdout_df: DataFrame, combined_df: DataFrame, holdout_col: str, keys: Sequence[str]
) -> DataFrame:
    """Flag rows by joining on the cold keys: they are far fewer than known keys, so a shuffle is rarely needed."""
    flag_cols = {key: f"cold_{key}" for key in keys}
    cold_exprs = [
        ((grouping(key) == 0) & every(holdout_col)).alias(flag_cols[key])
        for key in keys
    ]
    key_flags_df = combined_df.groupingSets([[key] for key in keys], *keys).agg(
        *cold_exprs
    )
    cold_keys_df = materialise(
        key_flags_df.filter(" OR ".join(flag_cols.values()))
    ).frame

    def build_cold_key_lookup(key: str) -> Lookup:
        return Lookup.measure(
            cold_keys_df.filter(flag_cols[key]).select(key, flag_cols[key]), key
        )

    flagged_df = attach(
        holdout_df,
        *map_concurrently(holdout_df.sparkSession, build_cold_key_lookup, keys),
    )
    return flagged_df.fillna(False, list(flag_cols.values())).withColumn(
        "cold", expr(" OR ".join(flag_cols.values()))
    )
