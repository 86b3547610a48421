"""Skew handling: distribute hot keys and large groups of duplicates across tasks."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    grouping,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
)
from pyspark.sql.types import IntegralType

from halfstar.session import get_shuffle_partitions, estimate_num_partitions
from halfstar.sources.tables import create_local_df

SALT = "_salt"
SAMPLE_SHARE = 0.01
# A key is hot if its rows exceed this fraction of an average task's rows.
HOT_KEY_TASK_SHARE = 0.5
# Salt buckets are much smaller than that, because several of them may hash to the same partition.
SALT_BUCKET_TASK_SHARE = 0.05
COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Partitioning plan for ``key``: the estimated row count and the keys that are too large for one task.

    ``spreads`` lists each hot key with its number of salt buckets. Every hot key holds over half a task's rows,
    so there are fewer than two per shuffle partition regardless of data size. This bound makes the list safe
    to collect and broadcast.
    """

    key: str
    estimated_rows: int
    tasks: int
    spreads: DataFrame | None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: str,
        wide: bool = False,
        tasks_of: Callable[[int], int] | None = None,
    ) -> "HotKeys":
        """Detect hot keys from a sample. Sampling affects only the partitioning, never the results.

        :param wide: whether rows are so large or expensive that even a small input should use all shuffle partitions.
        :param tasks_of: optional function from row count to task count that overrides the default.
        """
        spark = df.sparkSession
        sample_df = df.select(col(key).alias("_hot")).sample(SAMPLE_SHARE, seed=0)
        counts_df = sample_df.rollup("_hot").agg(
            F.count("*").alias("size"), grouping("_hot").alias("is_total")
        )
        # The hot-key threshold at the maximum task count. Smaller keys are not collected.
        min_hot_size = (
            counts_df.agg(F.max("size")).scalar()
            * HOT_KEY_TASK_SHARE
            / get_shuffle_partitions(spark)
        )
        candidates = sorted(
            counts_df.filter(col("size") > min_hot_size).collect(),
            key=lambda row: row.is_total,
        )

        sample_size = candidates.pop().size if candidates else 0
        estimated_rows = round(sample_size / SAMPLE_SHARE)
        default_tasks = (
            get_shuffle_partitions(spark)
            if wide
            else estimate_num_partitions(spark, estimated_rows)
        )
        num_tasks = tasks_of(estimated_rows) if tasks_of else default_tasks
        loads = (
            (row["_hot"], row.size / sample_size * num_tasks) for row in candidates
        )
        salt_counts = [
            (value, math.ceil(load / SALT_BUCKET_TASK_SHARE))
            for value, load in loads
            if load > HOT_KEY_TASK_SHARE
        ]
        salt_counts_df = (
            create_local_df(
                spark, salt_counts, {**dict(sample_df.dtypes), "_salts": "int"}
            )
            if salt_counts
            else None
        )
        return cls(key, estimated_rows, num_tasks, salt_counts_df)

    @property
    def salt_columns(self) -> list[str]:
        """Columns to partition or join on in addition to the key. Empty if no key is hot."""
        return [] if self.spreads is None else [SALT]

    def salt(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of that key's salt buckets.

        The salt is a hash of the key and the integer columns plus the input partition ID, which also spreads
        exact duplicates. Unlike a random salt, it is deterministic across task retries.
        """
        if self.spreads is None:
            return df
        integer_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        salt_hash = (
            F.hash(self.key, *integer_cols).cast("bigint") + spark_partition_id()
        )
        return (
            self._with_salts(df)
            .withColumn(SALT, pmod(salt_hash, col("_salts")).cast("int"))
            .drop("_salts")
        )

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row's key is hot."""
        if self.spreads is None:
            return df.withColumn(output_col, lit(False))
        return (
            self._with_salts(df)
            .withColumn(output_col, col("_salts") > 1)
            .drop("_salts")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate a lookup table's hot-key rows once per salt, so every salted row has a join match."""
        if self.spreads is None:
            return lookup_df
        salts = sequence(lit(0), col("_salts") - 1)
        return (
            self._with_salts(lookup_df).withColumn(SALT, explode(salts)).drop("_salts")
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition so that each regular key is in one partition and each hot key spans several."""
        return self._shuffle(self.salt(df), *self.salt_columns)

    def set_apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into regular rows, repartitioned by key, and unshuffled hot-key rows (None if no key is hot).

        Use this for operations that need all rows of a key together. There are few enough hot keys that their
        per-key results can be broadcast and joined back to their rows.
        """
        if self.spreads is None:
            return self._shuffle(df), None
        return self._shuffle(self._join_spreads(df, "left_anti")), self._join_spreads(
            df, "left_semi"
        )

    def _shuffle(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        return df.repartition(self.tasks, self.key, *salt_cols)

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return (
            self._join_spreads(df, "left")
            .withColumn("_salts", coalesce("_salts", lit(1)))
            .drop("_hot")
        )

    def _join_spreads(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.spreads), col(self.key).eqNullSafe(col("_hot")), how
        )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbering the copies from 1 in ``index_col``.

    Rows with very large counts are split into chunks that are exploded by different tasks.
    """
    count = col(count_col)
    chunk_start = col("_first")
    chunk_size = greatest(lit(COPIES_PER_CHUNK), ceil(sqrt(count)))
    unchunked_df = df.filter(count <= COPIES_PER_CHUNK).withColumn(
        index_col, explode(sequence(lit(1), count))
    )
    chunked_df = (
        df.filter(count > COPIES_PER_CHUNK)
        .withColumn("_first", explode(sequence(lit(1), count, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
        .withColumn(
            index_col,
            explode(sequence(chunk_start, least(chunk_start + chunk_size - 1, count))),
        )
        .drop("_first")
    )
    return unchunked_df.unionByName(chunked_df).drop(count_col)


def number_duplicates(df: DataFrame, index_col: str) -> DataFrame:
    """Number identical rows from 1 without sorting a group of duplicates in a single task."""
    return repeat_rows(
        df.groupBy(df.columns).agg(F.count("*").alias("_copies")), "_copies", index_col
    )
