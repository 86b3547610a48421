"""Block partitioning: shuffle rows once, then join them to co-partitioned tables without reshuffling.

Rows are hash-partitioned by one key into blocks of bounded size. A table that is too large to broadcast is routed to
the blocks instead. Each block receives one copy of each entry that its rows reference, and no others.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
)
from pyspark.sql.types import IntegralType, StringType

from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.skew import SALT, HotKeys
from halfstar.session import estimate_num_partitions

BLOCK, IS_HOT = "_block", "_is_hot"
ROWS_PER_BLOCK = 4_000_000


def compute_num_blocks(spark: SparkSession, rows: float, rows_per_block: int) -> int:
    """Return a block count high enough to use every core and to fit each block in a task's memory."""
    return max(estimate_num_partitions(spark, 0), math.ceil(rows / rows_per_block))


class BlockedRows:
    """``rows`` cached with one partition per ``BLOCK``. Call :meth:`close` once they are no longer needed.

    A non-hot key maps to a single block. A hot key is salted across several, and its rows are flagged ``IS_HOT``.
    Partitions lost to an executor failure are recomputed from the input rows.

    :param keys_from: a table with the same keys as ``rows`` that is cheaper to scan for hot keys.
    :param grouped: whether to pre-sort the blocks for grouped Python UDFs, which would otherwise sort on every use.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        keys_from: DataFrame | None = None,
        rows_per_block: int = ROWS_PER_BLOCK,
        grouped: bool = False,
    ):
        spark = rows.sparkSession
        keys_df = rows if keys_from is None else keys_from
        hot_keys = HotKeys.find(
            keys_df,
            key,
            tasks_of=lambda count: compute_num_blocks(spark, count, rows_per_block),
        )
        self.key = key
        self.count = hot_keys.tasks
        self.has_hot_keys = hot_keys.spreads is not None
        self.is_open = True
        self._kept: list[DataFrame] = []
        self._sent: dict[DataFrame, DataFrame] = {}
        self._key_type = rows.select(key).schema[0].dataType
        flagged = hot_keys.mark(self.deal(rows, hot_keys), IS_HOT)
        self.rows = self.keep(
            flagged.sortWithinPartitions(BLOCK) if grouped else flagged
        )

    def deal(self, rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Hash-partition ``rows`` into blocks by key, salting ``hot_keys`` across consecutive blocks."""
        salted_hash = sum(
            map(col, hot_keys.salt_columns),
            F.hash(col(self.key).try_cast(self._key_type)).cast("bigint"),
        )
        return self.deliver(
            hot_keys.salt(rows)
            .withColumn(BLOCK, pmod(salted_hash, lit(self.count)).cast("int"))
            .drop(SALT)
        )

    def deliver(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` using ``BLOCK`` as the partition id."""
        return df.repartitionById(self.count, BLOCK)

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the blocks are closed."""
        self._kept.append(df.persist())
        return df

    def attach(self, rows: DataFrame, *lookups: Lookup) -> DataFrame:
        """Join lookups like :func:`~halfstar.operators.lookup.attach` to the blocked rows, which may have new columns.

        A large lookup keyed by one of the original columns is routed to the blocks once and reused by later calls.
        """
        remaining_lookups = []
        for lookup in lookups:
            if lookup.is_small or lookup.key not in self.rows.columns:
                remaining_lookups.append(lookup)
                continue
            if lookup.frame not in self._sent:
                self._sent[lookup.frame] = self._send(lookup, self.rows)
            rows = _join(
                rows, self._sent[lookup.frame].hint("shuffle_hash"), lookup.key, BLOCK
            )
        return attach(rows, *remaining_lookups)

    def supply(self, rows: DataFrame, lookup: Lookup) -> DataFrame:
        """Join a large lookup to other rows that are co-partitioned with these blocks, without reshuffling them.

        Each block receives only the entries that it has not already cached for its own rows.
        """
        key = lookup.key
        cached = self._sent.get(lookup.frame)
        if cached is None:
            return _join(
                rows, self._send(lookup, rows).hint("shuffle_hash"), key, BLOCK
            )
        unmatched = _join(
            rows,
            cached.select(key, BLOCK).hint("shuffle_hash"),
            key,
            BLOCK,
            how="left_anti",
        )
        joined = _join(rows, cached.hint("shuffle_hash"), key, BLOCK)
        return _join_additional_entries(
            joined, self._send(lookup, unmatched).hint("shuffle_hash"), key, BLOCK
        )

    def per_key(
        self, rows: DataFrame, aggregates: Iterable[Column], keep: bool = True
    ) -> "BlockedTable":
        """Aggregate the blocked rows by key. Only the partial aggregates of hot keys are shuffled.

        :param keep: whether to cache the aggregates for reuse.
        """
        aggregates = list(aggregates)
        maybe_cache = self.keep if keep else lambda df: df
        non_hot_df = maybe_cache(
            rows.filter(~col(IS_HOT)).groupBy(BLOCK, self.key).agg(*aggregates)
        )
        hot_df = (
            maybe_cache(rows.filter(IS_HOT).groupBy(self.key).agg(*aggregates))
            if self.has_hot_keys
            else None
        )
        return BlockedTable(self, non_hot_df, hot_df)

    def close(self) -> None:
        """Unpersist the rows and every DataFrame cached with them."""
        self.is_open = False
        while self._kept:
            self._kept.pop().unpersist()

    def _send(self, lookup: Lookup, rows: DataFrame) -> DataFrame:
        """Replicate each lookup entry to the blocks in which ``rows`` reference its key.

        Entries are sorted by their string and integer columns so that repeated values compress well in the shuffle.
        The sort runs before replication, while there is still only one copy of each entry.
        """
        key = lookup.key
        table = lookup.frame.hint("merge")
        block_keys = rows.select(BLOCK, key).distinct().repartition(key)
        routes = block_keys.groupBy(key).agg(collect_list(BLOCK).alias(BLOCK))
        # A null-safe join would shuffle the routes again.
        entries = (
            _join(routes, table, key, how="inner")
            if lookup.has_null_key
            else routes.join(table, key)
        )
        schema = table.drop(key).schema
        sort_cols = [
            f.name
            for dtype in (StringType, IntegralType)
            for f in schema
            if isinstance(f.dataType, dtype)
        ]
        return self.keep(
            self.deliver(
                entries.sortWithinPartitions(*sort_cols, key).withColumn(
                    BLOCK, explode(BLOCK)
                )
            )
        )


@dataclass(frozen=True)
class BlockedTable:
    """One row per key: ``ordinary`` keys are co-partitioned with ``blocks``, and the few ``hot`` keys are separate."""

    blocks: BlockedRows
    ordinary: DataFrame
    hot: DataFrame | None

    @property
    def frame(self) -> DataFrame:
        """All rows as a single DataFrame, without the block column."""
        return self._and_hot(self.ordinary)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join this table to the blocks' own rows."""
        return self._attach(rows, self.hot)

    def receive(
        self, rows: DataFrame, keys_df: DataFrame, *other_lookups: Lookup
    ) -> DataFrame:
        """Join this table to other rows, shuffling the rows instead of the table. ``keys_df`` is scanned for hot keys.

        :param other_lookups: large lookups on other keys, joined once the rows are partitioned into blocks.
        """
        hot_keys = HotKeys.find(
            keys_df, self.blocks.key, tasks_of=lambda _: self.blocks.count
        )
        broadcast_df = self.hot
        if hot_keys.spreads is not None:
            broadcast_df = self._and_hot(
                hot_keys.mark(self.ordinary, IS_HOT).filter(IS_HOT).drop(IS_HOT)
            )
        if other_lookups and self.blocks.is_open:
            partitioned = reduce(
                self.blocks.supply,
                other_lookups,
                self.blocks.keep(self.blocks.deal(rows, hot_keys)),
            )
        else:
            partitioned = self.blocks.deal(attach(rows, *other_lookups), hot_keys)
        return self._attach(partitioned, broadcast_df).drop(BLOCK)

    def _and_hot(self, entries: DataFrame) -> DataFrame:
        return (
            entries.drop(BLOCK)
            if self.hot is None
            else entries.drop(BLOCK).unionByName(self.hot)
        )

    def _attach(self, rows: DataFrame, broadcast_df: DataFrame | None) -> DataFrame:
        """Join within each block, then broadcast-join ``broadcast_df``, the entries that any block may need."""
        key = self.blocks.key
        joined = _join(rows, self.ordinary.hint("shuffle_hash"), key, BLOCK)
        return (
            joined
            if broadcast_df is None
            else _join_additional_entries(joined, broadcast(broadcast_df), key)
        )


def _join_additional_entries(
    rows: DataFrame, entries: DataFrame, key: str, *block_cols: str
) -> DataFrame:
    """Join more ``entries`` of a previously joined table, filling the nulls left by the earlier join."""
    aliases = {
        name: f"_spare_{name}"
        for name in entries.columns
        if name not in (key, *block_cols)
    }
    joined = _join(rows, entries.withColumnsRenamed(aliases), key, *block_cols)
    return joined.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def _join(
    rows: DataFrame, table: DataFrame, key: str, *block_cols: str, how: str = "left"
) -> DataFrame:
    aliases = {name: f"_partner_{name}" for name in (key, *block_cols)}
    condition = [col(name) == col(aliases[name]) for name in block_cols]
    condition.append(col(key).eqNullSafe(col(aliases[key])))
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
