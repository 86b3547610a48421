"""Many-to-one left joins that handle any table size and key skew.

A lookup table is measured before use. A small table is broadcast, so the input rows are not shuffled. Otherwise both
sides are shuffled and hot keys are salted across many tasks. When the input is much smaller than a large lookup
table, as with a micro-batch, the table is first pruned to the input's keys with a semi join.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, expr, isnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from halfstar.operators.skew import SALT, HotKeys
from halfstar.sources.scratch import ScratchTable, materialise

BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Higher than Spark's default, which has to allow for sizes estimated from compressed files.
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
# Try semi-join pruning when the lookup has at least this many times as many rows as the input.
SEMI_JOIN_ROW_RATIO = 10
WORD_BYTES = 8
FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables in bytes, using the session's setting if it has one."""
    setting = spark.conf.get(BROADCAST_LIMIT_SETTING, None) or str(
        DEFAULT_BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@dataclass(frozen=True)
class Lookup:
    """A table with at most one row per ``key``, along with its statistics. Null is treated as a regular key.

    ``rows`` and ``size`` (uncompressed bytes) are upper bounds. ``metrics`` holds any additional aggregates requested
    by the caller. A table that keeps its existing partitioning provides a custom join function, ``receive``, which
    takes the input rows, a DataFrame of their keys, and any other large lookups to join in the same partitions.
    """

    frame: DataFrame
    key: str
    rows: int
    size: int
    has_null_key: bool
    metrics: dict[str, Any] = field(default_factory=dict)
    scratch: ScratchTable | None = None
    receive: Callable[..., DataFrame] | None = None

    @classmethod
    def store(cls, frame: DataFrame, key: str, **metrics: Column) -> "Lookup":
        """Materialise a derived table, collecting its statistics during the write."""
        scratch = materialise(frame, **_size_metrics(frame, key), **metrics)
        return cls._measured(scratch.frame, key, scratch, **scratch.metrics)

    @classmethod
    def measure(cls, frame: DataFrame, key: str, **metrics: Column) -> "Lookup":
        """Collect statistics for a table that is already materialised and therefore cheap to rescan."""
        aggregates = [
            metric.alias(name)
            for name, metric in {**_size_metrics(frame, key), **metrics}.items()
        ]
        return cls._measured(
            frame, key, None, **frame.agg(*aggregates).first().asDict()
        )

    @classmethod
    def _measured(
        cls,
        frame: DataFrame,
        key: str,
        scratch: ScratchTable | None,
        rows: int,
        size: int,
        null_keys: int,
        **metrics,
    ) -> "Lookup":
        return cls(frame, key, rows, size, null_keys > 0, metrics, scratch)

    @property
    def is_small(self) -> bool:
        """Whether the table can be broadcast."""
        return not self.receive and self.size <= get_broadcast_limit(
            self.frame.sparkSession
        )

    def derive(self, frame: DataFrame, values_dropped: int = 0) -> "Lookup":
        """Wrap a projection with at least ``values_dropped`` fewer values per row, deriving its size without a scan."""
        size = self.size - values_dropped * WORD_BYTES * self.rows
        return replace(self, frame=frame, size=size, scratch=None, receive=None)

    def part(self, frame: DataFrame, key: str) -> "Lookup":
        """Re-key a subset of the table's rows and columns, using the full table's size as an upper bound."""
        return Lookup(frame, key, self.rows, self.size, has_null_key=True)

    def discard(self) -> None:
        """Release the scratch table backing a materialised lookup."""
        if self.scratch:
            self.scratch.discard()


def attach(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup to ``rows``, preserving the row count. Unmatched keys get nulls.

    A lookup's key may be a column added by an earlier lookup. Shuffle joins run first where possible, so that
    fewer columns are shuffled. Each shuffle join first scans ``rows`` for hot keys, so inputs that are expensive
    to compute should be materialised beforehand.

    If a lookup is pre-partitioned, the rows are shuffled once to match it and other large lookups are routed there.
    """
    joined = rows
    large_lookups = [
        lookup
        for lookup in lookups
        if not lookup.is_small and lookup.key in rows.columns
    ]
    if partitioned_lookup := next(
        (lookup for lookup in large_lookups if lookup.receive), None
    ):
        other_lookups = [lookup for lookup in large_lookups if not lookup.receive]
        joined = partitioned_lookup.receive(
            rows, rows.select(partitioned_lookup.key), *other_lookups
        )
        lookups = [
            lookup
            for lookup in lookups
            if lookup not in (partitioned_lookup, *other_lookups)
        ]
    for lookup in sorted(
        lookups, key=lambda lookup: lookup.is_small or lookup.key not in rows.columns
    ):
        if not lookup.is_small:
            keys_df = (rows if lookup.key in rows.columns else joined).select(
                lookup.key
            )
            if lookup.receive:
                joined = lookup.receive(joined, keys_df)
                continue
            hot_keys = HotKeys.find(keys_df, lookup.key)
            if hot_keys.estimated_rows * SEMI_JOIN_ROW_RATIO <= lookup.rows:
                lookup = _prune_lookup(lookup, keys_df)
        if lookup.is_small:
            joined = _join(joined, broadcast(lookup.frame), lookup)
        else:
            joined = _shuffle_join(hot_keys.salt(joined), lookup, hot_keys)
    return joined


class KeyedRows:
    """Rows that are repeatedly grouped or joined by the same key during a fit. Call :meth:`close` afterwards.

    The rows are shuffled at most once and then cached, so that later joins shuffle only the lookup.
    Partitions lost to an executor failure are recomputed from ``rows``.

    :param keys_from: a table with the same keys as ``rows`` that is cheaper to scan for hot keys.
    """

    def __init__(self, rows: DataFrame, key: str, keys_from: DataFrame | None = None):
        self._rows = rows
        self._key = key
        self._keys_from = rows if keys_from is None else keys_from
        self._hot: HotKeys | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with their current partitioning."""
        return self._rows.drop(SALT)

    def cluster(self, keep: bool = True, sort: bool = False) -> None:
        """Repartition by key without waiting for a large lookup. Pass ``keep=False`` to skip caching for a single use.

        :param sort: also sort within partitions; worthwhile only if sort-merge joins are certain or may be repeated.
        """
        if self._hot is None:
            self._hot = HotKeys.find(self._keys_from, self._key)
            self._rows = self._hot.cluster(self._rows)
            if sort:
                self._rows = self._rows.sortWithinPartitions(
                    self._key, *self._hot.salt_columns
                )
            if keep:
                self._rows = self._rows.persist()

    def attach(self, lookup: Lookup) -> DataFrame:
        """Left-join a lookup on the rows' key, as :func:`attach` does."""
        if lookup.is_small:
            return attach(self.rows, lookup)
        self.cluster(sort=True)
        return _shuffle_join(self._rows, lookup, self._hot)

    def close(self) -> None:
        """Unpersist the cached rows."""
        if self._hot is not None and self._rows.is_cached:
            self._rows.unpersist()


def _prune_lookup(lookup: Lookup, keys_df: DataFrame) -> Lookup:
    """Semi-join the lookup to ``keys_df`` and recompute its statistics, if the distinct keys can be broadcast."""
    needed_keys = Lookup.measure(keys_df.distinct(), lookup.key)
    if not needed_keys.is_small:
        return lookup
    return Lookup.store(
        _join(lookup.frame, broadcast(needed_keys.frame), needed_keys, how="left_semi"),
        lookup.key,
    )


def _shuffle_join(salted: DataFrame, lookup: Lookup, hot_keys: HotKeys) -> DataFrame:
    # The hint stops Spark from broadcasting a table whose files are small but whose measured size is large.
    return _join(
        salted,
        hot_keys.replicate(lookup.frame).hint("merge"),
        lookup,
        *hot_keys.salt_columns,
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    lookup: Lookup,
    *salt_cols: str,
    how: str = "left",
) -> DataFrame:
    aliases = {name: f"_partner_{name}" for name in (lookup.key, *salt_cols)}
    left_key = col(lookup.key)
    right_key = col(aliases[lookup.key])
    # Plain equality gives the same result when the table has no null key, and Spark hashes it faster.
    condition = (
        left_key.eqNullSafe(right_key) if lookup.has_null_key else left_key == right_key
    )
    for salt_col in salt_cols:
        condition &= col(salt_col) == col(aliases[salt_col])
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values(), *salt_cols
    )


def _size_metrics(frame: DataFrame, key: str) -> dict[str, Column]:
    """Build aggregates for row count, null key count and uncompressed size, for which file size is a poor proxy."""
    row_bytes = [f"{WORD_BYTES * (len(frame.columns) + 1)}L"]
    for column in frame.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            row_bytes.append(
                f"coalesce(octet_length(`{column.name}`) + {WORD_BYTES}L, 0)"
            )
        elif isinstance(column.dataType, ArrayType) and (
            words := _element_words(column.dataType.elementType)
        ):
            row_bytes.append(
                f"coalesce((array_size(`{column.name}`) * {words}L + 2) * {WORD_BYTES}, 0)"
            )
        elif not isinstance(column.dataType, FIXED_WIDTH_TYPES):
            raise TypeError(
                f"can't measure lookup column {column.name} of type {column.dataType.simpleString()}"
            )
    return {
        "rows": count("*"),
        "size": expr(f"coalesce(sum({' + '.join(row_bytes)}), 0)"),
        "null_keys": count_if(isnull(key)),
    }


def _element_words(data_type: DataType) -> int | None:
    """Return an array element's size in words, or None unless it is a fixed-width type or a struct of such types."""
    if isinstance(data_type, StructType) and all(
        isinstance(f.dataType, FIXED_WIDTH_TYPES) for f in data_type
    ):
        return len(data_type) + 2
    return 1 if isinstance(data_type, FIXED_WIDTH_TYPES) else None
