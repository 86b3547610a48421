"""Rules for merging a table's stored increments. Rules are serialisable, so any reader can load them from a manifest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct


@dataclass(frozen=True)
class MergeRule:
    """An order-independent merge of rows with the same non-null ``keys``, and the projection applied on read."""

    keys: Sequence[str]
    aggregates: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    columns: Sequence[str] = ("*",)
    overall: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def by_column(cls, *keys: str, **aggregates: str) -> "MergeRule":
        """Create a rule that merges each column with the named aggregate function, e.g. ``reviews="sum"``."""
        return cls(keys, aggregates=aggregates)

    @classmethod
    def greatest_wins(
        cls, keys: tuple[str, ...], order_by: tuple[str, ...]
    ) -> "MergeRule":
        """Create a rule that keeps the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
        return cls(keys, order=order_by)

    def shown_as(self, *columns: str, **global_aggregates: str) -> "MergeRule":
        """Return a copy that selects these SQL expressions on read. They may reference the named global aggregates."""
        return replace(self, columns=columns, overall=global_aggregates)

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge rows into one per key."""
        grouped = df.groupBy(*self.keys)
        if self.order:
            return grouped.agg(F.max(struct(*self.order)).alias("winner")).select(
                *self.keys, "winner.*"
            )
        return grouped.agg(
            *(
                expr(f"{function}({name}) AS {name}")
                for name, function in self.aggregates.items()
            )
        )

    def update(self, merged_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df`` into an already merged table, re-aggregating only the affected keys."""
        keys = list(self.keys)
        updated_keys_df = updates_df.select(*self.keys)
        upserted_df = self.apply(
            merged_df.join(updated_keys_df, keys, "left_semi").unionByName(updates_df)
        )
        return merged_df.join(updated_keys_df, keys, "left_anti").unionByName(
            upserted_df
        )

    def show(self, merged_df: DataFrame) -> DataFrame:
        """Apply the read-time projection to the merged table."""
        global_aggregates = {
            name: merged_df.agg(expr(aggregate)).scalar()
            for name, aggregate in self.overall.items()
        }
        return merged_df.withColumns(global_aggregates).selectExpr(*self.columns)
