"""Shared utilities for the text operators: input column isolation and size-bounded batching of texts for numpy."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import get_shuffle_partitions, unless_set
from halfstar.sources.scratch import (
    ScratchTable,
    materialise,
    materialise_bucketed,
    scratch_scope,
)

MEGABYTE = 2**20
STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Every step materialises its output, so its shuffle files are safe to clean up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Lets a sort-merge join read sorted buckets without re-sorting them.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
# Each task writes to only a few partitions and buckets, so use concurrent writers to avoid sorting the text rows.
TEXT_WRITE_SETTINGS = {
    **STEP_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
# A row bucket (the ``shelf`` column) holds up to 2**ROW_BUCKET_BITS consecutive rows from one task.
ROW_BUCKET_BITS = 14


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[list[ScratchTable]]:
    """Run steps that each write a scratch table. Only tables appended to the yielded list are retained on exit."""
    with unless_set(spark, STEP_SETTINGS), scratch_scope() as retained_tables:
        yield retained_tables


def materialise_texts(df: DataFrame, *partition_by: str) -> ScratchTable:
    """Write wide rows to a scratch table, partitioned by ``partition_by``."""
    with unless_set(df.sparkSession, TEXT_WRITE_SETTINGS):
        return materialise(df, *partition_by)


@dataclass(frozen=True)
class Corpus:
    """An input DataFrame with its columns renamed by position to avoid collisions with intermediate columns.

    ``carried`` lists the internal names of the columns to pass through to the output.
    """

    rows: DataFrame
    carried: list[str]
    _names: dict[str, str]

    @classmethod
    def of(cls, docs: DataFrame, carry: Sequence[str] | None = None) -> "Corpus":
        """Create a corpus from ``docs``. ``carry`` selects the pass-through columns and defaults to all of them."""
        names = {f"input_{index}": name for index, name in enumerate(docs.columns)}
        corpus = cls(docs.toDF(*names), list(names), names)
        return (
            corpus
            if carry is None
            else replace(corpus, carried=[corpus.working_name(name) for name in carry])
        )

    def working_name(self, name: str) -> str:
        for internal, original in self._names.items():
            if original.lower() == name.lower():
                return internal
        raise ValueError(f"no column {name!r} among {list(self._names.values())}")

    def column(self, name: str) -> Column:
        return col(self.working_name(name))

    def utf8(self, name: str) -> Column:
        """Return a text column as UTF-8 bytes, replacing nulls with empty bytes."""
        return coalesce(self.column(name).cast("binary"), lit(b""))

    def numbered(self, batches: int = 1) -> "Corpus":
        """Materialise the rows with a unique ``row`` id, hash-partitioned into ``batches`` values of ``batch``."""
        df = self.rows.withColumn("row", monotonically_increasing_id())
        df = df.withColumns(
            {"shelf": _row_bucket(), "batch": pmod(F.hash("row"), lit(batches))}
        )
        with unless_set(df.sparkSession, TEXT_WRITE_SETTINGS):
            bucketed_table = materialise_bucketed(
                df, "shelf", get_shuffle_partitions(df.sparkSession), "batch"
            )
        return replace(self, rows=bucketed_table.frame)

    def joined(self, results_df: DataFrame) -> DataFrame:
        """Left-join the :meth:`numbered` rows with ``results_df``, which must have at most one record per ``row``.

        To avoid shuffling the texts, which are bucketed by ``shelf``, results are joined as one map per row bucket.
        """
        entry = struct("row", struct(results_df.drop("row").columns))
        maps_df = results_df.groupBy(_row_bucket().alias("shelf")).agg(
            map_from_entries(collect_list(entry)).alias("by_row")
        )
        # Use a generator to extract each row's entry right after the join, so the map isn't copied downstream.
        row_result = inline(array(col("by_row")[col("row")]))
        return self.rows.join(maps_df.hint("merge"), "shelf", "left").select(
            *self.rows.columns, row_result
        )

    def result(self, frame: DataFrame, **new_columns: Column | str) -> DataFrame:
        """Select the pass-through columns under their original names, then ``new_columns``, which take precedence."""
        new_names = {name.lower() for name in new_columns}
        original_names = {internal: self._names[internal] for internal in self.carried}
        return frame.select(
            *[
                col(internal).alias(name)
                for internal, name in original_names.items()
                if name.lower() not in new_names
            ],
            *[
                (col(value) if isinstance(value, str) else value).alias(name)
                for name, value in new_columns.items()
            ],
        )


def _row_bucket() -> Column:
    return shiftright("row", ROW_BUCKET_BITS)


def iter_text_blocks(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into blocks of rows whose total ``text`` size exceeds ``block_bytes`` by at most one text."""
    block_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // block_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``function`` to blocks of rows with a binary ``text``. It returns a list of columns with any row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch, block_bytes):
                yield pa.RecordBatch.from_arrays(
                    list(function(block)), schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def per_text(
    function: Callable[..., Sequence],
    fields: str,
    text: Column,
    *others: Column,
    block_bytes: int = MEGABYTE,
) -> Column:
    """Compute a struct column block by block with an Arrow UDF. Only the given columns are sent to Python.

    ``function`` receives a block's texts as a list of bytes and the other columns as Arrow arrays. It returns one
    column per field.
    """
    struct_type = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=["text", *map(str, range(1, len(columns)))]
        )
        results = [pa.array([], pa.struct(arrow_schema))]
        for block in iter_text_blocks(batch, block_bytes):
            values = function(block["text"].to_pylist(), *block.columns[1:])
            results.append(
                pa.RecordBatch.from_arrays(
                    list(values), schema=arrow_schema
                ).to_struct_array()
            )
        return pa.concat_arrays(results)

    # Marked non-deterministic only to stop Spark from evaluating the UDF again when filtering on its result.
    return arrow_udf(process_batch, struct_type).asNondeterministic()(text, *others)
