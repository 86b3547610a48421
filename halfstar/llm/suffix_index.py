"""An incremental suffix array index over a corpus, stored LSM-style as a logarithmic number of sorted levels.

Each level is a sparse suffix array in a Spark table. It holds the suffixes that start at a seed (see
:mod:`halfstar.llm.stretches`), about one in 85 at the default lengths. No long match is missed, because equal windows
have their seeds at the same offset. Each suffix stores its first ``depth`` bytes, so levels can be compared and merged
without rereading the texts. All levels are bucketed identically and sorted by that prefix, so a merge scan or a merge
is one sequential read of each bucket, with no shuffle.
"""

import uuid
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    find_runs,
    segment_ids_and_positions,
)
from halfstar.llm.corpus import map_blocks, stored_steps
from halfstar.llm.stretches import find_segments, seed_hashes
from halfstar.session import get_shuffle_partitions
from halfstar.sources.outputs import OutputFolder, Release
from halfstar.sources.scratch import ScratchTable, materialise, materialise_sorted

LANE_BYTES = 8
LEVEL_SCHEMA = (
    "prefix binary, site struct<row: bigint, start: int, end: int>, leads boolean"
)


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a strided view of ``data`` with one fixed-width value starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,)) if count else np.empty(0, dtype)


@dataclass(frozen=True)
class SavedTable:
    """An index level's table, saved at ``path`` within an output folder."""

    frame: DataFrame
    path: str

    @classmethod
    def read(cls, folder: OutputFolder, path: str, buckets: int) -> "SavedTable":
        """Read a saved level. Bucketing needs a catalog entry, so a table is registered until the scan is resolved."""
        name = _generate_table_name()
        location = f"{folder.path}/{path}".replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {buckets} BUCKETS"
        folder.spark.sql(
            f"CREATE TABLE {name} ({LEVEL_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        df = folder.spark.table(name)
        folder.spark.sql(f"DROP TABLE {name}")
        return cls(df, path)

    def discard(self) -> None:
        """Do nothing: the files belong to a release that is retained."""


@dataclass(frozen=True)
class IndexLevel:
    """A sorted table of at most ``size`` suffixes. ``leads`` flags one representative suffix per distinct prefix."""

    table: ScratchTable | SavedTable
    size: int

    @property
    def tier(self) -> int:
        """The size tier. Levels in the same tier are within a factor of two in size."""
        return self.size.bit_length()

    def suffixes(self, site_alias: str) -> DataFrame:
        return (
            self.table.frame.filter("leads")
            .select("prefix", col("site").alias(site_alias))
            .hint("merge")
        )


class SuffixIndex:
    """An incremental index that finds every position where a substring of ``min_bytes`` bytes may be repeated.

    Apart from the newest level, there is at most one level per tier, so each batch is scanned against O(log n) levels
    and each suffix is rewritten O(log n) times. New levels are scratch tables until :meth:`save` writes them out.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_bytes: int = 200,
        depth: int = 32,
        buckets: int | None = None,
    ):
        if min(min_bytes, depth) < LANE_BYTES:
            raise ValueError(f"min_bytes and depth must be at least {LANE_BYTES}")
        self.levels: list[IndexLevel] = []
        self._sort_block = partial(
            _block_suffix_array, min_bytes=min_bytes, depth=min(depth, min_bytes)
        )
        self._buckets = buckets or get_shuffle_partitions(spark)
        self._layout = {
            "min_bytes": min_bytes,
            "depth": depth,
            "buckets": self._buckets,
        }

    @classmethod
    def open(cls, folder: OutputFolder, min_bytes: int = 200) -> "SuffixIndex":
        """Load the index from the folder's latest complete release, or return an empty index if there is none."""
        release = folder.latest()
        if release is None:
            return cls(folder.spark, min_bytes)
        layout = release.notes["layout"]
        levels = release.notes["levels"]
        if layout["min_bytes"] != min_bytes:
            raise ValueError(
                f"the index in {folder.path} was built for min_bytes={layout['min_bytes']}"
            )
        index = cls(folder.spark, **layout)
        index.levels = [
            IndexLevel(SavedTable.read(folder, path, layout["buckets"]), size)
            for path, size in levels
        ]
        return index

    def save(self, draft: Release) -> None:
        """Write new levels to a draft in the folder the index was opened from. Saved levels are only referenced."""
        levels = []
        for level_id, level in enumerate(self.levels):
            if isinstance(level.table, SavedTable):
                levels.append((level.table.path, level.size))
                continue
            name = _generate_table_name()
            path = draft.table_path(f"level_{level_id}")
            writer = level.table.frame.write.bucketBy(self._buckets, "prefix").sortBy(
                "prefix"
            )
            writer.saveAsTable(name, format="parquet", path=path)
            draft.spark.sql(f"DROP TABLE {name}")
            levels.append(("/".join(path.split("/")[-2:]), level.size))
        draft.notes.update(layout=self._layout, levels=levels)

    def add(self, batch: DataFrame) -> ScratchTable:
        """Index new texts, given as a unique ``row`` number and a binary ``text``, and return the new matches.

        A match is a segment (row, seed, start, end), in this batch or an earlier one, whose suffix shares its first
        ``depth`` bytes with another. Matching segments have the same ``seed``. Every repeated window is contained in a
        segment returned by some call; a segment may be returned more than once.
        """
        with stored_steps(batch.sparkSession) as retained_tables:
            self._merge_equal_levels()
            schema = "prefix binary, row bigint, start int, end int, leads boolean, tied boolean"
            sorted_blocks = map_blocks(
                batch.select("row", "text"), self._sort_block, schema
            )
            sorted_blocks = materialise(sorted_blocks, leaders=count_if("leads"))
            suffixes = sorted_blocks.frame.withColumn(
                "site", struct("row", "start", "end")
            )
            new_level = IndexLevel(
                self._sort_batch(suffixes.filter("leads")),
                sorted_blocks.metrics["leaders"],
            )

            parts = [
                df.filter("tied").select("prefix", "site")
                for df in (suffixes, new_level.table.frame)
            ]
            parts += [merge_scan(new_level, level) for level in self.levels]
            matches = materialise(
                reduce(DataFrame.union, parts).select(
                    xxhash64("prefix").alias("seed"), "site.*"
                )
            )
            self.levels.append(new_level)
            retained_tables += [matches, *(level.table for level in self.levels)]
            return matches

    def discard(self) -> None:
        """Remove all levels from the index and free their scratch storage."""
        while self.levels:
            self.levels.pop().table.discard()

    def _sort_batch(self, suffixes: DataFrame) -> ScratchTable:
        """Merge the per-block suffix arrays. Each block shuffles a prefix only once, however frequent it is."""
        prefix_window = Window.partitionBy("prefix").orderBy("prefix")
        prev_prefix = lag("prefix").over(prefix_window)
        next_prefix = lead("prefix").over(prefix_window)
        flags = [
            isnull(prev_prefix).alias("leads"),
            isnotnull(coalesce(prev_prefix, next_prefix)).alias("tied"),
        ]
        sorted_suffixes = suffixes.repartition(self._buckets, "prefix").select(
            "prefix", "site", *flags
        )
        return materialise_sorted(sorted_suffixes, "prefix", self._buckets)

    def _merge_equal_levels(self) -> None:
        """Compact levels like carries in a binary counter. Deferred to the next batch, so the last batch skips it."""
        while len(self.levels) > 1 and self.levels[-2].tier <= self.levels[-1].tier:
            older, newer = self.levels[-2:]
            joined = older.suffixes("older").join(
                newer.suffixes("newer"), "prefix", "full"
            )
            merged = joined.select(
                "prefix",
                coalesce("older", "newer").alias("site"),
                lit(True).alias("leads"),
            )
            self.levels[-2:] = [
                IndexLevel(
                    materialise_sorted(merged, "prefix", self._buckets),
                    older.size + newer.size,
                )
            ]
            older.table.discard()
            newer.table.discard()


def merge_scan(new_level: IndexLevel, old_level: IndexLevel) -> DataFrame:
    """Sort-merge join two levels on prefix and return both sides of each match."""
    pairs = new_level.suffixes("new").join(old_level.suffixes("old"), "prefix")
    return pairs.select("prefix", explode(array("new", "old")).alias("site"))


def _generate_table_name() -> str:
    return f"halfstar_level_{uuid.uuid4().hex}"


def _block_suffix_array(block: pa.RecordBatch, min_bytes: int, depth: int) -> list:
    """Return a block's suffixes that start at a seed, sorted by prefix and with duplicate prefixes flagged."""
    texts = block["text"].to_pylist()
    data = b"".join(texts)
    hashes = seed_hashes(sliding_byte_view(data, "<u8").copy(), depth, LANE_BYTES)
    segments = find_segments(
        hashes, sizes_to_offsets([len(text) for text in texts]), min_bytes, depth
    )

    prefixes = sliding_byte_view(data, f"S{depth}")[segments.anchor]
    order = np.argsort(prefixes)
    run_starts, run_ends = find_runs(prefixes[order])
    run_ids, positions = segment_ids_and_positions(run_ends - run_starts)
    return [
        binary_array(prefixes[order].tobytes(), np.arange(len(order) + 1) * depth),
        block["row"].take(segments.owner[order]),
        segments.start[order],
        segments.end[order],
        positions == 0,
        (run_ends - run_starts > 1)[run_ids] | segments.periodic[order],
    ]
