"""Intermediate tables materialised in the cluster's shared directory.

Materialising a result truncates its lineage, enables column pruning in later steps, and protects it against
executor loss. The directory is configured with ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from halfstar.session import unless_set
from halfstar.sources import files

SHARED_DIR_CONF = "spark.checkpoint.dir"
MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"
_SCOPE: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


@cache
def _get_run_dir(spark: SparkSession, parent: str) -> str:
    """Get or create this run's scratch directory, which is deleted when the application exits."""
    run_dir = f"{parent}/halfstar-scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.locate(spark, run_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return run_dir


def write_measured(
    frame: DataFrame, path: str, *partition_by: str, **metrics: Column
) -> dict[str, Any]:
    """Write a new Parquet table and return its row count (``rows``) and the given metrics, observed in the same pass."""
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    frame.observe(observation, *metric_columns).write.parquet(
        path, partitionBy=list(partition_by) or None
    )
    return observation.get


@dataclass(frozen=True)
class ScratchTable:
    """A table written by :func:`materialise`, with the metrics observed during the write."""

    frame: DataFrame
    metrics: dict[str, Any]
    _path: str

    def __post_init__(self) -> None:
        if (scope := _SCOPE.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        """Delete the table's files to free space before the run ends. The table must not be read afterwards."""
        file_system, hadoop_path = files.locate(self.frame.sparkSession, self._path)
        file_system.delete(hadoop_path, True)


def materialise(
    frame: DataFrame, *partition_by: str, **metrics: Column
) -> ScratchTable:
    """Write ``frame`` to a scratch table partitioned by ``partition_by``, and read it back as a plain table scan."""
    spark = frame.sparkSession
    path = _new_scratch_path(spark)
    observed_metrics = write_measured(frame, path, *partition_by, **metrics)
    return ScratchTable(
        spark.read.schema(frame.schema).parquet(files.escape_glob(path)),
        observed_metrics,
        path,
    )


def materialise_bucketed(
    frame: DataFrame, key: str, buckets: int, *partition_by: str, sort: bool = False
) -> ScratchTable:
    """Write ``frame`` bucketed by ``key``, so that it can be joined on that key without a shuffle.

    Each task writes one file per bucket present in its rows, so each input partition should span only a few buckets.
    """
    spark = frame.sparkSession
    path = _new_scratch_path(spark)
    table_name = f"halfstar_scratch_{uuid.uuid4().hex}"
    writer = frame.write.format("parquet").option("path", path).bucketBy(buckets, key)
    # Bucketing metadata requires a catalog entry. A resolved scan no longer needs the entry, so it can be dropped.
    with unless_set(spark, {MANAGE_PARTITIONS_CONF: "false"}):
        (writer.sortBy(key) if sort else writer).saveAsTable(
            table_name, partitionBy=list(partition_by) or None
        )
        bucketed_df = spark.table(table_name)
        if not partition_by or spark.conf.get(MANAGE_PARTITIONS_CONF) == "false":
            spark.sql(f"DROP TABLE {table_name}")
    return ScratchTable(bucketed_df, {}, path)


def materialise_sorted(frame: DataFrame, key: str, buckets: int) -> ScratchTable:
    """Write ``frame`` bucketed and sorted by ``key``. Two such tables with equal bucket counts merge-join in one pass."""
    return materialise_bucketed(frame, key, buckets, sort=True)


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable]]:
    """Delete the scratch tables created in a ``with`` block when it exits, even on error.

    Tables appended to the yielded list are retained and passed to the enclosing scope, if any. Can also be used as a
    decorator on a function whose result does not depend on a scratch table.
    """
    created_tables, retained_tables = [], []
    token = _SCOPE.set(created_tables)
    try:
        yield retained_tables
    finally:
        _SCOPE.reset(token)
        outer_scope = _SCOPE.get()
        for table in created_tables:
            if not any(table is retained for retained in retained_tables):
                table.discard()
            elif outer_scope is not None:
                outer_scope.append(table)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_get_run_dir(spark, get_shared_dir(spark))}/{uuid.uuid4().hex}"
