"""Read the rating feed as a stream and write each micro-batch's output exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.stars import is_valid_rating, invalid_rating_reason
from halfstar.session import unless_set
from halfstar.sources import files
from halfstar.sources.incremental import INITIAL_LOAD, IncrementalTables
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import FEED_COLUMNS, to_ddl_schema, table_path

# Deduplication state keeps every event id indefinitely and would outgrow the heap. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. They do not affect results.

    :param files_per_batch: maximum number of feed files per micro-batch; the rest are left for later batches.
    :param interval: processing-time trigger interval (e.g. '1 minute') for a long-running query. By default, a job
        processes the available data and returns.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


def read_feed(
    spark: SparkSession, data_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the raw feed as a stream, including duplicate events and invalid ratings."""
    path = table_path(data_dir, "rating_feed")
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        path = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    reader = spark.readStream.schema(to_ddl_schema(FEED_COLUMNS))
    return (
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def deduplicate_events(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. No watermark is used, because duplicates can arrive arbitrarily late."""
    return deduplicate_within_arrow_batches(feed_df).dropDuplicates(["event_id"])


def deduplicate_within_arrow_batches(feed_df: DataFrame) -> DataFrame:
    """Drop duplicate events within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so a producer stuck in a retry loop would cause skew:
    every duplicate would be shuffled to the one task that holds the event's state. Only the ids leave the JVM.
    """

    @arrow_udf("boolean")
    def is_first(event_ids: pa.Array) -> pa.Array:
        first_occurrence_mask = np.zeros(len(event_ids), bool)
        first_occurrence_mask[np.unique(event_ids.to_numpy(), return_index=True)[1]] = (
            True
        )
        return pa.array(first_occurrence_mask)

    return feed_df.filter(is_first.asNondeterministic()("event_id"))


def read_valid_events(
    spark: SparkSession, data_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the feed as a deduplicated stream of events with valid ratings."""
    return deduplicate_events(
        read_feed(spark, data_dir, trigger_config).filter(is_valid_rating())
    )


def get_invalid_events(events_df: DataFrame) -> DataFrame:
    """Return the events with an invalid rating, each with a rejection ``reason``."""
    return events_df.filter(~is_valid_rating()).withColumn(
        "reason", invalid_rating_reason()
    )


def run_stream(
    events_df: DataFrame,
    transform_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    target: IncrementalTables,
    trigger_config: TriggerConfig,
) -> None:
    """Apply ``transform_batch`` to each micro-batch and add the resulting tables to ``target``.

    The checkpoint is stored in the target's directory. After a restart, Spark replays the unfinished batch with
    the same batch id. Writes are idempotent because batches already in the target are skipped.
    """
    spark = events_df.sparkSession
    if target.holds(0) and not files.exists(spark, _checkpoint_path(target.folder)):
        # Batch ids would restart at 0, and new batches would be skipped as already written.
        raise FileNotFoundError(
            f"{target.folder.path} holds batches but has lost its stream's checkpoint"
        )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Consume the whole batch even if it was already written, as this is what commits the state store.
            batch_df.count()
            if not target.holds(batch_id):
                target.add(batch_id, transform_batch(batch_df))
        finally:
            batch_df.unpersist()

    _run_query(
        events_df.writeStream.foreachBatch(process_batch), target.folder, trigger_config
    )
    if target.last_batch() is None:
        target.add(
            INITIAL_LOAD, transform_batch(spark.createDataFrame([], events_df.schema))
        )


def append_partitioned(
    events_df: DataFrame,
    partition_column: str,
    folder: OutputFolder,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Append the events to ``<folder>/ratings``, partitioned by ``partition_column``, and return that table.

    The file sink records each batch's files in a metadata log, so Spark never reads files from an uncommitted batch.
    """
    path = f"{folder.path}/ratings"
    _run_query(
        events_df.writeStream.format("parquet")
        .partitionBy(partition_column)
        .option("path", path),
        folder,
        trigger_config,
    )
    return events_df.sparkSession.read.schema(events_df.schema).parquet(
        files.escape_glob(path)
    )


def _checkpoint_path(folder: OutputFolder) -> str:
    return f"{folder.path}/_stream"


def _run_query(
    writer: DataStreamWriter, folder: OutputFolder, trigger_config: TriggerConfig
) -> None:
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with unless_set(folder.spark, STATE_SETTINGS):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", _checkpoint_path(folder))
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
