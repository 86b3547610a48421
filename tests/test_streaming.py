import math
import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from halfstar.sources.outputs import OutputFolder, Release
from halfstar.streaming.feed import TriggerConfig, deduplicate_within_arrow_batches
from tests.odd_data import make_edge_case_tables
from tests.support import add_rows, write_tables

ONE_FILE_PER_TRIGGER = TriggerConfig(files_per_batch=1)


def run_with_incremental_feed(spark, job, tmp_path):
    """Run the job on the first rows of the edge-case feed, append two more files, and rerun it."""
    tables = make_edge_case_tables()
    feed = tables.pop("rating_feed")
    data_dir = write_tables(tmp_path / "data", **tables, rating_feed=feed[:150])
    job(spark, data_dir, tmp_path / "out")
    add_rows(data_dir, "rating_feed", feed[350:])
    add_rows(data_dir, "rating_feed", feed[100:350])
    return job(spark, data_dir, tmp_path / "out", ONE_FILE_PER_TRIGGER)


@contextmanager
def stop_at_the_second_batch(monkeypatch, stored_first):
    original_commit = Release.commit

    def commit_or_fail(release, **metadata):
        if metadata.get("batch") != 1:
            return original_commit(release, **metadata)
        if stored_first:
            original_commit(release, **metadata)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Release, "commit", commit_or_fail)
        yield


def stored(spark, output_dir, table_name):
    return OutputFolder(spark, str(output_dir)).table(table_name)


def test_arrow_batch_deduplication_reduces_skew_before_shuffle(spark):
    feed_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS event_id"
    )
    deduplicated_df = deduplicate_within_arrow_batches(feed_df)
    assert deduplicated_df.filter("event_id = -1").count() < 20
    assert deduplicated_df.distinct().count() == feed_df.distinct().count()
