import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from halfstar.session import map_concurrently
from halfstar.sources import scratch
from halfstar.sources.outputs import EXPORT_OPTIONS, OutputFolder, export
from tests.support import collect_multiset, physical_plan, list_scratch_tables


def failing_table(spark):
    return spark.range(1).select(
        raise_error("stopped on purpose").cast("int").alias("id")
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    table = scratch.materialise(spark.range(5), total=F.sum("id"))
    assert table.metrics == {"rows": 5, "total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in table.frame.inputFiles()
    )


def test_scratch_scope_deletes_tables_unless_retained(spark):
    initial_tables = list_scratch_tables(spark)
    with pytest.raises(InterruptedError), scratch.scratch_scope():
        with scratch.scratch_scope() as retained_tables:
            retained_tables.append(
                map_concurrently(
                    spark, scratch.materialise, [spark.range(1), spark.range(2)]
                )[1]
            )
        assert (
            retained_tables[0].frame.count() == 2
            and len(list_scratch_tables(spark) - initial_tables) == 1
        )
        raise InterruptedError
    assert list_scratch_tables(spark) == initial_tables


def test_bucketed_tables_join_without_shuffle_and_leave_catalog_empty(
    spark, no_broadcasts
):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    left = scratch.materialise_bucketed(df, "id", 4, "parity")
    right = scratch.materialise_sorted(df, "id", 4)
    joined_df = left.frame.filter("parity = 1").join(right.frame, "id")
    assert "Exchange" not in physical_plan(joined_df) and joined_df.count() == 50
    assert spark.catalog.listTables() == []


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_rerun_supersedes_outputs_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    folder = OutputFolder(spark, str(tmp_path))
    first_release = folder.publish({"numbers": spark.range(3)})
    folder.publish({"numbers": spark.range(2)}, reason="again")
    assert (folder.table("numbers").count(), folder.latest().notes) == (
        2,
        {"reason": "again"},
    )
    assert (
        first_release.table("numbers").count(),
        (tmp_path / "notes.txt").read_text(),
    ) == (3, "mine")


def test_failed_publish_is_not_visible_to_readers(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.publish({"numbers": spark.range(3)})
    with pytest.raises(Exception, match="stopped on purpose"):
        folder.publish({"numbers": spark.range(9), "more": failing_table(spark)})
    assert folder.table("numbers").count() == 3
    assert folder.publish({"numbers": spark.range(4)}).path.endswith("v00000003")


def test_partitioned_write_creates_all_tables_including_empty_ones(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    df = spark.range(5).selectExpr("id", "if(id < 2, 'low', 'high') AS side")
    release = folder.draft()
    release.commit(
        **release.write_apart(
            df, "side", dict.fromkeys(["low", "high", "none"], ["id"]), top=F.max("id")
        )
    )
    assert [folder.table(name).count() for name in ("low", "high", "none")] == [2, 3, 0]
    assert (folder.latest().rows("high"), folder.latest().notes) == (3, {"top": 4})


def test_releases_copied_without_their_index_are_still_found(spark, tmp_path):
    OutputFolder(spark, str(tmp_path / "first")).publish({"numbers": spark.range(3)})
    shutil.copytree(tmp_path / "first" / "v00000001", tmp_path / "copy" / "v00000001")
    copied_folder = OutputFolder(spark, str(tmp_path / "copy"))
    assert (copied_folder.draft().number, copied_folder.table("numbers").count()) == (
        2,
        3,
    )


def test_reading_table_raises_when_folder_has_no_releases(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OutputFolder(spark, str(tmp_path / "nothing")).table("numbers")


def test_folder_names_may_contain_glob_characters(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path / "run [1] {a}"))
    folder.publish({"numbers": spark.range(3)})
    assert folder.table("numbers").count() == 3


@pytest.mark.parametrize("file_format", EXPORT_OPTIONS)
def test_exports_round_trip(spark, tmp_path, file_format):
    movies_df = spark.createDataFrame(
        [(1, ' "Kiln", The (1964) '), (2, None)], "movie_id bigint, title string"
    )
    export(movies_df, str(tmp_path / "out"), file_format)
    reader = (
        spark.read.format(file_format)
        .options(**EXPORT_OPTIONS[file_format])
        .schema(movies_df.schema)
    )
    assert collect_multiset(reader.load(str(tmp_path / "out"))) == collect_multiset(
        movies_df
    )
