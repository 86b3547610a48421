from halfstar.plans import maintenance, maintenance_sql
from halfstar.sources.outputs import OutputFolder
from tests.odd_data import make_edge_case_tables
from tests.support import add_rows, assert_matches_sql, collect_multiset, write_tables


def test_catalogue_upsert_is_idempotent(spark, odd_dir, tmp_path):
    target = OutputFolder(spark, str(tmp_path))
    first_run = maintenance.upsert_catalogue(spark, odd_dir, tmp_path)
    assert {row.change for row in first_run.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_run = maintenance.upsert_catalogue(spark, odd_dir, tmp_path)
    assert {row.change for row in second_run.collect()} == {"unchanged"}
    assert collect_multiset(target.table("movies")) == collect_multiset(
        first_run.drop("change")
    )
    assert (target.latest().rows("changes"), target.latest().rows("quarantine")) == (
        0,
        3,
    )


def test_incremental_refresh_with_overlapping_batches_matches_full_refit(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    state_dir = tmp_path / "state"
    feed = tables["rating_feed"]
    first_dir = write_tables(
        tmp_path / "first", ratings=tables["ratings"], rating_feed=feed[:300]
    )
    maintenance.refresh_effects(spark, first_dir, state_dir)
    add_rows(tmp_path / "feed_only", "rating_feed", feed[200:])
    refreshed = maintenance.refresh_effects(spark, tmp_path / "feed_only", state_dir)
    assert_matches_sql(refreshed, maintenance_sql.REFRESH_EFFECTS, odd_dir)
