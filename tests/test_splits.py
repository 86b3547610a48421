import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count_if, expr, lit

from halfstar.operators import lottery, splits
from halfstar.operators.lottery import Lottery
from halfstar.operators.splits import strata_table, stratified_split
from halfstar.plans import holdouts
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings
from tests.support import collect_multiset, read_valid_multiset


def assert_exact_quotas(ratings_pdf, is_sampled):
    edges = np.unique(np.quantile(ratings_pdf.rating, [0, 0.25, 0.5, 0.75, 1]))
    strata = is_sampled.groupby(np.searchsorted(edges[1:], ratings_pdf.rating))
    assert strata.sum().tolist() == ((strata.size() + 9) // 10).tolist()


def is_warm_holdout(pdf, is_sampled):
    return (
        is_sampled
        & pdf.movie_id.isin(pdf.movie_id[~is_sampled])
        & pdf.user_id.isin(pdf.user_id[~is_sampled])
    )


def test_holdout_samples_ten_percent_of_each_stratum(spark, odd_dir):
    split_df = holdouts.stratified_holdout(spark, odd_dir)
    assert collect_multiset(split_df.drop("held_out")) == read_valid_multiset(odd_dir)
    split_pdf = split_df.toPandas()
    assert_exact_quotas(split_pdf, split_pdf.held_out)


def test_split_depends_on_seed_not_partitioning_or_row_order(spark, odd_dir):
    def collect_split(df, seed):
        return collect_multiset(
            stratified_split(Lottery.seeded(df, seed, draws=1), "rating")
        )

    ratings_df = read_valid_ratings(spark, odd_dir)
    assert (
        collect_split(ratings_df.repartition(5).sortWithinPartitions("rated_at"), 1)
        == collect_split(ratings_df, 1)
        != collect_split(ratings_df, 2)
    )


def test_sampling_is_not_biased_by_duplicates_or_ids(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id) AS user_id", "4D AS rating"
    )
    split_df = stratified_split(Lottery.seeded(df, 1, draws=1), "rating")
    holdout_counts = (
        split_df.groupBy(expr("user_id div 20000"))
        .agg(count_if("held_out").alias("drawn"))
        .toPandas()
        .drawn
    )
    assert holdout_counts.sum() == 6_000
    assert holdout_counts.between(1_850, 2_150).all()


def test_hash_ties_at_cutoff_select_lower_rating_first(spark):
    ratings = [1.0] * 3 + [2.0] * 40 + [3.0] * 60 + [5.0]
    df = spark.createDataFrame(
        [(9, rating) for rating in ratings], "user_id bigint, rating double"
    )
    split_df = stratified_split(Lottery.by_digest(df, ["user_id"], draws=1), "rating")
    assert collect_multiset(split_df.drop("held_out")) == collect_multiset(df)
    assert collect_multiset(split_df.where("held_out").select("rating")) == {
        (1.0,): 3,
        (2.0,): 2,
        (3.0,): 6,
        (5.0,): 1,
    }


@pytest.mark.parametrize(
    "expected_within", [5, 0], ids=["cut where expected", "cut elsewhere"]
)
def test_multi_pass_cutoff_search_selects_smallest_digests(
    spark, monkeypatch, expected_within
):
    monkeypatch.setattr(lottery, "RANGES_PER_PASS", 6)
    monkeypatch.setattr(lottery, "EXPECTED_WITHIN", expected_within)
    df = spark.range(3_000).withColumn("rating", lit(4.0))
    holdout_df = stratified_split(
        Lottery.by_digest(df, ["id"], draws=1), "rating", share=0.07
    ).where("held_out")
    expected_ids = sorted(
        range(3_000), key=lambda row_id: hashlib.md5(f"1|{row_id}".encode()).hexdigest()
    )[:210]
    assert {row.id for row in holdout_df.collect()} == set(expected_ids)


def test_strata_between_interpolated_quartiles_may_be_empty(spark):
    df = spark.createDataFrame([(1.0,), (5.0,)], "rating double")
    expected = {
        (1, 1.0, 2.0, 1, 1),
        (2, 2.0, 3.0, 0, 0),
        (3, 3.0, 4.0, 0, 0),
        (4, 4.0, 5.0, 1, 1),
    }
    assert set(collect_multiset(strata_table(df, "rating"))) == expected
    assert set(
        collect_multiset(stratified_split(Lottery.seeded(df, 1, draws=1), "rating"))
    ) == {(1.0, True), (5.0, True)}


def test_null_and_nan_ratings_are_kept_but_never_sampled(spark):
    df = spark.range(40).selectExpr(
        "id", "CASE WHEN id < 10 THEN 3D WHEN id < 15 THEN double('NaN') END AS rating"
    )
    split_df = stratified_split(Lottery.seeded(df, 1, draws=1), "rating", share=1)
    expected = {("3.0", True): 10, ("NaN", False): 5, (None, False): 25}
    assert (
        collect_multiset(split_df.selectExpr("string(rating)", "held_out")) == expected
    )


def test_equal_ratings_form_one_stratum(spark):
    assert set(
        collect_multiset(
            strata_table(spark.range(30).selectExpr("3D AS rating"), "rating")
        )
    ) == {(1, 3.0, 3.0, 30, 3)}


def test_rejects_invalid_holdout_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        strata_table(spark.range(3), "id", share=0)


def test_warm_holdout_returns_cold_start_rows_to_pool(spark, sample_dir):
    split_df = holdouts.warm_holdout(spark, sample_dir)
    assert collect_multiset(split_df.select(*RATING_COLUMNS)) == read_valid_multiset(
        sample_dir
    )
    split_pdf = split_df.toPandas()
    assert_exact_quotas(split_pdf, split_pdf.drawn)
    assert (
        split_pdf.subset
        == np.where(is_warm_holdout(split_pdf, split_pdf.drawn), "validation", "pool")
    ).all()
    assert (split_pdf.drawn & (split_pdf.subset == "pool")).any()


def test_three_way_split_samples_test_set_from_pool(spark, sample_dir, tmp_path):
    split_df = holdouts.three_way_split(spark, sample_dir, tmp_path)
    assert collect_multiset(split_df.select(*RATING_COLUMNS)) == read_valid_multiset(
        sample_dir
    )
    split_pdf = split_df.toPandas()
    assert_exact_quotas(split_pdf, split_pdf.drawn_first)
    assert (
        (split_pdf.subset == "validation")
        == is_warm_holdout(split_pdf, split_pdf.drawn_first)
    ).all()
    pool_pdf = split_pdf[split_pdf.subset != "validation"]
    assert_exact_quotas(pool_pdf, pool_pdf.subset == "test")
    assert (pool_pdf[pool_pdf.drawn_first].subset == "training").any()

    release = OutputFolder(spark, str(tmp_path)).latest()
    assert {name: release.rows(name) for name in splits.SUBSETS} == Counter(
        split_pdf.subset
    )
    assert release.notes["given_back"] == pool_pdf.drawn_first.sum()


def test_empty_input_returns_empty_splits(spark, empty_dir):
    assert holdouts.three_way_split(spark, empty_dir).isEmpty()
