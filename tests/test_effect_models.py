import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from halfstar.models.effects import Stage
from halfstar.models.evaluation import refine_lambda
from halfstar.models.fitting import fit_effects
from halfstar.models.ladder import (
    LAMBDA_GRID,
    STAGES,
    fit_nested_models,
    fit_movie_user_model,
)
from halfstar.plans import features, scoring_sql
from halfstar.sources.tables import read_table, read_valid_ratings
from tests.support import assert_matches_sql, collect_multiset


@pytest.fixture(scope="module")
def meals(spark):
    rows = [("soup", "ann", 4.0), ("soup", None, 4.0), ("pie", "ann", 1.0)]
    return spark.createDataFrame(rows, "dish string, guest string, stars double")


@pytest.fixture(scope="module")
def meal_model(meals):
    return fit_effects(
        meals,
        [Stage("dish", "dish"), Stage("guest", "guest")],
        [0, 2, 1e12],
        score="stars",
    )


@pytest.fixture(scope="module")
def movie_user_model(spark, odd_dir):
    return fit_movie_user_model(read_valid_ratings(spark, odd_dir), 0, 5)


def test_lambda_shrinks_effect_towards_zero(meal_model):
    soup = (
        meal_model.effect_table("dish", plain=0, shrunk=2, flat=1e12)
        .where("dish = 'soup'")
        .first()
    )
    assert soup[1:] == pytest.approx((2, 1, 0.5, 0), abs=1e-9)


def test_null_key_is_matched_and_unseen_key_falls_back_to_global_mean(
    spark, meal_model
):
    df = spark.createDataFrame(
        [("pie", None), ("pie", "bo"), ("tart", "ann")], "dish string, guest string"
    )
    expected = {
        ("pie", None, 1.0, False),
        ("pie", "bo", 3.0, True),
        ("tart", "ann", 3.0, True),
    }
    assert set(collect_multiset(meal_model.predict(df, 0))) == expected


def test_grouping_stages_into_blocks_does_not_change_predictions(spark):
    key_exprs = [
        f"nullif(pmod(hash(id, {index}), {index + 3}), 0) AS k{index}"
        for index in range(5)
    ]
    df = spark.range(500, numPartitions=2).selectExpr(
        "id", "sin(id) AS rating", *key_exprs
    )

    def fit_and_predict(*blocks):
        stages = [
            Stage(f"s{index}", f"k{index}", block) for index, block in enumerate(blocks)
        ]
        model = fit_effects(df, stages, [3])
        return model.predict(df, 3).orderBy("id").toPandas().prediction

    np.testing.assert_allclose(
        fit_and_predict(None, "a", "b", "b", None),
        fit_and_predict(*[None] * 5),
        atol=1e-12,
    )


@pytest.mark.parametrize(
    ("stages", "lambdas"),
    [
        ([Stage("dish", "dish")], []),
        ([Stage("dish", "dish")], [-1]),
        ([Stage("dish", "dish"), Stage("dish", "guest")], [1]),
        ([Stage("main dish", "dish")], [1]),
    ],
)
def test_rejects_invalid_stages_or_lambdas(meals, stages, lambdas):
    with pytest.raises(ValueError):
        fit_effects(meals, stages, lambdas, score="stars")


def test_predict_preserves_input_columns_that_collide_with_model_columns(
    spark, odd_dir
):
    movies = read_table(spark, odd_dir, "movies")
    model = fit_nested_models(
        features.with_genres(read_valid_ratings(spark, odd_dir), movies), movies, [5]
    )
    colliding_columns = dict.fromkeys(("genres", "review_year"), lit("mine"))
    scored = model.predict(
        read_table(spark, odd_dir, "quiz_ratings").withColumns(colliding_columns), 5
    )
    unchanged = scored.where("genres = 'mine' AND review_year = 'mine'").drop(
        *colliding_columns
    )
    assert_matches_sql(unchanged, scoring_sql.SCORE_WITH_SAVED_MODEL, odd_dir)


@pytest.mark.parametrize("optimum", [0, 0.07, 3.33, 6.1, 47.12, 250])
def test_lambda_search_converges_within_four_fits(optimum):
    evaluated_grids = []

    def compute_errors(lambdas):
        evaluated_grids.append(lambdas)
        return {lam: 1 + abs(lam - optimum) for lam in lambdas}

    assert refine_lambda(compute_errors, LAMBDA_GRID).best_lambda == pytest.approx(
        min(optimum, 100), abs=0.025
    )
    assert len(evaluated_grids) <= 4
