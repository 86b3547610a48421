"""Tests for splits and effect models on data with string keys, custom column names and a different rating scale."""

import pytest
from pyspark.sql.functions import col, count_if

from halfstar.models.effects import Stage
from halfstar.models.evaluation import error_curve, rmse
from halfstar.models.fitting import fit_effects
from halfstar.operators.lottery import Lottery
from halfstar.operators.splits import split_train_test_validation


def test_split_tune_and_predict_on_restaurant_visits(spark):
    visits = spark.range(6_000).selectExpr(
        "id", "pmod(hash(id, 1), 30) AS r", "pmod(hash(id, 2), 200) AS g"
    )
    visits = visits.selectExpr(
        "concat('restaurant ', r) AS restaurant",
        "concat('guest ', g) AS guest",
        "50 + 3 * (r % 10) + 2 * (g % 7) + pmod(hash(id, 3), 3) AS points",
    )
    splits = split_train_test_validation(
        Lottery.seeded(visits, seed=1, draws=2).stored(),
        "points",
        ["restaurant", "guest"],
    )
    assert [df.count() for df in splits.values()] == pytest.approx(
        [4_860, 540, 600], abs=8
    )

    stages = [Stage("place", "restaurant"), Stage("guest", "guest")]
    model = fit_effects(splits["training"], stages, lambdas=[0, 50], score="points")
    best = error_curve(model, splits["test"], score="points").filter("is_best").first()
    predictions = model.predict(splits["validation"], best["lambda"])
    validation_rmse, fallback_count = predictions.agg(
        rmse(col("points") - col("prediction")), count_if("fell_back")
    ).first()
    assert (best["lambda"], fallback_count) == (0, 0) and validation_rmse < 1

    with pytest.raises(ValueError, match="not for 7"):
        model.predict(visits, 7)
