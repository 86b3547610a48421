"""Tests for the iterative and learned models, checked against dense linear algebra or by holdout error."""

import numpy as np
import pandas as pd
import pytest
from halfstar.models.converged import TOLERANCE, fit_joint_effects
from halfstar.models.stacking import fit_linear, fit_logistic
from halfstar.plans import effects
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.tables import read_valid_ratings
from tests.support import ReferenceEffectModel, read_valid_rows

TINY_RATINGS = [(1, 1, 5.0, 0), (1, 2, 1.0, 0), (2, 1, 2.0, None), (3, 2, 4.0, 0)]


def residual_matrix(ratings):
    residuals_df = ratings.assign(residual=ReferenceEffectModel(ratings).residuals)
    return residuals_df.pivot_table("residual", "user_id", "movie_id", fill_value=0)


def exact_levels(ratings):
    design = pd.concat(
        {
            entity: pd.get_dummies(ratings[f"{entity}_id"], dtype=float)
            for entity in ("movie", "user")
        },
        axis=1,
    )
    matrix = design.to_numpy()
    mean = ratings.rating.mean()
    solution = np.linalg.solve(
        matrix.T @ matrix + 5 * np.eye(matrix.shape[1]),
        matrix.T @ (ratings.rating - mean),
    )
    return pd.DataFrame({"reviews": design.sum(), "level": mean + solution})


def test_joint_effects_converge_to_closed_form_solution(spark, odd_dir, tmp_path):
    levels = (
        effects.converged_effects(spark, odd_dir, tmp_path)
        .toPandas()
        .set_index(["stage", "id"])
        .sort_index()
    )
    expected = exact_levels(read_valid_rows(odd_dir))
    assert levels.reviews.to_dict() == expected.reviews.to_dict()
    np.testing.assert_allclose(levels.level, expected.level, atol=TOLERANCE)
    report = OutputFolder(spark, str(tmp_path)).latest().notes
    assert report["settled"] and report["iterations"] > 1


def test_joint_fit_error_bound_holds_with_loose_tolerance(
    spark, odd_dir, no_broadcasts
):
    fit = fit_joint_effects(read_valid_ratings(spark, odd_dir), 5, tolerance=0.5)
    assert fit.iterations and TOLERANCE < fit.error_bound <= 0.5
    levels = fit.mean + fit.movies.toPandas().set_index("movie_id").effect
    assert (
        levels - exact_levels(read_valid_rows(odd_dir)).level["movie"]
    ).abs().max() <= fit.error_bound


def test_constant_feature_has_zero_coefficient(spark):
    df = spark.range(50).selectExpr("id AS x", "log(7) AS constant", "1 + id / 2 AS y")
    fit = fit_linear(df, df.y, ["constant", "x"])
    assert fit.terms == pytest.approx({"intercept": 1, "constant": 0, "x": 0.5})


def test_regressions_report_convergence_status(spark):
    df = spark.range(50).selectExpr(
        "id AS x", "id % 3 = 0 AS mixed", "id > 20 AS separable"
    )
    assert (
        fit_linear(df, df.mixed, ["x"]).converged
        and fit_logistic(df, df.mixed, ["x"]).converged
    )
    assert not fit_logistic(df, df.separable, ["x"]).converged


@pytest.mark.parametrize(
    ("job", "rows"),
    [(effects.converged_effects, 0)],
)
def test_iterative_fits_handle_empty_tables(spark, empty_dir, job, rows):
    assert job(spark, empty_dir).count() == rows
