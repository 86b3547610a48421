import math

import numpy as np
import pandas as pd
import pytest

from halfstar.operators import smoothing, spline
from halfstar.operators.spline import PointSumColumns, with_spline
from halfstar.plans import exploration, trends
from tests.support import read_valid_rows

POINT_SUMS = PointSumColumns("x", "count", "total", "squares")


def local_fit_weights(xs, target_x):
    """Compute reference LOESS weights at `target_x` with a general least-squares solver."""
    offsets = (xs - target_x) / np.sort(np.abs(xs - target_x))[len(xs) * 3 // 4 - 1]
    sqrt_weights = np.sqrt(np.clip(1 - np.abs(offsets) ** 3, 0, None) ** 3)
    return (
        np.linalg.pinv(np.vander(offsets, 3, increasing=True) * sqrt_weights[:, None])[
            0
        ]
        * sqrt_weights
    )


def make_series_df(spark, **series_by_name):
    rows = [
        (name, float(x), float(y))
        for name, (xs, ys) in series_by_name.items()
        for x, y in zip(xs, ys)
    ]
    return spark.createDataFrame(rows, "name string, x0 double, y double")


def fit_spline(spark, xs, ys, **options):
    points = pd.DataFrame(
        {"x": xs, "count": 1, "total": ys, "squares": np.square(ys)}
    ).groupby("x", as_index=False)
    return (
        with_spline(spark.createDataFrame(points.sum()), POINT_SUMS, **options)
        .toPandas()
        .sort_values("x")
    )


@pytest.mark.parametrize(
    ("freedom", "quantile"),
    [
        (1, math.tan(0.475 * math.pi)),
        (2, 4.302652730),
        (2.5, 3.574654842),
        (10, 2.228138852),
        (10_000, 1.960201240),
    ],
)
def test_student_t_quantiles(freedom, quantile):
    assert smoothing.student_t_quantile(0.975, freedom) == pytest.approx(
        quantile, abs=1e-8
    )


def test_trend_curves_reproduce_quadratic_and_skip_short_series(spark):
    xs = np.array([1, 1990, 1991, 1993, 1994, 1997, 2001, 2002, 9999])
    points_df = make_series_df(
        spark, long=(xs, (xs / 1000 - 2) ** 2), short=(xs[:6], xs[:6])
    )
    curve = smoothing.trend_curves(points_df, ["name"], "x0", "y").toPandas()
    assert curve.name.tolist() == ["long"] * 80
    np.testing.assert_allclose(curve.fit, (curve.x / 1000 - 2) ** 2, atol=1e-7)


def test_confidence_bands_match_smoother_matrix_reference(spark, sample_dir):
    bands = trends.time_trend_bands(spark, sample_dir).toPandas()
    assert len(bands) == 8 * 80
    periods = (
        exploration.review_time_stats(spark, sample_dir)
        .dropna(subset="period")
        .toPandas()
    )
    for (dimension, measure), band in bands[bands.dimension != "release_year"].groupby(
        ["dimension", "measure"]
    ):
        points = periods[periods.dimension == dimension]
        xs = points.period.to_numpy(float) - (
            (dimension, measure) == ("review_week", "reviews")
        )
        ys = points[measure].to_numpy(float)
        residual_matrix = np.eye(len(xs)) - np.array(
            [local_fit_weights(xs, x) for x in xs]
        )
        gram = residual_matrix.T @ residual_matrix
        residual_std = math.sqrt(np.sum((residual_matrix @ ys) ** 2) / gram.trace())
        t_critical = smoothing.student_t_quantile(
            0.975, gram.trace() ** 2 / (gram @ gram).trace()
        )
        weights = np.array([local_fit_weights(xs, x) for x in band.x])
        np.testing.assert_allclose(band.fit, weights @ ys, atol=1e-8)
        np.testing.assert_allclose(
            band.std_error, residual_std * np.linalg.norm(weights, axis=1), atol=1e-8
        )
        np.testing.assert_allclose(
            band.half_width, band.std_error * t_critical, atol=1e-8
        )


def test_spline_basis_is_smooth_and_penalty_measures_curvature():
    knots = np.array([0.0, 1.0, 2.5, 7.0, 8.0])
    values = np.array([1.0, -2.0, 0.5, 3.0, 0.0])
    basis, penalty_root = spline._build_spline_basis(knots)
    segments = [
        np.polynomial.Polynomial(row, knots[i : i + 2], [0, 1])
        for i, row in enumerate(basis @ values)
    ]
    for left, right, knot in zip(segments, segments[1:], knots[1:]):
        assert [left.deriv(n)(knot) for n in range(3)] == pytest.approx(
            [right.deriv(n)(knot) for n in range(3)]
        )
    expected_penalty = sum(
        np.diff((segment.deriv(2) ** 2).integ()(segment.domain))[0]
        for segment in segments
    )
    assert np.sum((penalty_root @ values) ** 2) == pytest.approx(expected_penalty)


@pytest.mark.parametrize("shrink_slope", [False, True])
def test_spline_recovers_curve_within_confidence_band(spark, shrink_slope):
    rng = np.random.default_rng(3)
    xs = rng.integers(1, 300, 6_000)
    curve = fit_spline(
        spark,
        xs,
        3 + np.sin(xs / 50) + rng.normal(0, 0.5, len(xs)),
        shrink_slope=shrink_slope,
    )
    abs_errors = np.abs(curve.fit - 3 - np.sin(curve.x / 50))
    assert abs_errors.max() < 0.1 and curve.half_width.max() < 0.1
    assert (abs_errors < curve.half_width).mean() > 0.85


def test_spline_matches_linear_regression_on_noisy_linear_data(spark):
    xs = np.repeat(np.arange(40), 2)
    ys = 2 + xs / 10 + np.tile([0.3, -0.3], 40)
    curve = fit_spline(spark, xs, ys)
    leverage = 1 / len(xs) + (curve.x - xs.mean()) ** 2 / np.sum((xs - xs.mean()) ** 2)
    np.testing.assert_allclose(curve.fit, 2 + curve.x / 10, atol=1e-8)
    np.testing.assert_allclose(
        curve.std_error, np.sqrt(0.09 * 80 / 78 * leverage), rtol=1e-3
    )


def test_shrinkage_removes_insignificant_slope(spark):
    xs = np.repeat(np.arange(40), 2)
    ys = 2 + xs / 1000 + np.tile([0.3, -0.3], 40)
    np.testing.assert_allclose(
        fit_spline(spark, xs, ys, shrink_slope=True).fit, ys.mean(), atol=1e-5
    )


def test_spline_with_too_few_points(spark):
    assert fit_spline(spark, [1, 1], [2.0, 3.0]).fit.isna().all()
    line = fit_spline(spark, [1, 4], [2.0, 3.0])
    assert line.fit.tolist() == pytest.approx([2, 3]) and line.std_error.isna().all()


@pytest.mark.parametrize("shrink_slope", [False, True])
def test_popularity_spline_uses_every_movie_and_user(spark, odd_dir, shrink_slope):
    curves = trends.popularity_rating_spline(spark, odd_dir, shrink_slope).toPandas()
    ratings = read_valid_rows(odd_dir)
    for dimension in ("movie", "user"):
        curve = curves[curves.dimension == dimension].set_index("reviews")
        group_stats = ratings.groupby(f"{dimension}_id").rating.agg(["size", "mean"])
        residuals = group_stats["mean"] - group_stats["size"].map(curve.fit)
        assert curve.members.sum() == len(group_stats)
        assert residuals.sum() == pytest.approx(0, abs=1e-5)
        assert shrink_slope or residuals @ group_stats["size"] == pytest.approx(
            0, abs=1e-5
        )
        assert ((curve.band_lower < curve.fit) & (curve.fit < curve.band_upper)).all()


@pytest.mark.parametrize(
    "job", [trends.time_trend_bands, trends.popularity_rating_spline]
)
def test_empty_input_returns_no_curves(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
