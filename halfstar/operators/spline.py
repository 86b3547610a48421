"""Penalised cubic regression splines that scale to any number of points.

The spline is cubic between adjacent knots, so the fit needs only about a dozen power sums per interval. Spark
aggregates these sums, the driver solves the ten-by-ten system, and Spark evaluates the resulting polynomials.
The smoothing parameter is chosen by restricted maximum likelihood (Wood, Generalized Additive Models, 2017).
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, greatest, lit, sqrt

from halfstar.functions.sql import array_from_exprs, double
from halfstar.operators.ranking import exact_quantiles

KNOTS = 10
CONFIDENCE = 0.95
SMOOTHNESS_CANDIDATES = 400
# Slope shrinkage penalty, relative to the smallest non-zero curvature penalty (Marra and Wood, 2011).
SLOPE_PENALTY = 0.1


@dataclass(frozen=True)
class PointSumColumns:
    """Column names of a table with one row per distinct ``x``: point count, sum of y and sum of squared y."""

    x: str
    count: str
    total: str
    squares: str


def with_spline(
    points: DataFrame,
    columns: PointSumColumns,
    knots: int = KNOTS,
    shrink_slope: bool = False,
) -> DataFrame:
    """Add the spline's ``fit``, its ``std_error`` and the ``half_width`` of the 95% band at each row's x.

    All three are null if there is only one x. The last two are null if there are too few points to estimate the
    residual variance.

    :param shrink_slope: also penalise the slope, so that maximum smoothing gives a constant, not a linear trend.
    """
    probabilities = np.linspace(0, 1, points.limit(knots).count())
    knot_xs = np.array(
        [
            quantile.value
            for quantile in exact_quantiles(points, columns.x, probabilities.tolist())
        ],
        dtype=float,
    )
    if len(knot_xs) < 2:
        return points.withColumns(
            dict.fromkeys(("fit", "std_error", "half_width"), expr(double(None)))
        )
    interval = expr(
        " + ".join(
            [
                "0",
                *(
                    f"if(`{columns.x}` >= {double(knot)}, 1, 0)"
                    for knot in knot_xs[1:-1]
                ),
            ]
        )
    )
    offset = (col(columns.x) - _value_for_interval(knot_xs[:-1])) / _value_for_interval(
        np.diff(knot_xs)
    )
    binned_df = points.withColumn("_interval", interval).withColumn("_offset", offset)

    basis, penalty_root = _build_spline_basis(knot_xs)
    if shrink_slope and len(penalty_root):
        slope = knot_xs - knot_xs.mean()
        min_singular_value = np.linalg.svd(penalty_root, compute_uv=False)[-1]
        penalty_root = np.vstack(
            [
                penalty_root,
                SLOPE_PENALTY**0.5 * min_singular_value * slope / np.linalg.norm(slope),
            ]
        )
    knot_values, covariance = _solve_penalised_least_squares(
        *_normal_equations(binned_df, columns, basis), penalty_root
    )
    std_error = expr(double(None))
    if covariance is not None:
        flipped_covariance = np.flip(
            basis @ covariance @ basis.transpose(0, 2, 1), axis=2
        )
        variance_coeffs = np.stack(
            [np.trace(flipped_covariance, 3 - power, 1, 2) for power in range(7)],
            axis=1,
        )
        std_error = sqrt(
            greatest(_evaluate_piecewise_polynomial(variance_coeffs), lit(0.0))
        )
    z_critical = NormalDist().inv_cdf((1 + CONFIDENCE) / 2)
    fitted_df = binned_df.withColumns(
        {
            "fit": _evaluate_piecewise_polynomial(basis @ knot_values),
            "std_error": std_error,
        }
    )
    return fitted_df.withColumn("half_width", col("std_error") * z_critical).drop(
        "_interval", "_offset"
    )


def _build_spline_basis(knot_xs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the basis and penalty square root of a natural cubic spline parameterised by its knot values.

    The first matrix maps the knot values to each interval's coefficients of 1, t, t^2 and t^3, for t in [0, 1].
    The second maps them to a vector whose squared norm is the integral of the squared second derivative.
    """
    widths = np.diff(knot_xs)
    identity = np.eye(len(knot_xs))
    slope_changes = np.diff(np.diff(identity, axis=0) / widths[:, None], axis=0)
    tridiagonal = np.diag((widths[:-1] + widths[1:]) / 3)
    for index, width in enumerate(widths[1:-1]):
        tridiagonal[index, index + 1] = tridiagonal[index + 1, index] = width / 6
    curvature = np.pad(np.linalg.solve(tridiagonal, slope_changes), ((1, 1), (0, 0)))
    left, right = (
        side * widths[:, None] ** 2 / 6 for side in (curvature[:-1], curvature[1:])
    )
    basis = np.stack(
        [
            identity[:-1],
            identity[1:] - identity[:-1] - 2 * left - right,
            3 * left,
            right - left,
        ],
        axis=1,
    )
    return basis, np.linalg.solve(np.linalg.cholesky(tridiagonal), slope_changes)


def _normal_equations(
    binned_df: DataFrame, columns: PointSumColumns, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Compute X'X, X'y, y'y and the point count, collecting one row per interval."""
    interval_sums_df = binned_df.groupBy("_interval").agg(
        array_from_exprs(
            f"sum(`{columns.count}` * pow(_offset, {power}))" for power in range(7)
        ),
        array_from_exprs(
            f"sum(`{columns.total}` * pow(_offset, {power}))" for power in range(4)
        ),
        F.sum(columns.squares),
        F.sum(columns.count),
    )
    powers = np.add.outer(np.arange(4), np.arange(4))
    interval_terms = [
        (
            basis[index].T @ np.array(x_sums)[powers] @ basis[index],
            basis[index].T @ y_sums,
            sum_squares,
            count,
        )
        for index, x_sums, y_sums, sum_squares, count in sorted(
            interval_sums_df.collect()
        )
    ]
    return tuple(map(sum, zip(*interval_terms)))


def _solve_penalised_least_squares(
    gram: np.ndarray,
    moments: np.ndarray,
    sum_squares: float,
    count: int,
    penalty_root: np.ndarray,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Solve for the knot values and their covariance.

    In the basis that diagonalises both the data term and the penalty, smoothing only rescales each coordinate,
    so evaluating hundreds of candidates is cheap. The last coordinates span the penalty's null space (a line or
    a constant) and are not penalised.
    """
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    _, singular_values, rotation = np.linalg.svd(penalty_root @ whitening)
    eigenbasis = whitening @ rotation.T
    eigenvalues = singular_values**2
    coordinates = eigenbasis.T @ moments
    ols_rss = max(
        sum_squares - coordinates @ coordinates, np.finfo(float).eps * sum_squares
    )
    effective_dof = np.ones(len(gram))
    if len(eigenvalues):
        null_dim = len(gram) - len(eigenvalues)
        candidates = np.geomspace(
            1e-4 / eigenvalues.max(), 1e4 / eigenvalues.min(), SMOOTHNESS_CANDIDATES
        )
        shrinkage = 1 / (1 + 1 / np.outer(candidates, eigenvalues))
        reml_scores = (count - null_dim) * np.log(
            ols_rss + shrinkage @ coordinates[:-null_dim] ** 2
        ) - np.log(shrinkage).sum(axis=1)
        effective_dof[:-null_dim] -= shrinkage[reml_scores.argmin()]
    knot_values = eigenbasis @ (effective_dof * coordinates)
    if count - effective_dof.sum() < 1:
        return knot_values, None
    residual_variance = (ols_rss + np.sum(((1 - effective_dof) * coordinates) ** 2)) / (
        count - effective_dof.sum()
    )
    return knot_values, residual_variance * (eigenbasis * effective_dof) @ eigenbasis.T


def _value_for_interval(values: np.ndarray) -> Column:
    return get(array_from_exprs(map(double, values)), "_interval")


def _evaluate_piecewise_polynomial(coefficients: np.ndarray) -> Column:
    """Evaluate the polynomial for each row's interval at its offset. ``coefficients`` has one row per interval."""
    value = lit(0.0)
    for term_coeffs in coefficients.T[::-1]:
        value = value * col("_offset") + _value_for_interval(term_coeffs)
    return value
