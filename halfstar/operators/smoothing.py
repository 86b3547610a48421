"""Local quadratic regression (loess), vectorised over many short series.

Spark aggregates the input to one point per series and period, then packs each series into a row. Series length
depends on the number of calendar periods, not on the number of input rows. The resulting small least-squares
problems are solved with numpy, one batch of series at a time.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    nanvl,
    pandas_udf,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

SPAN = 0.75
CURVE_STEPS = 80
CONFIDENCE = 0.95
# A quadratic needs three points with non-zero weight, and up to two neighbours on the window boundary get zero.
MIN_NEIGHBOURS = 5
MIN_RESIDUAL_DOF = 1e-9
MAX_WEIGHTS_PER_BATCH = 2_000_000


def trend_at_points(
    points: DataFrame, series_cols: Sequence[str], x: str, y: str, span: float = SPAN
) -> DataFrame:
    """Add the series' fitted ``trend`` at each point's x. Series too short to smooth are dropped."""
    packed_df = _pack_series(points, series_cols, x, y, span).withColumn(
        "_at", col("_xs")
    )
    fitted_df = packed_df.withColumn("trend", _apply_per_series(_compute_fits, span))
    return fitted_df.select(
        *series_cols, inline(arrays_zip("_points", "trend"))
    ).select(*series_cols, "_points.*", "trend")


def trend_curves(
    points: DataFrame,
    series_cols: Sequence[str],
    x: str,
    y: str,
    span: float = SPAN,
    steps: int = CURVE_STEPS,
) -> DataFrame:
    """Return each series' ``fit`` at evenly spaced ``x``, indexed by ``step``. Drop series too short to smooth."""
    fitted_df = _with_grid(
        _pack_series(points, series_cols, x, y, span), steps
    ).withColumn("_fits", _apply_per_series(_compute_fits, span))
    return _unpack_grid(fitted_df, series_cols, fit=col("_fits"))


def trend_bands(
    points: DataFrame,
    series_cols: Sequence[str],
    x: str,
    y: str,
    span: float = SPAN,
    steps: int = CURVE_STEPS,
) -> DataFrame:
    """Return :func:`trend_curves` with each fit's ``std_error`` and the ``half_width`` of its 95% confidence band.

    Both are null when the smoother interpolates every point, since the residual variance cannot be estimated.
    """
    fitted_df = _with_grid(
        _pack_series(points, series_cols, x, y, span), steps
    ).withColumn("_bands", _apply_per_series(_compute_confidence_bands, span))
    output_cols = ("fit", "std_error", "half_width")
    arrays = {
        name: F.slice("_bands", index * steps + 1, steps)
        for index, name in enumerate(output_cols)
    }
    return _unpack_grid(fitted_df, series_cols, **arrays)


def student_t_quantile(probability: float, dof: float) -> float:
    """Return an upper quantile of Student's t distribution with ``dof`` degrees of freedom (at least 1).

    Substituting t = sqrt(dof) tan(angle) turns the density into a power of cos(angle), which is smooth and
    decreasing, so Gaussian quadrature and Newton's method starting from 0 reach full precision.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    angle, step = 0.0, math.inf
    while step > 1e-14:
        mass = (
            scale * angle / 2 * weights @ np.cos((nodes + 1) * angle / 2) ** (dof - 1)
        )
        step = (probability - 0.5 - mass) / (scale * math.cos(angle) ** (dof - 1))
        angle += step
    return math.sqrt(dof) * math.tan(angle)


def _pack_series(
    points: DataFrame, series_cols: Sequence[str], x: str, y: str, span: float
) -> DataFrame:
    if not 0 < span <= 1:
        raise ValueError(f"the span must be above 0 and at most 1, not {span}")
    point = struct(
        x, *(name for name in points.columns if name not in (*series_cols, x))
    )
    packed_df = points.groupBy(*series_cols).agg(
        sort_array(collect_list(point)).alias("_points")
    )
    arrays = {
        name: col("_points")[field].cast("array<double>")
        for name, field in (("_xs", x), ("_ys", y))
    }
    return packed_df.where(size("_points") * span >= MIN_NEIGHBOURS).withColumns(arrays)


def _with_grid(packed_df: DataFrame, steps: int) -> DataFrame:
    x_min = element_at("_xs", 1)
    x_max = element_at("_xs", -1)
    grid = transform(
        sequence(lit(0), lit(steps - 1)),
        lambda step: x_min + step * (x_max - x_min) / (steps - 1),
    )
    return packed_df.withColumn("_at", grid)


def _unpack_grid(
    fitted_df: DataFrame, series_cols: Sequence[str], **arrays: Column
) -> DataFrame:
    exploded_df = fitted_df.select("*", posexplode("_at").alias("step", "x"))
    values = [
        nanvl(get(array, "step"), lit(None)).alias(name)
        for name, array in arrays.items()
    ]
    return exploded_df.select(*series_cols, "step", "x", *values)


def _apply_per_series(kernel: Callable[..., np.ndarray], span: float) -> Column:
    """Apply ``kernel`` to batches of equal-length series in a pandas UDF, returning one array per series."""

    def apply_kernel(xs: pd.Series, ys: pd.Series, at: pd.Series) -> pd.Series:
        results = [None] * len(xs)
        for length, indices in xs.groupby(xs.map(len)).indices.items():
            batch_size = max(
                1,
                MAX_WEIGHTS_PER_BATCH
                // (length * max(length, len(at.iloc[indices[0]]))),
            )
            for start in range(0, len(indices), batch_size):
                batch_indices = indices[start : start + batch_size]
                batch_arrays = (
                    np.stack(column.to_numpy()[batch_indices])
                    for column in (xs, ys, at)
                )
                for index, values in zip(batch_indices, kernel(*batch_arrays, span)):
                    results[index] = values
        return pd.Series(results, dtype=object)

    return pandas_udf(apply_kernel, "array<double>")("_xs", "_ys", "_at")


def _smoother_matrix(xs: np.ndarray, at: np.ndarray, span: float) -> np.ndarray:
    """Return the weight of each point in each fit, indexed by series, position in ``at`` and point.

    The quadratic basis is orthogonalised under the tricube weights with two Gram-Schmidt passes. Unlike the
    normal equations, this stays accurate far from a tight cluster of points, as happens with an outlier year.
    """
    distances = np.abs(xs[:, None, :] - at[:, :, None])
    radius = np.sort(distances, axis=-1)[..., math.floor(xs.shape[1] * span) - 1, None]
    weights = np.clip(1 - (distances / radius) ** 3, 0, None) ** 3

    def inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("sap,sap,sap->sa", weights, left, right)[..., None]

    # Each polynomial is stored as (values at the data points, value at the evaluation point, squared norm).
    constant = np.ones_like(weights)
    polynomials = [(constant, constant[..., :1], inner_product(constant, constant))]
    centre = np.einsum("sap,sp->sa", weights, xs)[..., None] / polynomials[0][2]
    for _ in range(2):
        values, eval_value, _ = polynomials[-1]
        values, eval_value = values * (xs[:, None, :] - centre), eval_value * (
            at[..., None] - centre
        )
        for prev_values, prev_eval_value, squared_norm in polynomials * 2:
            projection = inner_product(values, prev_values) / squared_norm
            values, eval_value = (
                values - projection * prev_values,
                eval_value - projection * prev_eval_value,
            )
        polynomials.append((values, eval_value, inner_product(values, values)))
    return weights * sum(
        values * (eval_value / squared_norm)
        for values, eval_value, squared_norm in polynomials
    )


def _compute_fits(
    xs: np.ndarray, ys: np.ndarray, at: np.ndarray, span: float
) -> np.ndarray:
    return np.einsum("sap,sp->sa", _smoother_matrix(xs, at, span), ys)


def _compute_confidence_bands(
    xs: np.ndarray, ys: np.ndarray, at: np.ndarray, span: float
) -> np.ndarray:
    """Return each series' fitted values, standard errors and band half-widths, concatenated in that order."""
    residual_matrix = np.eye(xs.shape[1]) - _smoother_matrix(xs, xs, span)
    residual_gram = residual_matrix.transpose(0, 2, 1) @ residual_matrix
    dof = np.trace(residual_gram, axis1=1, axis2=2)
    residual_std, t_critical = np.full((2, len(xs), 1), np.nan)
    for index in np.flatnonzero(dof >= MIN_RESIDUAL_DOF):
        residual_std[index] = np.linalg.norm(
            residual_matrix[index] @ ys[index]
        ) / math.sqrt(dof[index])
        t_critical[index] = student_t_quantile(
            (1 + CONFIDENCE) / 2, dof[index] ** 2 / np.sum(residual_gram[index] ** 2)
        )
    smoother = _smoother_matrix(xs, at, span)
    std_errors = residual_std * np.linalg.norm(smoother, axis=-1)
    return np.hstack(
        [np.einsum("sap,sp->sa", smoother, ys), std_errors, std_errors * t_critical]
    )
