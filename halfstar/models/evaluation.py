"""Model evaluation and lambda tuning on held-out data."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from halfstar.functions.sql import array_from_exprs, double
from halfstar.models.effects import EffectModel

# Errors within this tolerance are tied: such differences only reflect floating-point summation order.
TIE_TOLERANCE = 1e-13
LAMBDA_RESOLUTION = 0.05
LARGEST_LAMBDA = 100.0
EXTRAPOLATED_CANDIDATES = 7
CANDIDATES_PER_FIT = 25


def rmse(error: Column | str) -> Column:
    """Return the root mean squared error as an aggregate expression."""
    return sqrt(avg(F.pow(error, 2)))


def error_curves(
    model: EffectModel,
    df: DataFrame,
    stage_counts: Mapping[int, int],
    score: str = "rating",
    subsets: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rmse`` and ``fallback_rows`` per ``model`` and ``lambda`` in a single pass over ``df``.

    :param stage_counts: maps each model number to the number of fitted stages it uses.
    :param subsets: the values of the ``subset`` column, to compute separate curves for each.
    """
    metrics = []
    for model_number, num_stages in stage_counts.items():
        submodel = model.first_stages(num_stages)
        error = col(score) - expr(submodel.prediction_sql("_position", "_lambda"))
        fallbacks = count_if(isnotnull(score) & submodel.falls_back())
        metrics.append(
            struct(
                lit(model_number).alias("model"),
                rmse(error).alias("rmse"),
                fallbacks.alias("fallback_rows"),
            )
        )
    # A null placeholder row does not affect the metrics, but keeps every lambda in the result for empty input.
    group_cols = ["subset"] if subsets else []
    labels = [explode(lit(list(subsets))).alias(name) for name in group_cols]
    placeholder = df.sparkSession.range(1, numPartitions=1).select(labels)
    return (
        model.attach(df)
        .unionByName(placeholder, allowMissingColumns=True)
        .select(
            "*",
            posexplode(array_from_exprs(map(double, model.lambdas))).alias(
                "_position", "_lambda"
            ),
        )
        .groupBy(*group_cols, "_position")
        .agg(first("_lambda").alias("lambda"), array(metrics).alias("results"))
        .select(*group_cols, "lambda", inline("results"))
        .select(*group_cols, "model", "lambda", "rmse", "fallback_rows")
    )


def error_curve(model: EffectModel, df: DataFrame, score: str = "rating") -> DataFrame:
    """Compute the full model's ``rmse`` and ``fallback_rows`` at each of its lambdas, and flag the best lambda."""
    return mark_best(
        error_curves(model, df, {0: len(model.stages)}, score=score), "model"
    ).drop("model")


def mark_best(curves: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``is_best`` to flag each curve's lowest ``rmse``, breaking ties by the smallest ``lambda``."""
    window = Window.partitionBy(*group_cols)
    is_lowest = coalesce(
        col("rmse") <= F.min("rmse").over(window) + TIE_TOLERANCE, lit(True)
    )
    is_best = col("lambda") == F.min(when(col("_lowest"), col("lambda"))).over(window)
    return (
        curves.withColumn("_lowest", is_lowest)
        .withColumn("is_best", is_best)
        .drop("_lowest")
    )


def paired_gains(
    errors: DataFrame, pairs: Sequence[tuple[str, str]], cluster_col: str
) -> DataFrame:
    """Compute the RMSE ``gain`` (first minus second) and its ``std_error`` per 0-indexed ``pair`` of error columns.

    The errors of two models are highly correlated, so their paired difference is estimated far more precisely than
    either RMSE. Rows that share a ``cluster_col`` value, such as a user, aren't independent; the standard error is
    therefore cluster-robust, computed from per-cluster sums, and is null if there is only one cluster.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    cluster_sums = errors.groupBy(cluster_col).agg(
        count("*").cast("double").alias("_rows"),
        *(F.sum(col(name) * col(name)).alias(name) for name in columns)
    )
    size = col("_rows")
    total_rows = F.sum("_rows")
    num_clusters = count("*")

    def compare(baseline: str, candidate: str) -> Column:
        diff = col(baseline) - col(candidate)
        mean_diff = F.sum(diff) / total_rows
        sum_sq = (
            F.sum(diff * diff)
            - 2 * mean_diff * F.sum(diff * size)
            + mean_diff * mean_diff * F.sum(size * size)
        )
        diff_se = (
            sqrt(
                greatest(sum_sq, lit(0.0)) * try_divide(num_clusters, num_clusters - 1)
            )
            / total_rows
        )
        rmse_a, rmse_b = (
            sqrt(F.sum(name) / total_rows) for name in (baseline, candidate)
        )
        return struct(
            (rmse_a - rmse_b).alias("gain"),
            try_divide(diff_se, rmse_a + rmse_b).alias("std_error"),
        )

    results = cluster_sums.agg(
        array([compare(*pair) for pair in pairs]).alias("results")
    )
    return results.select(posexplode("results").alias("pair", "result")).select(
        "pair", "result.*"
    )


class RefinedLambda(NamedTuple):
    """The best grid lambda and the best overall lambda, each with its RMSE (``None`` if there are no test rows)."""

    grid_lambda: float
    grid_rmse: float | None
    best_lambda: float
    rmse: float | None


def refine_lambda(
    evaluate: Callable[[list[float]], Mapping[float, float | None]],
    grid: Sequence[float],
) -> RefinedLambda:
    """Search within and beyond a grid for a locally optimal lambda, to a precision of ``LAMBDA_RESOLUTION``.

    A fit costs about the same for one lambda as for many, so each call of ``evaluate`` tries a whole batch: first
    the grid and a few extrapolated values, then points around the current best. Two or three fits suffice.
    """

    def round_to_resolution(values: np.ndarray) -> set[float]:
        return {
            round(round(value / LAMBDA_RESOLUTION) * LAMBDA_RESOLUTION, 10)
            for value in values.tolist()
        }

    def select_best(lambdas: Sequence[float]) -> float:
        min_error = min(errors[lam] for lam in lambdas)
        return min(lam for lam in lambdas if errors[lam] <= min_error + TIE_TOLERANCE)

    extrapolated = round_to_resolution(
        np.geomspace(max(*grid, 1.0), LARGEST_LAMBDA, EXTRAPOLATED_CANDIDATES + 1)
    )
    errors = dict(evaluate(sorted({0.0, *grid, *extrapolated})))
    if None in errors.values():
        return RefinedLambda(min(grid), None, min(grid), None)
    while True:
        best = select_best(list(errors))
        low = max((lam for lam in errors if lam < best), default=best)
        high = min((lam for lam in errors if lam > best), default=best)
        neighbours = np.clip(
            [best - LAMBDA_RESOLUTION, best + LAMBDA_RESOLUTION], low, high
        )
        untried = (
            round_to_resolution(
                np.append(np.linspace(low, high, CANDIDATES_PER_FIT), neighbours)
            )
            - errors.keys()
        )
        if not untried:
            return RefinedLambda(
                select_best(grid), errors[select_best(grid)], best, errors[best]
            )
        errors.update(evaluate(sorted(untried)))
