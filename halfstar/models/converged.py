"""Joint fitting of movie and user effects, so that the result does not depend on fitting order.

The effects minimise the squared error plus an L2 penalty weighted by lambda. Given the movie effects, the optimal
user effects have a closed form. Substituting it leaves a linear system in the movie effects alone, which is solved
by preconditioned conjugate gradients; alternating least squares would take several times as many passes.

The system has positive row sums and no positive off-diagonal entries. Each effect's error is therefore bounded by
the largest ratio of absolute residual to row sum, which gives a rigorous stopping criterion.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit

from halfstar.functions.sql import double
from halfstar.models.matrix import RatingMatrix, UnsettledFitError, UserStep
from halfstar.operators.lookup import Lookup

log = logging.getLogger(__name__)

TOLERANCE = 2e-4
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class JointEffects:
    """``movies`` and ``users`` hold an id, ``reviews`` and an ``effect`` within ``error_bound`` of the optimum."""

    mean: float | None
    movies: DataFrame
    users: DataFrame
    iterations: int
    error_bound: float


def fit_joint_effects(
    ratings: DataFrame,
    lam: float,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> JointEffects:
    """Fit movie and user effects, iterating until each is provably within ``tolerance`` stars of the optimum.

    Raises :class:`UnsettledFitError` if the fit does not converge within ``max_iterations``.
    """
    with open_joint_fit(ratings, lam, tolerance, max_iterations) as fit:
        return replace(fit, users=Lookup.store(fit.users, "user_id").frame)


@contextmanager
def open_joint_fit(
    ratings: DataFrame,
    lam: float,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> Iterator[JointEffects]:
    """Context manager form of :func:`fit_joint_effects`. User effects are lazy; read them inside the ``with`` block."""
    if lam <= 0:
        raise ValueError("lambda must be above 0, or the effects are not unique")
    mean = ratings.agg(avg("rating")).first()[0]
    with RatingMatrix(
        ratings.selectExpr("user_id", "movie_id", f"rating - {double(mean)} AS value")
    ) as matrix:
        checkpoint = _initial_state(matrix, lam)
        state, previous_rho, iterations = checkpoint.frame, None, 0
        while True:
            rho, error_bound = state.selectExpr(
                "sum(residual * residual / diagonal)",
                "coalesce(max(abs(residual) / row_sum), 0)",
            ).first()
            log.info(
                "joint fit, iteration %d: every effect is within %.2g stars",
                iterations,
                error_bound,
            )
            if error_bound <= tolerance:
                break
            if iterations == max_iterations:
                raise UnsettledFitError(
                    f"after {iterations} iterations an effect may be off by {error_bound:.2g} stars"
                )
            beta = rho / previous_rho if previous_rho else 0.0
            state = state.withColumn(
                "direction", expr(f"residual / diagonal + {double(beta)} * direction")
            )
            previous_checkpoint, checkpoint = checkpoint, _with_matvec_product(
                matrix, state, lam
            )
            previous_checkpoint.discard()
            alpha = double(rho / checkpoint.metrics["curvature"])
            updates = {
                "effect": expr(f"effect + {alpha} * direction"),
                "residual": expr(f"residual - {alpha} * image"),
            }
            state, previous_rho = (
                checkpoint.frame.withColumns(updates).drop("image"),
                rho,
            )
            iterations += 1
        users = matrix.per_user(
            state.selectExpr("movie_id", "array(effect) AS vector"),
            _make_user_step(lam),
        )
        users = users.selectExpr(
            "user_id", "CAST(vector[0] AS bigint) AS reviews", "vector[1] AS effect"
        )
        yield JointEffects(
            mean,
            state.select("movie_id", "reviews", "effect"),
            users,
            iterations,
            error_bound,
        )


def _make_user_step(lam: float) -> UserStep:
    """Build the step that computes each user's rating count and optimal effect, given the movie effects."""
    return UserStep(
        lambda deviations, effects: _prepend_ones_column(deviations - effects),
        lambda sums: np.column_stack([sums[:, 0], sums[:, 1] / (sums[:, 0] + lam)]),
    )


def _prepend_ones_column(*columns: np.ndarray) -> np.ndarray:
    """Stack the columns after a leading column of ones, whose sum gives the row count."""
    return np.hstack([np.ones_like(columns[0]), *columns])


def _initial_state(matrix: RatingMatrix, lam: float) -> Lookup:
    """Build the per-movie solver state at zero effects: the system's residual, row sum and estimated diagonal."""

    def residuals_and_weights(
        deviations: np.ndarray, user_stats: np.ndarray
    ) -> np.ndarray:
        return _prepend_ones_column(
            deviations - user_stats[:, 1:], 1 / (user_stats[:, :1] + lam)
        )

    zero_effects = matrix.movies.withColumn("vector", array(lit(0.0)))
    movies = matrix.per_movie(
        zero_effects, _make_user_step(lam), residuals_and_weights, 3
    ).selectExpr(
        "movie_id",
        "CAST(sums[0] AS bigint) AS reviews",
        "sums[1] AS residual",
        f"{double(lam)} * (1 + sums[2]) AS row_sum",
        f"sums[0] + {double(lam)} - sums[2] AS diagonal",
    )
    return Lookup.store(
        movies.withColumns({"effect": lit(0.0), "direction": lit(0.0)}), "movie_id"
    )


def _with_matvec_product(matrix: RatingMatrix, state: DataFrame, lam: float) -> Lookup:
    """Add ``image``, the system matrix times ``direction``: the movie term minus the user-effect correction."""
    user_step = UserStep(
        lambda _, directions: _prepend_ones_column(directions),
        lambda sums: sums[:, 1:] / (sums[:, :1] + lam),
    )
    directions = state.selectExpr("movie_id", "array(direction) AS vector")
    user_correction = matrix.per_movie(
        directions, user_step, lambda _, user_terms: user_terms, 1
    )
    matvec = expr(f"(reviews + {double(lam)}) * direction - sums[0]")
    product = state.join(user_correction.hint("merge"), "movie_id").withColumn(
        "image", matvec
    )
    return Lookup.store(
        product.drop("sums"), "movie_id", curvature=expr("sum(direction * image)")
    )
