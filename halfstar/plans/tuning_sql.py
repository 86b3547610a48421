"""DuckDB reference queries for the grid search jobs in :mod:`halfstar.plans.tuning`."""

from halfstar.plans.common_sql import (
    ENRICHED_PROBE,
    ENRICHED_RATINGS,
    LAMBDA_GRID_SQL,
    PROBE,
    RATINGS,
    enriched_ratings_sql,
    fit_ctes_sql,
    prediction_sum_sql,
    prediction,
    scored_rows_sql,
    tuned_models_ctes,
    union_all,
    validation_leaderboard_sql,
)

_IS_BEST = 'row_number() OVER (ORDER BY round(rmse, 13), "lambda") = 1 AS is_best'
_TUNED_MODELS = tuned_models_ctes(ENRICHED_RATINGS, ENRICHED_PROBE)
_VALIDATION_LEADERBOARD = validation_leaderboard_sql(
    ENRICHED_RATINGS, ENRICHED_PROBE, enriched_ratings_sql("quiz_ratings")
)


def _tuning_curve_sql(depth: int) -> str:
    return f"""
        WITH {fit_ctes_sql(ENRICHED_RATINGS, LAMBDA_GRID_SQL, depth)}
        SELECT *, {_IS_BEST}
        FROM (
            SELECT lam AS "lambda", sqrt(avg(pow(rating - {prediction(depth)}, 2))) AS rmse,
                   count(*) FILTER ({prediction_sum_sql(depth)} IS NULL) AS fallback_rows
            FROM {scored_rows_sql(ENRICHED_PROBE, LAMBDA_GRID_SQL, depth)} GROUP BY lam)"""


def _fold_errors_sql(fold: int) -> str:
    in_fold = f"((CAST(user_id AS HUGEINT) + movie_id) % 5 + 5) % 5 = {fold}"
    return f"""
        WITH {fit_ctes_sql(f"(FROM {RATINGS} WHERE NOT {in_fold})", LAMBDA_GRID_SQL, 2)}
        SELECT lam, count(*) AS test_rows, sum(pow(rating - {prediction(2)}, 2)) AS squared_error
        FROM {scored_rows_sql(f"(FROM {RATINGS} WHERE {in_fold})", LAMBDA_GRID_SQL, 2)} GROUP BY lam"""


MEAN_MODEL_RMSE = f"""
    SELECT (SELECT count(*) FROM {RATINGS}) AS training_rows, (SELECT avg(rating) FROM {RATINGS}) AS mu,
           count(*) AS test_rows, sqrt(avg(pow(rating - (SELECT avg(rating) FROM {RATINGS}), 2))) AS rmse
    FROM {PROBE}"""

TUNE_MOVIE_MODEL = _tuning_curve_sql(1)

TUNE_USER_MODEL = _tuning_curve_sql(2)

TUNE_GENRE_MODEL = _tuning_curve_sql(3)

TUNE_TIME_MODEL = _tuning_curve_sql(7)

TUNING_CURVES = f"""
    WITH {_TUNED_MODELS}
    SELECT model, lam AS "lambda", rmse,
           row_number() OVER (PARTITION BY model ORDER BY round(rmse, 13), lam) = 1 AS is_best
    FROM curves WHERE model > 1"""

CROSS_VALIDATED_LAMBDA = f"""
    SELECT *, {_IS_BEST}
    FROM (
        SELECT lam AS "lambda", sqrt(sum(squared_error) / sum(test_rows)) AS rmse,
               min(sqrt(squared_error / test_rows)) AS min_fold_rmse,
               max(sqrt(squared_error / test_rows)) AS max_fold_rmse
        FROM ({union_all(map(_fold_errors_sql, range(5)))}) GROUP BY lam)"""

MODEL_GAINS = f"""
    WITH {_TUNED_MODELS}
    SELECT this.model, this.rmse AS rmse_plain, previous.rmse - this.rmse AS gain_model,
           this.rmse - (SELECT min(rmse) FROM curves WHERE curves.model = this.model) AS gain_regularisation
    FROM curves this JOIN curves previous ON previous.model = this.model - 1 AND previous.lam = this.lam
    WHERE this.lam = 0"""

TRAINING_BOARD = f'WITH {_TUNED_MODELS} SELECT model, regularised, predictors, lam AS "lambda", rmse FROM board'

VALIDATION_BOARD = f'SELECT model, regularised, "lambda", validation_rmse AS rmse, meets_goal FROM ({_VALIDATION_LEADERBOARD})'

BEST_MODEL = (
    f"SELECT * EXCLUDE (is_best) FROM ({_VALIDATION_LEADERBOARD}) WHERE is_best"
)
