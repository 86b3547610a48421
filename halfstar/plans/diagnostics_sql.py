"""DuckDB reference queries for the exact jobs in :mod:`halfstar.plans.diagnostics`."""

from halfstar.plans.common_sql import (
    ENRICHED_PROBE,
    ENRICHED_RATINGS,
    UNNEST_GENRES,
    LAMBDA_GRID_SQL,
    MODEL_DEPTHS,
    PROBE,
    RATINGS,
    SERIES_NAME,
    fit_ctes_sql,
    prediction,
    scored_rows_sql,
    tuned_models_ctes,
    union_all,
)

_ERRORS = f"""
    {fit_ctes_sql(RATINGS, "[0, 5]", 2)},
    errors AS (SELECT *, rating - {prediction(2)} AS error FROM {scored_rows_sql(ENRICHED_PROBE, "[0, 5]", 2)})"""


def _support_bucket_sql(dimension: str) -> str:
    return f"coalesce(CAST(pow(2, floor(log2({dimension}_reviews + 0.5))) AS BIGINT), 0) AS support_from"


def _rmse_gain_sql(model: int, compared_with: str, baseline: int, lam: str) -> str:
    baseline_sse, model_sse = (
        f"sum(pow(rating - {prediction(MODEL_DEPTHS[m])}, 2))"
        for m in (baseline, model)
    )
    return f"""
        SELECT {model} AS model, '{compared_with}' AS compared_with,
               sqrt(sum(before) / sum(n)) - sqrt(sum(after) / sum(n)) AS gain,
               sqrt(count(*) * var_samp(before - after - n * mean_drop)) / sum(n)
                   / (sqrt(sum(before) / sum(n)) + sqrt(sum(after) / sum(n))) AS std_error,
               gain > 1.96 * std_error AS is_clear
        FROM (
            SELECT *, sum(before - after) OVER () / sum(n) OVER () AS mean_drop
            FROM (
                SELECT count(*) FILTER (lam = 0) AS n, {baseline_sse} FILTER (lam = 0) AS before,
                       {model_sse} FILTER (lam = {lam}) AS after
                FROM probe GROUP BY user_id))"""


ERRORS_BY_SUPPORT = f"WITH {_ERRORS} " + union_all(f"""
    SELECT '{dimension}' AS dimension, {_support_bucket_sql(dimension)},
           count(*) FILTER (lam = 0) AS reviews,
           sqrt(avg(error * error) FILTER (lam = 0)) AS rmse_plain,
           sqrt(avg(error * error) FILTER (lam = 5)) AS rmse_shrunk
    FROM errors GROUP BY support_from""" for dimension in ("movie", "user"))

ERRORS_BY_GENRE = f"""
    WITH {_ERRORS}
    SELECT genre, count(*) AS reviews, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
    FROM (SELECT error, {UNNEST_GENRES} AS genre FROM errors WHERE lam = 5) GROUP BY genre"""

COLD_START_COST = f"""
    WITH {_ERRORS}
    SELECT CASE WHEN movie_effect IS NULL THEN if(user_effect IS NULL, 'both_new', 'new_movie')
                ELSE if(user_effect IS NULL, 'new_user', 'known') END AS coverage,
           count(*) AS reviews, sqrt(avg(error * error)) AS rmse_fallback,
           sqrt(avg(pow(rating - mu - coalesce(movie_effect, 0) - coalesce(user_effect, 0), 2))) AS rmse_partial
    FROM errors WHERE lam = 5 GROUP BY coverage"""

ABSOLUTE_ERRORS = (
    f"WITH {_ERRORS} SELECT abs(error) AS abs_error FROM errors WHERE lam = 5"
)

YEARLY_BACKTEST = f"""
    WITH dated AS (SELECT user_id, movie_id, rating, review_year FROM {ENRICHED_RATINGS} WHERE rated_at IS NOT NULL),
    history AS (
        SELECT years.review_year, user_id, movie_id, rating
        FROM (SELECT DISTINCT review_year FROM dated) years JOIN dated ON dated.review_year < years.review_year),
    overall AS (SELECT review_year, count(*) AS training_rows, avg(rating) AS mu FROM history GROUP BY review_year),
    movie_fit AS (
        SELECT review_year, movie_id, sum(rating - mu) / (count(*) + 5) AS movie_effect
        FROM history JOIN overall USING (review_year) GROUP BY review_year, movie_id),
    user_fit AS (
        SELECT review_year, user_id, sum(rating - mu - movie_effect) / (count(*) + 5) AS user_effect
        FROM history JOIN overall USING (review_year) JOIN movie_fit USING (review_year, movie_id)
        GROUP BY review_year, user_id)
    SELECT review_year, training_rows, count(*) AS test_rows,
           count(*) FILTER (movie_effect + user_effect IS NULL) AS fallback_rows,
           sqrt(avg(pow(rating - {prediction(2)}, 2))) AS rmse
    FROM dated JOIN overall USING (review_year)
         LEFT JOIN movie_fit USING (review_year, movie_id) LEFT JOIN user_fit USING (review_year, user_id)
    GROUP BY review_year, training_rows"""

_TUNED_LAMBDA = "(SELECT board.lam FROM board WHERE regularised AND board.model = {})"

GAIN_SIGNIFICANCE = f"""
    WITH {tuned_models_ctes(ENRICHED_RATINGS, ENRICHED_PROBE)},
    probe AS MATERIALIZED {scored_rows_sql(ENRICHED_PROBE, LAMBDA_GRID_SQL, 7)}
    {union_all(_rmse_gain_sql(model, "previous_model", model - 1, "0") for model in range(2, 6))}
    UNION ALL
    {union_all(_rmse_gain_sql(model, "unregularised", model, _TUNED_LAMBDA.format(model)) for model in range(2, 6))}"""

SERIES_EFFECT_GAIN = f"""
    WITH {fit_ctes_sql(RATINGS, "[5]", 2)},
    parts AS (
        SELECT movie_id, {SERIES_NAME} AS series FROM movies WHERE series IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY series) > 1),
    by_series AS (
        SELECT own.movie_id, sum(residual) / (count(*) + 5) AS of_series
        FROM parts own JOIN parts other ON own.series = other.series AND own.movie_id <> other.movie_id
             JOIN left_0 ON left_0.movie_id = other.movie_id
        GROUP BY own.movie_id),
    by_movie AS (
        SELECT movie_id, sum(residual - coalesce(of_series, 0)) / (count(*) + 5) AS of_movie
        FROM left_0 LEFT JOIN by_series USING (movie_id) GROUP BY movie_id)
    SELECT series IS NOT NULL AS in_series, {_support_bucket_sql("movie")}, count(*) AS reviews,
           sqrt(avg(pow(rating - mu - coalesce(movie_effect, 0) - coalesce(user_effect, 0), 2))) AS rmse_without_series,
           sqrt(avg(pow(rating - mu - coalesce(of_series, 0) - coalesce(of_movie, 0) - coalesce(user_effect, 0), 2)))
               AS rmse_with_series
    FROM {scored_rows_sql(PROBE, "[5]", 2)} LEFT JOIN parts USING (movie_id)
         LEFT JOIN by_series USING (movie_id) LEFT JOIN by_movie USING (movie_id)
    GROUP BY in_series, support_from"""
