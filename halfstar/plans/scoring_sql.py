"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.scoring`."""

from halfstar.plans.common_sql import (
    ENRICHED_PROBE,
    ENRICHED_RATINGS,
    MODEL_DEPTHS,
    PROBE,
    RATINGS,
    STAGE_KEYS,
    fit_ctes_sql,
    prediction_sum_sql,
    prediction,
    scored_rows_sql,
    tuned_models_ctes,
    union_all,
    with_periods_sql,
)

_ALL_EFFECTS = union_all(
    f"SELECT '{stage}' AS stage, CAST(key AS VARCHAR) AS stage_key, lam, reviews, effect FROM {stage}_fit"
    for stage in STAGE_KEYS
)

PUBLISH_TUNED_MODEL = f"""
    WITH {tuned_models_ctes(ENRICHED_RATINGS, ENRICHED_PROBE)},
    tuned AS (SELECT lam FROM board WHERE model = 5 AND regularised)
    SELECT stage, stage_key, lam AS "lambda", reviews, effect FROM ({_ALL_EFFECTS}) JOIN tuned USING (lam)
    UNION ALL
    SELECT 'mu', NULL, (SELECT lam FROM tuned), reviews, mu FROM overall"""

SCORE_WITH_SAVED_MODEL = f"""
    WITH {fit_ctes_sql(ENRICHED_RATINGS, "[5]", 7)}
    SELECT user_id, movie_id, rating, rated_at, {prediction(7)} AS prediction, {prediction_sum_sql(7)} IS NULL AS fell_back
    FROM {scored_rows_sql(with_periods_sql("(SELECT * FROM quiz_ratings LEFT JOIN movies USING (movie_id))"), "[5]", 7)}"""

LADDER_PREDICTIONS = f"""
    WITH {fit_ctes_sql(ENRICHED_RATINGS, "[5]", 7)}
    SELECT user_id, movie_id, rating, rated_at,
           {", ".join(f"{prediction(depth)} AS pred_{model}" for model, depth in MODEL_DEPTHS.items())}
    FROM {scored_rows_sql(ENRICHED_PROBE, "[5]", 7)}"""

SINGLE_GENRE_MODEL = f"""
    WITH {fit_ctes_sql(RATINGS, "[5]", 2)},
    memberships AS (
        SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
        WHERE genre <> ''),
    genre_fit AS (
        SELECT genre, sum(residual) / (count(*) + 5) AS effect FROM left_2 JOIN memberships USING (movie_id)
        GROUP BY genre),
    blends AS (
        SELECT movie_id, avg(coalesce(effect, 0)) AS blend FROM memberships LEFT JOIN genre_fit USING (genre)
        GROUP BY movie_id)
    SELECT user_id, movie_id, rating, rated_at,
           mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0) + coalesce(blend, 0) AS prediction
    FROM {scored_rows_sql(PROBE, "[5]", 2)} LEFT JOIN blends USING (movie_id)"""

TOP_UNSEEN_MOVIES = f"""
    WITH {fit_ctes_sql(RATINGS, "[5]", 2)},
    ranked AS (
        SELECT key AS movie_id, effect, row_number() OVER (ORDER BY round(effect, 9) DESC, key) - 1 AS position
        FROM movie_fit),
    offers AS (SELECT key AS user_id, effect AS user_effect, unnest(range(reviews + 5)) AS position FROM user_fit)
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY position) AS INTEGER) AS place, movie_id,
           (SELECT mu FROM overall) + effect + user_effect AS prediction
    FROM (SELECT * FROM offers JOIN ranked USING (position)) ANTI JOIN training USING (user_id, movie_id)
    QUALIFY place <= 5"""
