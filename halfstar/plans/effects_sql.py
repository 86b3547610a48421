"""DuckDB reference queries for the stagewise jobs in :mod:`halfstar.plans.effects`."""

from halfstar.plans.common_sql import ENRICHED_RATINGS, fit_ctes_sql, union_all

_FIT = fit_ctes_sql(ENRICHED_RATINGS, "[0, 5]", 7)
_EFFECT_COLUMNS = "reviews, min(effect) FILTER (lam = 0) AS effect_plain, min(effect) FILTER (lam = 5) AS effect_shrunk"

MOVIE_EFFECTS = f"WITH {_FIT} SELECT key AS movie_id, {_EFFECT_COLUMNS} FROM movie_fit GROUP BY key, reviews"

USER_EFFECTS = f"WITH {_FIT} SELECT key AS user_id, {_EFFECT_COLUMNS} FROM user_fit GROUP BY key, reviews"

GENRE_EFFECTS = f"WITH {_FIT} SELECT key AS genres, {_EFFECT_COLUMNS} FROM genres_fit GROUP BY key, reviews"

TIME_EFFECTS = f"WITH {_FIT} " + union_all(
    f"SELECT '{stage}' AS stage, key AS period, {_EFFECT_COLUMNS} FROM {stage}_fit GROUP BY key, reviews"
    for stage in ("release_year", "review_year", "review_week", "review_hour")
)

_EVENT_STAGES = ("item", "user", "type", "hour")
_EVENT_STEPS = ",\n".join(
    f"""left_{index + 1} AS (
        SELECT * REPLACE (residual - {stage}_effect AS residual)
        FROM (
            SELECT *, sum(residual) OVER alike / (count(*) OVER alike + 5) AS {stage}_effect
            FROM left_{index} WINDOW alike AS (PARTITION BY {stage}_key)))"""
    for index, stage in enumerate(_EVENT_STAGES)
)

EVENT_EFFECT_MODEL = f"""
    WITH parsed AS (SELECT *, if(json_valid(props), props, NULL) AS object FROM events WHERE isfinite(value)),
    left_0 AS (
        SELECT if(json_type(object, '$.k') IN ('BIGINT', 'UBIGINT'), try_cast(object ->> '$.k' AS BIGINT), NULL)
                   AS item_key,
               user_id AS user_key, event_type AS type_key, hour(ts) AS hour_key, value - avg(value) OVER () AS residual
        FROM parsed),
    {_EVENT_STEPS} """ + union_all(
    f"""
    SELECT '{stage}' AS stage, CAST({stage}_key AS VARCHAR) AS stage_key, count(*) AS row_count,
           min({stage}_effect) AS effect
    FROM left_4 GROUP BY {stage}_key""" for stage in _EVENT_STAGES
)
