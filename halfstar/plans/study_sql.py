"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.study`."""

from halfstar.plans.common_sql import (
    UNNEST_GENRES,
    union_all,
    validation_leaderboard_sql,
    with_periods_sql,
)
from halfstar.plans.holdouts_sql import QUARTILES
from halfstar.plans.ingest_sql import LOAD_RATED_MOVIES


def _stratified_sample_sql(relation: str, salt: int) -> str:
    """Build SQL that flags the 10% of rows with the smallest hashes in each stratum as ``drawn``."""
    return f"""
        SELECT * EXCLUDE (edges, stratum),
               row_number() OVER (
                   PARTITION BY stratum ORDER BY md5(concat_ws('|', {salt}, user_id, movie_id, rated_at)), rating
               ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
        FROM (
            SELECT *, len(list_filter(edges[2:], lambda edge: rating > edge)) AS stratum
            FROM (SELECT *, (SELECT list_sort(list_distinct({QUARTILES})) FROM {relation}) AS edges FROM {relation}))"""


def _subset_sql(*subsets: str) -> str:
    return with_periods_sql(f"(SELECT * FROM sets WHERE subset IN {list(subsets)})")


PREPARE_STUDY_SETS = f"""
    WITH loaded AS MATERIALIZED ({LOAD_RATED_MOVIES}),
    first_draw AS MATERIALIZED ({_stratified_sample_sql("loaded", 1)}),
    guarded AS (
        SELECT * EXCLUDE (drawn),
               drawn AND movie_id IN (SELECT movie_id FROM first_draw WHERE NOT drawn)
                     AND user_id IN (SELECT user_id FROM first_draw WHERE NOT drawn) AS validates
        FROM first_draw),
    pool AS MATERIALIZED (SELECT * EXCLUDE (validates) FROM guarded WHERE NOT validates)
    SELECT * EXCLUDE (drawn), if(drawn, 'test', 'training') AS subset FROM ({_stratified_sample_sql("pool", 2)})
    UNION ALL
    SELECT * EXCLUDE (validates), 'validation' FROM guarded WHERE validates"""

_SPLITS_CTE = f"sets AS MATERIALIZED ({PREPARE_STUDY_SETS})"
_REPORT_VALUES = {
    "rating": "printf('%.1f', rating)",
    "movie": "movie_id",
    "user": "user_id",
    "genre": UNNEST_GENRES,
    "release_year": "release_year",
    "review_year": "review_year",
    "review_week": "review_week",
    "review_hour": "review_hour",
}

EXPLORATION_REPORT = f"WITH {_SPLITS_CTE} " + union_all(f"""
    SELECT '{dimension}' AS dimension, value, count(*) AS reviews, avg(rating) AS mean_rating
    FROM (
        SELECT CAST({expr} AS VARCHAR) AS value, rating
        FROM {_subset_sql("training") if dimension == "review_hour" else _subset_sql("training", "test")})
    GROUP BY value""" for dimension, expr in _REPORT_VALUES.items())

FULL_STUDY = f"""
    WITH {_SPLITS_CTE} SELECT * FROM ({validation_leaderboard_sql(_subset_sql("training"), _subset_sql("test"), _subset_sql("validation"))})"""
