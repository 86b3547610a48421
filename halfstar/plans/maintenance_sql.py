"""DuckDB reference queries for the first run of each job in :mod:`halfstar.plans.maintenance`."""

from halfstar.plans.common_sql import FEED_EVENTS, RATINGS, fit_ctes_sql, union_all
from halfstar.plans.ingest_sql import LATEST_MOVIES

UPSERT_CATALOGUE = f"""
    SELECT movie_id, coalesce(new.title, old.title) AS title, coalesce(new.genres, old.genres) AS genres,
           CASE WHEN old.movie_id IS NULL THEN 'inserted'
                WHEN new.movie_id IS NULL THEN 'unchanged'
                WHEN new.title IS DISTINCT FROM old.title OR new.genres IS DISTINCT FROM old.genres THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM movies old FULL JOIN ({LATEST_MOVIES}) new USING (movie_id)"""

_OLD_AND_NEW = f"""(
    SELECT user_id, movie_id, rating, false AS is_new FROM {RATINGS}
    UNION ALL
    SELECT user_id, movie_id, rating, true FROM {FEED_EVENTS})"""

REFRESH_EFFECTS = f"WITH {fit_ctes_sql(_OLD_AND_NEW, '[5]', 2)} " + union_all(
    f"""
    SELECT '{stage}' AS stage, key AS id, reviews, count(*) FILTER (is_new) AS new_reviews, effect
    FROM {stage}_fit JOIN training ON key = {stage}_id GROUP BY key, reviews, effect"""
    for stage in ("movie", "user")
)
