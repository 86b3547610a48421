"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.audits`."""

from halfstar.plans.common_sql import (
    VALID_RATING_PREDICATE,
    RATINGS,
    RELEASE_YEAR,
    union_all,
    valid_ratings_sql,
)

_QUALITY_CHECK_COUNTS = {
    "all_rows": "count(*) FROM ratings",
    "null_rating": "count(*) FROM ratings WHERE rating IS NULL",
    "off_scale": f"count(*) FROM ratings WHERE NOT {VALID_RATING_PREDICATE}",
    "null_time": "count(*) FROM ratings WHERE rated_at IS NULL",
    "repeated_row": "count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) FROM ratings",
    "repeated_pair": "count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings",
    "unlisted_movie": "count(*) FROM ratings ANTI JOIN movies USING (movie_id)",
    "no_release_year": f"count(*) FROM ratings JOIN movies USING (movie_id) WHERE {RELEASE_YEAR} IS NULL",
    "no_genres": "count(*) FROM ratings JOIN movies USING (movie_id) WHERE genres IS NULL OR genres = ''",
}

RATING_QUALITY_AUDIT = union_all(
    f"SELECT '{name}' AS check_name, (SELECT {count_sql}) AS row_count"
    for name, count_sql in _QUALITY_CHECK_COUNTS.items()
)

HOLDOUT_LEAKAGE_AUDIT = union_all(
    f"""
    SELECT '{holdout}' AS holdout, count(*) AS reviews,
           count(*) FILTER (cold_movie) AS cold_movie_rows, count(*) FILTER (cold_user) AS cold_user_rows,
           count(*) FILTER (cold_movie OR cold_user) AS cold_rows,
           count(*) FILTER (leaked) AS leaked_rows, count(*) FILTER (shared) AS shared_rows
    FROM (
        SELECT movie_id NOT IN (SELECT movie_id FROM {RATINGS}) AS cold_movie,
               user_id NOT IN (SELECT user_id FROM {RATINGS}) AS cold_user,
               EXISTS (FROM {RATINGS} t WHERE t.user_id = h.user_id AND t.movie_id = h.movie_id) AS leaked,
               EXISTS (FROM {valid_ratings_sql(other_holdout)} o WHERE o.user_id = h.user_id AND o.movie_id = h.movie_id) AS shared
        FROM {valid_ratings_sql(holdout)} h)"""
    for holdout, other_holdout in (
        ("probe_ratings", "quiz_ratings"),
        ("quiz_ratings", "probe_ratings"),
    )
)
