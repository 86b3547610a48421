"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.features`."""

from halfstar.plans.common_sql import ENRICHED_RATINGS, UNNEST_GENRES, with_periods_sql

RATING_FEATURES = f"SELECT * FROM {with_periods_sql('(SELECT * FROM ratings LEFT JOIN movies USING (movie_id))')}"

RATINGS_BY_SINGLE_GENRE = f"SELECT user_id, movie_id, rating, rated_at, {UNNEST_GENRES} AS genre FROM {ENRICHED_RATINGS}"
