"""DuckDB reference queries for the results of :mod:`halfstar.streaming.jobs` once the entire feed is processed."""

from halfstar.plans.common_sql import (
    FEED_EVENTS,
    RATINGS,
    fit_ctes_sql,
    prediction_sum_sql,
    prediction,
    scored_rows_sql,
    union_all,
)

STREAM_INGEST_RATINGS = f"SELECT * FROM {FEED_EVENTS} LEFT JOIN movies USING (movie_id)"

STREAM_MOVIE_EFFECTS = f"""
    SELECT movie_id, count(*) AS reviews, avg(rating) AS mean_rating,
           sum(rating - (SELECT avg(rating) FROM {FEED_EVENTS})) / (count(*) + 5) AS effect
    FROM {FEED_EVENTS} GROUP BY movie_id"""

STREAM_HOURLY_ACTIVITY = f"""
    SELECT to_timestamp(rated_at // 3600 * 3600) AS hour_start, count(*) AS reviews, avg(rating) AS mean_rating,
           count(*) FILTER (epoch_us(received_at) - rated_at * 1000000 > 3600000000) AS late_reviews
    FROM {FEED_EVENTS} WHERE rated_at IS NOT NULL GROUP BY hour_start"""

STREAM_PREDICTION_ERRORS = f"""
    WITH {fit_ctes_sql(RATINGS, "[5]", 2)}
    SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day, count(*) AS reviews,
           count(*) FILTER ({prediction_sum_sql(2)} IS NULL) AS fallback_rows,
           sqrt(avg(pow(rating - {prediction(2)}, 2))) AS rmse, rmse < 0.8649 AS meets_goal
    FROM {scored_rows_sql(FEED_EVENTS, "[5]", 2)} GROUP BY received_day"""

STREAM_COLD_START_KEYS = union_all(
    f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS id, count(*) AS reviews,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM {FEED_EVENTS} ANTI JOIN {RATINGS} USING ({dimension}_id) GROUP BY {dimension}_id"""
    for dimension in ("user", "movie")
)

MERGE_RATING_FEED = f"""
    SELECT * FROM (
        SELECT *, CAST(NULL AS BIGINT) AS event_id FROM {RATINGS}
        UNION ALL
        SELECT user_id, movie_id, rating, rated_at, event_id FROM {FEED_EVENTS})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1"""
