"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.exploration`."""

from halfstar.plans.common_sql import (
    ENRICHED_RATINGS,
    UNNEST_GENRES,
    RATINGS,
    SERIES_NAME,
    STAGE_KEYS,
    union_all,
)

_STATS = "count(*) AS reviews, avg(rating) AS mean_rating"
_BY_GENRE = f"(SELECT *, {UNNEST_GENRES} AS genre FROM {ENRICHED_RATINGS})"
_GROUPS = union_all(
    f"""
    SELECT '{dimension}' AS dimension, CAST({key} AS VARCHAR) AS value, row_number() OVER (ORDER BY {key}) AS position,
           {_STATS}
    FROM {_BY_GENRE if key == "genre" else ENRICHED_RATINGS} WHERE {key} IS NOT NULL GROUP BY {key}"""
    for dimension, key in {**STAGE_KEYS, "genre": "genre"}.items()
)

DATASET_PROFILE = f"""
    SELECT count(*) AS reviews, count(DISTINCT rating) AS rating_values, count(DISTINCT movie_id) AS movies,
           count(DISTINCT user_id) AS users, (SELECT count(DISTINCT [genre]) FROM {_BY_GENRE}) AS genres,
           count(DISTINCT [r.genres]) AS genre_combinations, count(DISTINCT release_year) AS release_years,
           count(DISTINCT [review_year]) AS review_years
    FROM {ENRICHED_RATINGS} r"""

RATING_DISTRIBUTION = f"""
    SELECT rating, count(*) AS reviews, count(*) / (SELECT count(*) FROM {RATINGS}) AS share,
           (SELECT avg(rating) FROM {RATINGS}) AS overall_mean
    FROM {RATINGS} GROUP BY rating"""

RATING_SUMMARY = f"""
    SELECT {_STATS}, quantile_cont(rating, 0.5) AS median_rating, min(rating) AS min_rating, max(rating) AS max_rating,
           avg(if(rating < 3, 1, 0)) AS share_low, avg(if(rating >= 3, 1, 0)) AS share_high,
           avg(if(rating = floor(rating), 1, 0)) AS share_whole, avg(if(rating <> floor(rating), 1, 0)) AS share_half
    FROM {RATINGS}"""

MOVIE_STATS = (
    f"SELECT movie_id, title, {_STATS} FROM {ENRICHED_RATINGS} GROUP BY movie_id, title"
)

BEST_AND_WORST_MOVIES = union_all(
    f"""
    SELECT '{side}' AS side, CAST(row_number() OVER (ORDER BY {order_by}) AS INTEGER) AS place, *
    FROM ({MOVIE_STATS}) QUALIFY place <= 5"""
    for side, order_by in (
        ("best", "mean_rating DESC, movie_id"),
        ("worst", "mean_rating, movie_id DESC"),
    )
)

SHRUNKEN_MOVIE_RANKING = f"""
    SELECT *, rank() OVER (ORDER BY round(mean_rating, 9) DESC) AS plain_rank,
           rank() OVER (ORDER BY round(shrunk_rating, 9) DESC) AS shrunk_rank
    FROM (
        SELECT movie_id, title, {_STATS},
               (sum(rating) + 5 * (SELECT avg(rating) FROM {RATINGS})) / (count(*) + 5) AS shrunk_rating
        FROM {ENRICHED_RATINGS} GROUP BY movie_id, title)"""

SEQUEL_RATINGS = f"""
    WITH in_series AS (SELECT *, {SERIES_NAME} AS series FROM {ENRICHED_RATINGS} WHERE series IS NOT NULL),
    opened AS (
        SELECT *, first_value(movie_id) OVER (PARTITION BY series ORDER BY release_year, movie_id) AS first_movie_id
        FROM in_series)
    SELECT series, count(DISTINCT movie_id) AS movies, first_movie_id,
           count(*) FILTER (movie_id = first_movie_id) AS first_reviews,
           avg(rating) FILTER (movie_id = first_movie_id) AS first_mean,
           count(*) FILTER (movie_id <> first_movie_id) AS sequel_reviews,
           avg(rating) FILTER (movie_id <> first_movie_id) AS sequel_mean
    FROM opened GROUP BY series, first_movie_id HAVING count(DISTINCT movie_id) > 1"""

USER_STATS = f"SELECT user_id, {_STATS} FROM {RATINGS} GROUP BY user_id"

GENRE_OVERVIEW = f"""
    SELECT genre, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, {_STATS}
    FROM {_BY_GENRE} GROUP BY genre"""

TOP_RATED_GENRES = f"""
    SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, genre NULLS LAST) AS INTEGER) AS place, *
    FROM ({GENRE_OVERVIEW}) QUALIFY place <= 10"""

GENRE_COMBINATION_STATS = f"""
    SELECT genres, count(DISTINCT movie_id) AS movies, {_STATS} FROM {ENRICHED_RATINGS} GROUP BY genres"""

RELEASE_YEAR_STATS = (
    f"SELECT release_year, {_STATS} FROM {ENRICHED_RATINGS} GROUP BY release_year"
)

REVIEW_TIME_STATS = union_all(
    f"""
    SELECT '{key}' AS dimension, {key} AS period, if('{key}' = 'review_week', {key} - 1, NULL) AS week_from_zero,
           {_STATS}
    FROM {ENRICHED_RATINGS} GROUP BY {key}"""
    for key in ("review_year", "review_week", "review_hour")
)

MACRO_MEANS = f"""
    SELECT dimension, count(*) AS group_count, avg(mean_rating) AS macro_mean,
           (SELECT avg(rating) FROM {RATINGS}) AS overall_mean
    FROM ({_GROUPS}) GROUP BY dimension"""

GROUP_EXTREMES = f"""
    SELECT dimension, extreme, value, reviews, mean_rating
    FROM (
        SELECT *, unnest(['fewest_reviews', 'most_reviews', 'lowest_mean', 'highest_mean']) AS extreme,
               unnest([reviews, -reviews, mean_rating, -mean_rating]) AS measure
        FROM ({_GROUPS}))
    QUALIFY row_number() OVER (PARTITION BY dimension, extreme ORDER BY measure, position) = 1"""
