"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.trends` that can be expressed in SQL."""

from halfstar.plans.common_sql import ENRICHED_RATINGS, RATINGS, union_all


def _local_quadratic_sql(relation: str, partition_keys: str) -> str:
    """Build SQL for the LOESS ``fit`` at each evaluation point, from rows of signed distance ``d`` and value ``y``.

    A least-squares quadratic is a weighted mean of the parabolas through every three points (Jacobi, 1841).
    This is slow, but avoids the precision loss of solving the normal equations.
    """
    return f"""
        WITH near AS (
            SELECT *, list_sort(list(abs(d)) OVER here)[count(*) OVER here * 3 // 4] AS h,
                   pow(1 - pow(abs(d) / h, 3), 3) AS w
            FROM {relation} WINDOW here AS (PARTITION BY {partition_keys})
            QUALIFY abs(d) < h AND count(*) OVER here >= 7),
        parabolas AS (
            SELECT {partition_keys}, a.w * b.w * c.w * pow((a.d - b.d) * (a.d - c.d) * (b.d - c.d), 2) AS weight,
                   a.y * b.d * c.d / ((a.d - b.d) * (a.d - c.d))
                   + b.y * a.d * c.d / ((b.d - a.d) * (b.d - c.d))
                   + c.y * a.d * b.d / ((c.d - a.d) * (c.d - b.d)) AS value_here
            FROM near a JOIN near b USING ({partition_keys}) JOIN near c USING ({partition_keys})
            WHERE a.d < b.d AND b.d < c.d)
        SELECT {partition_keys}, sum(weight * value_here) / sum(weight) AS fit FROM parabolas GROUP BY {partition_keys}"""


_MEMBERS = union_all(
    f"SELECT '{name}' AS dimension, count(*) AS reviews, avg(rating) AS mean_rating FROM {RATINGS} GROUP BY {name}_id"
    for name in ("movie", "user")
)

POPULARITY_RATING_BINS = f"""
    SELECT dimension, bin, min(if(w = 0, reviews, pow(10, bin * w))) AS centre_reviews, count(*) AS members,
           avg(mean_rating) AS mean_of_means
    FROM (
        SELECT *, (max(log10(reviews)) OVER alike - min(log10(reviews)) OVER alike) / 29 AS w,
               if(w = 0, 0, try_cast(ceil(round(log10(reviews) / w - 0.5, 9)) AS BIGINT)) AS bin
        FROM ({_MEMBERS}) WINDOW alike AS (PARTITION BY dimension))
    GROUP BY dimension, bin"""

REVIEW_COUNT_HISTOGRAMS = (
    f"SELECT dimension, bin, centre_reviews, members FROM ({POPULARITY_RATING_BINS})"
)

_TIME_POINTS = union_all(
    f"""
    SELECT '{key}' AS dimension, '{measure}' AS measure,
           {key} - {int(key == "review_week" and measure == "reviews")} AS period, CAST({expr} AS DOUBLE) AS y
    FROM {ENRICHED_RATINGS} WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key in ("release_year", "review_year", "review_week", "review_hour")
    for measure, expr in (("reviews", "count(*)"), ("mean_rating", "avg(rating)"))
)

TIME_TREND_CURVES = f"""
    WITH points AS ({_TIME_POINTS}),
    ends AS (
        SELECT dimension, measure, min(period) AS low, max(period) AS high FROM points GROUP BY dimension, measure),
    steps AS (SELECT *, CAST(unnest(range(80)) AS INTEGER) AS step FROM ends),
    pairs AS (
        SELECT *, low + step * (high - low) / 79 AS x, period - x AS d
        FROM steps JOIN points USING (dimension, measure))
    SELECT * FROM ({_local_quadratic_sql("pairs", "dimension, measure, step, x")})"""

MOVIE_RATING_TRENDS = f"""
    WITH points AS (
        SELECT movie_id, review_year, count(*) AS reviews, avg(rating) AS mean_rating
        FROM {ENRICHED_RATINGS} WHERE rated_at IS NOT NULL GROUP BY movie_id, review_year),
    pairs AS (
        SELECT here.*, other.review_year - here.review_year AS d, other.mean_rating AS y
        FROM points here JOIN points other USING (movie_id))
    SELECT movie_id, review_year, reviews, mean_rating, fit AS trend
    FROM ({_local_quadratic_sql("pairs", "movie_id, review_year, reviews, mean_rating")})"""
