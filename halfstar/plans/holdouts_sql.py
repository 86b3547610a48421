"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.holdouts` that do not use random sampling."""

from halfstar.plans.common_sql import RATINGS, valid_ratings_sql

QUARTILES = "quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])"

RATING_STRATA = f"""
    WITH edges AS (SELECT DISTINCT unnest(quartiles) AS edge FROM (SELECT {QUARTILES} AS quartiles FROM {RATINGS})),
    strata AS (
        SELECT CAST(row_number() OVER (ORDER BY edge) AS INTEGER) AS stratum, edge AS lower_edge,
               lead(edge, 1, edge) OVER (ORDER BY edge) AS upper_edge
        FROM edges QUALIFY upper_edge > lower_edge OR stratum = 1)
    SELECT stratum, lower_edge, upper_edge, count(rating) AS reviews, (count(rating) + 9) // 10 AS quota
    FROM strata LEFT JOIN {RATINGS} ON (rating > lower_edge OR stratum = 1) AND rating <= upper_edge
    GROUP BY stratum, lower_edge, upper_edge"""

RETURN_COLD_ROWS = f"""
    SELECT *, 'pool' AS subset FROM {RATINGS}
    UNION ALL
    SELECT *, if(movie_id IN (SELECT movie_id FROM {RATINGS}) AND user_id IN (SELECT user_id FROM {RATINGS}),
                 'validation', 'returned')
    FROM {valid_ratings_sql("quiz_ratings")}"""
