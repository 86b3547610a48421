"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.ingest`."""

_FIELDS = r"string_split(regexp_replace(line, '\r$', ''), '::')"

_CHECKED_RATING_LINES = rf"""(
    SELECT *, CASE
        WHEN fields = [''] THEN 'blank'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'user_id'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'movie_id'
        WHEN NOT regexp_full_match(fields[3], '[0-9]+(\.[05]0*)?') THEN 'rating'
        WHEN NOT coalesce(try_cast(fields[3] AS DOUBLE) BETWEEN 0.5 AND 5, false) THEN 'rating'
        WHEN NOT regexp_full_match(fields[4], '[0-9]{{1,10}}') THEN 'rated_at' END AS reason
    FROM (SELECT *, list_transform({_FIELDS}, lambda field: trim(field, ' ')) AS fields FROM rating_lines))"""

_MOVIE_LINES = f"""(
    SELECT line_no,
           if(regexp_full_match(trim(fields[1], ' '), '[0-9]{{1,18}}'),
              try_cast(fields[1] AS BIGINT), NULL) AS movie_id,
           coalesce(fields[2], '') AS title,
           coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT *, {_FIELDS} AS fields FROM movie_lines))"""

PARSED_RATINGS = f"""
    SELECT try_cast(fields[1] AS BIGINT) AS user_id, try_cast(fields[2] AS BIGINT) AS movie_id,
           try_cast(fields[3] AS DOUBLE) AS rating, try_cast(fields[4] AS BIGINT) AS rated_at
    FROM {_CHECKED_RATING_LINES} WHERE reason IS NULL"""

RATING_FILE_REJECTS = f"SELECT line_no, line, reason FROM {_CHECKED_RATING_LINES} WHERE reason IS NOT NULL"

PARSED_MOVIES = f"SELECT movie_id, title, genres FROM {_MOVIE_LINES}"

LATEST_MOVIES = f"""
    SELECT movie_id, title, genres FROM {_MOVIE_LINES} WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1"""

LOAD_RATED_MOVIES = (
    f"SELECT * FROM ({PARSED_RATINGS}) LEFT JOIN ({LATEST_MOVIES}) USING (movie_id)"
)
