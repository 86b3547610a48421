"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

The statements follow the definitions step by step and take none of the jobs' shortcuts, so that agreement
between the two means something. They expect each table as a view of the same name.
"""

VALID_RATING_PREDICATE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
RELEASE_YEAR = "try_cast(regexp_extract(title, '(?s)([0-9]{4}).$', 1) AS INTEGER)"
SERIES_NAME = r"""if(regexp_matches(title, ' \([0-9]{4}\)$'),
    regexp_replace(split_part(left(title, -7), ': ', 1), ' ([2-9]|II|III|IV)$', ''), NULL)"""
REVIEW_TIME = "make_timestamp(rated_at * 1000000)"
UNNEST_GENRES = "unnest(coalesce(string_split(genres, '|'), [NULL]))"
LAMBDA_GRID_SQL = "list_transform(range(25), lambda step: step / 4)"
STAGE_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "release_year": "release_year",
    "review_year": "review_year",
    "review_week": "review_week",
    "review_hour": "review_hour",
}
MODEL_DEPTHS = {1: 0, 2: 1, 3: 2, 4: 3, 5: 7}


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def valid_ratings_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE {VALID_RATING_PREDICATE})"


def with_periods_sql(rows: str) -> str:
    """Rows that have a title, with their four time keys."""
    return f"""(
        SELECT *, {RELEASE_YEAR} AS release_year,
               CAST(year({REVIEW_TIME}) AS INTEGER) AS review_year,
               CAST((dayofyear({REVIEW_TIME}) + 6) // 7 AS INTEGER) AS review_week,
               CAST(hour({REVIEW_TIME}) AS INTEGER) AS review_hour
        FROM {rows})"""


def enriched_ratings_sql(table: str) -> str:
    """A table's valid ratings with title, genres and time keys."""
    return with_periods_sql(
        f"(SELECT * FROM {valid_ratings_sql(table)} LEFT JOIN movies USING (movie_id))"
    )


def fit_ctes_sql(training: str, lambdas: str, depth: int) -> str:
    """Common table expressions: ``overall`` (mu) and, per stage, ``<stage>_fit`` (lam, key, reviews, effect)."""
    steps = [
        f"training AS (SELECT * FROM {training})",
        "overall AS (SELECT count(*) AS reviews, avg(rating) AS mu FROM training)",
        f"""left_0 AS (
            SELECT *, CAST(unnest({lambdas}) AS DOUBLE) AS lam, rating - (SELECT mu FROM overall) AS residual
            FROM training)""",
    ]
    for number, (stage, key) in enumerate(list(STAGE_KEYS.items())[:depth]):
        steps.append(f"""{stage}_fit AS (
            SELECT lam, {key} AS key, count(*) AS reviews, sum(residual) / (count(*) + lam) AS effect
            FROM left_{number} GROUP BY lam, {key})""")
        steps.append(
            f"""left_{number + 1} AS (
            SELECT r.* REPLACE (r.residual - f.effect AS residual)
            FROM left_{number} r JOIN {stage}_fit f ON r.lam = f.lam AND r.{key} IS NOT DISTINCT FROM f.key)"""
        )
    return ",\n".join(steps)


def scored_rows_sql(rows: str, lambdas: str, depth: int) -> str:
    """The rows once per lambda, with ``mu`` and each stage's ``<stage>_effect`` and ``<stage>_reviews``."""
    stages = list(STAGE_KEYS.items())[:depth]
    columns = "".join(
        f", {s}_fit.effect AS {s}_effect, {s}_fit.reviews AS {s}_reviews"
        for s, _ in stages
    )
    joins = "".join(
        f" LEFT JOIN {s}_fit ON r.lam = {s}_fit.lam AND r.{key} IS NOT DISTINCT FROM {s}_fit.key"
        for s, key in stages
    )
    return f"""(
        SELECT r.*, (SELECT mu FROM overall) AS mu {columns}
        FROM (SELECT *, CAST(unnest({lambdas}) AS DOUBLE) AS lam FROM {rows}) r {joins})"""


def prediction_sum_sql(depth: int) -> str:
    """The mean plus the first effects of a scored row; null if one is missing."""
    return " + ".join(
        ["mu", *(f"{stage}_effect" for stage in list(STAGE_KEYS)[:depth])]
    )


def prediction(depth: int) -> str:
    return f"coalesce({prediction_sum_sql(depth)}, mu)"


def model_errors_sql(rows: str) -> str:
    """``rmse`` per ``model`` and ``lam`` of the grid."""
    errors = ", ".join(
        f"sqrt(avg(pow(rating - {prediction(depth)}, 2)))"
        for depth in MODEL_DEPTHS.values()
    )
    return f"""(
        SELECT unnest({list(MODEL_DEPTHS)}) AS model, lam, unnest(errors) AS rmse
        FROM (SELECT lam, [{errors}] AS errors FROM {scored_rows_sql(rows, LAMBDA_GRID_SQL, 7)} GROUP BY lam))"""


def tuned_models_ctes(training: str, test: str) -> str:
    """Common table expressions: :func:`fitted`, the test error ``curves``, and the nine-row ``board``."""
    return f"""{fit_ctes_sql(training, LAMBDA_GRID_SQL, 7)},
        curves AS (SELECT * FROM {model_errors_sql(test)}),
        contenders AS (
            SELECT *, false AS regularised FROM curves WHERE lam = 0
            UNION ALL
            SELECT *, true FROM curves WHERE model > 1
            QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(rmse, 13), lam) = 1),
        board AS (
            SELECT model, regularised,
                   ['mu', 'mu+Movie', 'mu+Movie+User', 'mu+Movie+User+Genre', 'mu+Movie+User+Genre+Time'][model]
                       || if(regularised, '+Reg', '') AS predictors,
                   lam, rmse
            FROM contenders)"""


def validation_leaderboard_sql(training: str, test: str, validation: str) -> str:
    return f"""
        WITH {tuned_models_ctes(training, test)}
        SELECT model, regularised, predictors, if(model > 1, lam, NULL) AS "lambda",
               board.rmse AS test_rmse, v.rmse AS validation_rmse, v.rmse < 0.8649 AS meets_goal,
               row_number() OVER (ORDER BY round(v.rmse, 13), model, regularised) = 1 AS is_best
        FROM board JOIN {model_errors_sql(validation)} v USING (model, lam)"""


RATINGS = valid_ratings_sql("ratings")
PROBE = valid_ratings_sql("probe_ratings")
ENRICHED_RATINGS = enriched_ratings_sql("ratings")
ENRICHED_PROBE = enriched_ratings_sql("probe_ratings")
FEED_EVENTS = f"(SELECT DISTINCT * FROM rating_feed WHERE {VALID_RATING_PREDICATE})"
