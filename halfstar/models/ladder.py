"""Five nested movie rating models, each adding effects to the previous one.

1. the global mean
2. plus a movie effect
3. plus a user effect
4. plus an effect of the movie's whole genre combination
5. plus effects of the release year and of the review's year, week and hour

Each model's stages are a prefix of the next model's, so fitting the fifth fits them all.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lag, lit, row_number, when

from halfstar.functions.calendar import utc_hour, utc_week, utc_year
from halfstar.functions.catalogue import release_year
from halfstar.models.effects import EffectModel, Stage
from halfstar.models.evaluation import TIE_TOLERANCE, error_curves, mark_best
from halfstar.models.fitting import fit_effects

STAGES = (
    Stage("movie", "movie_id"),
    Stage("user", "user_id"),
    Stage("genres", "genres", block="catalogue"),
    Stage("release_year", "release_year", block="catalogue"),
    Stage("review_year", "rated_at", block="calendar", derive=utc_year),
    Stage("review_week", "rated_at", block="calendar", derive=utc_week),
    Stage("review_hour", "rated_at", block="calendar", derive=utc_hour),
)
STAGES_PER_MODEL = {1: 0, 2: 1, 3: 2, 4: 3, 5: 7}
MOVIE_MODEL = 2
USER_MODEL = 3
GENRE_MODEL = 4
FULL_MODEL = 5
MOVIE_AND_USER_STAGES = STAGES[: STAGES_PER_MODEL[USER_MODEL]]

# The study's fixed settings: leaderboard labels for the added predictors, the lambda grid (0 to 6) and the target RMSE.
PREDICTOR_LABELS = ("mu", "Movie", "User", "Genre", "Time")
LAMBDA_GRID = tuple(step * 0.25 for step in range(25))
TARGET_RMSE = 0.8649

DEFAULT_LAMBDA = 5.0


def movie_keys(movies: DataFrame) -> DataFrame:
    """Select the stage keys that come from the movie catalogue."""
    return movies.select("movie_id", "genres", release_year().alias("release_year"))


def fit_nested_models(
    ratings: DataFrame,
    movies: DataFrame | None,
    lambdas: Sequence[float],
    up_to: int = FULL_MODEL,
    lifetime: ExitStack | None = None,
) -> EffectModel:
    """Fit model number ``up_to`` and all models nested in it. ``movies`` is required for models 4 and above.

    The model stores the catalogue keys of its training movies, so it can score ratings without a catalogue join.

    :param lifetime: see :func:`halfstar.models.fitting.fit_effects`.
    """
    attributes = movie_keys(movies) if up_to >= GENRE_MODEL else None
    return fit_effects(
        ratings,
        STAGES[: STAGES_PER_MODEL[up_to]],
        lambdas,
        attributes=attributes,
        lifetime=lifetime,
    )


@contextmanager
def open_ladder(
    ratings: DataFrame,
    movies: DataFrame | None,
    lambdas: Sequence[float],
    up_to: int = FULL_MODEL,
) -> Iterator[EffectModel]:
    """Context manager form of :func:`fit_nested_models`. Run actions that read user effects inside the ``with`` block.

    The user effects, by far the largest table, are neither materialised nor shuffled: the rows to be scored are
    co-partitioned with them instead.
    """
    with ExitStack() as lifetime:
        yield fit_nested_models(ratings, movies, lambdas, up_to, lifetime)


def fit_movie_user_model(ratings: DataFrame, *lambdas: float) -> EffectModel:
    """Fit model 3, which is nearly as accurate as the full model and is the baseline for other work."""
    return fit_nested_models(ratings, None, lambdas, USER_MODEL)


def nested_model_curves(model: EffectModel, test: DataFrame) -> DataFrame:
    """Compute each model's test ``rmse`` at every fitted ``lambda``, with ``is_best`` flagging its best lambda."""
    curves = error_curves(model, test, STAGES_PER_MODEL)
    return mark_best(curves.drop("fallback_rows"), "model")


def build_leaderboard(curves: DataFrame) -> DataFrame:
    """Select the nine candidates: every model at lambda 0, and models 2 to 5 ``regularised`` at their tuned lambda."""
    model = col("model")
    regularised = col("regularised")
    is_candidate = when(regularised, col("is_best") & (model > 1)).otherwise(
        col("lambda") == 0
    )
    predictors = concat_ws(
        "+", F.slice(lit(list(PREDICTOR_LABELS)), 1, model), when(regularised, "Reg")
    )
    return (
        curves.withColumn("regularised", explode(lit([False, True])))
        .filter(is_candidate)
        .select(
            "model", "regularised", predictors.alias("predictors"), "lambda", "rmse"
        )
    )


def build_tuning_tables(curves: DataFrame) -> dict[str, DataFrame]:
    """Build a tuning run's outputs: the test leaderboard ('board') and 'tuning_curves' for models with a lambda."""
    return {
        "board": build_leaderboard(curves),
        "tuning_curves": curves.filter(col("model") > 1).drop("is_best"),
    }


def evaluate_leaderboard(
    model: EffectModel,
    leaderboard: DataFrame,
    validation: DataFrame,
    target_rmse: float = TARGET_RMSE,
) -> DataFrame:
    """Apply :func:`with_validation_errors`, evaluating only the leaderboard's lambdas without refitting or retuning."""
    return with_validation_errors(
        leaderboard,
        error_curves(
            model.at(get_leaderboard_lambdas(leaderboard)), validation, STAGES_PER_MODEL
        ),
        target_rmse,
    )


def with_validation_errors(
    leaderboard: DataFrame, errors: DataFrame, target_rmse: float = TARGET_RMSE
) -> DataFrame:
    """Return the leaderboard with each candidate's ``test_rmse`` and its ``validation_rmse`` from ``errors``.

    ``is_best`` flags the lowest validation error, preferring the simpler model on ties. Model 1 has no lambda.
    """
    errors = errors.select("model", "lambda", col("rmse").alias("validation_rmse"))
    validation_rmse = col("validation_rmse")
    leaderboard_window = Window.partitionBy()
    rank = row_number().over(
        leaderboard_window.orderBy("_behind", "model", "regularised")
    )
    return (
        leaderboard.join(errors, ["model", "lambda"])
        .withColumn(
            "_behind",
            validation_rmse
            > F.min(validation_rmse).over(leaderboard_window) + TIE_TOLERANCE,
        )
        .select(
            "model",
            "regularised",
            "predictors",
            when(col("model") > 1, col("lambda")).alias("lambda"),
            col("rmse").alias("test_rmse"),
            validation_rmse,
            (validation_rmse < target_rmse).alias("meets_goal"),
            (rank == 1).alias("is_best"),
        )
    )


def get_leaderboard_lambdas(leaderboard: DataFrame) -> list[float]:
    """Collect the distinct lambdas from the nine-row leaderboard, in ascending order."""
    return sorted({row["lambda"] for row in leaderboard.select("lambda").collect()})


def compute_rmse_gains(curves: DataFrame) -> DataFrame:
    """For models 2 to 5, compute the RMSE at lambda 0, its gain over the previous model, and the gain from tuning."""
    unregularised_rmse = col("rmse_plain")
    per_model = curves.groupBy("model").agg(
        F.min(when(col("lambda") == 0, col("rmse"))).alias("rmse_plain"),
        F.min("rmse").alias("rmse_tuned"),
    )
    return per_model.select(
        "model",
        unregularised_rmse,
        (
            lag(unregularised_rmse).over(Window.orderBy("model")) - unregularised_rmse
        ).alias("gain_model"),
        (unregularised_rmse - col("rmse_tuned")).alias("gain_regularisation"),
    ).filter(col("model") > 1)
