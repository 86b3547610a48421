"""Jobs that return fitted effects (bias terms): each group's deviation from its expected rating.

``effect_plain`` comes from a fit without regularisation, ``effect_shrunk`` from one with ``lam`` in every stage.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from halfstar.functions.json import json_integer
from halfstar.functions.sql import double
from halfstar.models.converged import MAX_ITERATIONS, open_joint_fit
from halfstar.models.effects import EffectModel, Stage
from halfstar.models.fitting import fit_effects
from halfstar.models.ladder import (
    DEFAULT_LAMBDA,
    GENRE_MODEL,
    MOVIE_MODEL,
    USER_MODEL,
    fit_nested_models,
    open_ladder,
)
from halfstar.operators.summaries import labelled_union
from halfstar.plans.dimensions import TIME_DIMENSIONS
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import materialise, scratch_scope
from halfstar.sources.tables import (
    read_ratings_and_movies,
    read_table,
    read_valid_ratings,
)


def movie_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Estimate each rated movie's deviation from the global mean."""
    return _fit(spark, data_dir, lam, MOVIE_MODEL).effect_table(
        "movie", effect_plain=0, effect_shrunk=lam
    )


def user_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Estimate each user's rating bias after controlling for movie effects."""
    return _fit(spark, data_dir, lam, USER_MODEL).effect_table(
        "user", effect_plain=0, effect_shrunk=lam
    )


def genre_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Estimate the effect of each genre combination after controlling for movie and user effects."""
    return _fit(spark, data_dir, lam, GENRE_MODEL).effect_table(
        "genres", effect_plain=0, effect_shrunk=lam
    )


def time_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Estimate release year and review year, week and hour effects after controlling for movie, user and genre."""
    with open_ladder(*read_ratings_and_movies(spark, data_dir), [0, lam]) as model:
        return model.stacked_effects(
            TIME_DIMENSIONS, "period", "int", effect_plain=0, effect_shrunk=lam
        )


@scratch_scope()
def converged_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each movie's and user's ``level`` (mean plus effect), fitted jointly rather than stagewise.

    Writes the 'levels' table. The manifest records the iteration count, convergence status and error bound.
    If the fit does not converge within ``max_iterations``, the job fails and publishes nothing.
    """
    with open_joint_fit(
        read_valid_ratings(spark, data_dir), lam, max_iterations=max_iterations
    ) as fit:
        movies = fit.movies.withColumnRenamed("movie_id", "id")
        users = fit.users.withColumnRenamed("user_id", "id")
        levels = labelled_union({"movie": movies, "user": users}, "stage")
        levels = levels.selectExpr(
            "stage", "id", "reviews", f"{double(fit.mean)} + effect AS level"
        )
        metrics = {
            "mu": fit.mean,
            "iterations": fit.iterations,
            "settled": True,
            "error_bound": fit.error_bound,
        }
        folder = OutputFolder.for_job(spark, "converged_effects", output_dir)
        return folder.publish({"levels": levels}, **metrics).table("levels")


def fit_generic_effects(
    rows: DataFrame,
    score: str,
    keys: Mapping[str, Column],
    lam: float,
    few_valued: Sequence[str] = (),
) -> DataFrame:
    """Fit the effect model to any table, such as product or restaurant ratings, ignoring rows without a finite score.

    :param keys: mapping of stage name to key expression, in fitting order.
    :param few_valued: trailing stages whose keys have low combined cardinality; these are fitted in a single pass.
    """
    stages = [
        Stage(name, f"{name}_key", "few" if name in few_valued else None)
        for name in keys
    ]
    score_col = col(score).cast("double")
    valid_rows = rows.filter(F.abs(score_col) < float("inf"))
    training = valid_rows.select(
        score_col.alias("score"),
        *(keys[stage.name].alias(stage.key) for stage in stages),
    )
    model = fit_effects(materialise(training).frame, stages, [lam], score="score")
    effects = model.stacked_effects(list(keys), "stage_key", "string", effect=lam)
    return effects.withColumnRenamed("reviews", "row_count")


def event_effect_model(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Estimate the effects of item, user, event type and hour on event values in an activity log."""
    keys = {
        "item": json_integer("props", "k"),
        "user": col("user_id"),
        "type": col("event_type"),
        "hour": hour("ts"),
    }
    return fit_generic_effects(
        read_table(spark, data_dir, "events"),
        "value",
        keys,
        lam,
        few_valued=("type", "hour"),
    )


def _fit(spark: SparkSession, data_dir: str, lam: float, up_to: int) -> EffectModel:
    return fit_nested_models(*read_ratings_and_movies(spark, data_dir), [0, lam], up_to)
