"""MLlib estimators stacked on the movie and user effects.

High-cardinality ids are not useful features for a regression or a random forest, but their effects and review counts
are. Train estimators on rows held out from fitting the effects; otherwise the effects leak each row's own rating.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, coalesce, col, exp, expr, lit, log1p

from halfstar.functions.calendar import REVIEW_PERIODS, review_periods
from halfstar.functions.catalogue import distinct_genres, release_year
from halfstar.functions.sql import double
from halfstar.models.effects import EffectModel
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import estimate_num_partitions
from halfstar.sources.scratch import materialise

EFFECT_FEATURES = ("movie_effect", "user_effect", "movie_support", "user_support")
CONTEXT_FEATURES = ("genres_effect", "genre_count", "release_year", *REVIEW_PERIODS)
FOREST_FEATURES = ("baseline", *EFFECT_FEATURES, *CONTEXT_FEATURES)
# Sentinel below every valid count and period, so that a single tree split isolates missing values.
UNKNOWN_VALUE = -1
# tol and maxIter apply only when collinear features make MLlib fall back from a direct solve to an iterative one.
LINEAR_SOLVER = {"solver": "normal", "tol": 1e-14, "maxIter": 200}
# Newton's method converges quadratically, so after a step this small the coefficients are effectively exact.
LOGISTIC_SOLVER = {"family": "binomial", "tol": 1e-6, "maxIter": 25}


@dataclass(frozen=True)
class LinearFit:
    """A fitted intercept and per-feature coefficients. With separable classes there is no optimum to converge to."""

    intercept: float | None
    coefficients: dict[str, float]
    iterations: int
    converged: bool

    @property
    def terms(self) -> dict[str, float | None]:
        return {"intercept": self.intercept, **self.coefficients}

    def value(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        products = (
            f"{double(weight)} * {feature}"
            for feature, weight in self.coefficients.items()
        )
        return expr(" + ".join([double(self.intercept), *products]))

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + exp(-self.value()))


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees are shallow because the baseline's residuals are mostly noise."""

    trees: int = 20
    depth: int = 6
    min_leaf_rows: int = 30
    seed: int = 1


def with_effect_features(df: DataFrame, model: EffectModel, lam: float) -> DataFrame:
    """Add ``EFFECT_FEATURES`` and the additive ``baseline``. Unknown ids get an effect and a count of 0."""
    return model.attach(df).withColumns(_effect_features(model, lam))


def movie_context(movies: DataFrame, model: EffectModel, lam: float) -> Lookup:
    """Build a lookup of release year, genre count and genres effect for every catalogue movie, rated or not."""
    rated = model.effect_table("movie", effect=lam).join(movies, "movie_id")
    genres_effect = F.sum(col("reviews") * col("effect")) / (F.sum("reviews") + lam)
    genres_lookup = Lookup.store(
        rated.groupBy("genres").agg(genres_effect.alias("genres_effect")), "genres"
    )
    movie_features = attach(movies, genres_lookup).select(
        "movie_id",
        "genres_effect",
        array_size(distinct_genres()).alias("genre_count"),
        release_year().alias("release_year"),
    )
    return Lookup.store(movie_features, "movie_id")


def with_forest_features(
    df: DataFrame, model: EffectModel, context: Lookup, lam: float
) -> DataFrame:
    """Add ``FOREST_FEATURES``, filling missing values with defaults."""
    features = {**_effect_features(model, lam), **review_periods()}
    defaults = {**dict.fromkeys(CONTEXT_FEATURES, UNKNOWN_VALUE), "genres_effect": 0.0}
    return model.attach(df, context).withColumns(features).fillna(defaults)


def fit_linear(
    df: DataFrame, label: Column, features: Sequence[str] = EFFECT_FEATURES
) -> LinearFit:
    """Fit an unregularised least squares regression."""
    return _fit_regression(
        LinearRegression(**LINEAR_SOLVER), df, label, features, link=lambda mean: mean
    )


def fit_logistic(
    df: DataFrame, label: Column, features: Sequence[str] = EFFECT_FEATURES
) -> LinearFit:
    """Fit an unregularised logistic regression. With few features, Newton's method needs the fewest passes."""
    return _fit_regression(
        GeneralizedLinearRegression(**LOGISTIC_SOLVER),
        df,
        label,
        features,
        link=_log_odds,
    )


def fit_forest(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel | None:
    """Fit a random forest that predicts a ``correction`` to the baseline. Return None if there is no training data.

    Training on residuals saves the trees from approximating the additive baseline with many small splits.
    """
    train_data = materialise(
        df.select(*FOREST_FEATURES, expr("rating - baseline AS label")).dropna()
    )
    if not train_data.metrics["rows"]:
        return None
    forest = RandomForestRegressor(
        predictionCol="correction",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    # Training costs far more per row than reading, so file size is a poor guide to the partition count.
    train_df = train_data.frame.repartition(
        estimate_num_partitions(df.sparkSession, train_data.metrics["rows"])
    )
    return Pipeline(stages=[_build_assembler(FOREST_FEATURES), forest]).fit(train_df)


def _effect_features(model: EffectModel, lam: float) -> dict[str, Column]:
    features = {"baseline": model.partial_prediction(lam)}
    for entity in ("movie", "user"):
        features[f"{entity}_effect"] = coalesce(model.effect(entity, lam), lit(0.0))
        features[f"{entity}_support"] = log1p(
            coalesce(model.stage(entity).stage.reviews, lit(0))
        )
    return features


def _fit_regression(
    estimator: Estimator,
    df: DataFrame,
    label: Column,
    features: Sequence[str],
    link: Callable[[float | None], float | None],
) -> LinearFit:
    """Fit on non-constant features. With none, or a constant label, the intercept is ``link`` of the label mean."""
    varies = {name: F.min(name) < F.max(name) for name in (*features, "label")}
    train_data = materialise(
        df.select(*features, label.cast("double").alias("label")),
        _mean=avg("label"),
        **varies,
    )
    varying_features = [name for name in features if train_data.metrics[name]]
    intercept = link(train_data.metrics["_mean"])
    coefficients = dict.fromkeys(features, 0.0)
    iterations = 0
    if varying_features and train_data.metrics["label"]:
        model = estimator.fit(
            _build_assembler(varying_features).transform(train_data.frame)
        )
        intercept = model.intercept
        summary = model.summary
        iterations = (
            summary.totalIterations
            if isinstance(estimator, LinearRegression)
            else summary.numIterations
        )
        coefficients.update(
            zip(varying_features, model.coefficients.toArray().tolist())
        )
    train_data.discard()
    return LinearFit(
        intercept,
        coefficients,
        iterations,
        converged=iterations < estimator.getMaxIter(),
    )


def _log_odds(share: float | None) -> float:
    """Return the logit of ``share``, treating None as 0.5 and clipping 0 and 1 to keep the result finite."""
    share = 0.5 if share is None else min(max(share, 1e-9), 1 - 1e-9)
    return math.log(share / (1 - share))


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")
