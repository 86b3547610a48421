"""Regularised effect models: fitted state and prediction.

A model predicts the global mean plus one effect per stage. Stages are fitted in order, each on the residuals of
the earlier ones::

    effect(key) = sum over the key's rows of (score - mean - earlier effects) / (rows + lambda)

A model holds its effects for a whole grid of lambdas. See :mod:`halfstar.models.fitting` for how it is fitted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from halfstar.functions.sql import double
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.summaries import labelled_union


@dataclass(frozen=True)
class Stage:
    """A model stage with one effect per value of ``column``, or of ``derive(column)``, such as a timestamp's year.

    Consecutive stages with the same ``block`` are fitted in one pass over the rows. Use this for stages whose
    combined keys have low cardinality.
    """

    name: str
    column: str
    block: str | None = None
    derive: Callable[[Column], Column] | None = None

    @property
    def key(self) -> str:
        """The join key of the stage's lookup table."""
        return self.name if self.derive else self.column

    @property
    def reviews(self) -> str:
        """The name of the column holding each key's training row count."""
        return f"{self.name}_reviews"

    @property
    def effects(self) -> str:
        """The name of the array column holding a key's effect at each lambda."""
        return f"{self.name}_effects"

    def key_of_row(self) -> Column:
        """Return the expression that computes the join key from ``column``."""
        return (
            self.derive(col(self.column)).alias(self.key)
            if self.derive
            else col(self.column)
        )


@dataclass(frozen=True)
class FittedStage:
    """A stage's lookup table and the SQL template for its effect, given a lambda's ``position`` and ``value``."""

    stage: Stage
    table: Lookup
    formula: str

    @classmethod
    def from_arrays(cls, stage: Stage, table: Lookup) -> "FittedStage":
        """Create a fitted stage from a table that holds its effects as an array with one element per lambda."""
        return cls(stage, table, stage.effects + "[{position}]")


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. Its column expressions apply to the DataFrame returned by :meth:`attach`."""

    mean: float | None
    reviews: int
    lambdas: tuple[float, ...]
    stages: tuple[FittedStage, ...]

    def stage(self, name: str) -> FittedStage:
        return {fitted.stage.name: fitted for fitted in self.stages}[name]

    def first_stages(self, count: int) -> "EffectModel":
        """Return the submodel made of the first ``count`` stages; no refit is needed."""
        return replace(self, stages=self.stages[:count])

    def without(self, name: str) -> "EffectModel":
        """Return the model without the named stage, for joining to rows that already have that stage's columns."""
        return replace(
            self,
            stages=tuple(fitted for fitted in self.stages if fitted.stage.name != name),
        )

    def at(self, lambdas: Sequence[float]) -> "EffectModel":
        """Return the model restricted to ``lambdas``, with its effect arrays pruned to match."""
        stages = []
        for fitted in self.stages:
            df = fitted.table.frame
            column = fitted.stage.effects
            if column in df.columns:
                pruned = df.withColumn(
                    column,
                    array([self.effect(fitted.stage.name, lam) for lam in lambdas]),
                )
                fitted = replace(
                    fitted,
                    table=fitted.table.derive(pruned, len(self.lambdas) - len(lambdas)),
                )
            stages.append(fitted)
        return replace(self, lambdas=tuple(lambdas), stages=tuple(stages))

    def attach(
        self,
        df: DataFrame,
        *other_tables: Lookup,
        join: Callable[..., DataFrame] = attach,
    ) -> DataFrame:
        """Join every stage's columns to ``df``; they are null for keys not seen in training.

        Joining ``other_tables`` in the same call lets all shuffles happen while the rows are still narrow.

        :param join: replaces :func:`~halfstar.operators.lookup.attach`, for rows with custom partitioning.
        """
        derived_stages = [fitted for fitted in self.stages if fitted.stage.derive]
        df = join(
            df,
            *(fitted.table for fitted in self.stages if not fitted.stage.derive),
            *other_tables,
        )
        df = df.withColumns(
            {fitted.stage.key: fitted.stage.key_of_row() for fitted in derived_stages}
        )
        return attach(df, *(fitted.table for fitted in derived_stages))

    def predict(self, df: DataFrame, lam: float) -> DataFrame:
        """Add ``prediction`` and a ``fell_back`` flag for fallbacks to the global mean. Input columns are preserved."""
        added_cols = {
            name
            for fitted in self.stages
            for name in fitted.table.frame.columns
            if name != fitted.stage.column
        }
        renamed = df.withColumnsRenamed(
            {name: f"_given_{name}" for name in df.columns if name in added_cols}
        )
        scored = self.attach(renamed).select(
            *renamed.columns, self.prediction(lam), self.falls_back()
        )
        return scored.toDF(*df.columns, "prediction", "fell_back")

    def effect(self, name: str, lam: float) -> Column:
        """Return the named stage's effect for the row's key, or null if the key was not seen in training."""
        return expr(
            self.stage(name).formula.format(
                position=self._position(lam), value=double(lam)
            )
        )

    def effect_table(self, name: str, **lambdas: float) -> DataFrame:
        """Return one row per key of a stage: the key, its ``reviews``, and an effect column per named lambda."""
        fitted = self.stage(name)
        effects = [
            self.effect(name, lam).alias(column) for column, lam in lambdas.items()
        ]
        return fitted.table.frame.select(
            fitted.stage.key, col(fitted.stage.reviews).alias("reviews"), *effects
        )

    def stacked_effects(
        self, names: Sequence[str], key: str, key_type: str, **lambdas: float
    ) -> DataFrame:
        """Union several stages' :meth:`effect_table`, with a leading ``stage`` column and keys cast to ``key_type``."""
        tables = {}
        for name in names:
            stage_key = col(self.stage(name).stage.key).cast(key_type).alias(key)
            tables[name] = self.effect_table(name, **lambdas).select(
                stage_key, "reviews", *lambdas
            )
        return labelled_union(tables, "stage").select("stage", key, "reviews", *lambdas)

    def prediction_sql(self, position: int | str, value: str) -> str:
        """Return :meth:`prediction` as SQL. The lambda's position and value may be column references."""
        effects = [
            fitted.formula.format(position=position, value=value)
            for fitted in self.stages
        ]
        return f"coalesce({' + '.join([double(self.mean), *effects])}, {double(self.mean)})"

    def prediction(self, lam: float) -> Column:
        """Return the global mean plus all effects, unclipped. Falls back to the mean alone if any key is unseen."""
        return expr(self.prediction_sql(self._position(lam), double(lam)))

    def partial_prediction(self, lam: float) -> Column:
        """Return the global mean plus all effects, using 0 for unseen keys."""
        effects = [
            coalesce(self.effect(fitted.stage.name, lam), lit(0.0))
            for fitted in self.stages
        ]
        return sum(effects, expr(double(self.mean)))

    def falls_back(self) -> Column:
        """Return whether the row has a key that was not seen in training."""
        return expr(
            " OR ".join(
                [
                    "false",
                    *(f"{fitted.stage.reviews} IS NULL" for fitted in self.stages),
                ]
            )
        )

    def _position(self, lam: float) -> int:
        if lam not in self.lambdas:
            raise ValueError(
                f"the model was fitted for the lambdas {self.lambdas}, not for {lam}"
            )
        return self.lambdas.index(lam)
