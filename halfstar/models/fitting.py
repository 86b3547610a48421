"""Fitting an effect model for a whole grid of lambdas at once.

Four optimisations keep this cheap:

* The first stage needs only a count and a sum per key, which determine its effect at any lambda.
* Later stages hold one array element per lambda, so a grid takes as many passes as a single lambda.
* The rows are shuffled by the second stage's key at most once, while they are narrow. Later passes reuse that
  partitioning: the first stage's table is joined without moving the rows, and the second stage's effects are used
  in the partitions that compute them.
* One pass serves a whole block of stages: it sums the residuals per *cell*, a combination of the block's
  keys, and the stages are fitted on these aggregates instead of on the rows.

Seven stages at 25 lambdas thus take four passes over the rows and a scan of their ids for hot keys, compared with
175 passes for separate fits.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from halfstar.functions.sql import array_from_exprs, double
from halfstar.models.effects import EffectModel, FittedStage, Stage
from halfstar.operators.blocks import BlockedRows
from halfstar.operators.lookup import WORD_BYTES, Lookup, get_broadcast_limit

# With at least this many lambdas, a key's partial aggregates are larger than the few rows they would replace.
WIDE_GRID_THRESHOLD = 8
# Size in words of one row of a stage's table, excluding its effects.
WORDS_PER_KEY = 6


def fit_effects(
    df: DataFrame,
    stages: Sequence[Stage],
    lambdas: Sequence[float],
    score: str = "rating",
    attributes: DataFrame | None = None,
    weight: str | None = None,
    lifetime: ExitStack | None = None,
) -> EffectModel:
    """Fit the stages in order, for every lambda. One lambda is shared by all stages of a fit.

    :param score: a numeric column without nulls.
    :param attributes: one row per key of the first stage, holding keys of later stages (such as a movie's
        genres). They are stored in the first stage's table, which avoids a separate join to ``df``.
    :param weight: for pre-aggregated input, the column with the number of source rows that each row
        represents; ``score`` is then their sum.
    :param lifetime: limits the model's use to before this stack is closed. A large second stage then stays in
        the row blocks that computed it, instead of being materialised and later shuffled for scoring.
    """
    fitter = _EffectFitter(
        tuple(dict.fromkeys(map(float, lambdas))), weight="_weight" if weight else "1"
    )
    _validate_fit_args(stages, fitter.lambdas)
    if attributes is not None:
        df = df.drop(
            *(column for column in attributes.columns if column != stages[0].key)
        )
    columns = [
        column
        for column in dict.fromkeys(stage.column for stage in stages)
        if column in df.columns
    ]
    weight_cols = [col(weight).alias("_weight")] if weight else []
    df = df.select(*columns, col(score).cast("double").alias("_score"), *weight_cols)

    model = fitter.first_stage(df, stages[0], attributes)
    blocks = _group_stages_by_block(stages[1:])
    should_shuffle = (
        len(blocks) > 1
        or len(fitter.lambdas) >= WIDE_GRID_THRESHOLD
        or not model.stages[0].table.is_small
    )
    if (
        blocks
        and should_shuffle
        and not (stages[1].block or stages[1].derive)
        and stages[1].key in df.columns
    ):
        return fitter.extend_in_place(model, df, blocks, lifetime)
    for block in blocks:
        model = fitter.extend(model, df, block)
    return model


@dataclass(frozen=True)
class _EffectFitter:
    """Implements the steps of one fit. ``weight`` is the SQL expression for the number of ratings per row."""

    lambdas: tuple[float, ...]
    weight: str

    def first_stage(
        self, df: DataFrame, stage: Stage, attributes: DataFrame | None
    ) -> EffectModel:
        """Fit the one-stage model. The global mean is computed while the stage's totals are written."""
        total_col = f"{stage.name}_total"
        totals = df.groupBy(stage.key_of_row()).agg(
            self._count().alias(stage.reviews), F.sum("_score").alias(total_col)
        )
        if attributes is not None:
            totals = totals.join(attributes, stage.key, "left")
        table = Lookup.store(
            totals, stage.key, reviews=F.sum(stage.reviews), total=F.sum(total_col)
        )
        num_reviews = table.metrics["reviews"] or 0
        mean = table.metrics["total"] / num_reviews if num_reviews else None
        formula = f"({total_col} - {stage.reviews} * {double(mean)}) / ({stage.reviews} + {{value}})"
        return EffectModel(
            mean, num_reviews, self.lambdas, (FittedStage(stage, table, formula),)
        )

    def extend(
        self, model: EffectModel, df: DataFrame, block: list[Stage]
    ) -> EffectModel:
        """Add a block's stages in one pass over ``df``, which may already have some of the model's columns."""
        stages_to_join = tuple(
            fitted for fitted in model.stages if fitted.stage.reviews not in df.columns
        )
        cells = (
            replace(model, stages=stages_to_join)
            .attach(df)
            .groupBy([stage.key_of_row() for stage in block])
            .agg(
                self._count().alias("_reviews"),
                self._per_lambda(f"sum({self._residual(model)})").alias("_left"),
            )
        )
        tables = (
            [self._stage_table(cells, *block)]
            if len(block) == 1
            else self._block_tables(cells, block)
        )
        return replace(
            model, stages=(*model.stages, *map(FittedStage.from_arrays, block, tables))
        )

    def extend_in_place(
        self,
        model: EffectModel,
        df: DataFrame,
        blocks: list[list[Stage]],
        lifetime: ExitStack | None,
    ) -> EffectModel:
        """Add a high-cardinality second stage, such as users, then the remaining blocks, reusing one partitioning."""
        [second_stage], *later_blocks = blocks
        effects = self._per_lambda(
            f"sum({self._residual(model)}) / (sum({self.weight}) + {{value}})"
        )
        aggregates = (
            self._count().alias(second_stage.reviews),
            effects.alias(second_stage.effects),
        )
        # A table that can be broadcast even if every row has a distinct key isn't worth keeping in the row blocks.
        max_table_bytes = (
            model.reviews * (WORDS_PER_KEY + len(self.lambdas)) * WORD_BYTES
        )
        with ExitStack() as stack:
            blocked = (lifetime or stack).enter_context(
                closing(BlockedRows(df, second_stage.key))
            )
            df = model.attach(blocked.rows, join=blocked.attach)
            if max_table_bytes <= get_broadcast_limit(df.sparkSession):
                model = self.extend(model, df, [second_stage])
            else:
                table = blocked.per_key(df, aggregates, keep=bool(later_blocks))
                if lifetime:
                    bounds = {
                        "rows": model.reviews,
                        "size": max_table_bytes,
                        "has_null_key": True,
                    }
                    lookup = Lookup(
                        table.frame, second_stage.key, **bounds, receive=table.receive
                    )
                else:
                    lookup = Lookup.store(table.frame, second_stage.key)
                model = replace(
                    model,
                    stages=(
                        *model.stages,
                        FittedStage.from_arrays(second_stage, lookup),
                    ),
                )
                df = table.attach(df)
            for block in later_blocks:
                model = self.extend(model, df, block)
        return model

    def _residual(self, model: EffectModel) -> str:
        """Return the SQL template for a row's residual, parameterised by a lambda's ``position`` and ``value``."""
        effects = " + ".join(fitted.formula for fitted in model.stages)
        return f"_score - {self.weight} * {double(model.mean)} - {self.weight} * ({effects})"

    def _stage_table(self, cells: DataFrame, stage: Stage) -> Lookup:
        effects = self._per_lambda("_left[{position}] / (_reviews + {value})")
        table = cells.select(
            stage.key,
            col("_reviews").alias(stage.reviews),
            effects.alias(stage.effects),
        )
        return Lookup.store(table, stage.key)

    def _block_tables(self, cells: DataFrame, block: list[Stage]) -> list[Lookup]:
        """Build all of a block's tables in one aggregation by exploding each cell into a residual row per stage."""
        keys = [stage.key for stage in block]
        for stage in block:
            masked_keys = (
                when(lit(key == stage.key), col(key)).alias(key) for key in keys
            )
            cells = cells.withColumn(
                stage.effects,
                struct(lit(stage.name).alias("_stage"), *masked_keys, "_left"),
            )
            if stage != block[-1]:
                cells = self._take_out(cells, stage)
        exploded = cells.select(
            inline(array([stage.effects for stage in block])), "_reviews"
        )
        effects = self._per_lambda("sum(_left[{position}]) / (sum(_reviews) + {value})")
        table = exploded.groupBy("_stage", *keys).agg(
            F.sum("_reviews").alias("_reviews"), effects.alias("_effects")
        )
        block_lookup = Lookup.store(table, "_stage")

        def get_stage_lookup(stage: Stage) -> Lookup:
            df = block_lookup.frame.filter(col("_stage") == stage.name).select(
                stage.key, "_reviews", "_effects"
            )
            return block_lookup.part(
                df.toDF(stage.key, stage.reviews, stage.effects), stage.key
            )

        return [get_stage_lookup(stage) for stage in block]

    def _take_out(self, cells: DataFrame, stage: Stage) -> DataFrame:
        """Subtract a stage's effects from the cells' residuals.

        A window partition holds one key's cells, such as a year's weeks and hours, regardless of the rating count.
        """
        key_reviews = F.sum("_reviews").over(Window.partitionBy(stage.key))
        effect = f"sum(_left[{{position}}]) OVER (PARTITION BY `{stage.key}`) / (_key_reviews + {{value}})"
        residuals = self._per_lambda(f"_left[{{position}}] - _reviews * {effect}")
        return cells.withColumn("_key_reviews", key_reviews).withColumn(
            "_left", residuals
        )

    def _count(self) -> Column:
        return expr(f"sum({self.weight})")

    def _per_lambda(self, template: str) -> Column:
        """Build an array column by formatting the SQL ``template`` with each lambda's ``position`` and ``value``."""
        return array_from_exprs(
            template.format(position=index, value=double(lam))
            for index, lam in enumerate(self.lambdas)
        )


def _group_stages_by_block(stages: Sequence[Stage]) -> list[list[Stage]]:
    """Group consecutive stages that are fitted together. A stage without a block forms its own group."""
    return [
        list(group) for _, group in groupby(stages, lambda stage: stage.block or stage)
    ]


def _validate_fit_args(stages: Sequence[Stage], lambdas: Sequence[float]) -> None:
    if not lambdas or not all(0 <= lam < math.inf for lam in lambdas):
        raise ValueError("lambdas must be one or more finite numbers, none below 0")
    if not stages or len({stage.name for stage in stages}) < len(stages):
        raise ValueError("a model needs one or more stages with different names")
    if not all(stage.name.isidentifier() for stage in stages):
        raise ValueError(
            "stage names become column names, so they must be plain identifiers"
        )
    if any(
        len({stage.key for stage in block}) < len(block)
        for block in _group_stages_by_block(stages)
    ):
        raise ValueError("the stages of a block must have different keys")
