"""Temperature sampling: build a training mixture that upweights small sources relative to their token share.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional), and determines its
share of the total token budget. Its documents are hashed into blocks. Each *epoch* reads the blocks in a different
permutation, and the last epoch is truncated at the budget. Permutations are computed arithmetically from the block
number, so documents only join a lookup with one row per source and are never sorted.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.corpus import Corpus, per_text, stored_steps
from halfstar.llm.words import Words
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ranking import with_exclusive_cumsum
from halfstar.sources.scratch import materialise

BISECTION_STEPS = 60
# Allows for rounding error when a target is met exactly, e.g. equal-sized sources or a budget equal to the corpus size.
TOLERANCE = 1e-12
MAX_BLOCKS = 2**31


@dataclass(frozen=True)
class Temperature:
    """A sampling exponent and its normalising constant, the sum of ``token_count ** exponent`` over all sources."""

    exponent: float
    normaliser: float

    @classmethod
    def solve(
        cls,
        size_histogram: Mapping[int, int],
        budget: int,
        target_entropy: float | None,
        max_epochs: float | None,
    ) -> "Temperature":
        """Find the largest exponent that meets ``target_entropy``, increasing it if needed to satisfy ``max_epochs``.

        :param size_histogram: maps each token count to the number of sources of that size.
        """
        tokens, source_counts = (
            np.array(column, float) for column in zip(*sorted(size_histogram.items()))
        )

        def compute_weights(exponent: float) -> np.ndarray:
            return tokens**exponent / (source_counts @ tokens**exponent)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = -source_counts @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return (
                target_entropy is None
                or entropy < target_entropy * np.log(source_counts.sum()) - TOLERANCE
            )

        def is_within_max_epochs(exponent: float) -> bool:
            return max_epochs is None or (
                budget * compute_weights(exponent) / tokens
            ).max() <= max_epochs * (1 + TOLERANCE)

        if not is_within_max_epochs(1):
            raise ValueError(
                f"a budget of {budget} tokens takes more than {max_epochs} epochs of the whole corpus"
            )
        exponent = max(
            _find_min_exponent(is_below_target_entropy),
            _find_min_exponent(is_within_max_epochs),
        )
        return cls(exponent, float(source_counts @ tokens**exponent))


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    tokens: str | None = None,
    budget: int | None = None,
    target_entropy: float | None = 0.95,
    max_epochs: float | None = 4,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mixture, returning a row for each time a document is sampled (zero or more per input row).

    Adds ``n_tokens``, ``exponent``, ``source_weight``, ``epoch`` (zero-based), ``block`` (the block's position in that
    epoch) and ``position``, which runs from 0 to about 1 over each source's budget. Sorting by ``position`` interleaves
    the sources according to their weights.

    No source exceeds its budget, and any shortfall is smaller than its next document. Rows with the same id and text
    are sampled together. Null is treated as a separate source. Documents without tokens, such as null texts, are never
    sampled. The result is deterministic for the given rows and ``seed``, regardless of row order or partitioning.

    :param tokens: name of a token count column; defaults to counting the words in the text.
    :param budget: total tokens in the mixture; defaults to the corpus token count.
    :param target_entropy: entropy of the weights relative to uniform; if None, as uniform as ``max_epochs`` allows.
    :param max_epochs: maximum passes over a source, or None for no limit. Takes precedence over ``target_entropy``.
    """
    corpus = Corpus.of(docs)
    word_count = per_text(
        lambda texts: [Words(texts).counts], "count bigint", corpus.utf8(text)
    )["count"]
    rows = corpus.rows.withColumns(
        {
            "source": corpus.column(source),
            "draw": xxhash64(lit(seed), corpus.column(doc_id), corpus.utf8(text)),
            "tokens": corpus.column(tokens).cast("bigint") if tokens else word_count,
        }
    )
    with stored_steps(docs.sparkSession) as retained_tables:
        doc_hashes = materialise(
            rows.select("source", "draw", "tokens").filter("tokens > 0")
        ).frame
        sources = materialise(
            doc_hashes.groupBy("source").agg(F.sum("tokens").alias("size")),
            total=F.sum("size"),
        )
        # Safe to collect: T tokens give fewer than sqrt(2T) distinct sizes, regardless of the number of sources.
        histogram = dict(sources.frame.groupBy("size").count().collect())
        budget = (sources.metrics["total"] or 0) if budget is None else budget
        temperature = (
            Temperature.solve(histogram, budget, target_entropy, max_epochs)
            if histogram
            else Temperature(1.0, 1.0)
        )
        plan = _with_epoch_cutoffs(
            _compute_source_budgets(sources.frame, temperature, budget, block_tokens),
            doc_hashes,
            seed,
        )
        retained_tables.append(plan.scratch)

    last_epoch_key = struct(
        _shuffled_block_position(seed, "whole_epochs").alias("slot"), "draw"
    )
    cutoff_key = struct(col("cut_slot").alias("slot"), col("cut_draw").alias("draw"))
    num_epochs = when(
        col("tokens") > 0,
        col("whole_epochs") + (last_epoch_key < cutoff_key).cast("int"),
    )
    sampled_df = attach(rows, plan).withColumn(
        "epoch", explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    )
    return corpus.result(
        sampled_df.withColumn("slot", _shuffled_block_position(seed, "epoch")),
        n_tokens="tokens",
        exponent=lit(temperature.exponent),
        source_weight="weight",
        epoch="epoch",
        block="slot",
        position=expr("(epoch + slot / blocks) * size / budget"),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent that satisfies a monotonic predicate. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_source_budgets(
    sources: DataFrame, temperature: Temperature, budget: int, block_tokens: int
) -> Lookup:
    """Compute each source's weight, token budget, number of full epochs and number of blocks (a power of two)."""
    weight = F.pow("size", temperature.exponent) / temperature.normaliser
    num_blocks = F.pow(2.0, greatest(ceil(log2(col("size") / block_tokens)), lit(0)))
    columns = {
        "budget": F.round(weight * budget),
        "blocks": least(num_blocks, lit(MAX_BLOCKS)),
    }
    sources = sources.withColumns(
        {
            "weight": weight,
            **{name: value.cast("bigint") for name, value in columns.items()},
        }
    )
    return Lookup.store(
        sources.withColumn("whole_epochs", expr("budget div size")), "source"
    )


def _shuffled_block_position(seed: int, epoch_col: str) -> Column:
    """Return the position of a document's block in an epoch. An odd multiplier plus a shift is a bijection mod 2^k."""
    num_blocks = col("blocks")
    epoch_hash = xxhash64(lit(seed), "source", col(epoch_col).cast("bigint"))
    multiplier = pmod(epoch_hash, num_blocks).bitwiseOR(1)
    shift = shiftrightunsigned(epoch_hash, 32)
    return (pmod("draw", num_blocks) * multiplier + shift) % num_blocks


def _with_epoch_cutoffs(budgets: Lookup, doc_hashes: DataFrame, seed: int) -> Lookup:
    """Add the cutoff for each source's last epoch: the ``slot`` and ``draw`` of the first document over budget.

    A cumulative sum over blocks locates the block where the budget runs out, so only its documents need to be ranked.
    """
    doc_slots = attach(doc_hashes, budgets).withColumn(
        "slot", _shuffled_block_position(seed, "whole_epochs")
    )
    blocks = materialise(
        doc_slots.groupBy("source", "slot").agg(F.sum("tokens").alias("tokens"))
    ).frame
    blocks = materialise(
        with_exclusive_cumsum(
            blocks, [asc("source"), asc("slot")], col("tokens"), "before"
        )
    ).frame
    source_offsets = Lookup.store(
        blocks.groupBy("source").agg(F.min("before").alias("source_start")), "source"
    )
    budget_left = expr("budget % size - (before - source_start)")
    cutoff_blocks = attach(blocks, source_offsets, budgets).filter(
        (budget_left >= 0) & (budget_left < col("tokens"))
    )
    cutoff_blocks = cutoff_blocks.select(
        "source", col("slot").alias("cut_slot"), budget_left.alias("room")
    )

    boundary_df = attach(doc_slots, Lookup.store(cutoff_blocks, "source")).filter(
        "slot = cut_slot"
    )
    boundary_df = boundary_df.groupBy(
        *budgets.frame.columns, "cut_slot", "room", "draw"
    ).agg(F.sum("tokens").alias("tokens"))
    running_total = F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
    over_budget = (
        boundary_df.withColumn("spent", running_total)
        .filter("spent > room")
        .groupBy(*budgets.frame.columns, "cut_slot")
    )
    return Lookup.store(over_budget.agg(F.min("draw").alias("cut_draw")), "source")
