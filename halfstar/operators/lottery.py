"""Exact, reproducible stratified sampling without a sort.

Every row gets a pseudo-random *sample key*, and each draw selects the lowest keys in each stratum. Ranking a stratum
would put a quarter of the data in one task. Instead, the cutoff key is located with a fine-grained histogram of the
keys around its expected position, after which sampling is a filter.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    get,
    least,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from halfstar.functions.sql import array_from_exprs, double
from halfstar.operators.ranking import exact_quantiles
from halfstar.operators.skew import number_duplicates, repeat_rows
from halfstar.sources.scratch import materialise

STRATUM_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
SAMPLE_KEY_BITS = 60
RANGES_PER_PASS = 32_768
# The first histogram pass covers this many standard deviations on either side of the expected cutoff.
EXPECTED_WITHIN = 5


class Stratum(NamedTuple):
    """The outcomes in the interval ``(lower_edge, upper_edge]``. The first stratum also includes the minimum."""

    lower_edge: float
    upper_edge: float
    size: int

    def quota(self, share: float) -> int:
        """Return the sample size, rounded up. Uses exact fractions, since floating-point error could add a row."""
        if not 0 < share <= 1:
            raise ValueError(f"the share must be above 0 and at most 1, not {share}")
        return math.ceil(Fraction(str(share)) * self.size)


def quartile_strata(
    rows: DataFrame, outcome_col: str, frequencies: Counter | None = None
) -> list[Stratum]:
    """Build strata between the distinct quartiles of ``outcome_col``. A constant outcome yields a single stratum."""
    edges = sorted(
        set(exact_quantiles(rows, outcome_col, STRATUM_QUANTILES, frequencies))
    )
    strata, cumulative_count = [], 0
    for lower, upper in pairwise(edges * 2 if len(edges) == 1 else edges):
        strata.append(
            Stratum(lower.value, upper.value, upper.rows_up_to - cumulative_count)
        )
        cumulative_count = upper.rows_up_to
    return strata


def hash_sample_key(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic sample key."""
    return shiftrightunsigned(xxhash64(*values), 64 - SAMPLE_KEY_BITS)


@dataclass(frozen=True)
class Lottery:
    """A stratified sampler over ``rows``, which hold the original ``columns`` plus helper columns for sample keys.

    For each draw, numbered from 1, ``tickets`` holds the sample key and ``tie_breaks`` orders rows with equal keys.
    Providing the outcome's ``frequencies`` saves one scan per draw.
    """

    rows: DataFrame
    columns: tuple[str, ...]
    tickets: dict[int, Column]
    tie_breaks: dict[int, list[Column]]
    frequencies: Counter | None = None

    @classmethod
    def seeded(cls, rows: DataFrame, seed: int, draws: int) -> "Lottery":
        """Create a sampler that hashes the seed and the whole row. Duplicate rows each get their own sample key."""
        row_hash = xxhash64("_copy", *rows.columns).alias("_identity")
        hashed_df = number_duplicates(rows, "_copy").select(*rows.columns, row_hash)
        sample_keys = {
            draw: hash_sample_key(lit(seed), lit(draw), "_identity")
            for draw in range(1, draws + 1)
        }
        return cls(
            hashed_df,
            tuple(rows.columns),
            sample_keys,
            {draw: [] for draw in sample_keys},
        )

    @classmethod
    def by_digest(
        cls, rows: DataFrame, key_cols: Sequence[str], draws: int
    ) -> "Lottery":
        """Create a sampler that orders rows by the MD5 digest of 'draw|key|key|...', reproducible in other tools."""
        keyed_df, sample_keys, tie_breaks = rows, {}, {}
        for draw in range(1, draws + 1):
            digest = md5(concat_ws("|", lit(draw), *key_cols))
            leading_bits = conv(
                substring(digest, 1, SAMPLE_KEY_BITS // 4), 16, 10
            ).cast("bigint")
            keyed_df = keyed_df.withColumn(f"ticket_{draw}", leading_bits)
            sample_keys[draw], tie_breaks[draw] = col(f"ticket_{draw}"), [digest]
        return cls(keyed_df, tuple(rows.columns), sample_keys, tie_breaks)

    def stored(
        self, table: DataFrame | None = None, frequencies: Counter | None = None
    ) -> "Lottery":
        """Return a copy backed by a materialised table, so that repeated scans don't recompute the sample keys.

        :param table: the materialised ``rows``, if the caller has already written them.
        :param frequencies: the count of each outcome, if collected during that write.
        """
        return replace(
            self,
            rows=materialise(self.rows).frame if table is None else table,
            frequencies=frequencies,
        )

    def draw(
        self, number: int, outcome_col: str, share: float, flag_col: str
    ) -> DataFrame:
        """Return all ``rows``, with ``flag_col`` true for exactly ``share`` of each stratum, rounded up.

        Rows with a null or NaN outcome belong to no stratum and are never sampled.
        """
        strata = quartile_strata(self.rows, outcome_col, self.frequencies)
        if not strata:
            return self.rows.withColumn(flag_col, lit(False))
        stratum_expr = " + ".join(
            f"int(`{outcome_col}` > {double(stratum.upper_edge)})" for stratum in strata
        )
        rows = self.rows.withColumns(
            {"_stratum": expr(stratum_expr), "_ticket": self.tickets[number]}
        )
        cutoffs = _find_cutoffs(
            rows, [_Cut.expected(stratum, share) for stratum in strata]
        )
        sample_key = col("_ticket")
        cutoff_key = coalesce(_value_for_stratum([c.high for c in cutoffs]), lit(-1))
        flagged = rows.withColumn(flag_col, sample_key <= cutoff_key)
        tied_strata = [
            index for index, cutoff in enumerate(cutoffs) if cutoff.wanted < cutoff.size
        ]
        if tied_strata:
            is_tied = (sample_key == cutoff_key) & col("_stratum").isin(tied_strata)
            order = [*self.tie_breaks[number], outcome_col, *self.rows.columns]
            flagged = flagged.filter(~is_tied).unionByName(
                _break_ties(rows.filter(is_tied), cutoffs, order, flag_col)
            )
        return flagged.drop("_stratum", "_ticket")


@dataclass(frozen=True)
class _Cut:
    """A stratum's cutoff: ``quota`` is reached after ``wanted`` of the ``size`` sample keys in ``[low, high]``.

    Until the keys have been counted, the range is an estimate and ``size`` is None.
    """

    quota: int
    low: int
    high: int
    wanted: int = 0
    size: int | None = None

    @classmethod
    def expected(cls, stratum: Stratum, share: float) -> "_Cut":
        """Estimate the cutoff range. Keys are uniformly distributed, so it lies near ``share`` of the key space."""
        quota = stratum.quota(share)
        key_space_size = 2**SAMPLE_KEY_BITS
        if not quota:
            return cls(quota, low=0, high=-1, size=0)
        margin = math.ceil(EXPECTED_WITHIN * (math.sqrt(quota * (1 - share)) + 1))
        low = max(quota - margin, 0)
        high = min(quota + margin, stratum.size)
        return cls(
            quota,
            low * key_space_size // stratum.size,
            high * key_space_size // stratum.size,
        )

    @property
    def is_settled(self) -> bool:
        return self.size is not None and (
            self.wanted == self.size or self.low == self.high
        )

    def narrowed(self, buckets: list[Row]) -> "_Cut":
        """Narrow the cutoff to the bucket in which the quota is reached. ``buckets`` must cover the whole stratum."""
        remaining = self.quota
        for bucket in sorted(buckets, key=lambda bucket: bucket.low):
            if remaining <= bucket.size:
                return _Cut(self.quota, bucket.low, bucket.high, remaining, bucket.size)
            remaining -= bucket.size
        raise RuntimeError("the rows changed while they were being drawn")


def _find_cutoffs(keyed_df: DataFrame, cutoffs: list[_Cut]) -> list[_Cut]:
    """Refine each cutoff until it is exact, using ``RANGES_PER_PASS`` histogram buckets plus underflow and overflow.

    One pass is usually enough for ten million rows, and two for 10^13. Many rows sharing a sample key can push a
    cutoff outside its expected range, which costs one or two extra passes.
    """
    while unresolved := [
        index for index, cutoff in enumerate(cutoffs) if not cutoff.is_settled
    ]:
        offset = col("_ticket") - _value_for_stratum([cutoff.low for cutoff in cutoffs])
        width = _value_for_stratum(
            [
                (cutoff.high - cutoff.low + 1) // RANGES_PER_PASS + 1
                for cutoff in cutoffs
            ]
        )
        bucket = when(offset < 0, -1).otherwise(
            least(call_function("div", offset, width), lit(RANGES_PER_PASS))
        )
        histogram = (
            keyed_df.filter(col("_stratum").isin(unresolved))
            .groupBy("_stratum", bucket.alias("_part"))
            .agg(
                F.min("_ticket").alias("low"),
                F.max("_ticket").alias("high"),
                count("*").alias("size"),
            )
            .collect()
        )
        for index in unresolved:
            cutoffs[index] = cutoffs[index].narrowed(
                [row for row in histogram if row["_stratum"] == index]
            )
    return cutoffs


def _break_ties(
    tied: DataFrame, cutoffs: list[_Cut], order: list[Column | str], flag_col: str
) -> DataFrame:
    """Flag enough of the rows tied at each stratum's cutoff to fill its quota. Duplicates are counted, not sorted."""
    window = Window.partitionBy("_stratum").orderBy(*order)
    counts = tied.groupBy(tied.columns).agg(count("*").alias("_copies"))
    offsets = counts.withColumn(
        "_ahead", F.sum("_copies").over(window) - col("_copies")
    )
    is_sampled = col("_ahead") + col("_copy") <= _value_for_stratum(
        [cutoff.wanted for cutoff in cutoffs]
    )
    return materialise(
        repeat_rows(offsets, "_copies", "_copy").select(
            *tied.columns, is_sampled.alias(flag_col)
        )
    ).frame


def _value_for_stratum(values: list[int]) -> Column:
    return get(array_from_exprs(f"{value}L" for value in values), "_stratum")
