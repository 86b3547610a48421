"""Count terms across a corpus and sum per-term values for each text. A term is a word or an n-gram hash."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from halfstar.llm.arrays import find_runs
from halfstar.llm.corpus import (
    MEGABYTE,
    map_blocks,
    per_text,
    materialise_texts,
    stored_steps,
)
from halfstar.llm.vocabulary import Vocabulary
from halfstar.operators.lookup import WORD_BYTES, Lookup, attach
from halfstar.sources.scratch import materialise

BLOCK_BYTES = 6 * MEGABYTE
HEAD_BYTES = 16 * MEGABYTE


class Terms(NamedTuple):
    """The terms in a block of texts, the index of each term's text, and each text's length in tokens."""

    values: pa.Array
    owners: np.ndarray
    lengths: np.ndarray


Tokeniser = Callable[[list[bytes]], Terms]
# Takes a block's terms and the output of the head's Vocabulary.encode for them. Returns one binary value per text.
Packer = Callable[[Terms, np.ndarray, pa.Array], pa.Array]


def count_terms(rows: DataFrame, text: Column, split: Tokeniser) -> DataFrame:
    """Return each distinct binary ``term`` with its ``count``, pre-aggregating per block before the shuffle."""

    def count_block(block: pa.RecordBatch) -> list[pa.Array]:
        return split(block["text"].to_pylist()).values.value_counts().flatten()

    partial_counts = map_blocks(
        rows.select(text.alias("text")),
        count_block,
        "term binary, count bigint",
        BLOCK_BYTES,
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def min_head_count(
    table: DataFrame, row_bytes: Column, head_bytes: int = HEAD_BYTES
) -> int:
    """Return a ``count`` threshold of at least 2 such that the rows at or above it fit in ``head_bytes``."""
    # Each log-scale bucket holds counts within about 20% of each other, so at most 253 rows are collected.
    histogram = table.groupBy(ceil(4 * log2("count"))).agg(
        F.max("count"), F.sum(row_bytes)
    )
    histogram = sorted(histogram.collect(), reverse=True)
    running_sizes = accumulate(size for _, _, size in histogram)
    return (
        next(
            (
                max_count
                for (_, max_count, _), size in zip(histogram, running_sizes)
                if size > head_bytes
            ),
            1,
        )
        + 1
    )


@dataclass(frozen=True)
class TermTable:
    """A lookup table of numeric values per term, split by frequency for joining to texts.

    The *head* holds the most frequent terms, up to a fixed size. It is broadcast, so terms that would be hot keys are
    never shuffled. All other terms are looked up in the sharded *tail* with a regular join.
    """

    head: Broadcast
    tail: Lookup

    @classmethod
    def store(
        cls, frame: DataFrame, head_bytes: int = HEAD_BYTES, **values: Column
    ) -> "TermTable":
        """Materialise the named ``values`` from a DataFrame with one row per ``term`` and a ``count`` column."""
        term_bytes = (
            length("term") if dict(frame.dtypes)["term"] == "binary" else lit(0)
        )
        with stored_steps(frame.sparkSession) as retained_tables:
            table = materialise(
                frame.withColumns(values).select("term", *values, "count")
            ).frame
            in_head = col("count") >= min_head_count(
                table, term_bytes + WORD_BYTES * (1 + len(values)), head_bytes
            )
            head = table.filter(in_head).drop("count").toArrow().combine_chunks()
            tail = Lookup.store(table.filter(~in_head).drop("count"), "term")
            retained_tables.append(tail.scratch)
        return cls(frame.sparkSession.sparkContext.broadcast(Vocabulary(head)), tail)

    def sum_per_text(
        self, rows: DataFrame, text: Column, split: Tokeniser, *carried: Column | str
    ) -> DataFrame:
        """Return the ``carried`` columns, the text's ``length`` and each value's sum over the text's terms.

        Unknown terms contribute 0. Texts are read once, and only their tail terms and term frequencies are shuffled.
        """
        return self.add_tail(
            materialise_texts(rows.select(*carried, self.head_sums(text, split))).frame
        )

    def head_sums(
        self, text: Column, split: Tokeniser, pack: Packer | None = None
    ) -> Column:
        """Build the ``sums`` column (step 1 of :meth:`sum_per_text`). It must be materialised before :meth:`add_tail`.

        :param pack: a callback that computes ``sums.head.packed`` from the same terms, to avoid tokenising again.
        """
        (_, term_type), *value_fields = self.tail.frame.dtypes
        value_fields = ", ".join(
            f"{name} {data_type}" for name, data_type in value_fields
        )
        schema = f"length bigint, {value_fields}, tail array<struct<term: {term_type}, frequency: int>>"
        schema += ", packed binary" if pack else ""
        head = per_text(
            partial(_join_head, self.head, split, pack=pack),
            schema,
            text,
            block_bytes=BLOCK_BYTES,
        )
        return struct(
            head.alias("head"), monotonically_increasing_id().alias("row")
        ).alias("sums")

    def without_tail_terms(self) -> Column:
        """Return the materialised ``sums`` column without its large fields, for use between steps 1 and 2."""
        head = struct(
            *(f"sums.head.{name}" for name in ("length", *self.tail.frame.columns[1:]))
        )
        return struct(head.alias("head"), "sums.row").alias("sums")

    def add_tail(
        self, stored: DataFrame, derived: DataFrame | None = None
    ) -> DataFrame:
        """Replace the ``sums`` column with the text's ``length`` and the final sums (step 2 of :meth:`sum_per_text`).

        :param derived: rows derived from ``stored`` using :meth:`without_tail_terms`, to add the sums to instead.
        """
        rows = stored if derived is None else derived
        columns = self.tail.frame.columns[1:]
        other_columns = rows.drop("sums").columns
        with stored_steps(stored.sparkSession) as retained_tables:
            postings = attach(
                stored.select("sums.row", inline("sums.head.tail")), self.tail
            ).dropna(subset=columns)
            sums = [
                F.sum(col("frequency") * col(name)).alias(f"tail_{name}")
                for name in columns
            ]
            tail_sums = Lookup.store(postings.groupBy("row").agg(*sums), "row")
            retained_tables.append(tail_sums.scratch)
        head_sums = rows.select(
            *other_columns,
            "sums.row",
            *(f"sums.head.{name}" for name in ("length", *columns)),
        )
        totals = [
            (col(name) + coalesce(f"tail_{name}", lit(0))).alias(name)
            for name in columns
        ]
        return attach(head_sums, tail_sums).select(*other_columns, "length", *totals)


def _join_head(
    head: Broadcast, split: Tokeniser, texts: list[bytes], pack: Packer | None = None
) -> list:
    """Return each text's length, the sums over its head terms, and its other distinct terms with their frequencies."""
    terms, table = split(texts), head.value.table
    term_ids, tail_terms = head.value.encode(terms.values)
    values = (
        np.append(column.fill_null(0).to_numpy(), 0).take(term_ids, mode="clip")
        for column in table.columns[1:]
    )
    sums = [
        np.bincount(terms.owners, value, len(texts)).astype(value.dtype)
        for value in values
    ]

    tail_indices = np.flatnonzero(term_ids >= len(table))
    text_term_keys = np.sort(
        terms.owners[tail_indices] << 32 | term_ids[tail_indices] - len(table)
    )
    run_starts, run_ends = find_runs(text_term_keys)
    postings = [
        tail_terms.take(text_term_keys[run_starts] & 0xFFFFFFFF),
        (run_ends - run_starts).astype(np.int32),
    ]
    offsets = np.searchsorted(
        text_term_keys[run_starts] >> 32, np.arange(len(texts) + 1)
    )
    tail = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(postings, ["term", "frequency"])
    )
    return [terms.lengths, *sums, tail] + (
        [pack(terms, term_ids, tail_terms)] if pack else []
    )
