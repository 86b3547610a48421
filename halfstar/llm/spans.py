"""Utilities for byte or word spans in a text. A span is a zero-based, half-open interval [start, end)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

SPANS_TYPE = "array<struct<start: int, end: int>>"
Span = tuple[int, int]


def to_span_lists(column: pa.ListArray) -> list[list[Span]]:
    """Convert a :data:`SPANS_TYPE` column to lists of (start, end) pairs. A null becomes an empty list."""
    spans = list(zip(*(field.to_numpy().tolist() for field in column.values.flatten())))
    offsets = column.offsets.to_pylist()
    return [spans[start:end] for start, end in zip(offsets, offsets[1:])]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans, and return them in ascending order."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def outside(sequence: Sequence, merged: Sequence[Span]) -> list:
    """Return the slices of ``sequence`` before, between and after the ``merged`` spans."""
    offsets = [0, *(offset for span in merged for offset in span), len(sequence)]
    return [sequence[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def total_length(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
