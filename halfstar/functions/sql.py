"""Helpers for building wide SQL expressions.

A hyperparameter sweep needs one expression per lambda. Passing them to Spark as one SQL string takes a single
JVM call, whereas the Column API would take several per operator.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double(value: float | None) -> str:
    """Format a value as an exact SQL DOUBLE literal (a bare 0.25 would be parsed as DECIMAL)."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column with one element per SQL expression."""
    return expr(f"array({', '.join(exprs)})")
