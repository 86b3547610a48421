"""Strict parsing of values from JSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_integer(json_col: str, key: str) -> Column:
    """Extract a top-level 64-bit integer field; null for any other value or if the input isn't a single JSON object."""
    # Spark ignores content after the first value. In '[json, sentinel]', the sentinel is second only if there is none.
    sentinel = xxhash64(json_col).cast("string")
    elements = from_json(
        concat(lit("["), col(json_col), lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    is_single_value = get(elements, 1) == sentinel
    return when(
        is_single_value,
        from_json(json_col, f"`{key}` bigint", STRICT_JSON_OPTIONS)[key],
    )
