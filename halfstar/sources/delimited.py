"""Parsers for the two '::'-delimited input files: ratings and the movie catalogue.

The format has no header, quoting or escaping, and titles may contain any character. The files are therefore read
as plain text and split with column expressions, because a CSV reader would interpret quotes and skip empty lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    trim,
    when,
)

from halfstar.sources.tables import LINE_COLUMNS, RATING_COLUMNS, to_ddl_schema

SEPARATOR = "::"

# Patterns that the fields of a rating line must match after trimming surrounding spaces.
ID_PATTERN = "[0-9]{1,18}"
RATING_FIELD_PATTERNS = {
    "user_id": ID_PATTERN,
    "movie_id": ID_PATTERN,
    "rating": r"0*(?:[0-4]\.50*|[1-5](?:\.0+)?)",
    "rated_at": "[0-9]{1,10}",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with a ``line_no`` column that sorts in input order.

    ``path`` points to UTF-8 text (a file, directory or glob, optionally compressed). A line's position consists
    of its file, its input split and its row within that split. A path ending in '.parquet' is instead read as
    an archived table of numbered lines.
    """
    path = str(path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(to_ddl_schema(LINE_COLUMNS)).parquet(path)
    line_position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("sequence"),
    )
    return spark.read.text(path, lineSep="\n").select(
        line_position.alias("line_no"), col("value").alias("line")
    )


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings file, returning each line either as a typed rating or with a rejection ``reason``."""
    return validate_rating_lines(read_lines(spark, path))


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse the well-formed rating lines into typed columns. Duplicates are kept."""
    return (
        validate_rating_lines(lines_df).filter(isnull("reason")).select(*RATING_COLUMNS)
    )


def validate_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Combine :func:`parse_ratings` and :func:`rejected_rating_lines` in one scan. Inapplicable columns are null."""
    flagged_df = lines_df.withColumns(
        {"is_rating": _is_rating_line(), "fields": _split_fields()}
    )
    is_rating = col("is_rating")
    parsed_columns = (
        when(is_rating, trim(get("fields", index)).try_cast(data_type)).alias(name)
        for index, (name, data_type) in enumerate(RATING_COLUMNS.items())
    )
    rejected_columns = (
        when(~is_rating, col(name)).alias(name) for name in lines_df.columns
    )
    return flagged_df.select(
        *parsed_columns,
        *rejected_columns,
        when(~is_rating, _rejection_reason()).alias("reason"),
    )


def rejected_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Return exactly the lines that :func:`parse_ratings` drops, each with the first applicable ``reason``.

    Reasons are checked in order: 'blank', 'field_count', then the name of the first malformed field.
    """
    rejected_df = lines_df.filter(~_is_rating_line()).withColumn(
        "fields", _split_fields()
    )
    return rejected_df.withColumn("reason", _rejection_reason()).drop("fields")


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Parse every catalogue line, adding ``movie_id``, ``title`` and ``genres`` columns.

    Lines are split on the first two separators only. Missing fields become empty strings and invalid ids become null.
    """
    raw_id = get("fields", 0)
    columns = {
        "movie_id": when(_matches(raw_id, ID_PATTERN), trim(raw_id).try_cast("bigint")),
        "title": coalesce(get("fields", 1), lit("")),
        "genres": coalesce(get("fields", 2), lit("")),
    }
    return (
        lines_df.withColumn("fields", _split_fields(limit=3))
        .withColumns(columns)
        .drop("fields")
    )


def rejected_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Return the catalogue lines with a missing or invalid id."""
    return (
        parse_movies(lines_df)
        .filter(isnull("movie_id"))
        .select(*lines_df.columns, lit("movie_id").alias("reason"))
    )


def get_latest_movies(lines_df: DataFrame) -> DataFrame:
    """Parse the catalogue and deduplicate by ``movie_id``, keeping the last line for each id."""
    valid_df = parse_movies(lines_df).filter(isnotnull("movie_id"))
    latest_entry = max_by(struct("title", "genres"), "line_no")
    return (
        valid_df.groupBy("movie_id")
        .agg(latest_entry.alias("entry"))
        .select("movie_id", "entry.*")
    )


def _split_fields(limit: int = -1) -> Column:
    line = col("line")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return split(line_without_cr, SEPARATOR, limit)


def _rejection_reason() -> Column:
    field_count = size("fields")
    reason = when(
        isnull("fields") | (field_count == 1) & (trim(get("fields", 0)) == ""), "blank"
    )
    reason = reason.when(field_count != len(RATING_COLUMNS), "field_count")
    for index, (name, pattern) in enumerate(RATING_FIELD_PATTERNS.items()):
        reason = reason.when(~_matches(get("fields", index), pattern), name)
    return reason


def _matches(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A *{pattern} *\z")


def _is_rating_line() -> Column:
    """Validate all fields with a single regex, so that a valid line is scanned once and split once."""
    line_pattern = SEPARATOR.join(
        f" *{pattern} *" for pattern in RATING_FIELD_PATTERNS.values()
    )
    return isnotnull("line") & col("line").rlike(rf"\A{line_pattern}\r?\z")
