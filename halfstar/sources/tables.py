"""Schemas and readers for the tables of a rating service.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files. Schemas are
declared rather than inferred, so loading a table does not trigger a Spark job.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.stars import is_valid_rating

RATING_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
MOVIE_COLUMNS = {"movie_id": "bigint", "title": "string", "genres": "string"}
LINE_COLUMNS = {"line_no": "bigint", "line": "string"}
FEED_COLUMNS = {"event_id": "bigint", **RATING_COLUMNS, "received_at": "timestamp_ltz"}
EVENT_COLUMNS = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}
TABLES = {
    "ratings": RATING_COLUMNS,
    "probe_ratings": RATING_COLUMNS,
    "quiz_ratings": RATING_COLUMNS,
    "movies": MOVIE_COLUMNS,
    "rating_lines": LINE_COLUMNS,
    "movie_lines": LINE_COLUMNS,
    "rating_feed": FEED_COLUMNS,
    "events": EVENT_COLUMNS,
}


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, including invalid rows."""
    return spark.read.schema(to_ddl_schema(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read a ratings table and filter out invalid ratings. Duplicates are kept."""
    return read_table(spark, data_dir, name).where(is_valid_rating())


def read_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the valid training ratings and the movie catalogue as separate DataFrames."""
    return read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as model coefficients.

    Passing the rows through Arrow embeds them in the query plan, so reading them does not start a Python worker.
    """
    schema = StructType.fromDDL(to_ddl_schema(columns))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a small, fixed-size DataFrame, such as a tuning curve, and rebuild it with :func:`create_local_df`."""
    return create_local_df(df.sparkSession, df.collect(), dict(df.dtypes))


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], **source_names: str
) -> DataFrame:
    """Select, rename and cast columns to match the declared schema. Values that cannot be cast become null.

    Example: ``conform_to_schema(reviews, RATING_COLUMNS, user_id="guest", movie_id="restaurant")``.
    """
    return df.select(
        [
            col(source_names.get(name, name)).try_cast(data_type).alias(name)
            for name, data_type in columns.items()
        ]
    )
