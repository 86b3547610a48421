"""Helpers for writing test tables and comparing results against SQL or pandas reference implementations."""

import os
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import RATING_COLUMNS, TABLES

SCALE = [half_stars / 2 for half_stars in range(1, 11)]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_rows(data_dir, name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to a table atomically, so a running stream never reads a partial file."""
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in TABLES[name].items()}
    )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table, table_dir / "_arriving")
    # File streams order files by modification time, so mtimes must differ by more than the clock resolution.
    mtime = max(file.stat().st_mtime for file in table_dir.iterdir()) + 1
    os.utime(table_dir / "_arriving", (mtime, mtime))
    (table_dir / "_arriving").rename(path)


def write_tables(data_dir, **tables: list[tuple]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for name in TABLES:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_raw_input_files(data_dir: str, output_dir: Path) -> tuple[str, str]:
    """Export the rating_lines and movie_lines tables as raw text files and return their paths."""
    paths = []
    for name in ("rating_lines", "movie_lines"):
        lines = (
            pq.read_table(f"{data_dir}/{name}.parquet")
            .sort_by("line_no")["line"]
            .to_pylist()
        )
        (output_dir / f"{name}.txt").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
        paths.append(str(output_dir / f"{name}.txt"))
    return tuple(paths)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query, ignoring row order."""
    actual, expected = result.toArrow(), run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance, err_msg=name
        )


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs_and_input_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the number of Spark jobs an action runs and the number of rows they read from files."""
    num_jobs, stages = _run_with_metrics(spark, action)
    return num_jobs, sum(stage.inputRecords() for stage in stages)


def count_shuffles(
    spark: SparkSession, action: Callable[[], object], min_rows: int
) -> int:
    """Count the action's shuffles that write at least ``min_rows`` rows."""
    return sum(
        stage.shuffleWriteRecords() >= min_rows
        for stage in _run_with_metrics(spark, action)[1]
    )


def measure_shuffle_sizes(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[int, int]]:
    """Return the shuffle write size, as (rows, bytes), of each of the action's stages."""
    return [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in _run_with_metrics(spark, action)[1]
    ]


def count_table_writes(
    spark: SparkSession, action: Callable[[], object], num_rows: int
) -> int:
    """Count the action's table writes that output exactly ``num_rows`` rows."""
    return sum(
        stage.outputRecords() == num_rows
        for stage in _run_with_metrics(spark, action)[1]
    )


def _run_with_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, list]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    # Spark evicts skipped stages from the status store early. They read no input, so they can be ignored.
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return len(job_ids), [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("halfstar-scratch-*/*")
    )


def read_valid_rows(data_dir: str, name: str = "ratings") -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return df[df.rating.isin(SCALE)].reset_index(drop=True)


def read_valid_multiset(data_dir: str, name: str = "ratings") -> Counter:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(RATING_COLUMNS)
    ).to_pylist()
    return Counter(tuple(row.values()) for row in rows if row["rating"] in SCALE)


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def with_model_keys(df: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Return the ratings with all seven stage keys as strings, so null is treated as a regular key."""
    df = df.merge(pd.read_parquet(f"{data_dir}/movies.parquet"), how="left")
    rated_at = pd.to_datetime(
        df.rated_at.astype("Int64")
        .to_numpy("int64", na_value=-(2**63))
        .view("datetime64[s]")
    )
    keys = {
        "movie": df.movie_id,
        "user": df.user_id,
        "genres": df.genres,
        "release_year": df.title.str.extract(r"(?s)([0-9]{4}).\Z")[0],
        "review_year": rated_at.year.astype("Int64"),
        "review_week": (rated_at.dayofyear.astype("Int64") + 6) // 7,
        "review_hour": rated_at.hour.astype("Int64"),
    }
    return pd.DataFrame(keys).astype("string").fillna("<null>").assign(rating=df.rating)


def stagewise_predictions(
    train_df: pd.DataFrame, stages: Sequence[str], lam: float, df: pd.DataFrame
) -> pd.Series:
    """Fit a reference effect model on the given key columns and score ``df``. Unseen keys yield NaN."""
    mean = train_df.rating.mean()
    residuals = train_df.rating - mean
    predictions = pd.Series(mean, df.index)
    for stage in stages:
        groups = residuals.groupby(train_df[stage])
        effects = groups.sum() / (groups.size() + lam)
        residuals = residuals - train_df[stage].map(effects)
        predictions = predictions + df[stage].map(effects)
    return predictions


class ReferenceEffectModel:
    """Reference pandas implementation of the movie and user effect model."""

    def __init__(self, ratings: pd.DataFrame, lam: float = 5):
        self.mean = ratings.rating.mean()
        self.effects, self.counts = {}, {}
        residuals = ratings.rating - self.mean
        for key in ("movie_id", "user_id"):
            groups = residuals.groupby(ratings[key])
            self.counts[key], self.effects[key] = groups.size(), groups.sum() / (
                groups.size() + lam
            )
            residuals = residuals - ratings[key].map(self.effects[key])
        self.residuals = residuals

    def predict(self, df: pd.DataFrame) -> pd.Series:
        return self.mean + sum(
            df[key].map(effects) for key, effects in self.effects.items()
        ).fillna(0)

    def features(self, df: pd.DataFrame) -> np.ndarray:
        """Build the feature matrix: intercept, movie and user effects, and log1p of their rating counts."""
        effects = [
            df[key].map(values).fillna(0) for key, values in self.effects.items()
        ]
        log_counts = [
            np.log1p(df[key].map(counts).fillna(0))
            for key, counts in self.counts.items()
        ]
        return np.column_stack([np.ones(len(df)), *effects, *log_counts])

    def baseline_rmse(self, df: pd.DataFrame) -> float:
        return root_mean_square(
            df.rating - self.mean - self.features(df)[:, 1:3].sum(axis=1)
        )
