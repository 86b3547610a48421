"""Versioned job outputs with atomic commits.

Each job run writes a new numbered release and commits it once every table has been written::

    <output>/v00000001/<table>/part-*.parquet
    <output>/v00000001/manifest.json      schemas, row counts and job metadata
    <output>/v00000001/_COMPLETE
    <output>/_numbers/00/00/00/01         version index, which avoids listing all releases

Readers use the latest committed release. A rerun therefore replaces the outputs without duplicating rows, and
an interrupted run leaves the previous release intact. Nothing is overwritten or deleted, so retention of old
releases is up to the directory's owner. Concurrent writers to the same directory are not supported.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from halfstar.session import map_concurrently
from halfstar.sources import files
from halfstar.sources.merging import MergeRule
from halfstar.sources.scratch import get_shared_dir, write_measured

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"
COMPLETION_MARKER = "_COMPLETE"
NUMBER_INDEX = "_numbers"
NUMBER_DIGITS = 8
EXPORT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass
class Release:
    """The output tables and metadata of a single job run."""

    spark: SparkSession
    path: str
    schemas: dict[str, dict] = field(default_factory=dict)
    metrics: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    subfolders: dict[str, str] = field(default_factory=dict)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        metrics: Mapping[str, Mapping[str, Column]] | None = None,
    ) -> None:
        """Write tables to an uncommitted release. ``metrics`` defines per-table aggregates for the manifest."""

        def write_table(name: str) -> dict[str, Any]:
            return write_measured(
                tables[name], self.table_path(name), **(metrics or {}).get(name, {})
            )

        self.metrics.update(
            zip(tables, map_concurrently(self.spark, write_table, tables))
        )
        self.schemas.update(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )

    def write_apart(
        self,
        rows: DataFrame,
        label: str,
        tables: Mapping[str, Sequence[str]],
        **metrics: Column,
    ) -> dict[str, Any]:
        """Write several tables in one pass by partitioning on the ``label`` column, which holds each row's table name.

        ``tables`` maps each table name to its columns. Returns the given metrics, aggregated over all rows.
        """
        row_counts = {f"_rows_{name}": count_if(col(label) == name) for name in tables}
        observed_metrics = write_measured(
            rows, f"{self.path}/by_{label}", label, **row_counts, **metrics
        )
        for name, columns in tables.items():
            self.subfolders[name] = f"by_{label}/{label}={name}"
            files.make_directory(self.spark, self.table_path(name))
            self.metrics[name] = {"rows": observed_metrics[f"_rows_{name}"]}
            self.schemas[name] = rows.select(*columns).schema.jsonValue()
        return {name: observed_metrics[name] for name in metrics}

    def commit(self, **notes: Any) -> "Release":
        """Write the manifest and completion marker, making the release visible to readers."""
        self.notes.update(notes)
        manifest = {
            key: getattr(self, key)
            for key in ("notes", "metrics", "schemas", "subfolders")
        }
        files.create_text_file(
            self.spark, f"{self.path}/{MANIFEST}", json.dumps(manifest, indent=1)
        )
        files.create_text_file(self.spark, f"{self.path}/{COMPLETION_MARKER}", "")
        log.info("published %s: %s %s", self.path, self.metrics, self.notes)
        return self

    @property
    def number(self) -> int:
        return int(self.path[-NUMBER_DIGITS:])

    def table_path(self, name: str) -> str:
        return f"{self.path}/{self.subfolders.get(name, name)}"

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.schemas[name])

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(
            files.escape_glob(self.table_path(name))
        )

    def rows(self, name: str) -> int:
        return self.metrics[name]["rows"]


@dataclass(frozen=True)
class OutputFolder:
    """A directory of versioned releases."""

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, path: str | None
    ) -> "OutputFolder":
        """Use ``path`` if given, otherwise a unique path for this job under the shared directory."""
        return cls(
            spark,
            (
                str(path)
                if path
                else f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
            ),
        )

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def draft(self) -> Release:
        """Start a release with the next version number, so it never collides with an interrupted run's files."""
        version = next(self._numbers(), 0) + 1
        files.create_text_file(
            self.spark, self._index_path(f"{version:0{NUMBER_DIGITS}d}"), ""
        )
        files.make_directory(self.spark, self._release_path(version))
        return Release(self.spark, self._release_path(version))

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        metrics: Mapping[str, Mapping[str, Column]] | None = None,
        **notes: Any,
    ) -> Release:
        """Write and commit a release in one step."""
        release = self.draft()
        release.write(tables, metrics)
        return release.commit(**notes)

    def release(self, version: int) -> Release:
        """Load a committed release from its manifest."""
        path = self._release_path(version)
        return Release(
            self.spark,
            path,
            **json.loads(files.read_text(self.spark, f"{path}/{MANIFEST}")),
        )

    def latest(self) -> Release | None:
        """Return the latest committed release, or ``None`` if there is none."""
        for version in self._numbers():
            if files.exists(
                self.spark, f"{self._release_path(version)}/{COMPLETION_MARKER}"
            ):
                return self.release(version)
        return None

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest committed release. Incremental tables are assembled from their increments."""
        release = self.latest()
        if release is None or name not in release.notes.get("pieces", release.schemas):
            raise FileNotFoundError(
                f"{self.path} holds no complete release with table {name}"
            )
        if "pieces" not in release.notes:
            return release.table(name)
        versions = release.notes["pieces"][name]
        rules = release.notes["rules"]
        if name not in rules:
            return self.pieces(name, versions)
        rule = MergeRule(**rules[name])
        base_df = self.pieces(name, versions[-1:])
        return rule.show(
            rule.update(base_df, self.pieces(name, versions[:-1]))
            if len(versions) > 1
            else base_df
        )

    def pieces(self, name: str, versions: Sequence[int]) -> DataFrame:
        """Read a table's rows from the given releases without merging them."""
        paths = (
            files.escape_glob(f"{self._release_path(version)}/{name}")
            for version in versions
        )
        return self.spark.read.schema(self.release(versions[0]).schema(name)).parquet(
            *paths
        )

    def _numbers(self) -> Iterator[int]:
        """Yield the version numbers of all releases, committed or not, highest first.

        Release directories are listed only once the index is exhausted, e.g. if the output was copied without it.
        """
        yield from self._indexed_numbers("")
        pattern = f"{files.escape_glob(self.path)}/v{'[0-9]' * NUMBER_DIGITS}"
        yield from (
            int(name[1:]) for name in files.iter_names_descending(self.spark, pattern)
        )

    def _indexed_numbers(self, prefix: str) -> Iterator[int]:
        """Yield the indexed version numbers that start with ``prefix``. Each index directory has at most 100 entries."""
        if len(prefix) == NUMBER_DIGITS:
            yield int(prefix)
            return
        for digit_pair in files.iter_names_descending(
            self.spark, f"{files.escape_glob(self._index_path(prefix))}/[0-9][0-9]"
        ):
            yield from self._indexed_numbers(prefix + digit_pair)

    def _index_path(self, digits: str) -> str:
        return "/".join(
            [
                self.path,
                NUMBER_INDEX,
                *(digits[start : start + 2] for start in range(0, len(digits), 2)),
            ]
        )

    def _release_path(self, version: int) -> str:
        return f"{self.path}/v{version:0{NUMBER_DIGITS}d}"


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Export a DataFrame for an external consumer, such as a charting tool. ``path`` must not already exist."""
    if file_format not in EXPORT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {sorted(EXPORT_OPTIONS)}"
        )
    df.write.format(file_format).options(**EXPORT_OPTIONS[file_format]).save(path)
