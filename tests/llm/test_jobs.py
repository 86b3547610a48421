"""Test the jobs on the sample documents combined with edge-case rows."""

import math
import shutil
import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import jobs, jobs_sql
from tests.llm.texts import DOCUMENT_SCHEMA, edge_case_rows

JOBS_AND_SQL = {
    jobs.line_quality: jobs_sql.WORD_MEASURES,
    jobs.repeated_phrases: jobs_sql.REPEATED_PHRASES,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.language_model_scores: jobs_sql.UNIGRAM_SCORES,
}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows += [
        {"doc_id": doc_id, "text": text and text[:20_000]}
        for doc_id, text in edge_case_rows()
    ]
    # DuckDB has no CRC-32, so precompute the holdout split as a column. The jobs don't read it.
    held_out = [
        row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1
        for row in rows
    ]
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA).append_column(
        "held_out", pa.array(held_out)
    )
    pq.write_table(table, folder / "documents.parquet")
    shutil.copyfile(f"{sample_dir}/benchmark.parquet", folder / "benchmark.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS_AND_SQL)
def test_job_matches_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(JOBS_AND_SQL[job]).to_arrow_table()
    actual = job(spark, str(corpus_dir)).toArrow()
    if "score" in actual.column_names:
        assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())
    sort_keys = [(name, "ascending") for name in expected.column_names]
    tables = (
        table.select(expected.column_names).sort_by(sort_keys).to_pandas()
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(*tables, rtol=1e-9)


@pytest.mark.parametrize("job", [jobs.line_quality, jobs.perplexity_quality])
def test_quality_filters_agree_with_labels(spark, sample_dir, job):
    labelled_results = (
        job(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    retention_rates = labelled_results.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.85 and retention_rates[0] < 0.5
