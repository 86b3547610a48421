import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from halfstar.sources.scratch import materialise
from tests.llm.texts import (
    edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

CLEAN = generate_text(201, 90)
LONG = generate_text(202, 3000)
SHARED = generate_text(203, 60)
QUESTION = generate_text(204, 25)
PLANTED = {
    1001: CLEAN,
    1002: f"Home | News | Contact\n{generate_text(205, 90)}",
    1003: "Too short.",
    1004: LONG,
    1005: LONG,
    1006: f"{LONG} Nearly.",
    1007: f"{generate_text(206, 60)} {SHARED}",
    1008: f"{SHARED} {generate_text(207, 60)}",
    1009: f"{generate_text(208, 60)} {QUESTION}",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_df = make_documents_df(spark, [*edge_case_rows(), *PLANTED.items()])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["kept", "kept_text", "fingerprint", "row"], lit("mine"))
    )
    results, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, data_dir)).frame
        assert docs_df.dtypes[: len(input_dtypes)] == input_dtypes
        results.append(collect_by_doc_id(docs_df.filter("doc_id > 1000")))
        for row in results[-1].values():
            assert (row.n_chars, row.kept, row.kept_text, row.fingerprint) == (
                len(row.text),
                "mine",
                "mine",
                "mine",
            )
        assert results[-1][1001].text == CLEAN

    filtered, doc_deduped, span_deduped, decontaminated, mixed = results
    assert set(PLANTED) - set(filtered) == {1003} and filtered[
        1002
    ].text == generate_text(205, 90)
    assert set(filtered) - set(doc_deduped) == {1005, 1006}
    assert (
        span_deduped[1004].text,
        span_deduped[1007].text,
        span_deduped[1008].text,
    ) == (LONG, f"{generate_text(206, 60)} ", f" {generate_text(207, 60)}")
    assert (
        QUESTION in span_deduped[1009].text
        and decontaminated[1009].text == f"{generate_text(208, 60)} ."
    )
    assert set(mixed) == set(decontaminated)


def test_pipeline_completes_when_first_stage_drops_all_documents(spark, data_dir):
    make_documents_df(spark, [(1, None), (None, "Too short.")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_interrupted_run_resumes_and_benchmark_update_reruns_only_downstream_stages(
    spark, data_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    make_documents_df(spark, list(PLANTED.items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [corpus_pipeline.STAGES[0], ("simhash_near_dedup", interrupt)],
        )
        corpus_pipeline.publish(spark, data_dir, f"{data_dir}/out")
    resumed_releases = corpus_pipeline.publish(
        spark, data_dir, f"{data_dir}/out"
    ).values()
    assert [
        (release.number, release.rows("documents")) for release in resumed_releases
    ] == [(1, 8), *[(1, 6)] * 4]

    new_benchmark_df = spark.createDataFrame(
        [(2, CLEAN)], "item_id bigint, text string"
    )
    new_benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet", mode="append")
    rerun_releases = corpus_pipeline.publish(spark, data_dir, f"{data_dir}/out")
    assert [release.number for release in rerun_releases.values()] == [1, 1, 1, 2, 2]
    assert (
        collect_by_doc_id(rerun_releases["source_mixing"].table("documents"))[1001].text
        == "."
    )
