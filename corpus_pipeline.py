"""Five-stage pipeline that turns raw documents into a training mixture. Part of :mod:`halfstar.llm`.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, with ``text`` cleaned and ``n_chars`` updated. Documents with no remaining words are
dropped. IDs, languages and sources may be null, and empty input produces empty output.

    python corpus_pipeline.py /data/corpus /data/mixture
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, octet_length

from halfstar.llm.corpus import Corpus, stored_steps
from halfstar.llm.decontamination import remove_benchmark_passages
from halfstar.llm.jobs import read_corpus_table
from halfstar.llm.line_rules import clean_lines
from halfstar.llm.mixing import mix_sources
from halfstar.llm.simhash import find_near_duplicates
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.session import get_spark_session
from halfstar.sources import files
from halfstar.sources.outputs import OutputFolder, Release
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including documents with null text."""
    corpus = Corpus.of(docs)
    cleaned_df = clean_lines(corpus.rows, text=corpus.working_name("text"))
    return _with_cleaned_text(corpus, cleaned_df.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Identical rows are also deduplicated."""
    corpus = Corpus.of(docs)
    text_col = corpus.working_name("text")
    id_col = corpus.working_name("doc_id")
    clusters_df = find_near_duplicates(
        corpus.rows, text_col, id_col, shingle_words=4, max_distance=4
    )
    return corpus.result(clusters_df.filter("is_representative"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any 200-byte substring that appears more than once in the corpus."""
    corpus = Corpus.of(docs)
    return _with_cleaned_text(
        corpus, remove_repeated_bytes(corpus.rows, text=corpus.working_name("text"))
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of phrases found in the data directory's ``benchmark`` table."""
    corpus = Corpus.of(docs)
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _with_cleaned_text(
        corpus,
        remove_benchmark_passages(
            corpus.rows, benchmark_df, text=corpus.working_name("text")
        ),
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to rebalance sources, using the input token count as the budget. Return one row per sampled copy."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_tables = []
    for _, stage in STAGES:
        with stored_steps(spark) as retained_tables:
            retained_tables.append(materialise(stage(spark, docs, sf_dir)))
        for table in previous_tables:
            table.discard()
        docs = retained_tables[0].frame
        previous_tables = retained_tables
    return docs


def publish(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, Release]:
    """Run all stages and publish each result as a ``documents`` table in ``<output_dir>/<stage>``.

    A stage is skipped if it already has a complete release for its current inputs, so interrupted runs resume and a
    benchmark change reruns only the last two stages. Each manifest records the output row and byte counts.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    releases = {}
    inputs = {"documents": files.fingerprint(spark, table_path(data_dir, "documents"))}
    size_metrics = {"text_bytes": coalesce(F.sum(octet_length("text")), lit(0))}
    for name, stage in STAGES:
        if stage is cut_benchmark_passages:
            inputs = {
                **inputs,
                "benchmark": files.fingerprint(
                    spark, table_path(data_dir, "benchmark")
                ),
            }
        folder = OutputFolder(spark, output_dir).subfolder(name)
        release = folder.latest()
        if release is None or release.notes["inputs"] != inputs:
            with stored_steps(spark):
                result_df = stage(spark, docs, data_dir)
                release = folder.publish(
                    {"documents": result_df}, {"documents": size_metrics}, inputs=inputs
                )
        docs, inputs, releases[name] = (
            release.table("documents"),
            {**inputs, name: release.number},
            release,
        )
    return releases


def main() -> None:
    """Run or resume the pipeline and print each stage's output size and path."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and mix a text corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a subfolder for each stage"
    )
    options = parser.parse_args()
    spark = get_spark_session()
    for name, release in publish(spark, options.data_dir, options.output_dir).items():
        metrics = release.metrics["documents"]
        print(
            f"{name}: {metrics['rows']:,} rows with {metrics['text_bytes']:,} bytes in {release.table_path('documents')}"
        )


def _with_cleaned_text(corpus: Corpus, cleaned_df: DataFrame) -> DataFrame:
    text = col("kept_text")
    updated_columns = {
        corpus.working_name("text"): text,
        corpus.working_name("n_chars"): length(text).cast("bigint"),
    }
    return corpus.result(
        cleaned_df.filter(text.rlike(r"\S")).withColumns(updated_columns)
    )


if __name__ == "__main__":
    main()
