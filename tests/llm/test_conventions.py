"""Contract tests for how every operator handles empty input and extra columns."""

import pytest
from pyspark.sql.functions import col, lit, when

from halfstar.llm.corpus import ROW_BUCKET_BITS, Corpus
from halfstar.llm.decontamination import remove_benchmark_passages
from halfstar.llm.kneser_ney import KneserNeyModel, filter_by_perplexity
from halfstar.llm.line_rules import clean_lines
from halfstar.llm.lm_scoring import Settings, score_documents
from halfstar.llm.mixing import mix_sources
from halfstar.llm.phrase_dedup import remove_repeated_phrases
from halfstar.llm.simhash import find_near_duplicates
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.token_counts import count_tokens
from halfstar.llm.url_filter import filter_urls
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_documents_df, generate_text
from tests.support import physical_plan

# Operators, keyed by the name of one of their output columns.
OPERATORS = {
    "kept": clean_lines,
    "n_words": remove_repeated_phrases,
    "n_tokens": count_tokens,
    "n_removed": lambda docs_df: remove_repeated_bytes(docs_df, batches=2),
    "n_hit": lambda docs_df: remove_benchmark_passages(
        docs_df, docs_df, item_id="doc_id"
    ),
    "epoch": mix_sources,
    "perplexity": lambda docs_df: filter_by_perplexity(
        docs_df, KneserNeyModel.train(docs_df, order=1)
    ),
    "listed": lambda docs_df: filter_urls(
        docs_df, docs_df, url="text", listed_url="text"
    ),
    "score": lambda docs_df: score_documents(
        docs_df, "held_out", settings=Settings(phases=1)
    ),
    "fingerprint": find_near_duplicates,
}


def documents_with_conflicting_columns(spark, rows: list[tuple], result_column: str):
    extra_columns = [
        lit("mine").alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, result_column.upper())
    ]
    return make_documents_df(spark, rows).select(
        "*", lit(True).alias("held_out"), *extra_columns
    )


@pytest.mark.parametrize("column", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(spark, column):
    docs_df = documents_with_conflicting_columns(
        spark, [(1, generate_text(1, 60)), (None, generate_text(2, 60))], column
    )
    result_df = OPERATORS[column](docs_df)
    assert (
        result_df.columns[: len(docs_df.columns) - 1] == docs_df.columns[:-1]
        and column.upper() not in result_df.columns
    )
    rows = result_df.collect()
    assert len(rows) == 2
    for row in rows:
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"} and row[
            column
        ] not in ("mine", None)


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_empty_result(spark, column):
    result_df = OPERATORS[column](documents_with_conflicting_columns(spark, [], column))
    assert column in result_df.columns and result_df.collect() == []


def test_joins_results_without_shuffling_documents(spark):
    num_rows = 3 * 2**ROW_BUCKET_BITS
    corpus = Corpus.of(spark.range(num_rows, numPartitions=2)).numbered(batches=2)
    id_column = corpus.column("id")
    joined_df = corpus.joined(
        corpus.rows.filter(id_column % 3 == 0).select(
            "row", (id_column * 2).alias("twice")
        )
    )
    assert (
        joined_df.filter(
            col("twice").eqNullSafe(when(id_column % 3 == 0, id_column * 2))
        ).count()
        == num_rows
    )
    plan = physical_plan(joined_df)
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="no column 'body'"):
        clean_lines(make_documents_df(spark, []), text="body")
