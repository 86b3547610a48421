"""Jobs that run the text operators on a data directory. Each returns per-document results, with digests for texts.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and, for jobs that need them, ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from halfstar.llm.decontamination import remove_benchmark_passages
from halfstar.llm.kneser_ney import (
    KneserNeyModel,
    filter_by_perplexity,
    sample_trusted_documents,
)
from halfstar.llm.line_rules import clean_lines
from halfstar.llm.lm_scoring import score_documents
from halfstar.llm.mixing import mix_sources
from halfstar.llm.phrase_dedup import remove_repeated_phrases
from halfstar.llm.simhash import find_near_duplicates
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.token_counts import count_tokens
from halfstar.sources.tables import table_path

FOLDS, HELD_OUT_FOLD = 5, 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, or all columns if none are given."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns or "*")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word metrics, the lines removed by the quality rules, and whether it is kept."""
    return clean_lines(_read_documents(spark, data_dir)).drop("text", "kept_text")


def repeated_phrases(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Return each document's count of words in repeated phrases and a digest of the remaining text."""
    deduped_df = remove_repeated_phrases(
        _read_documents(spark, data_dir), window=window
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), model_path=model_path, carry=["doc_id"]
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Return each document's byte and span counts for repeated substrings, and a digest of the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=min_bytes
    )
    span_count = size("removed_spans").cast("bigint")
    digest = sha2("kept_bytes", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Return each document's count of words in benchmark phrases, and the count and digest of matched item ids."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    hits_df = remove_benchmark_passages(
        _read_documents(spark, data_dir), benchmark_df, window=window
    )
    item_count = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return hits_df.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    target_entropy: float = 0.95,
    max_epochs: float = 4,
) -> DataFrame:
    """Return one row per document occurrence in a source-rebalanced mixture with as many tokens as the corpus."""
    docs = _read_documents(spark, data_dir, "source")
    return mix_sources(docs, target_entropy=target_entropy, max_epochs=max_epochs).drop(
        "text"
    )


def perplexity_quality(
    spark: SparkSession, data_dir: str, keep_share: float = 0.9, max_trusted: int = 3000
) -> DataFrame:
    """Return each document's perplexity and whether it is within the threshold for its language.

    The model is trained on at most ``max_trusted`` documents that are labelled high quality and not labelled toxic.
    """
    docs = _read_documents(spark, data_dir, "lang")
    trusted_ids = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    model = KneserNeyModel.train(
        sample_trusted_documents(docs, trusted_ids, max_ids=max_trusted)
    )
    return filter_by_perplexity(
        docs, model, keep_share=keep_share, carry=["doc_id", "lang"]
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each document with a model trained on 80% of the corpus. Documents with a null id are used for training."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    return score_documents(
        docs, "held_out", model_path=model_path, carry=["doc_id", "held_out"]
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicates(
        _read_documents(spark, data_dir), max_distance=max_distance, carry=["doc_id"]
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", *extra_columns
    )
