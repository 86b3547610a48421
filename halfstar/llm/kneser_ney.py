"""A quality filter based on each document's perplexity under an n-gram model trained on trusted text.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1998), estimated by joins over sharded count tables.
Each text is one sequence of unnormalised words between start and end tokens. N-grams are keyed by 64-bit hashes.

Scoring uses the factorisation p(w | h) = backoff(h) * p(w | shorter h) * lift(h w), where the lift is 1 for an unseen
n-gram and the backoff is 1 for an unseen context. A text's log probability is then a constant per token plus one
weight, log lift + log backoff, for each occurrence of a known n-gram, so scoring takes a single join and a sum.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    log10,
    percentile,
    xxhash64,
)

from halfstar.llm.arrays import mix64, segment_ids_and_positions
from halfstar.llm.bloom import BlockedBloomFilter
from halfstar.llm.corpus import Corpus, map_blocks, stored_steps
from halfstar.llm.terms import HEAD_BYTES, Terms, TermTable
from halfstar.llm.words import Words
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import materialise

# Reserved hashes for the empty context and the start and end tokens.
NO_CONTEXT, START, END = 0, 1, 2
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Log10 perplexities are rounded to this many decimals, which bounds the frequency table used to compute quantiles.
LOG_DIGITS = 3


def sample_trusted_documents(
    docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", max_ids: int = 3000
) -> DataFrame:
    """Return the documents for a hash-based sample of at most ``max_ids`` trusted ids. Null ids never match."""
    sampled_ids = (
        trusted_ids.select(doc_id)
        .dropna()
        .distinct()
        .orderBy(xxhash64(doc_id), doc_id)
        .limit(max_ids)
    )
    return docs.join(broadcast(sampled_ids), doc_id, "left_semi")


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: log10 n-gram weights, a Bloom filter of known n-grams, and per-token and per-text constants."""

    order: int
    weights: TermTable
    known: BlockedBloomFilter
    per_token: float
    per_text: float

    @classmethod
    def train(
        cls,
        trusted_docs: DataFrame,
        text: str = "text",
        order: int = 3,
        head_bytes: int = HEAD_BYTES,
    ) -> "KneserNeyModel":
        """Train on the distinct texts in ``trusted_docs``. If there are none, every text gets probability 1."""
        corpus = Corpus.of(trusted_docs)
        with stored_steps(trusted_docs.sparkSession) as retained_tables:
            ngrams_df = _discounted_counts(
                corpus.rows.select(corpus.utf8(text).alias("text")).distinct(), order
            )
            total = F.sum("adjusted")
            continuation_count = count("*").alias("followers")
            aggregates = total.alias("total"), (F.sum("discount") / total).alias(
                "backoff"
            )
            contexts = Lookup.store(
                ngrams_df.groupBy("context").agg(*aggregates, continuation_count),
                "context",
            )
            reserved_contexts = contexts.frame.filter(
                col("context").isin(NO_CONTEXT, START)
            ).collect()
            backoffs = {
                NO_CONTEXT: 1.0,
                START: 1.0,
                **{row.context: row.backoff for row in reserved_contexts},
            }
            # Unigrams back off to a uniform distribution over the vocabulary plus one unknown token.
            uniform_prob = 1 / (
                1
                + sum(
                    row.followers
                    for row in reserved_contexts
                    if row.context == NO_CONTEXT
                )
            )

            backoffs_df = contexts.frame.select(col("context").alias("term"), "backoff")
            model_df = _compute_lifts(
                attach(ngrams_df, contexts), order, uniform_prob
            ).join(backoffs_df, "term", "left")
            weight = log10(col("lift") * coalesce("backoff", lit(1.0)))
            weights = TermTable.store(model_df, head_bytes, weight=weight)
            bloom_filter = BlockedBloomFilter.build(
                ngrams_df, col("term"), ngrams_df.count()
            )
            retained_tables.append(weights.tail.scratch)
        return cls(
            order,
            weights,
            bloom_filter,
            math.log10(backoffs[NO_CONTEXT] * uniform_prob),
            math.log10(backoffs[START]),
        )

    def score(
        self, df: DataFrame, text: Column, *passthrough: Column | str
    ) -> DataFrame:
        """Score binary ``text``. Return ``passthrough``, ``length`` (words and end token) and ``log10_probability``."""
        sums_df = self.weights.sum_per_text(
            df, text, partial(_candidate_ngrams, self.known, self.order), *passthrough
        )
        log_probability = col("weight") + col("length") * self.per_token + self.per_text
        return sums_df.withColumn("log10_probability", log_probability).drop("weight")


def filter_by_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    text: str = "text",
    language: str = "lang",
    keep_share: float = 0.9,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Flag the ``keep_share`` fraction of each language's documents with the lowest perplexity as ``kept``.

    Adds ``n_tokens``, ``log10_probability``, ``perplexity``, ``max_perplexity`` (the language's ``keep_share``
    quantile) and ``kept``. Perplexities are compared at a precision of about 0.25%, and all ties with the threshold
    are kept. Null languages form a separate group. A null or empty text is scored on its end token only.

    :param carry: the input columns to pass through, by default all. They are materialised and shuffled once.
    """
    corpus = Corpus.of(docs, carry)
    log_perplexity = -col("log10_probability") / col("length")
    with stored_steps(docs.sparkSession) as retained_tables:
        scored = model.score(
            corpus.rows,
            corpus.utf8(text),
            *corpus.carried,
            corpus.column(language).alias("language"),
        )
        scored = materialise(
            scored.withColumn("level", F.round(log_perplexity, LOG_DIGITS))
        )
        histogram_df = scored.frame.groupBy("language", "level").count()
        thresholds = histogram_df.groupBy("language").agg(
            percentile("level", keep_share, col("count")).alias("limit")
        )
        thresholds = Lookup.store(thresholds, "language")
        retained_tables += [scored, thresholds.scratch]
    return corpus.result(
        attach(scored.frame, thresholds),
        n_tokens="length",
        log10_probability="log10_probability",
        perplexity=F.pow(10.0, log_perplexity),
        max_perplexity=F.pow(10.0, "limit"),
        kept=col("level") <= col("limit"),
    )


class _NGrams(NamedTuple):
    """N-grams of one length, one ending at each token. ``exists`` marks tokens with enough context in their text."""

    owners: np.ndarray
    hashes: np.ndarray
    exists: np.ndarray


def _iter_ngrams_by_length(words: Words, order: int) -> Iterator[_NGrams]:
    doc_indices, positions = segment_ids_and_positions(words.counts + 2)
    tokens = np.where(positions == 0, np.uint64(START), np.uint64(END))
    tokens[(positions > 0) & (positions <= words.counts[doc_indices])] = words.hashes()
    hashes = tokens
    for length in range(1, order + 1):
        if length > 1:
            hashes = mix64(mix64(np.roll(hashes, 1)) + tokens)
        yield _NGrams(
            doc_indices, hashes.view(np.int64), positions >= max(length - 1, 1)
        )


def _candidate_ngrams(
    known: BlockedBloomFilter, order: int, texts: list[bytes]
) -> Terms:
    """Return the n-grams that pass the Bloom filter. Most longer n-grams are unseen, so this avoids shuffling them."""
    words, hashes, doc_indices = Words(texts), [], []
    for ngrams in _iter_ngrams_by_length(words, order):
        candidates = np.flatnonzero(ngrams.exists & known.contains(ngrams.hashes))
        hashes.append(ngrams.hashes[candidates])
        doc_indices.append(ngrams.owners[candidates])
    return Terms(
        pa.array(np.concatenate(hashes)), np.concatenate(doc_indices), words.counts + 1
    )


def _discounted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return each ``term`` with its counts, discount, ``context`` (minus last word) and ``suffix`` (minus first word).

    ``adjusted`` is the number of distinct words that precede the n-gram. It falls back to the raw ``count`` for
    highest-order n-grams and those that start a text, since no preceding words are counted for them.
    """

    def extract_ngrams(block: pa.RecordBatch) -> np.ndarray:
        columns, lower_order_hashes = [], None
        for length, ngrams in enumerate(
            _iter_ngrams_by_length(Words(block["text"].to_pylist()), order), start=1
        ):
            suffix = (
                np.full_like(ngrams.hashes, NO_CONTEXT)
                if length == 1
                else lower_order_hashes
            )
            ngram_columns = np.stack(
                [
                    np.full_like(suffix, length),
                    ngrams.hashes,
                    np.roll(suffix, 1),
                    suffix,
                ]
            )
            columns.append(ngram_columns[:, ngrams.exists])
            lower_order_hashes = ngrams.hashes
        return np.hstack(columns)

    occurrences_df = map_blocks(
        texts, extract_ngrams, "n int, term bigint, context bigint, suffix bigint"
    )
    counts_df = materialise(
        occurrences_df.groupBy(occurrences_df.columns).count()
    ).frame
    adjusted_df = counts_df.groupBy(col("suffix").alias("term")).agg(
        count("*").alias("adjusted")
    )
    ngrams = counts_df.join(adjusted_df, "term", "left").withColumn(
        "adjusted", coalesce("adjusted", "count")
    )
    orders = range(1, order + 1)
    counts_of_counts = {
        f"n{n}_{c}": expr(f"count_if(n = {n} AND adjusted = {c})")
        for n in orders
        for c in range(1, 5)
    }
    ngrams = materialise(ngrams, **counts_of_counts)
    discounts = [
        _estimate_discounts([ngrams.metrics[f"n{n}_{c}"] for c in range(1, 5)])
        for n in orders
    ]
    return ngrams.frame.withColumn(
        "discount", lit(discounts)[col("n") - 1][expr("int(least(adjusted, 3)) - 1")]
    )


def _estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            c - (c + 1) * scale * counts_of_counts[c] / counts_of_counts[c - 1]
            for c in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _compute_lifts(ngrams_df: DataFrame, order: int, uniform_prob: float) -> DataFrame:
    """Interpolate each order with the next lower one. ``lift`` is the probability divided by the backoff estimate."""
    discounted_prob = (col("adjusted") - col("discount")) / col("total")
    ngrams_df = materialise(
        ngrams_df.select(
            "term", "suffix", "count", "backoff", discounted_prob.alias("own"), "n"
        ),
        "n",
    ).frame
    order_lookups = []
    for length in range(1, order + 1):
        order_df = ngrams_df.filter(col("n") == length)
        if order_lookups:
            lower_order_df = order_lookups[-1].frame.selectExpr(
                "term AS suffix", "probability AS shorter"
            )
            order_df = attach(
                order_df, order_lookups[-1].part(lower_order_df, "suffix")
            )
        else:
            order_df = order_df.withColumn("shorter", lit(uniform_prob))
        interpolation_exprs = [
            "own + backoff * shorter AS probability",
            "1 + own / (backoff * shorter) AS lift",
        ]
        order_lookups.append(
            Lookup.store(
                order_df.selectExpr("term", "count", *interpolation_exprs), "term"
            )
        )
    return reduce(DataFrame.union, [lookup.frame for lookup in order_lookups])
