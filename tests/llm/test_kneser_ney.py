import math
from collections import Counter, defaultdict

import pytest

from halfstar.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    filter_by_perplexity,
    sample_trusted_documents,
)
from tests.llm.texts import edge_case_rows, make_documents_df, generate_text

TRUSTED_TEXTS = [
    *(generate_text(seed, 60, syllables=2) for seed in range(60)),
    "",
    "one",
]


def tokens_of(text: str | None) -> list:
    return ["start", *(text or "").encode().split(), "end"]


class ReferenceKneserNey:
    """Reference implementation of interpolated Kneser-Ney smoothing, using its recursive definition."""

    def __init__(self, texts: list[str], order: int):
        raw_counts = Counter(
            tuple(tokens[start : end + 1])
            for tokens in map(tokens_of, texts)
            for end in range(1, len(tokens))
            for start in range(max(end - order + 1, 0), end + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        counts = {
            ngram: (
                n
                if len(ngram) == order or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            for ngram, n in raw_counts.items()
        }
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        for length in range(1, order + 1):
            n = Counter(
                count for ngram, count in counts.items() if len(ngram) == length
            )
            can_estimate = n[1] and n[2] and n[3] and n[4]
            estimates = (
                [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, context: tuple, word) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def log10_probability(self, text: str | None) -> float:
        tokens = tokens_of(text)
        contexts = (
            tuple(tokens[max(end - self.order + 1, 0) : end])
            for end in range(1, len(tokens))
        )
        return sum(
            math.log10(self.probability(context, word))
            for context, word in zip(contexts, tokens[1:])
        )


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.train(
        make_documents_df(
            spark, list(enumerate([*TRUSTED_TEXTS, TRUSTED_TEXTS[0], None]))
        ),
        head_bytes=3_000,
    )


def test_scores_match_reference_implementation(spark, model, no_broadcasts):
    reference = ReferenceKneserNey(TRUSTED_TEXTS, 3)
    for context in [(), ("start",), tuple(tokens_of(TRUSTED_TEXTS[0])[3:5])]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], "unknown"]
        ) == pytest.approx(1)

    input_rows = [
        *edge_case_rows(),
        *enumerate(TRUSTED_TEXTS[:5]),
        (0, generate_text(777, 300, syllables=2)),
    ]
    rows = filter_by_perplexity(make_documents_df(spark, input_rows), model).collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        assert row.n_tokens == len(tokens_of(row.text)) - 1
        assert row.log10_probability == pytest.approx(
            reference.log10_probability(row.text)
        )
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / row.n_tokens)
        )


def test_perplexity_threshold_is_computed_per_language(spark, model):
    # Synthetic documents: one language resembles the trusted corpus and one does not. Every tenth document is corrupted.
    input_rows = [
        (
            doc_id,
            generate_text(1000 + doc_id, 100, syllables).replace(
                " ", "$$$ " if doc_id % 10 == 9 else " "
            ),
            language,
        )
        for language, syllables in (("near", 2), (None, 4))
        for doc_id in range(30)
    ]
    rows = filter_by_perplexity(
        make_documents_df(spark, [*input_rows, *[(0, "the same", "tied")] * 5]), model
    ).collect()
    assert all(row.kept == (row.doc_id % 10 != 9) for row in rows)
    thresholds = {row.lang: row.max_perplexity for row in rows}
    assert thresholds["near"] < thresholds[None]


def test_empty_training_corpus_keeps_all_documents(spark, awkward):
    rows = filter_by_perplexity(
        awkward, KneserNeyModel.train(make_documents_df(spark, []), order=2)
    ).collect()
    assert {(row.perplexity, row.kept) for row in rows} == {(1.0, True)}


def test_trusted_sample_respects_max_ids(spark):
    docs_df = make_documents_df(
        spark, [(None, "nameless"), *((doc_id, "text") for doc_id in range(40))]
    )
    trusted_ids_df = spark.createDataFrame(
        [(None,), *[(doc_id,) for doc_id in range(20)] * 2], "doc_id bigint"
    )
    sampled_ids = [
        row.doc_id
        for row in sample_trusted_documents(
            docs_df, trusted_ids_df, max_ids=12
        ).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == 12 and max(sampled_ids) < 20
