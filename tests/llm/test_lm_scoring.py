import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from halfstar.llm import attention, lm_scoring, terms
from halfstar.llm.attention import ADAM_DECAYS, Adam, Network
from halfstar.llm.lm_scoring import (
    LanguageModel,
    Settings,
    score_documents,
    build_unigram_model,
)
from halfstar.llm.pieces import PieceModel
from tests.llm.texts import make_documents_df, generate_text

NETWORK = Network.for_counts(np.arange(20, 0, -1.0), width=4, context=5, classes=4)


def random_weights(network: Network) -> np.ndarray:
    return np.random.default_rng(1).normal(0, 0.4, network.initial_weights(0).shape)


@pytest.mark.parametrize("first_scored", [0, 2])
def test_gradients_match_finite_differences(first_scored):
    rng = np.random.default_rng(2)
    weights = random_weights(NETWORK)
    windows = rng.integers(0, 14, (6, 6))
    loss_mask = rng.random((6, 5)) < 0.8
    gradient, loss_mask[:, :first_scored] = np.zeros_like(weights), False
    NETWORK.log_probabilities(weights, windows, loss_mask, gradient)
    for index in np.ndindex(weights.shape):
        perturbation = np.zeros_like(weights)
        perturbation[index] = 1e-6
        log_prob_minus, log_prob_plus = (
            NETWORK.log_probabilities(
                weights + sign * perturbation, windows, loss_mask
            ).sum()
            for sign in (-1, 1)
        )
        assert gradient[index] == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2e-6, abs=1e-5
        )
    assert set(np.flatnonzero(gradient.any(axis=1))) <= set(NETWORK.used_rows(windows))


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_predictions_sum_to_one_and_are_causal(monkeypatch, precision):
    monkeypatch.setattr(attention, "LARGEST_LEARNT_CLASS", 5)
    network = Network.for_counts(np.arange(20, 0, -1.0), width=4, context=5, classes=4)
    assert 0 < network.learnt_bounds[-1] < 20
    windows = np.array([[3, 1, 4, token, (token * 7) % 20, 9] for token in range(20)])
    log_probs = network.log_probabilities(
        random_weights(network).astype(precision), windows, np.ones((20, 5), bool)
    )
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :2], log_probs[0, :2])


def test_single_precision_stays_close_to_double():
    windows = np.random.default_rng(3).integers(0, 20, (50, 6))
    loss_mask = np.ones((50, 5), bool)
    weights_fp64, weights_fp32 = (
        random_weights(NETWORK).astype(precision)
        for precision in (np.float64, np.float32)
    )
    gradients = np.zeros_like(weights_fp64), np.zeros_like(weights_fp32)
    log_probs = [
        NETWORK.log_probabilities(weights, windows, loss_mask, gradient)
        for weights, gradient in zip((weights_fp64, weights_fp32), gradients)
    ]
    assert np.abs(log_probs[0] - log_probs[1]).mean() < 0.03
    assert np.linalg.norm(gradients[0] - gradients[1]) < 0.03 * np.linalg.norm(
        gradients[0]
    )


@pytest.mark.parametrize("width", [3, 4])
def test_adam_matches_reference_update_and_skips_unused_tokens(width):
    network = Network.for_counts(np.arange(20, 0, -1.0), width, context=5, classes=4)
    windows = np.random.default_rng(4).integers(0, 14, (6, 6))
    loss_mask = np.ones((6, 5), bool)
    initial_weights, (beta1, beta2) = random_weights(network), ADAM_DECAYS
    adam = Adam(network, initial_weights, rate=0.01)
    expected = initial_weights.copy()
    first_moment = 0
    second_moment = 0
    for step in (1, 2, 3):
        adam.step(windows, loss_mask)
        gradient = np.zeros_like(initial_weights)
        network.log_probabilities(expected, windows, loss_mask, gradient)
        first_moment = beta1 * first_moment + (1 - beta1) * gradient / loss_mask.size
        second_moment = (
            beta2 * second_moment + (1 - beta2) * (gradient / loss_mask.size) ** 2
        )
        expected -= (
            0.01
            * first_moment
            / (1 - beta1**step)
            / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-7)
        )
    assert adam.weights == pytest.approx(expected, abs=1e-4)
    assert (adam.weights[windows[:, :-1]] != initial_weights[windows[:, :-1]]).all()
    assert (adam.weights[14:20] == initial_weights[14:20]).all()


def test_scoring_does_not_materialise_full_batch_attention():
    network = Network.for_counts(1e6 / np.arange(1, 2001), width=16, context=32)
    weights = network.initial_weights(0)
    windows = np.random.default_rng(5).integers(0, 2000, (1024, 33))
    tracemalloc.start()
    try:
        log_probs = network.log_probabilities(
            weights, windows, np.ones((1024, 32), bool)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * network.width * log_probs.nbytes


@pytest.mark.parametrize("tile_logits", [1, 60])
def test_tiling_preserves_probabilities_and_gradients(monkeypatch, tile_logits):
    rng = np.random.default_rng(6)
    weights = random_weights(NETWORK)
    windows = rng.integers(0, 20, (23, 6))
    loss_mask = rng.random((23, 5)) < 0.8
    untiled_gradient, tiled_gradient, loss_mask[:, 0] = (
        np.zeros_like(weights),
        np.zeros_like(weights),
        False,
    )
    expected = NETWORK.log_probabilities(weights, windows, loss_mask, untiled_gradient)
    monkeypatch.setattr(attention, "TILE_LOGITS", tile_logits)
    assert NETWORK.log_probabilities(weights, windows, loss_mask) == pytest.approx(
        expected
    )
    assert NETWORK.log_probabilities(
        weights, windows, loss_mask, tiled_gradient
    ) == pytest.approx(expected)
    assert tiled_gradient == pytest.approx(untiled_gradient)


def test_baseline_and_subwords_are_computed_in_one_pass(spark, monkeypatch):
    original_per_text, calls = terms.per_text, []

    def spy_per_text(function, fields, *columns, **options):
        calls.append(fields)
        return original_per_text(function, fields, *columns, **options)

    for module in (terms, lm_scoring):
        monkeypatch.setattr(module, "per_text", spy_per_text)
    # Synthetic texts with frequent, rare, out-of-vocabulary and very long words.
    texts = [
        None,
        " ",
        generate_text(1, 80),
        generate_text(2, 80),
        "Once " + "uncharacteristically " * 3,
        "never seen: naïve 字",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)), 2).withColumn(
        "unseen", col("doc_id") == 5
    )
    rows = (
        score_documents(docs_df, "unseen", settings=Settings(phases=1))
        .orderBy("doc_id")
        .collect()
    )
    processor = PieceModel.load(spark).processor
    normalised_texts = [
        b" ".join((text or "").encode().lower().split()) for text in texts
    ]
    assert [row.n_subwords for row in rows] == [
        len(processor.encode(text)) + 1 for text in normalised_texts
    ]
    assert len(calls) == 2


def test_overlapping_windows_score_each_token_once(spark):
    settings = Settings(width=4, context=8, overlap=3)
    tokenizer = PieceModel.load(spark)
    word_counts_df = spark.createDataFrame(
        [(b"an", 9), (b"be", 4), (b"ka", 1)], "term binary, count bigint"
    )
    unigram_model = build_unigram_model(word_counts_df, 3, tokenizer, settings)
    weights = random_weights(unigram_model.network)
    model = LanguageModel(
        unigram_model.encoder,
        unigram_model.network,
        spark.sparkContext.broadcast(weights),
        settings,
    )

    docs_df = make_documents_df(
        spark,
        [
            (0, ""),
            *((size, "be " * size) for size in range(6, 15)),
            (1, generate_text(3, 40)),
        ],
        1,
    )
    scores = model.score(model.encoder.encode(col("text").cast("binary")))
    for text, (score, n_subwords) in docs_df.select("text", scores).collect():
        normalised_text = b" ".join(text.encode().lower().split())
        token_ids = model.encoder.rank[
            tokenizer.processor.encode(normalised_text, add_bos=True, add_eos=True)
        ]
        expected = 0
        for pos in range(len(token_ids) - 1):
            start = 0 if pos < 8 else (pos - 3) // 5 * 5
            window = np.pad(token_ids[start : pos + 2], (0, 7 - pos + start))
            expected += model.network.log_probabilities(
                weights, window[None], np.ones((1, 8), bool)
            )[0, pos - start]
        assert n_subwords == len(token_ids) - 1 and score == pytest.approx(
            expected / math.log(10)
        )


def test_training_learns_to_attend_to_earlier_words(spark):
    # Each synthetic text alternates one colour with "and", so predicting it requires looking two words back.
    rng = random.Random(1)
    colours = ["red", "green", "blue", "black", "white", "gold", "pink", "brown"]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{rng.choice(colours)} and " * rng.randint(10, 15))
            for doc_id in range(2400)
        ],
        2,
    )
    docs_df = docs_df.withColumn("unseen", when(col("doc_id") < 200, True))
    scores_df = score_documents(
        docs_df, "unseen", settings=Settings(batch_windows=8)
    ).filter("unseen")
    model_score, baseline_score, n_tokens = scores_df.agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")
    ).first()
    best_bigram_score = -math.log10(len(colours)) * n_tokens / 2
    assert baseline_score < best_bigram_score < 2 * model_score < 0


def test_batch_size_grows_with_tokens_seen_up_to_limit():
    settings = Settings(context=32, batch_windows=256)
    assert [
        settings.batch_size(32 * n_windows) for n_windows in (0, 100, 10_000, 10**12)
    ] == [8, 10, 100, 256]
    assert Settings(batch_windows=2).batch_size(0) == 2
