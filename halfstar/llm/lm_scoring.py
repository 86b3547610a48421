"""Score documents with a causal self-attention model trained on the same corpus.

1. Count the words in the training texts. The counts define the baseline word unigram model and, once each distinct
   word is tokenised, give the subword frequencies.
2. Materialise every text as subword ids, computed in the same pass as the baseline word lookup.
3. Train the network (:mod:`halfstar.llm.attention`) for one epoch. The texts are partitioned into a few *phases*; in
   each, every task runs Adam on its own texts and Spark averages the updates.
4. Score every text with overlapping sliding windows. Each window scores only tokens not covered by the previous one.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    when,
)

from halfstar.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    segment_ids_and_positions,
)
from halfstar.llm.attention import Adam, Network
from halfstar.llm.corpus import (
    MEGABYTE,
    Corpus,
    per_text,
    materialise_texts,
    stored_steps,
    iter_text_blocks,
)
from halfstar.llm.pieces import PieceModel
from halfstar.llm.terms import Packer, Terms, TermTable, count_terms, min_head_count
from halfstar.llm.vocabulary import Vocabulary
from halfstar.llm.words import Words
from halfstar.sources.scratch import materialise

BLOCK_BYTES = 6 * MEGABYTE
SCORING_WINDOWS = 1024
FIRST_BATCH_WINDOWS = 8
# Additive smoothing for word and subword counts, so that unseen tokens have a non-zero probability.
SMOOTHING = 0.5


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters. Consecutive scoring windows share ``overlap`` tokens."""

    width: int = 16
    context: int = 32
    overlap: int = 8
    phases: int = 4
    batch_windows: int = 256
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("the overlap must be shorter than the context")

    def batch_size(self, tokens_seen: int) -> int:
        """Return the next batch size in windows. It starts small and grows, as early gradients need little averaging."""
        return min(
            max(math.isqrt(tokens_seen // self.context), FIRST_BATCH_WINDOWS),
            self.batch_windows,
        )


@dataclass(frozen=True)
class Encoder:
    """Subword encoder. ``frequent`` caches the piece ids of common words; ``rank`` maps ids to frequency ranks."""

    pieces: PieceModel
    frequent: Broadcast
    rank: np.ndarray

    def encode(self, text: Column) -> Column:
        """Encode a binary text's lower-cased words as subword ids between BOS and EOS tokens, packed as bytes."""
        return per_text(
            self._encode_block, "ids binary", text, block_bytes=BLOCK_BYTES
        )["ids"]

    def unpack(self, packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Unpack encoded texts into a flat array of subword ids and the offsets of each text."""
        return (
            np.frombuffer(b"".join(packed), self.rank.dtype),
            sizes_to_offsets(list(map(len, packed))) // self.rank.itemsize,
        )

    def split(self, words: pa.Array) -> pa.Array:
        """Tokenise each word into subword ids, packed as bytes."""
        (indices, rare_words), cached_ids = (
            self.frequent.value.encode(words),
            self.frequent.value.table["ids"],
        )
        rare_ids = pa.array(
            self.pieces.encode(rare_words.to_numpy(False).tolist()), cached_ids.type
        )
        piece_ids = pa.concat_arrays([*cached_ids.chunks, rare_ids]).take(indices)
        ranks = self.rank.take(piece_ids.flatten().to_numpy())
        return binary_array(
            ranks.tobytes(), piece_ids.offsets.to_numpy() * ranks.itemsize
        )

    def join(self, subwords: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Concatenate the output of :meth:`split` per text and add BOS and EOS. ``text_offsets`` is in words."""
        special_ids = self.rank[
            [self.pieces.processor.bos_id(), self.pieces.processor.eos_id()]
        ]
        _, byte_offsets, data = subwords.buffers()
        text_ids = binary_array(
            data, np.frombuffer(byte_offsets, np.int32)[subwords.offset + text_offsets]
        )
        return pc.binary_join_element_wise(
            special_ids[:1].tobytes(), text_ids, special_ids[1:].tobytes(), b""
        )

    def _encode_block(self, texts: list[bytes]) -> list[pa.Array]:
        words = Words(texts, lower=True)
        return [self.join(self.split(words.array()), words.bounds)]


@dataclass(frozen=True)
class LanguageModel:
    """A network and its weights, which scale with the subword vocabulary rather than the corpus (2 MB by default)."""

    encoder: Encoder
    network: Network
    weights: Broadcast
    settings: Settings
    tokens_seen: int = 0

    def trained(self, rows: DataFrame) -> "LanguageModel":
        """Return the model after one pass over the encoded ``ids`` of each ``phase``, with learning rate decay."""
        model, num_phases = self, self.settings.phases
        for phase in range(num_phases):
            rate = self.settings.learning_rate * (1 - phase / (num_phases + 1))
            model = model._after_phase(
                rows.filter(col("phase") == phase).selectExpr("ids AS text"), rate
            )
        return model

    def score(self, ids: Column) -> Column:
        """Return a struct of an encoded text's ``log10_probability`` and number of ``subwords``, including EOS."""

        def score_block(texts: list[bytes]) -> list[np.ndarray]:
            log_prob_sums = np.zeros(len(texts))
            subword_counts = np.zeros(len(texts), np.int64)
            for text_idx, windows, mask in self._batches(
                texts, self.settings.overlap, lambda: SCORING_WINDOWS
            ):
                log_probs = self.network.log_probabilities(
                    self.weights.value, windows, mask
                )
                np.add.at(log_prob_sums, text_idx, log_probs.sum(axis=1, dtype=float))
                np.add.at(subword_counts, text_idx, mask.sum(axis=1))
            return [log_prob_sums / math.log(10), subword_counts]

        return per_text(
            score_block,
            "log10_probability double, subwords bigint",
            ids,
            block_bytes=BLOCK_BYTES,
        )

    def _after_phase(self, encoded_df: DataFrame, rate: float) -> "LanguageModel":
        """Train on each partition independently, then apply the token-weighted mean of the weight deltas."""
        column_names = [
            "row",
            "tokens",
            *(f"change_{column}" for column in range(self.settings.width)),
        ]

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            adam = Adam(self.network, self.weights.value, rate)

            def get_batch_size() -> int:
                return self.settings.batch_size(self.tokens_seen + adam.tokens)

            for block in chain.from_iterable(
                iter_text_blocks(batch, BLOCK_BYTES) for batch in batches
            ):
                for _, windows, mask in self._batches(
                    block["text"].to_pylist(), 0, get_batch_size, shuffled=True
                ):
                    adam.step(windows, mask)
            rows = np.flatnonzero((adam.weights != self.weights.value).any(axis=1))
            deltas = (adam.weights[rows] - self.weights.value[rows]).astype(
                float
            ) * adam.tokens
            # Emit the task's token count on its first row only, to avoid double counting.
            yield pa.record_batch(
                [rows, adam.tokens * (np.arange(len(rows)) == 0), *deltas.T],
                names=column_names,
            )

        schema = "row bigint, tokens bigint, " + ", ".join(
            f"{name} double" for name in column_names[2:]
        )
        updates = (
            encoded_df.mapInArrow(train_partition, schema)
            .groupBy("row")
            .sum(*column_names[1:])
            .toArrow()
        )
        rows, token_counts, *deltas = (column.to_numpy() for column in updates.columns)
        weights = self.weights.value.copy()
        weights[rows] += np.column_stack(deltas) / max(token_counts.sum(), 1)
        broadcast_weights = encoded_df.sparkSession.sparkContext.broadcast(weights)
        return replace(
            self,
            weights=broadcast_weights,
            tokens_seen=self.tokens_seen + int(token_counts.sum()),
        )

    def _batches(
        self,
        texts: list[bytes],
        overlap: int,
        get_batch_size: Callable[[], int],
        shuffled: bool = False,
    ) -> Iterator[tuple]:
        """Yield batches of windows as (text indices, token ids, loss mask). Each token is scored once."""
        ids, text_offsets = self.encoder.unpack(texts)
        positions = np.arange(self.settings.context + 1)
        stride = self.settings.context - overlap
        num_targets = np.diff(text_offsets) - 1
        text_idx, window_idx = segment_ids_and_positions(
            np.maximum((num_targets - overlap + stride - 1) // stride, 1)
        )
        starts = text_offsets[text_idx] + window_idx * stride
        mask_start = np.where(window_idx > 0, overlap, 0)
        mask_end = num_targets[text_idx] - window_idx * stride
        order = (
            np.random.default_rng(self.settings.seed).permutation(len(mask_start))
            if shuffled
            else np.argsort(mask_start)
        )
        while len(order):
            remaining_batches = math.ceil(len(order) / get_batch_size())
            batch, order = np.split(order, [len(order) // remaining_batches])
            mask = (positions[:-1] >= mask_start[batch, None]) & (
                positions[:-1] < mask_end[batch, None]
            )
            # Tokens past the end of a text are never scored, and the causal mask hides them from scored positions.
            yield text_idx[batch], ids.take(
                starts[batch, None] + positions, mode="clip"
            ), mask


def build_unigram_model(
    word_counts: DataFrame, texts: int, pieces: PieceModel, settings: Settings
) -> LanguageModel:
    """Build a subword unigram model from ``word_counts`` (term, count) and the number of training ``texts``."""
    sc = word_counts.sparkSession.sparkContext

    @arrow_udf("array<int>")
    def encode_terms(terms: pa.Array) -> pa.Array:
        return pa.array(pieces.encode(terms.to_pylist()), pa.list_(pa.int32()))

    with stored_steps(word_counts.sparkSession):
        word_counts = materialise(
            word_counts.withColumn("ids", encode_terms("term"))
        ).frame
        piece_counts = (
            word_counts.select(explode("ids").alias("id"), "count")
            .groupBy("id")
            .sum("count")
            .toArrow()
        )
        min_count = min_head_count(word_counts, length("term") + 4 * size("ids") + 8)
        frequent_words = (
            word_counts.filter(col("count") >= min_count)
            .select("term", "ids")
            .toArrow()
            .combine_chunks()
        )

    counts = np.full(len(pieces.processor), SMOOTHING)
    counts[piece_counts[0].to_numpy()] += piece_counts[1].to_numpy()
    counts[pieces.processor.eos_id()] += texts
    ids_by_frequency = np.argsort(-counts, kind="stable")
    rank = np.argsort(ids_by_frequency).astype(np.min_scalar_type(len(counts)))
    encoder = Encoder(pieces, sc.broadcast(Vocabulary(frequent_words)), rank)
    network = Network.for_counts(
        counts[ids_by_frequency], settings.width, settings.context
    )
    return LanguageModel(
        encoder, network, sc.broadcast(network.initial_weights(settings.seed)), settings
    )


def score_documents(
    docs: DataFrame,
    held_out: str,
    text: str = "text",
    model_path: str | None = None,
    settings: Settings = Settings(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Train on the rows whose boolean column ``held_out`` is false or null, and score all rows.

    Each text is tokenised into words (ASCII lower-cased) plus an EOS token; a null or empty text has only EOS. Adds:

    * ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    * ``base_score``: the text's log10 probability under the word unigram model;
    * ``score``: its log10 probability under the attention model, summed over ``n_subwords`` predictions.

    Duplicate texts count once per occurrence. Without training rows both models are uniform. Updates are averaged over
    tasks, so ``score`` varies slightly with the input partitioning; all other columns are exact.

    :param model_path: see :meth:`PieceModel.load`.
    :param carry: input columns to pass through to the result (default: all). They are materialised and shuffled once.
    """
    spark = docs.sparkSession
    corpus = Corpus.of(docs, carry)
    text_bytes = corpus.utf8(text)
    is_training = ~corpus.column(held_out).eqNullSafe(True)
    train_df = corpus.rows.filter(is_training)
    with stored_steps(spark) as retained_tables:
        word_counts = materialise(
            count_terms(train_df, text_bytes, _tokenise_lowercase), total=F.sum("count")
        )
        num_eos = train_df.count()
        num_tokens = (word_counts.metrics["total"] or 0) + num_eos
        vocab_size = word_counts.metrics["rows"] + (num_eos > 0)
        oov_log_prob = math.log10(
            SMOOTHING / (num_tokens + SMOOTHING * (vocab_size + 1))
        )
        log_prob_gain = log10(1 + col("count") / SMOOTHING)
        baseline = TermTable.store(
            word_counts.frame, gain=log_prob_gain, known=lit(1).cast("bigint")
        )
        model = build_unigram_model(
            word_counts.frame, num_eos, PieceModel.load(spark, model_path), settings
        )

        phase = when(
            is_training,
            pmod(F.hash(monotonically_increasing_id()), lit(settings.phases)),
        )
        head_sums = baseline.head_sums(
            text_bytes,
            _tokenise_lowercase,
            _make_subword_packer(spark, baseline, model.encoder),
        )
        encoded = materialise_texts(
            corpus.rows.select(*corpus.carried, head_sums, phase.alias("phase")),
            "phase",
        )
        rows = encoded.frame.withColumn("ids", col("sums.head.packed"))
        score = model.trained(rows).score(col("ids"))
        scored = materialise(
            rows.select(
                *corpus.carried, baseline.without_tail_terms(), score.alias("lm")
            )
        )
        retained_tables += [encoded, scored, baseline.tail.scratch]

    scores_df = baseline.add_tail(encoded.frame, scored.frame)
    encoded.discard()
    baseline.tail.discard()
    return corpus.result(
        scores_df,
        n_tokens="length",
        n_known=col("known") + int(num_eos > 0),
        train_tokens=lit(num_tokens).cast("bigint"),
        base_score=col("length") * oov_log_prob
        + col("gain")
        + math.log10(1 + num_eos / SMOOTHING),
        score="lm.log10_probability",
        n_subwords="lm.subwords",
    )


def _make_subword_packer(
    spark: SparkSession, baseline: TermTable, encoder: Encoder
) -> Packer:
    """Build a packer that encodes texts from indices into the baseline's head vocabulary, which is tokenised once."""
    head_subwords = spark.sparkContext.broadcast(
        encoder.split(baseline.head.value.table["term"].combine_chunks())
    )

    def pack(words: Terms, rows: np.ndarray, tail_words: pa.Array) -> pa.Array:
        subwords = pa.concat_arrays(
            [head_subwords.value, encoder.split(tail_words)]
        ).take(rows)
        return encoder.join(subwords, sizes_to_offsets(words.lengths - 1))

    return pack


def _tokenise_lowercase(texts: list[bytes]) -> Terms:
    words = Words(texts, lower=True)
    return Terms(words.array(), sizes_to_segment_ids(words.counts), words.counts + 1)
