"""A one-layer, attention-only causal transformer in NumPy: per-batch log probabilities, gradients and Adam updates.

All weights are rows of one matrix, so Spark can average task updates by row index. A two-level hierarchical softmax
predicts the frequency class and then the token within it, using about 60 logits instead of the vocabulary's 32,000.
Both levels use corpus token frequencies as priors, so the untrained network is equivalent to a unigram model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import sizes_to_offsets

# Tokens in larger classes are too rare to train on, so their within-class probabilities depend only on frequency.
LARGEST_LEARNT_CLASS = 1024
# Clipping logits to this magnitude prevents overflow in exp without having to compute the maximum logit.
MAX_LOGIT = 30
# IEEE 754 float32 exponent encoding.
FLOAT_EXPONENT_UNIT = 2**23
FLOAT_EXPONENT_BIAS = 127
ADAM_DECAYS, ADAM_EPSILON = (0.9, 0.99), 1e-8
# Approximate number of logits per attention tile. Tile arrays fit in the CPU cache and are
# small enough for the allocator to reuse rather than release to the OS.
TILE_LOGITS = 2**16


class Layers(NamedTuple):
    """Per-layer views of a weight or gradient matrix. The query and key projections are fused into one matrix."""

    tokens: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    value: np.ndarray
    classes: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class Network:
    """Non-trainable network state. Token IDs are in descending frequency order, so each class is a contiguous range.

    ``class_priors`` holds each class's relative frequency in the corpus; ``member_priors``, each token's in its class.
    """

    width: int
    context: int
    class_of: np.ndarray
    class_priors: np.ndarray
    member_priors: np.ndarray
    learnt_bounds: list[int]

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, width: int, context: int, classes: int = 32
    ) -> "Network":
        """Bin positive, descending token counts into classes of equal total sqrt(count) to minimise evaluation cost."""
        sqrt_counts = np.sqrt(counts)
        bin_ids = (
            (sqrt_counts.cumsum() - sqrt_counts) / sqrt_counts.sum() * classes
        ).astype(int)
        _, class_of, sizes = np.unique(bin_ids, return_inverse=True, return_counts=True)
        totals = np.bincount(class_of, counts)
        priors = (
            values.astype(np.float32)
            for values in (totals / totals.sum(), counts / totals[class_of])
        )
        trainable_sizes = sizes[np.maximum.accumulate(sizes) <= LARGEST_LEARNT_CLASS]
        return cls(
            width,
            context,
            class_of.astype(np.uint8),
            *priors,
            sizes_to_offsets(trainable_sizes).tolist()
        )

    def layers(self, matrix: np.ndarray) -> Layers:
        return Layers(
            *(matrix[start:end] for start, end in pairwise(self._layer_bounds))
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        shape = (self._layer_bounds[-1], self.width)
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, shape)
            .astype(np.float32)
        )
        layers = self.layers(weights)
        layers.classes[:], layers.members[:] = 0, 0
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        loss_mask: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of ``windows[i, j + 1]`` given its prefix; 0 unless ``loss_mask[i, j]``.

        If ``gradient`` is provided, accumulate the gradient of the total negative log-likelihood into it.
        """
        layers = self.layers(weights)
        inputs = windows[:, :-1]
        # Positions before the first scored target only provide context, so they need no queries.
        query_slice = slice(int(loss_mask.any(axis=0).argmax()), None)
        grad = None if gradient is None else self.layers(gradient)
        log_probs = np.zeros(loss_mask.shape, weights.dtype)
        causal_mask = np.tri(self.context, dtype=weights.dtype)[query_slice]
        tiles = []

        def compute_hidden_states() -> np.ndarray:
            hidden = np.empty(
                (len(windows), len(causal_mask), self.width), weights.dtype
            )
            for tile in _iter_tiles(len(windows), causal_mask.size):
                activations = _Attention.over(layers, inputs[tile], causal_mask)
                _dense(activations.attended, layers.value, out=hidden[tile])
                hidden[tile] += activations.own
                if grad:
                    tiles.append((tile, activations))
            return hidden

        log_probs[:, query_slice], d_hidden = self._predict(
            layers,
            grad,
            compute_hidden_states(),
            windows[:, 1:][:, query_slice],
            loss_mask[:, query_slice],
        )
        if grad is None:
            return log_probs

        d_queries = np.empty_like(d_hidden)
        d_embedded = np.empty((*inputs.shape, self.width), weights.dtype)
        for tile, activations in tiles:
            activations.backward(
                layers, d_hidden[tile], d_queries[tile], d_embedded[tile]
            )
            _scatter_add_rows(
                grad.tokens, inputs[tile].ravel(), _flatten_batch(d_embedded[tile])
            )
        grad.value[:] += _flatten_batch(
            np.concatenate([activations.attended for _, activations in tiles])
        ).T @ _flatten_batch(d_hidden)
        grad.query[:] += _flatten_batch(
            np.concatenate([activations.own for _, activations in tiles])
        ).T @ _flatten_batch(d_queries)
        grad.positions[:] += d_embedded.sum(axis=0)
        return log_probs

    def used_rows(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the weight rows that can affect the output for these windows."""
        is_used = np.ones(self._layer_bounds[-1], bool)
        self.layers(is_used).tokens[:] = False
        is_used[windows] = True
        return np.flatnonzero(is_used)

    @cached_property
    def _layer_bounds(self) -> list[int]:
        vocab_size = len(self.class_of)
        num_classes = len(self.class_priors)
        return sizes_to_offsets(
            [
                vocab_size,
                self.context,
                self.width,
                self.width,
                num_classes,
                self.learnt_bounds[-1],
            ]
        ).tolist()

    def _predict(
        self,
        layers: Layers,
        grad: Layers | None,
        hidden: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, given ``grad``, the gradient w.r.t. ``hidden``; 0 where unscored."""
        class_ids = np.where(
            loss_mask, self.class_of.take(targets), len(self.class_priors)
        ).ravel()
        order = np.argsort(class_ids, kind="stable")[: np.count_nonzero(loss_mask)]
        states = _flatten_batch(hidden).take(order, axis=0)
        tokens = targets.take(order)
        classes = class_ids.take(order)
        del hidden

        class_softmax = _SegmentedSoftmax(
            layers.classes,
            self.class_priors,
            [0, len(layers.classes)],
            [0, len(states)],
        )
        log_probs, d_states = class_softmax.log_probabilities(
            states, classes, grad and grad.classes
        )
        state_offsets = np.searchsorted(
            classes, np.arange(len(self.learnt_bounds), dtype=np.uint8)
        ).tolist()
        member_softmax = _SegmentedSoftmax(
            layers.members, self.member_priors, self.learnt_bounds, state_offsets
        )
        num_trainable = state_offsets[-1]
        member_log_probs, d_member_states = member_softmax.log_probabilities(
            states[:num_trainable], tokens[:num_trainable], grad and grad.members
        )
        log_probs += np.concatenate(
            [member_log_probs, np.log(self.member_priors[tokens[num_trainable:]])]
        )
        if grad:
            d_states[:num_trainable] += d_member_states

        def restore_order(values: np.ndarray) -> np.ndarray:
            restored = np.zeros((len(class_ids), values.shape[1]), values.dtype)
            _scatter_rows(restored, order, values)
            return restored.reshape(*loss_mask.shape, -1)

        return restore_order(log_probs[:, None])[..., 0], grad and restore_order(
            d_states
        )


class Adam:
    """Sparse Adam optimiser that updates a copy of the weights, skipping embeddings of tokens absent from the batch."""

    def __init__(self, network: Network, weights: np.ndarray, rate: float):
        self.weights, self.tokens = weights.copy(), 0
        self._network = network
        self._rate = rate
        self._steps = 0
        self._gradient, self._mean, self._square = (
            np.zeros_like(weights) for _ in range(3)
        )

    def step(self, windows: np.ndarray, loss_mask: np.ndarray) -> None:
        self._network.log_probabilities(
            self.weights, windows, loss_mask, self._gradient
        )
        rows, num_tokens, (beta1, beta2) = (
            self._network.used_rows(windows),
            int(np.count_nonzero(loss_mask)),
            ADAM_DECAYS,
        )
        self._steps, self.tokens = self._steps + 1, self.tokens + num_tokens
        step_size = (
            self._rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        )
        matrices = self.weights, self._gradient, self._mean, self._square
        weights, gradient, first_moment, second_moment = submatrices = [
            matrix.take(rows, axis=0) for matrix in matrices
        ]
        gradient /= num_tokens
        first_moment *= beta1
        first_moment += (1 - beta1) * gradient
        second_moment *= beta2
        second_moment += (1 - beta2) * gradient**2
        weights -= step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
        gradient[:] = 0
        for matrix, values in zip(matrices, submatrices):
            _scatter_rows(matrix, rows, values)


class _Attention(NamedTuple):
    """Attention activations for a batch of windows, saved for the backward pass."""

    embedded: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray

    @classmethod
    def over(
        cls, layers: Layers, inputs: np.ndarray, causal_mask: np.ndarray
    ) -> "_Attention":
        """Run the forward pass, computing queries for the trailing positions, one per row of ``causal_mask``."""
        embedded = layers.tokens.take(inputs, axis=0)
        embedded += layers.positions
        keys = _batch_transpose(embedded).copy()
        query_inputs = np.ascontiguousarray(embedded[:, -len(causal_mask) :])
        queries = _dense(query_inputs, layers.query)
        attention = _exp_in_place(queries @ keys)
        attention *= causal_mask
        # Adding 1 to the denominator lets a token attend to nothing and avoids division by zero.
        attention *= 1 / (1 + _row_sums(attention))
        return cls(
            embedded, keys, query_inputs, queries, attention, attention @ embedded
        )

    def backward(
        self,
        layers: Layers,
        d_hidden: np.ndarray,
        d_queries: np.ndarray,
        d_embedded: np.ndarray,
    ) -> None:
        """Backpropagate ``d_hidden``, writing the gradients to ``d_queries`` and ``d_embedded``."""
        d_attended = _dense(d_hidden, layers.value.T.copy())
        d_scores = d_attended @ self.keys
        d_scores -= _row_sums(d_attended * self.attended)
        d_scores *= self.attention
        np.matmul(d_scores, self.embedded, out=d_queries)
        np.matmul(_batch_transpose(self.attention), d_attended, out=d_embedded)
        d_embedded += _batch_transpose(d_scores) @ self.queries
        d_query_inputs = _dense(d_queries, layers.query.T.copy(), out=d_attended)
        d_query_inputs += d_hidden
        d_embedded[:, -d_query_inputs.shape[1] :] += d_query_inputs


class _SegmentedSoftmax(NamedTuple):
    """One softmax per segment. ``edges`` delimits each segment's states and ``bounds`` its candidate ``table`` rows.

    A row's unnormalised probability is ``prior * exp(logit)``. All logits share one buffer, so only the matrix
    multiplications need a separate call per segment.
    """

    table: np.ndarray
    priors: np.ndarray
    bounds: list[int]
    edges: list[int]

    def log_probabilities(
        self, states: np.ndarray, targets: np.ndarray, d_table: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``d_table``, accumulate into it and also return state gradients."""
        if d_table is None:
            return (
                np.log(self._odds_over_totals(states, targets))
                + np.log(self.priors.take(targets)),
                None,
            )

        heights = np.diff(self.bounds)
        widths = np.diff(self.edges)
        offsets = sizes_to_offsets(heights * widths)
        exp_logits = np.empty(offsets[-1], states.dtype)
        normalisers = np.empty(len(states), states.dtype)
        segments = [
            (
                slice(*rows),
                slice(*columns),
                exp_logits[start:end].reshape(rows[1] - rows[0], -1),
            )
            for rows, columns, (start, end) in zip(
                *map(pairwise, (self.bounds, self.edges, offsets.tolist()))
            )
        ]
        flat_indices = np.repeat(
            (offsets - self.edges)[:-1] - np.array(self.bounds)[:-1] * widths, widths
        )
        flat_indices += targets * np.repeat(widths, widths) + np.arange(len(states))

        for rows, columns, block in segments:
            np.matmul(self.table[rows], states[columns].T, out=block)
        target_exp_logits = _exp_in_place(exp_logits).take(flat_indices)
        target_priors = self.priors.take(targets)
        for rows, columns, block in segments:
            np.matmul(self.priors[rows], block, out=normalisers[columns])
        log_probs = np.log(target_exp_logits / normalisers) + np.log(target_priors)

        exp_logits[flat_indices] -= normalisers / target_priors
        priors = self.priors[: len(self.table), None]
        weighted = priors * self.table
        d_weighted = np.empty_like(self.table)
        d_states = np.empty_like(states)
        for rows, columns, block in segments:
            block /= normalisers[columns]
            np.matmul(block, states[columns], out=d_weighted[rows])
            np.matmul(block.T, weighted[rows], out=d_states[columns])
        d_table += priors * d_weighted
        return log_probs, d_states

    def _odds_over_totals(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute each target's probability divided by its prior, one segment at a time."""
        ratios = np.empty(len(states), states.dtype)
        for (row_start, row_end), (start, end) in zip(
            pairwise(self.bounds), pairwise(self.edges)
        ):
            exp_logits = _exp_in_place(
                self.table[row_start:row_end] @ states[start:end].T
            )
            width = end - start
            flat_indices = (
                targets[start:end].astype(np.intp) - row_start
            ) * width + np.arange(width)
            ratios[start:end] = exp_logits.take(flat_indices) / (
                self.priors[row_start:row_end] @ exp_logits
            )
        return ratios


def _iter_tiles(num_windows: int, logits_per_window: int) -> Iterator[slice]:
    tile_size = max(TILE_LOGITS // logits_per_window, 1)
    return (
        slice(start, start + tile_size) for start in range(0, num_windows, tile_size)
    )


def _scatter_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``values`` to ``matrix[rows]``, copying each row as a single element."""
    row_dtype = np.dtype((np.void, matrix.strides[0]))
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add to ``matrix[rows]``, allowing duplicate indices. Viewing column pairs as complex halves the iterations."""
    view_dtype = (
        matrix.dtype if matrix.shape[1] % 2 else np.result_type(matrix, np.complex64)
    )
    rows = rows.astype(np.intp)
    for column, updates in zip(matrix.view(view_dtype).T, values.view(view_dtype).T):
        np.add.at(column, rows, updates)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate logits in place.

    For float32, approximate exp by writing the bit pattern directly (Schraudolph, 1999), which is three times as fast
    and overestimates by up to 6%. The model is trained with this approximation, and its probabilities still sum to 1.
    """
    values = logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits).ravel()
    if values.dtype == np.float32:
        values *= FLOAT_EXPONENT_UNIT / math.log(2)
        values += FLOAT_EXPONENT_UNIT * FLOAT_EXPONENT_BIAS
        np.copyto(values.view(np.int32), values, casting="unsafe")
    else:
        np.exp(values, out=values)
    return logits


def _flatten_batch(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _dense(
    values: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    return np.matmul(
        _flatten_batch(values), matrix, out=None if out is None else _flatten_batch(out)
    ).reshape(*values.shape[:-1], -1)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return _dense(values, np.ones(values.shape[-1], values.dtype))


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)
