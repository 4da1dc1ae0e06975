"""A small causal self-attention language model over subword ids, implemented in numpy.

A single attention head with a learned relative position bias feeds one hidden layer. The output is
a class-factored softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001): the network
predicts a frequency class, and corpus counts give each subword's probability within that class.
This is a normalised distribution over the whole vocabulary at a small fraction of the cost of a
full softmax.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crivo.llm.batches import Ragged
from crivo.llm.learning import Shapes, aligned_zeros, named_views, zero_parameters

# Sized so that a batch of windows and its activations fit in one core's share of the CPU cache.
BATCH_WINDOWS = 64

# BLAS multiplies blocks of this many windows directly; it repacks larger matrices first.
_BLOCK_WINDOWS = 4
# Scores are computed in base 2, because exp2 costs half as much as exp.
_LOG2_E = math.log2(math.e)
# Scores are clipped to this magnitude before exponentiation to prevent overflow.
_MAX_SAFE_SCORE = 40 * _LOG2_E
# Additive smoothing applied to every subword count.
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class AttentionConfig:
    """Model dimensions.

    Each window predicts ``stride`` new tokens and includes the preceding ``overlap`` tokens as
    context. The most frequent subwords each get a dedicated row of the ``embeddings``; all other
    subwords share the last quarter of the rows, assigned round-robin.
    """

    overlap: int = 8
    stride: int = 24
    width: int = 16
    hidden: int = 32
    classes: int = 64
    embeddings: int = 2048

    def __post_init__(self) -> None:
        if self.width % 2:
            raise ValueError(f"the width must be even, not {self.width}")


@dataclass(frozen=True)
class WindowBatch:
    """A batch of overlapping windows; ``owners`` holds the text index of each window.

    The overlap at the start of ``inputs`` is context only. Each later position predicts the
    corresponding entry of ``targets``, and ``scored`` is the loss mask.
    """

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    owners: np.ndarray


def iter_window_batches(
    token_ids: Ragged,
    sizes: AttentionConfig,
    boundary_id: int,
    batch_windows: int,
    rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of windows that score each token once, plus a final ``boundary_id`` per text.

    The boundary token also pads both ends of each text.
    """
    overlap = sizes.overlap
    stride = sizes.stride
    lengths = token_ids.lengths()
    window_counts = lengths // stride + 1
    windows = Ragged.of_lengths(
        np.repeat(np.arange(len(token_ids)), window_counts), window_counts
    )
    text_starts = windows.offsets * stride + np.arange(len(token_ids) + 1) * (
        overlap + 1
    )
    stream = np.full(text_starts[-1] + overlap + stride + 1, boundary_id)
    for start, text in zip(text_starts + overlap + 1, token_ids):
        stream[start : start + len(text)] = text

    spans = sliding_window_view(stream, overlap + stride + 1)
    offsets = windows.places() * stride
    order = rng.permutation(len(offsets)) if rng else np.arange(len(offsets))
    text_indices = windows.values[order]
    offsets = offsets[order]
    starts = text_starts[text_indices] + offsets
    last_scored = np.minimum(lengths[text_indices] - offsets, stride - 1)
    loss_mask = np.tri(stride, dtype=bool).take(last_scored, axis=0)
    for batch_start in range(0, len(order), batch_windows):
        batch_slice = slice(batch_start, batch_start + batch_windows)
        tokens = spans[starts[batch_slice]]
        yield WindowBatch(
            tokens[:, :-1],
            tokens[:, overlap + 1 :],
            loss_mask[batch_slice],
            text_indices[batch_slice],
        )


class _ActivationBuffers:
    """Preallocated activations for a batch of ``count`` windows, overwritten by the next batch.

    To stay within the CPU cache, each gradient reuses the memory of an array that is no longer
    needed by the time that gradient is computed.
    """

    def __init__(
        self, count: int, sizes: AttentionConfig, classes: int, dtype: np.dtype
    ) -> None:
        window_size = sizes.overlap + sizes.stride
        width = sizes.width

        def allocate_shared_views(*dims: int) -> list[np.ndarray]:
            buffer = aligned_zeros((count, sizes.stride, max(dims)), dtype)
            return [
                np.ndarray((count, sizes.stride, dim), dtype, buffer) for dim in dims
            ]

        self.seen = self.d_keys = aligned_zeros((count, window_size, width), dtype)
        self.keys = aligned_zeros((count, width, window_size), dtype)
        self.d_seen = self.keys.reshape(self.seen.shape)
        self.queries = aligned_zeros((count, sizes.stride, width), dtype)
        self.attention = aligned_zeros((count, sizes.stride, window_size), dtype)
        # Each position's features are its attention output followed by its own token embedding.
        self.features = aligned_zeros((count, sizes.stride, 2 * width), dtype)
        self.hidden, self.d_features = allocate_shared_views(sizes.hidden, 2 * width)
        self.d_hidden, self.d_scores = allocate_shared_views(sizes.hidden, window_size)
        self.odds, self.d_queries = allocate_shared_views(classes, width)
        self.attended, self.last = np.split(self.features, 2, axis=-1)
        self.d_attended, self.d_last = np.split(self.d_features, 2, axis=-1)
        self.total_odds = np.zeros((count, sizes.stride), dtype)
        self.rows = np.zeros((count, window_size), int)
        # Flat indices into ``odds`` of each position's first class and of its target class.
        self.first_odds = classes * np.arange(count * sizes.stride).reshape(count, -1)
        self.truth = np.zeros_like(self.first_odds)


class AttentionModel:
    """A language model built from per-token counts, whose last entry is the text boundary token.

    Before training it predicts the smoothed unigram distribution, regardless of context.
    """

    def __init__(
        self, token_counts: np.ndarray, sizes: AttentionConfig, seed: int = 0
    ) -> None:
        self.sizes = sizes
        self.boundary = len(token_counts) - 1
        token_probs = (token_counts + _PSEUDO_COUNT) / (
            token_counts + _PSEUDO_COUNT
        ).sum()
        frequency_order = np.argsort(-token_counts, kind="stable")
        ranks = np.argsort(frequency_order)
        mass_before = (
            np.cumsum(token_probs[frequency_order]) - token_probs[frequency_order]
        )[ranks]
        _, self._classes = np.unique(
            (mass_before * sizes.classes).astype(int), return_inverse=True
        )
        class_probs = np.bincount(self._classes, token_probs)
        self._log_within_class = np.log(token_probs / class_probs[self._classes])
        n_shared = max(sizes.embeddings // 4, 1)
        n_dedicated = sizes.embeddings - n_shared
        self._rows = np.where(
            ranks < n_dedicated, ranks, n_dedicated + (ranks - n_dedicated) % n_shared
        )
        self._pairs = np.arange(sizes.embeddings * sizes.width // 2).reshape(
            sizes.embeddings, -1
        )
        self._state: _ActivationBuffers | None = None

        window_size = sizes.overlap + sizes.stride
        distances = (
            sizes.overlap + np.arange(sizes.stride)[:, None] - np.arange(window_size)
        )
        self._causal_mask = distances >= 0
        self._distances = distances.clip(0)

        self._shapes: Shapes = {
            "embedding": (sizes.embeddings, sizes.width),
            # With a single head, only the product of the query and key projections matters.
            "query_key": (sizes.width, sizes.width),
            "distance_bias": (window_size,),
            "value": (sizes.hidden, sizes.width),
            "residual": (sizes.hidden, sizes.width),
            # The last hidden unit is fixed at 1, so the last column acts as a bias.
            "output": (len(class_probs), sizes.hidden),
        }
        self.parameters = zero_parameters(self._shapes)
        weights = self.weights
        rng = np.random.default_rng(seed)
        for matrix in (
            weights.embedding,
            weights.query_key,
            weights.value,
            weights.residual,
        ):
            matrix[:] = rng.normal(0, sizes.width**-0.5, matrix.shape)
        weights.distance_bias[:] = -2 * np.log1p(np.arange(window_size))
        weights.output[:, -1] = np.log(class_probs)

    @property
    def weights(self) -> SimpleNamespace:
        return named_views(self.parameters, self._shapes)

    def windows(
        self,
        token_ids: Ragged,
        batch_windows: int,
        rng: np.random.Generator | None = None,
    ) -> Iterator[WindowBatch]:
        return iter_window_batches(
            token_ids, self.sizes, self.boundary, batch_windows, rng
        )

    def log10_probabilities(
        self, token_ids: Ragged, batch_windows: int = BATCH_WINDOWS
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its final boundary token."""
        layers = self._layers()
        totals = np.zeros(len(token_ids))
        for batch in self.windows(token_ids, batch_windows):
            state = self._forward(layers, batch)
            log_probs = self._log_within_class.take(batch.targets)
            log_probs += np.log(state.odds.take(state.truth) / state.total_odds)
            np.add.at(totals, batch.owners, _row_sums(log_probs * batch.scored))
        return totals / np.log(10)

    def gradient(self, batch: WindowBatch) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the scored tokens.

        The result has the same layout as ``parameters``.
        """
        layers = self._layers()
        gradient = np.zeros_like(self.parameters)
        width = self.sizes.width
        state = self._forward(layers, batch)
        grads = named_views(gradient, self._shapes)

        d_logits = state.odds
        d_logits.ravel()[state.truth.ravel()] -= state.total_odds.ravel()
        d_logits *= (batch.scored / (state.total_odds * int(batch.scored.sum())))[
            ..., None
        ]
        grads.output[:] = _sum_of_outer_products(d_logits, state.hidden)
        _project(d_logits, layers.output, state.d_hidden)
        hidden_squared = np.square(state.hidden, out=state.hidden)
        state.d_hidden *= np.subtract(1, hidden_squared, out=hidden_squared)
        d_hidden_weights = _sum_of_outer_products(state.d_hidden, state.features)
        grads.value[:], grads.residual[:] = (
            d_hidden_weights[:, :width],
            d_hidden_weights[:, width:],
        )
        _project(state.d_hidden, layers.from_hidden, state.d_features)

        d_scores = np.matmul(state.d_attended, state.keys, out=state.d_scores)
        d_scores -= np.einsum("wpi,wpi->wp", state.d_attended, state.attended)[
            ..., None
        ]
        d_scores *= state.attention
        d_pairwise_bias = _row_sums(d_scores.reshape(len(d_scores), -1).T)
        grads.distance_bias[:] = np.bincount(self._distances.ravel(), d_pairwise_bias)
        np.matmul(d_scores, state.seen, out=state.d_queries)
        grads.query_key[:] = _sum_of_outer_products(state.last, state.d_queries)

        d_inputs = np.matmul(state.attention.mT, state.d_attended, out=state.d_seen)
        state.queries *= 1 / _LOG2_E
        d_inputs += np.matmul(d_scores.mT, state.queries, out=state.d_keys)
        d_last = _project(state.d_queries, layers.query_key.T.copy(), state.queries)
        d_last += state.d_last
        d_inputs[:, self.sizes.overlap :] += d_last
        pair_indices = self._pairs.take(state.rows, axis=0).ravel()
        np.add.at(
            _as_complex_view(grads.embedding), pair_indices, _as_complex_view(d_inputs)
        )
        return gradient

    def _layers(self) -> SimpleNamespace:
        """Return the weights plus the derived matrices used by the forward and backward passes."""
        layers = self.weights
        layers.to_queries = layers.query_key * _LOG2_E
        layers.decay = (
            np.exp(layers.distance_bias).take(self._distances) * self._causal_mask
        )
        layers.from_hidden = np.concatenate([layers.value, layers.residual], axis=1)
        layers.to_hidden = layers.from_hidden.T.copy()
        layers.to_classes = np.multiply(layers.output.T, _LOG2_E, order="C")
        # Hidden activations lie in [-1, 1], so the weights alone bound the class logits.
        layers.class_bound = np.abs(layers.to_classes).sum(axis=0).max()
        return layers

    def _forward(
        self, layers: SimpleNamespace, batch: WindowBatch
    ) -> _ActivationBuffers:
        """Run the forward pass and return all activations.

        ``odds`` holds the unnormalised class probabilities at each target position.
        """
        state = self._state
        count = len(batch.inputs)
        dtype = self.parameters.dtype
        if state is None or (len(state.seen), state.seen.dtype) != (count, dtype):
            state = self._state = _ActivationBuffers(
                count, self.sizes, len(layers.output), dtype
            )

        # Indices are always in range; mode="clip" just stops numpy from buffering the output.
        self._rows.take(batch.inputs, out=state.rows, mode="clip")
        layers.embedding.take(state.rows, axis=0, out=state.seen, mode="clip")
        state.keys[:], state.last[:] = (
            state.seen.mT,
            state.seen[:, self.sizes.overlap :],
        )
        _project(state.last, layers.to_queries, state.queries)
        _exp2_in_place(np.matmul(state.queries, state.keys, out=state.attention))
        state.attention *= layers.decay
        state.attention *= (1 / _row_sums(state.attention))[..., None]
        np.matmul(state.attention, state.seen, out=state.attended)

        np.tanh(
            _project(state.features, layers.to_hidden, state.hidden), out=state.hidden
        )
        state.hidden[..., -1] = 1
        _exp2_in_place(
            _project(state.hidden, layers.to_classes, state.odds), layers.class_bound
        )
        state.total_odds[:] = _row_sums(state.odds)
        np.add(state.first_odds, self._classes.take(batch.targets), out=state.truth)
        return state

    def __getstate__(self) -> dict[str, object]:
        """Exclude the activation buffers, because pickling would break their shared views."""
        return {**vars(self), "_state": None}


def _in_blocks(values: np.ndarray) -> np.ndarray:
    """View a (window, position, feature) array as a stack of matrices with one row per position."""
    count, stride, dim = values.shape
    return values.reshape(-1, math.gcd(count, _BLOCK_WINDOWS) * stride, dim)


def _project(values: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.matmul(_in_blocks(values), matrix, out=_in_blocks(out))
    return out


def _sum_of_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_in_blocks(left).mT @ _in_blocks(right)).sum(axis=0)


def _as_complex_view(values: np.ndarray) -> np.ndarray:
    """Return a flat complex view, which halves the number of elements ``add.at`` processes."""
    return values.ravel().view(np.result_type(values, 1j))


def _exp2_in_place(scores: np.ndarray, bound: float = math.inf) -> None:
    """Compute ``2 ** scores`` in place, clipping first if needed to prevent overflow.

    The range check is skipped if ``bound``, a known limit on the scores' magnitude, is safe.
    """
    if bound > _MAX_SAFE_SCORE and max(scores.max(), -scores.min()) > _MAX_SAFE_SCORE:
        scores.clip(-_MAX_SAFE_SCORE, _MAX_SAFE_SCORE, out=scores)
    np.exp2(scores, out=scores)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis with a matrix product, several times faster than ``sum`` on short rows."""
    rows = values.reshape(-1, values.shape[-1])
    return (rows @ np.ones(values.shape[-1], values.dtype)).reshape(values.shape[:-1])
