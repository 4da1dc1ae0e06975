"""A convolutional text classifier implemented in numpy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP 2014): filters of
several widths are convolved over word embeddings, max-pooled, and fed to a logistic output layer.
Each word's embedding is the sum of two hashed embeddings, one for the word and one for its stem, so
that the model generalises to unseen inflections.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from crivo.llm.batches import Ragged
from crivo.llm.learning import Adam, Shapes, named_views, zero_parameters
from crivo.llm.words import between, find_runs, hash_runs

STEM_BYTES = 6

# A non-zero slope for negative inputs lets weak signals still affect the ranking of texts.
_LEAKY_RELU_SLOPE = 0.1
_POSITIONS_PER_STEP = 1 << 13


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions and training hyperparameters. ``filters`` is the count per filter width.

    Of the 2^32 hash buckets, only those found in at least ``min_texts`` training texts get an
    embedding.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    min_texts: int = 4
    steps: int = 400
    batch_texts: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.03
    seed: int = 0


def hash_word_features(column: pa.Array) -> Ragged:
    """Split each text into alphanumeric tokens and return their (word, stem) hash buckets."""
    texts = Ragged.of_bytes(pc.utf8_lower(column))
    data = texts.values
    is_word_byte = between(data, "a", "z") | between(data, "0", "9") | (data > 127)
    starts, ends = find_runs(texts, is_word_byte)
    word_hashes = hash_runs(texts, starts, ends)
    stem_hashes = hash_runs(texts, starts, np.minimum(ends, starts + STEM_BYTES))
    buckets = np.column_stack([word_hashes.values, stem_hashes.values >> 32]).astype(
        np.uint32
    )
    return Ragged(buckets, word_hashes.offsets)


class TextClassifier:
    """A text CNN with dense ``parameters`` and an embedding for each of its hash ``buckets``.

    Row 0 of ``embeddings`` is a zero vector, used for padding and unknown buckets.
    """

    def __init__(self, config: NetworkConfig, buckets: np.ndarray) -> None:
        self.buckets = pd.Index(buckets)
        self.embeddings = np.zeros((len(buckets) + 1, config.dimensions), np.float32)
        self._span = max(config.widths)
        widths = np.repeat(config.widths, config.filters)
        # All filters are stored at the maximum width; taps beyond a filter's own width stay zero.
        self.taps = (np.arange(self._span)[:, None] < widths)[..., None]
        self._shapes: Shapes = {
            "filters": (self._span, len(widths), config.dimensions),
            "filter_bias": (len(widths),),
            "output": (len(widths),),
            "output_bias": (1,),
        }
        self.parameters = zero_parameters(self._shapes)

    @property
    def weights(self) -> SimpleNamespace:
        return named_views(self.parameters, self._shapes)

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each bucket. Unknown buckets map to the padding row."""
        indices = self.buckets.get_indexer(buckets.ravel()) + 1
        return indices.astype(np.int32).reshape(buckets.shape)

    def scores(self, texts: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each text. Long texts are max-pooled in chunks."""
        padded, start_mask = self._lay_out(
            Ragged(self.rows(texts.values), texts.offsets)
        )
        text_indices = start_mask.owners()
        pooled = np.full((len(texts), len(self.weights.output)), -np.inf)
        for start in range(0, len(text_indices), _POSITIONS_PER_STEP):
            chunk = slice(start, start + _POSITIONS_PER_STEP)
            chunk_texts, text_starts = np.unique(text_indices[chunk], return_index=True)
            responses = self._responses(padded[start:], start_mask.values[chunk])
            pooled[chunk_texts] = np.maximum(
                pooled[chunk_texts], np.maximum.reduceat(responses, text_starts, 1).T
            )
        return self._classify(pooled)[1]

    def gradients(
        self, embedding_ids: Ragged, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean log loss.

        Returns the gradient of ``parameters``, the indices of the embedding rows to update, and the
        gradients of those rows.
        """
        padded, start_mask = self._lay_out(embedding_ids)
        responses = self._responses(padded, start_mask.values)
        bounds = pairwise(start_mask.offsets)
        max_positions = np.array(
            [start + responses[:, start:end].argmax(1) for start, end in bounds]
        )
        features, scores = self._classify(
            responses[np.arange(len(responses)), max_positions]
        )

        gradient = np.zeros_like(self.parameters)
        grads = named_views(gradient, self._shapes)
        d_logits = (scores - labels) / len(labels)
        grads.output[:], grads.output_bias[:] = d_logits @ features, d_logits.sum()
        d_pooled = np.outer(d_logits, self.weights.output) * np.where(
            features > 0, 1, _LEAKY_RELU_SLOPE
        )
        grads.filter_bias[:] = d_pooled.sum(axis=0)
        window_ids = padded[max_positions[:, None, :] + np.arange(self._span)[:, None]]
        inputs = self.embeddings[window_ids].sum(axis=-2)
        grads.filters[:] = np.einsum("bf,btfd->tfd", d_pooled, inputs) * self.taps
        d_inputs = d_pooled[:, None, :, None] * self.weights.filters
        d_embeddings = np.broadcast_to(
            d_inputs[..., None, :], (*window_ids.shape, d_inputs.shape[-1])
        )
        return gradient, window_ids[window_ids > 0], d_embeddings[window_ids > 0]

    def _lay_out(self, embedding_ids: Ragged) -> tuple[np.ndarray, Ragged]:
        """Pad the end of each text and return the padded ids and a mask of valid window starts.

        A window that started after the first padding position would extend into the next text.
        """
        offsets = embedding_ids.offsets + self._span * np.arange(len(embedding_ids) + 1)
        padded = np.zeros((offsets[-1] + self._span, 2), np.int32)
        padded[
            np.arange(len(embedding_ids.values)) + self._span * embedding_ids.owners()
        ] = embedding_ids.values
        start_mask = np.ones(offsets[-1], bool)
        start_mask[offsets[1:, None] - np.arange(1, self._span)] = False
        return padded, Ragged(start_mask, offsets)

    def _responses(self, padded: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Apply each filter at the first ``len(start_mask)`` positions; invalid starts get -inf."""
        filters = self.weights.filters
        n_positions = len(start_mask)
        word_ids, stem_ids = padded[: n_positions + self._span].T
        inputs = self.embeddings.take(word_ids, 0) + self.embeddings.take(stem_ids, 0)
        responses = filters[0] @ inputs[:n_positions].T
        for tap in range(1, self._span):
            responses += filters[tap] @ inputs[tap : tap + n_positions].T
        responses[:, ~start_mask] = -np.inf
        return responses

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights
        pre_activations = pooled.astype(float) + weights.filter_bias
        features = np.maximum(pre_activations, _LEAKY_RELU_SLOPE * pre_activations)
        logits = features @ weights.output + weights.output_bias
        return features, np.exp(-np.logaddexp(0, -logits))


def fit_classifier(
    texts: Sequence[np.ndarray], labels: np.ndarray, config: NetworkConfig
) -> TextClassifier:
    """Train a classifier on texts encoded by ``hash_word_features`` and their 0/1 labels.

    Unless both classes are present, the model predicts the smoothed label mean for every text,
    which is 0.25 when there are no examples.
    """
    buckets, bucket_scores = _score_buckets(texts, labels, config.min_texts)
    model = TextClassifier(config, buckets)
    rng = np.random.default_rng(config.seed)
    weights = model.weights
    weights.output_bias[:] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1.5))
    if labels.all() or not labels.any():
        return model

    # Max pooling only propagates gradients to the words it already selects, so initialise the first
    # embedding dimension with the bucket scores and make the filters respond to that dimension.
    model.embeddings[1:, 0] = bucket_scores
    model.embeddings[1:, 1:] = rng.normal(
        0, 0.01, (len(buckets), config.dimensions - 1)
    )
    weights.filters[:] = rng.normal(0, 0.1, weights.filters.shape) * model.taps
    weights.filters[0, :, 0] += 1
    weights.output[:] = 0.1

    optimizer = Adam(model.parameters, config.rate)
    batch_schedule = np.resize(
        rng.permutation(len(texts)), (config.steps, config.batch_texts)
    )
    for batch_indices in batch_schedule[:, : len(texts)]:
        batch = [texts[index] for index in batch_indices]
        embedding_ids = Ragged.of_lengths(
            model.rows(np.concatenate(batch)), list(map(len, batch))
        )
        gradient, update_ids, d_embeddings = model.gradients(
            embedding_ids, labels[batch_indices]
        )
        optimizer.step(gradient)
        np.subtract.at(
            model.embeddings, update_ids, config.embedding_rate * d_embeddings
        )
    return model


def _score_buckets(
    texts: Sequence[np.ndarray], labels: np.ndarray, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in at least ``min_texts`` texts and their association with label 1.

    The score is the amount by which the Wilson lower bound of a bucket's positive rate exceeds the
    overall positive rate, scaled to [0, 1].
    """
    if not len(texts):
        return np.empty(0, np.uint32), np.empty(0)
    buckets_per_text = [pd.unique(text.ravel()) for text in texts]
    buckets, counts = np.unique(np.concatenate(buckets_per_text), return_counts=True)
    positive_buckets = [
        text_buckets for text_buckets, label in zip(buckets_per_text, labels) if label
    ]
    positive_indices = np.searchsorted(
        buckets, np.concatenate([buckets[:0], *positive_buckets])
    )
    positives = np.bincount(positive_indices, minlength=len(buckets))
    z = 2.0
    margin = z * np.sqrt(positives * (counts - positives) / counts + z * z / 4)
    lower_bound = (positives + z * z / 2 - margin) / (counts + z * z)
    scores = np.maximum(lower_bound - labels.mean(), 0) / max(1 - labels.mean(), 1e-9)
    return buckets[counts >= min_texts], scores[counts >= min_texts]
