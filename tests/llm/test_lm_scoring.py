"""Tests for the attention model against a per-token reference, and for document scoring."""

import copy
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from crivo.llm import lm_scoring
from crivo.llm.attention import AttentionConfig, AttentionModel
from crivo.llm.batches import Ragged
from crivo.llm.learning import Adam
from crivo.llm.lm_scoring import TrainingConfig, score_documents
from crivo.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
    tokenize_words,
)
from tests.support.tables import make_df

TINY_ARCHITECTURE = AttentionConfig(
    overlap=2, stride=3, width=4, hidden=5, classes=4, embeddings=6
)


def random_model() -> AttentionModel:
    model = AttentionModel(np.array([9.0, 0, 4, 4, 30, 1, 2, 5]), TINY_ARCHITECTURE)
    model.parameters = np.random.default_rng(1).normal(0, 0.7, len(model.parameters))
    return model


def to_ragged(sequences: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array(sum(sequences, []), np.uint16), list(map(len, sequences))
    )


def next_token_probabilities(model: AttentionModel, history: list[int]) -> np.ndarray:
    weights = model.weights
    context_length = (
        TINY_ARCHITECTURE.overlap + 1 + len(history) % TINY_ARCHITECTURE.stride
    )
    context = ([model.boundary] * context_length + history)[::-1][:context_length]
    vectors = weights.embedding[model._rows[context]]
    attention = np.exp(
        vectors @ (vectors[0] @ weights.query_key)
        + weights.distance_bias[:context_length]
    )
    attended = attention / attention.sum() @ vectors
    hidden = np.tanh(weights.value @ attended + weights.residual @ vectors[0])
    exp_logits = np.exp(weights.output @ [*hidden[:-1], 1])
    return (exp_logits / exp_logits.sum())[model._classes] * np.exp(
        model._log_within_class
    )


TOKEN_SEQUENCES = [
    random.Random(n).choices(range(7), k=n) for n in (0, 1, 2, 3, 4, 6, 0, 23)
]


def test_windows_overlap_and_score_each_token_once():
    (windows,) = random_model().windows(to_ragged(TOKEN_SEQUENCES), 99)
    for index, tokens in enumerate(TOKEN_SEQUENCES):
        mask = windows.owners == index
        assert windows.targets[mask][windows.scored[mask]].tolist() == [*tokens, 7]
        assert (windows.inputs[mask][1:, :2] == windows.inputs[mask][:-1, 3:]).all()


def test_batched_attention_matches_per_token_reference():
    model = random_model()
    assert next_token_probabilities(model, [1, 4]).sum() == pytest.approx(1)
    expected = [
        sum(
            math.log10(next_token_probabilities(model, tokens[:position])[token])
            for position, token in enumerate([*tokens, model.boundary])
        )
        for tokens in TOKEN_SEQUENCES
    ]
    assert model.log10_probabilities(
        to_ragged(TOKEN_SEQUENCES), batch_windows=2
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    model = random_model()
    ids = to_ragged(TOKEN_SEQUENCES)
    initial_params = model.parameters
    gradient = model.gradient(*model.windows(ids, 99))

    def loss(step: np.ndarray) -> float:
        model.parameters = initial_params + step
        return (
            -model.log10_probabilities(ids).sum()
            * math.log(10)
            / (len(ids.values) + len(ids))
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(initial_params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_gradient_is_batch_mean_and_independent_of_previous_calls():
    model = random_model()
    ids = to_ragged([*TOKEN_SEQUENCES, [1, 2, 3, 4]] * 2)

    def sum_gradients(
        attention_model: AttentionModel, batch_windows: int
    ) -> np.ndarray:
        batches = attention_model.windows(ids, batch_windows)
        return sum(
            attention_model.gradient(batch) * batch.scored.sum() for batch in batches
        )

    expected = sum_gradients(random_model(), 1)
    model.gradient(next(model.windows(ids, 8)))
    assert sum_gradients(copy.deepcopy(model), 8) == pytest.approx(expected)
    assert sum_gradients(model, 8) == pytest.approx(expected)


def test_large_weights_give_finite_scores():
    model = random_model()
    model.parameters = model.parameters.astype(np.float32)
    model.weights.query_key[:] *= 1000
    model.weights.output[:] *= 1000
    assert np.isfinite(model.log10_probabilities(to_ragged(TOKEN_SEQUENCES))).all()


def test_config_rejects_odd_width():
    with pytest.raises(ValueError, match="even"):
        AttentionConfig(width=5)


def test_adam_matches_published_update_rule():
    parameters, (expected, first_moment, second_moment) = np.zeros(6), np.zeros((3, 6))
    optimizer = Adam(parameters, rate=0.01)
    for step, gradient in enumerate(np.random.default_rng(2).normal(size=(20, 6)), 1):
        optimizer.step(gradient)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.01
            * first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.99**step))
        )
    assert parameters == pytest.approx(expected)


def test_token_counts_cover_every_batch_of_large_partition():
    texts = [random_text(n) for n in range(70)]
    actual = Counter()
    for keys, counts in lm_scoring._count_tokens(
        pa.record_batch({"text": [t]}) for t in texts
    ):
        actual.update(dict(zip(keys.to_pylist(), counts.to_pylist())))
    expected = Counter(
        token for text in texts for token in [*tokenize_words(text, lower=True), None]
    )
    assert sorted(actual.values()) == sorted(expected.values())


def test_trained_model_attends_beyond_last_token(spark, subwords):
    def make_pair_text(seed: int, repeat_first: bool) -> str:
        rng = random.Random(seed)
        animals = "cat dog bird fish horse cow fox bear".split()
        pairs = [rng.sample(animals, 2) for _ in range(60)]
        return "".join(
            f" {first} and {first if repeat_first else second} ."
            for first, second in pairs
        )

    texts = [make_pair_text(n, True) for n in range(210)] + [
        make_pair_text(n, False) for n in range(210, 220)
    ]
    config = TrainingConfig(phases=((1, 0.02), (3, 0.01)), epochs=2, batch_windows=6)
    results = records(
        score_documents(
            make_documents(spark, texts), col("doc_id") < 200, subwords, config
        )
    )
    scores = [row["score"] for row in results]
    assert min(scores[200:210]) > max(scores[210:]) + 30


def test_training_is_independent_of_partitioning_and_arrow_batch_size(spark, subwords):
    rng = np.random.default_rng(3)
    encoded_rows = [
        (n, rng.zipf(1.5, 200).clip(0, 999).astype(np.uint16).tobytes())
        for n in range(300)
    ]
    config = TrainingConfig(
        phases=((1, 0.02), (3, 0.01)), batch_windows=8, group_tokens=12_000
    )

    def fit_parameters(num_partitions: int, batch_rows: int) -> np.ndarray:
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
        encoded_df = stage(
            make_df(session, "doc_id long, ids binary", encoded_rows).repartition(
                num_partitions
            )
        )
        return lm_scoring.train_attention_model(encoded_df, subwords, config).parameters

    baseline = fit_parameters(1, 10_000)
    assert (fit_parameters(8, 7) == baseline).all() and (
        fit_parameters(211, 50) == baseline
    ).all()


def test_edge_case_rows_match_reference_unigram_statistics(spark, subwords):
    config = TrainingConfig(phases=((1, 0.01),))
    results = records(
        score_documents(
            make_edge_case_documents(spark), col("doc_id") != 6, subwords, config
        )
    )
    tokens_by_doc = {
        n: [*tokenize_words(text, lower=True), None]
        for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    tokens_by_doc[50] = [*tokenize_words(random_text(50)), None] * 2
    counts = Counter(
        token for n, tokens in tokens_by_doc.items() if n != 6 for token in tokens
    )
    assert [row["doc_id"] for row in results] == list(tokens_by_doc)
    for row, tokens in zip(results, tokens_by_doc.values()):
        log_probs = [
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        ]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), counts.total())
        assert row["n_known"] == sum(token in counts for token in tokens)
        assert row["base_score"] == pytest.approx(sum(log_probs))
        assert -math.inf < row["score"] < 0
    assert results[0]["n_subwords"] == 1 and results[0]["score"] == results[1]["score"]
    assert results[3]["score"] == pytest.approx(results[4]["score"])


def test_subword_distribution_is_uniform_without_training_rows(spark, subwords):
    docs = make_documents(spark, ["one two"])
    config = TrainingConfig(phases=((1, 0.01),))
    (row,) = records(score_documents(docs, lit(None), subwords, config))
    assert row["score"] == pytest.approx(-3 * math.log10(subwords.size + 1))
    assert (row["train_tokens"], row["n_known"], row["base_score"]) == (0, 0, 0)
    assert score_documents(docs.limit(0), lit(True), subwords, config).count() == 0
