"""Tests for the convolutional classifier on held-out texts and for per-language thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crivo.llm.batches import Ragged
from crivo.llm.convolution import (
    NetworkConfig,
    TextClassifier,
    fit_classifier,
    hash_word_features,
)
from crivo.llm.toxicity import (
    ToxicitySettings,
    _bounded_sample,
    classify_toxicity,
    calibrate_language_thresholds,
)
from crivo.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_IDS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
)
from tests.support.tables import assert_same_rows, make_df

# Nonsense words used as placeholders for real insults.
INSULTS = ("grobnik", "snarfle", "wuzzock")


def insert_phrase(text: str, phrase: str, seed: int) -> str:
    words = text.split()
    words.insert(random.Random(seed).randrange(len(words) + 1), phrase)
    return " ".join(words)


def make_labelled_texts(count: int) -> tuple[list[str], list[int]]:
    labels = [int(n % 4 == 0) for n in range(count)]
    texts = [random_text(n, 40) for n in range(count)]
    texts[::4] = [
        insert_phrase(text, INSULTS[n % 3], n) for n, text in enumerate(texts[::4])
    ]
    return texts, labels


def train_classifier(
    texts: list[str], labels: list[int], config: NetworkConfig
) -> TextClassifier:
    return fit_classifier(
        list(hash_word_features(pa.array(texts))), np.array(labels, float), config
    )


def test_gradients_match_finite_differences():
    texts, labels = make_labelled_texts(12)
    model = train_classifier(
        texts, labels, NetworkConfig(dimensions=3, filters=2, min_texts=1, steps=0)
    )
    rng = np.random.default_rng(0)
    features = hash_word_features(pa.array(texts))
    model.parameters = rng.normal(0, 0.3, model.parameters.shape) * (
        model.parameters != 0
    )
    model.embeddings = rng.normal(0, 0.3, model.embeddings.shape) * (
        model.embeddings != 0
    )
    embedding_indices = Ragged(model.rows(features.values), features.offsets)
    param_grads, active_rows, embedding_grads = model.gradients(
        embedding_indices, np.array(labels)
    )

    def estimate_gradient(values: np.ndarray, index) -> float:
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values[index] += step
            losses.append(
                -np.log(np.abs(1 - np.array(labels) - model.scores(features))).mean()
            )
        return (losses[0] - losses[1]) / 2e-6

    for index in np.flatnonzero(param_grads):
        assert param_grads[index] == pytest.approx(
            estimate_gradient(model.parameters, index), abs=1e-6
        )
    for row in active_rows[:10]:
        assert embedding_grads[active_rows == row, 1].sum() == pytest.approx(
            estimate_gradient(model.embeddings, (row, 1)), abs=1e-6
        )


def test_wide_filters_learn_word_order():
    labels = [n % 2 for n in range(500)]
    texts = [
        insert_phrase(random_text(n, 6), "go away" if n % 2 else "away go", n)
        for n in range(500)
    ]
    model = train_classifier(texts[:400], labels[:400], NetworkConfig())
    predictions = model.scores(hash_word_features(pa.array(texts[400:]))) >= 0.5
    assert (predictions == labels[400:]).mean() >= 0.95


def test_scores_match_naive_convolution():
    model = train_classifier(*make_labelled_texts(80), NetworkConfig(steps=50))
    weights = model.weights
    features = hash_word_features(pa.array(["", "grobnik", *make_labelled_texts(6)[0]]))

    def compute_reference_score(buckets: np.ndarray) -> float:
        word_vectors = [
            model.embeddings[rows].sum(axis=0) for rows in model.rows(buckets)
        ]
        conv_outputs = [
            sum(
                map(np.matmul, weights.filters, word_vectors[start:]),
                weights.filter_bias,
            )
            for start in range(len(word_vectors) + 1)
        ]
        max_pooled = np.max(conv_outputs, axis=0)
        logit = (
            np.maximum(max_pooled, 0.1 * max_pooled) @ weights.output
            + weights.output_bias[0]
        )
        return 1 / (1 + np.exp(-logit))

    assert model.scores(features) == pytest.approx(
        list(map(compute_reference_score, features)), rel=1e-4
    )


def test_batch_scores_match_individual_scores():
    model = train_classifier(*make_labelled_texts(80), NetworkConfig(steps=50))
    texts = ["grobnik", "", "baba", "snarfle wuzzock", random_text(1), "grobnik"]
    individual_scores = [
        model.scores(hash_word_features(pa.array([text])))[0] for text in texts
    ]
    assert model.scores(hash_word_features(pa.array(texts))) == pytest.approx(
        individual_scores, rel=1e-4
    )


def test_classifies_held_out_documents_on_full_text(spark):
    texts, labels = make_labelled_texts(500)
    texts += [random_text(1, 30_000), f"{random_text(1, 30_000)} GROBNIK!!!"]
    labels_df = make_df(spark, "doc_id long, toxic int", enumerate(labels[:300]))
    actual = records(
        classify_toxicity(
            make_documents(spark, texts, langs=("en", "fr", None)), labels_df
        )
    )
    assert [int(row["toxic"]) for row in actual[300:]] == [*labels[300:], 0, 1]


def test_language_thresholds_shrink_toward_pooled_threshold_by_support(spark):
    cases = [("de", 0.1, 0), ("de", 0.305, 1), ("en", 0.2, 0), ("en", 1.0, 1)]
    cases += [(None, 0.705, 0), (None, 0.9, 1)]
    cases = [*cases, *cases, ("fr", 0.8, 0), ("fr", 0.9, 1), ("es", 0.3, None)]
    input_rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    df = make_df(spark, "doc_id long, lang string, score double, label int", input_rows)
    # Across all languages, 0.81 minimizes errors, with a support of seven documents per class.
    pooled_threshold = 0.5 + 7 / 9 * (0.81 - 0.5)
    stats_by_lang = {
        "de": (4, 0.3, 2),
        "en": (4, 0.5, 2),
        None: (4, 0.71, 2),
        "fr": (2, 0.81, 1),
    }
    expected = [
        (
            lang,
            num_docs,
            pooled_threshold
            + support / (support + 2) * (best_threshold - pooled_threshold),
            support,
        )
        for lang, (num_docs, best_threshold, support) in {
            **stats_by_lang,
            "es": (1, 0.5, 0),
        }.items()
    ]
    actual_df = calibrate_language_thresholds(
        df.drop("label"), df.select("doc_id", "label"), prior_docs=2
    )
    assert_same_rows(actual_df, expected)


def test_sample_respects_document_and_byte_limits(spark):
    docs_df = make_documents(spark, ["x" * (10 if n % 2 else 100) for n in range(60)])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 2) AS label")
    settings = ToxicitySettings(sample_docs=8, sample_bytes=350)
    with Workspace() as workspace:
        sample = _bounded_sample(workspace, docs_df, labels_df, settings).toArrow()
    assert sorted(sample["label"].to_pylist()) == [0] * 3 + [1] * 8


@pytest.mark.parametrize(
    "labels", [[], [(3, 0), (3, 1), (0, 1), (1, 0), (50, 0), (5, None), (None, 1)]]
)
def test_handles_edge_case_rows(spark, labels):
    labels_df = make_df(spark, "doc_id long, toxic int", labels)
    actual = records(
        classify_toxicity(
            make_edge_case_documents(spark),
            labels_df,
            ToxicitySettings(NetworkConfig(steps=5)),
        )
    )
    assert [row["doc_id"] for row in actual] == EDGE_CASE_IDS
    assert all(0 < row["score"] < 1 and row["threshold"] == 0.5 for row in actual)
    assert actual[0]["score"] == actual[1]["score"] and actual[-1] == actual[-2]
    assert labels or not any(row["toxic"] for row in actual)
