"""Tests for Kneser-Ney scores against a recursive reference, and for filtering held-out text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from crivo.llm import lookup
from crivo.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    discounts,
    fit_kneser_ney,
    compute_perplexities,
)
from crivo.llm.perplexity_filter import PerplexitySettings, evaluate_perplexity_filter
from tests.llm.support import (
    EDGE_CASE_IDS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
    tokenize_words,
)
from tests.support.tables import make_df


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            self.discounts[size] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[tuple]:
        tokens = (
            [" start"] * (self.order - 1) + tokenize_words(text, lower=True) + [" end"]
        )
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(n, 3)] for word, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - word_discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(counts.values())


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 100, 2: 50})
        == discounts({1: 9, 2: 1, 3: 9, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_join_based_scores_match_interpolated_reference(spark, monkeypatch, order):
    monkeypatch.setattr(lookup, "MAX_FREQUENT_KEYS", 2000)
    trusted_texts = [random_text(n, 150) for n in range(60)] + ["", "baba", "baba bade"]
    texts = [*trusted_texts[:3], random_text(77), "BABA unheard of words", "baba", ""]
    reference = ReferenceNgramModel(trusted_texts, order)
    history = reference.grams(trusted_texts[0])[5][:-1]
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*history, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = fit_kneser_ney(make_documents(spark, trusted_texts), order)
    for row, text in zip(
        records(compute_perplexities(make_documents(spark, texts), model)),
        texts,
        strict=True,
    ):
        log_probs = [
            math.log10(reference.probability(ngram)) for ngram in reference.grams(text)
        ]
        assert row["log10_probability"] == pytest.approx(sum(log_probs))
        assert row["perplexity"] == pytest.approx(
            10 ** (-sum(log_probs) / len(log_probs))
        )


def test_threshold_is_calibrated_per_language_on_trusted_text(spark):
    def make_small_vocab_text(seed: int) -> str:
        return " ".join(
            random.Random(seed).choices("ja nein doch nie oft".split(), k=80)
        )

    # Even ids use a five-word vocabulary. The last four documents are deliberately corrupted.
    texts = [random_text(n) if n % 2 else make_small_vocab_text(n) for n in range(700)]
    texts += [
        f"{make_small_vocab_text(1)} {random_text(1, 30)}",
        random_text(2).replace(" ", "$$$ "),
        "zx qv " * 20,
        "| " * 50,
    ]
    docs = make_documents(spark, texts, langs=("de", "en"))
    settings = PerplexitySettings(order=2, max_training_docs=200, quantile=0.98)
    results = records(
        evaluate_perplexity_filter(docs, docs.where("doc_id < 600"), settings)
    )
    assert sum(row["kept"] for row in results[600:700]) >= 92
    assert not any(row["kept"] for row in results[700:])
    assert (
        results[0]["threshold"] < results[700]["perplexity"] < results[1]["threshold"]
    )


def test_scores_edge_case_rows_and_aggregates_duplicate_ids(spark):
    trusted_df = make_df(
        spark, "doc_id long", [(n,) for n in (*EDGE_CASE_IDS, None, 404)]
    )
    results = records(
        evaluate_perplexity_filter(
            make_edge_case_documents(spark), trusted_df, PerplexitySettings(order=2)
        )
    )
    assert [row["doc_id"] for row in results] == EDGE_CASE_IDS[:-1]
    assert [row["n_tokens"] for row in (results[0], results[1], results[-1])] == [
        1,
        1,
        162,
    ]
    assert all(
        1 <= row["perplexity"] < math.inf and row["kept"] is not None for row in results
    )


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_keeps_all_rows_when_trusted_set_is_empty(spark, texts):
    docs = make_documents(spark, texts)
    results = records(
        evaluate_perplexity_filter(docs, docs.limit(0), PerplexitySettings(order=2))
    )
    assert [(row["threshold"], row["kept"]) for row in results] == [(None, True)] * len(
        texts
    )
