"""Tests for text metrics against a naive reference, and for rule ordering and short-circuiting."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crivo.llm.quality_rules import (
    RULES,
    QualityRule,
    greedy_rule_order,
    first_rejecting_rule,
    evaluate_quality_rules,
    order_rules,
)
from crivo.llm.text_measures import Measures
from tests.llm.support import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
    tokenize_words,
)


def reference_metrics(text: str | None) -> dict[str, int]:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "a ", "A", "é|", "\n", "\n", " ", "\r", "\u00a0"]
)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5)
)
@settings(max_examples=200)
def test_metrics_match_reference(texts):
    metrics = Measures(pa.array(texts))
    for index, text in enumerate(texts):
        expected = reference_metrics(text)
        assert {name: metrics[name][index] for name in expected} == expected


def test_each_rule_rejects_its_target_text_and_thresholds_are_inclusive():
    unique_words = [f"w{a}{b}" for a in "abcdefgh" for b in "abcde"]
    repeated_phrase = "one two three four five"
    # Synthetic low-quality texts mapped to the rule that should reject them (None if accepted).
    cases = {
        " ".join(unique_words[:9]): "too_short",
        " ".join(unique_words[:10]): None,
        " ".join([repeated_phrase, *unique_words[:39], repeated_phrase]): "repetitive",
        " ".join([repeated_phrase, *unique_words, repeated_phrase]): None,
        "\n".join(
            f"menu\nhome\nback\n{w} {w}s {w}y" for w in unique_words
        ): "repeated_lines",
        " ".join(f"{word} {word}" for word in unique_words): "stuttering",
        " | ".join(word * 2 for word in unique_words): "symbols",
        " ".join("abcdefghijklmnop"): "short_words",
        " ".join(word * 9 for word in unique_words): "long_words",
        " ".join(unique_words).upper(): "shouting",
        " ".join(map(str, range(100, 140))): "numeric",
        random_text(1): None,
    }
    for rules in (RULES, RULES[::-1]):
        reasons = first_rejecting_rule(Measures(pa.array(list(cases))), rules)
        assert reasons.to_pylist() == list(cases.values())


def test_rejected_text_skips_later_rules():
    calls = []
    spy_rule = QualityRule(
        "watcher", lambda m: calls.append(m["n_stutters"].tolist()) or m["n_words"] < 0
    )
    first_rejecting_rule(
        Measures(pa.array(["short", "so " * 12, ""])), [RULES[0], spy_rule]
    )
    assert calls == [[11]]


def test_rules_are_ranked_by_marginal_rejections_per_unit_cost():
    failures = {
        frozenset({0, 1}): 50,
        frozenset({2}): 10,
        frozenset({3}): 60,
        frozenset(): 500,
    }
    assert greedy_rule_order(failures, [1.0, 2.0, 1.0, 100.0]) == [0, 2, 3, 1]


def test_rule_order_is_derived_from_sampled_documents(spark):
    docs = make_documents(
        spark,
        [
            random_text(n, 400).upper() if n % 2 else random_text(n, 400)
            for n in range(100)
        ],
    )
    assert order_rules(docs, RULES, sample_rows=30)[0].name == "shouting"


def test_handles_edge_case_rows(spark):
    metric_names = list(reference_metrics(""))
    results = records(
        evaluate_quality_rules(make_edge_case_documents(spark), report=metric_names)
    )
    assert [row["doc_id"] for row in results] == EDGE_CASE_IDS
    for row, text in zip(results, EDGE_CASE_TEXTS):
        assert {name: row[name] for name in metric_names} == reference_metrics(text)
    assert [row["doc_id"] for row in results if row["kept"]] == [8, 50, 50]
    assert (results[6]["n_symbols"], results[6]["rejected_by"]) == (4, "symbols")
