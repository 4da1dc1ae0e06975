"""Tests for source mixing: target sizes, epochs and weighted sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, get, lit, when, xxhash64

from crivo.llm.mixing import (
    mix_sources,
    prose_quality,
    repeat_documents,
    assign_cyclic_weights,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
    tokenize_words,
)
from tests.support.tables import evaluate, make_df, rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(spark, [""] * 5, sources=("é", None, "b", "Z", "a"))
    expected = {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}
    assert dict(rows(assign_cyclic_weights(docs, (5, 2, 1)))) == expected


def test_excess_budget_of_capped_sources_is_fully_redistributed(spark):
    # With a 1000-word budget, a is capped immediately and b only after receiving part of a's excess.
    sources = ["a"] * 2 + ["b"] * 10 + ["c"] * 20 + ["d"] * 60 + ["unlisted"] * 8
    docs = make_documents(
        spark, [random_text(n, 10) for n in range(100)], sources=sources
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 5), ("b", 2.5), ("c", 1), ("d", 1), ("absent", 9)]
    )
    mix = records(mix_sources(docs, weights, lit(1)))
    targets = {row["source"]: row["target"] for row in mix}
    assert targets == pytest.approx(
        {"a": 60, "b": 300, "c": 320, "d": 320, "unlisted": 0}
    )
    assert Counter((row["source"], row["copies"]) for row in mix) == {
        ("a", 3): 2,
        ("b", 3): 10,
        ("c", 2): 12,
        ("c", 1): 8,
        ("d", 1): 32,
        ("d", 0): 28,
        ("unlisted", 0): 8,
    }
    assert mix == records(mix_sources(docs.repartition(7), weights, lit(1)))


def test_sampling_is_weighted_by_document_quality(spark):
    docs = make_documents(spark, ["two words"] * 8000)
    quality = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    # Sampling keys below ln 2 select 1/2 of the weight-1 documents and 7/8 of the weight-3 ones.
    mix = records(
        mix_sources(
            docs, make_df(spark, WEIGHTS_SCHEMA, [("web", 1)]), quality, budget=11 / 16
        )
    )
    assert sum(row["copies"] for row in mix) == 5500
    assert sum(row["copies"] for row in mix[::2]) == pytest.approx(3500, abs=60)


def test_sample_matches_sort_and_running_sum_reference(spark):
    docs = make_documents(
        spark, [random_text(n, 1 + n % 40) for n in range(600)], sources=("a", "b", "b")
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 3), ("b", 1)])
    mix = records(mix_sources(docs, weights, col("doc_id") % 5 + 1))
    hashes = dict(rows(docs.select("doc_id", xxhash64("doc_id", lit(0)))))

    def sampling_key(row: dict) -> float:
        return -math.log((hashes[row["doc_id"]] % 2**52 + 0.5) / 2**52) / (
            row["doc_id"] % 5 + 1
        )

    for source, share in [("a", 0.75), ("b", 0.25)]:
        source_rows = sorted(
            (row for row in mix if row["source"] == source), key=sampling_key
        )
        epochs, remaining = divmod(
            share * sum(r["size"] for r in mix), sum(r["size"] for r in source_rows)
        )
        for row in source_rows:
            assert row["copies"] == epochs + (row["size"] / 2 < remaining)
            remaining -= row["size"]


def test_symbols_lower_prose_quality(spark):
    assert evaluate(spark, prose_quality, [None, "", "plain", "a" * 99 + "$"]) == [
        1,
        1,
        1,
        0.5,
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    edge_case_qualities = lit([None, float("nan"), -1.0, float("inf")])
    quality = get(edge_case_qualities, col("doc_id").cast("int"))
    mix = mix_sources(docs, assign_cyclic_weights(docs, (1,)), quality)
    results = records(mix)
    assert [row["doc_id"] for row in results] == EDGE_CASE_IDS
    assert [row["size"] for row in results[:-2]] == [
        len(tokenize_words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert {row["copies"] for row in results if row["source"] != "books"} == {3}
    repeated = repeat_documents(docs, mix)
    assert repeated.columns == docs.columns
    assert [row["doc_id"] for row in records(repeated)] == [
        row["doc_id"] for row in results for _ in range(row["copies"])
    ]
