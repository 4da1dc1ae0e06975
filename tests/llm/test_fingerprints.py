"""Tests for threshold-scaled sketches against exact shingle sets. All texts are synthetic."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from crivo.llm import fingerprints
from crivo.llm.fingerprints import SketchConfig, compare_versions, sketch_documents
from crivo.operators import salting
from tests.llm.support import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    make_edge_case_documents,
    random_text,
    records,
    tokenize_words,
)
from tests.support.tables import make_df, get_physical_plan, rows

PAIRS_SCHEMA = "doc_id long, text string, other string"


def hashes_of(text: str | None, size: int = 5) -> set[int]:
    """Hash each shingle as Spark does, seeding each word with the previous hash, starting at 42."""
    words = tokenize_words(text and text.lower())
    hashes = set()
    for start in range(max(len(words) - size + 1, min(len(words), 1))):
        hash_value = 42
        for word in words[start : start + size]:
            hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
        hashes.add(hash_value >> 1)
    return hashes


def reference_sketch(hashes: set[int], scale: int = 8) -> list[int]:
    return (
        sorted(value for value in hashes if value < 2**63 / scale) or sorted(hashes)[:1]
    )


def compare_pairs(spark, pairs: list[tuple]) -> list[dict]:
    pairs_df = make_df(
        spark, PAIRS_SCHEMA, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    return [row["other"] for row in records(compare_versions(pairs_df, ["other"]))]


@pytest.mark.parametrize("scale, size", [(8, 5), (1, 2), (100, 3)])
def test_sketch_contains_all_hashes_below_threshold(spark, scale, size):
    actual = records(
        sketch_documents(make_edge_case_documents(spark), SketchConfig(scale, size))
    )
    texts = [*EDGE_CASE_TEXTS, random_text(50), random_text(50)]
    assert [row["doc_id"] for row in actual] == EDGE_CASE_IDS
    assert [row["sketch"] for row in actual] == [
        reference_sketch(hashes_of(text, size), scale) for text in texts
    ]


def test_sketches_merge_downsample_and_round_trip_through_fingerprint(spark):
    pairs = [
        (random_text(1, 900), random_text(2, 40)),
        ("one", "two"),
        ("one", random_text(3)),
        (None, ""),
    ]
    pairs_df = make_df(
        spark, PAIRS_SCHEMA, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    merged = SketchConfig(32).merge(
        *(SketchConfig(8).sketch(col(name)) for name in ("text", "other"))
    )
    restored = fingerprints.from_fingerprint(fingerprints.to_fingerprint(merged))
    expected = [
        (reference_sketch(hashes_of(left) | hashes_of(right), 32),)
        for left, right in pairs
    ]
    assert rows(pairs_df.select(restored)) == expected


def test_resemblance_estimates_jaccard_similarity(spark):
    pairs = [
        (random_text(n, 3000), make_near_duplicate(random_text(n, 3000), 25 * n, n))
        for n in range(30)
    ]
    hash_sets = [(hashes_of(left), hashes_of(right)) for left, right in pairs]
    exact_jaccard = np.array(
        [len(left & right) / len(left | right) for left, right in hash_sets]
    )
    errors = (
        np.array([row["resemblance"] for row in compare_pairs(spark, pairs)])
        - exact_jaccard
    )
    assert (
        exact_jaccard.min() < 0.25
        and abs(errors.mean()) < 0.015
        and abs(errors).max() < 0.08
    )


def test_detects_excerpt_contained_in_long_document(spark):
    book_words = random_text(7, 40_000).split()
    excerpts = [
        " ".join(book_words[start : start + 200]) for start in range(0, 40_000, 4000)
    ]
    padded_excerpts = [
        f"{text} {random_text(seed, 196)}" for seed, text in enumerate(excerpts, 100)
    ]
    actual = compare_pairs(
        spark, [(text, " ".join(book_words)) for text in excerpts + padded_excerpts]
    )
    assert all(
        row["retained"] == 1 and row["resemblance"] < 0.02 for row in actual[:10]
    )
    assert np.mean([row["retained"] for row in actual[10:]]) == pytest.approx(
        0.5, abs=0.06
    )


def test_empty_and_short_texts_match_only_when_equal_after_normalization(spark):
    pairs = [(None, " "), ("", "one"), ("one", " ONE\n"), ("one", "two"), ("one", None)]
    actual = compare_pairs(spark, pairs)
    assert [row["resemblance"] for row in actual] == [1, 0, 1, 0, 0]
    assert (actual[0]["fingerprint"], actual[0]["retained"]) == ("", None)


def test_containment_in_collection_handles_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 5)
    collection_texts = [random_text(n, 300) for n in range(5)]
    texts = [
        f"{collection_texts[0]} {random_text(n, 10 * n)}" for n in range(10, 40)
    ] + [None, collection_texts[3]]
    collection_df = fingerprints.merge_sketches(
        sketch_documents(make_documents(spark, collection_texts))
    )
    docs_df = make_documents(spark, texts)
    result_df = fingerprints.containment_in_collection(
        sketch_documents(docs_df.union(docs_df)), collection_df
    )
    collection_hashes = set().union(*map(hashes_of, collection_texts))
    sketches = [set(reference_sketch(hashes_of(text))) for text in texts]
    expected = [
        len(sketch & collection_hashes) / len(sketch) if sketch else None
        for sketch in sketches
    ]
    assert [row["containment"] for row in records(result_df)] == expected


def test_handles_edge_cases_without_python_udf_or_shuffle_and_accepts_empty_input(
    spark,
):
    docs_df = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["other", "fingerprint"], col("text"))
    )
    result_df = compare_versions(docs_df, ["other"], keep=["source"])
    assert result_df.columns == ["doc_id", "fingerprint", "other", "source"]
    assert not re.search("Exchange|Python|InArrow", get_physical_plan(result_df))
    assert [row["other"]["resemblance"] for row in records(result_df)] == [1] * len(
        EDGE_CASE_IDS
    )

    empty_df = sketch_documents(make_documents(spark, []))
    collection_df = fingerprints.merge_sketches(empty_df)
    assert fingerprints.containment_in_collection(empty_df, collection_df).isEmpty()
