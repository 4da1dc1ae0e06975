"""Tests for signature trees and the end-to-end Jaccard join against a brute-force baseline."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crivo.llm import jaccard_join, signature_tree
from crivo.llm.batches import Ragged
from crivo.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_pairs,
    cluster_near_duplicates,
)
from crivo.operators import salting
from tests.llm.support import (
    make_documents,
    make_near_duplicate,
    make_edge_case_documents,
    random_text,
    tokenize_words,
)
from tests.support.tables import make_df, rows


def shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = tuple(tokenize_words(text, lower=True))
    return frozenset(
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_pairs(
    sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], int]:
    return {
        (left, right): len(a & b)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def tree_join_pairs(
    sets: list[frozenset], threshold: Fraction, split: int | None = None
) -> dict:
    sizes = np.array(list(map(len, sets)))
    tokens = Ragged.of_lengths(
        np.array([token for token_set in sets for token in token_set]), sizes
    )
    left, right, overlaps = signature_tree.find_similar_sets(
        tokens, sizes, threshold, split
    )
    assert len(set(zip(left, right))) == len(left)
    return dict(zip(zip(left.tolist(), right.tolist()), overlaps.tolist()))


@given(
    st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=2, max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
@settings(max_examples=60)
def test_dual_tree_traversal_matches_brute_force(sets, threshold):
    expected = brute_force_pairs(sets, threshold)
    split = len(sets) // 3 + 1
    assert tree_join_pairs(sets, threshold) == expected
    cross_split_pairs = {
        pair: overlap
        for pair, overlap in expected.items()
        if pair[0] < split <= pair[1]
    }
    assert tree_join_pairs(sets, threshold, split) == cross_split_pairs


def test_prunes_dissimilar_subtrees(monkeypatch):
    comparison_counts = []
    original_common_bits = signature_tree._common_bits
    monkeypatch.setattr(
        signature_tree,
        "_common_bits",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_common_bits(*args),
    )
    paired_sets = [
        frozenset(range(n // 2 * 100, n // 2 * 100 + 90 + n % 2)) for n in range(256)
    ]
    assert len(tree_join_pairs(paired_sets, Fraction(3, 4))) == 128
    assert sum(comparison_counts) < 1000


def make_near_duplicate_corpus() -> list[str]:
    """Build a corpus covering several duplication patterns.

    Includes exact duplicates, a large near-duplicate cluster, a chain of overlapping texts, a
    shared passage and pairs exactly at the similarity threshold.
    """
    rng = random.Random(3)
    shared_passage = random_text(1, 60)
    texts = [random_text(2)] * 20 + [
        make_near_duplicate(random_text(3, 120), rng.randrange(1, 4), n)
        for n in range(70)
    ]
    chain_words = random_text(4, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{shared_passage} {random_text(100 + n, rng.randrange(1, 60))}"
        for n in range(50)
    ]
    # Texts that differ only in their suffix: linked directly, only via a third text, or not at all.
    texts += [f"{random_text(5)} stamp{n // 2}" for n in range(30)] + [
        random_text(6, 24)
    ]
    texts += [
        f"{random_text(seed, 24)} a{n} b c d e" for seed in (6, 7) for n in range(4)
    ]
    numbered_words = [f"w{n}" for n in range(21)]
    texts += [" ".join(numbered_words[:size]) for size in (15, 16, 20, 21)]
    texts += [
        "a b c",
        "A  B\nC",
        "a b",
        "a b c d e",
        "",
        *(random_text(200 + n) for n in range(30)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_sets, counted", [(8, True), (256, True), (3, False)])
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, block_sets, counted
):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", block_sets)
    texts = make_near_duplicate_corpus()
    sets = list(map(shingle_set, texts))
    links, components = brute_force_pairs(sets, Fraction(3, 4)), list(range(len(texts)))
    for left, right in links:
        low, high = sorted((components[left], components[right]))
        components = [
            low if component_id == high else component_id for component_id in components
        ]
    expected = [
        (
            doc_id,
            len(sets[doc_id]),
            components[doc_id],
            sum(doc_id in pair for pair in links),
        )
        for doc_id in range(len(sets))
    ]
    result_df = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_sets=block_sets), counted
    )
    assert sorted(rows(result_df)) == [row[: 3 + counted] for row in expected]


def test_large_near_duplicate_cluster_is_connected_with_linear_work(spark, monkeypatch):
    input_counts = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: input_counts.append(args[1].count()) or original_tiles(*args),
    )
    docs_df = make_documents(
        spark, [make_near_duplicate(random_text(3, 200), 2, n) for n in range(2000)]
    )
    result_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(block_sets=32), count_links=False
    )
    assert set(rows(result_df.select("component_id"))) == {(0,)}
    # Counting links would replicate each set to about 60 blocks.
    assert sum(input_counts) < 3 * 2000


def test_pairs_and_membership_match_brute_force_with_custom_config(spark):
    texts = make_near_duplicate_corpus()
    sets = [shingle_set(text, 3) for text in texts]
    pairs_df, membership_df = find_similar_pairs(
        make_documents(spark, texts), SimilarityConfig(3, 0.6, block_sets=16)
    )
    canonical_ids = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    assert dict(rows(membership_df)) == canonical_ids
    assert sorted(rows(pairs_df)) == [
        (left, right, overlap / len(sets[left] | sets[right]))
        for (left, right), overlap in brute_force_pairs(sets, Fraction(3, 5)).items()
        if canonical_ids[left] == left and canonical_ids[right] == right
    ]


def test_copies_with_unique_suffixes_collapse_to_one_set_before_tree_join(
    spark, monkeypatch
):
    input_counts = []
    original_in_blocks = jaccard_join._in_blocks
    monkeypatch.setattr(
        jaccard_join,
        "_in_blocks",
        lambda *args: input_counts.append(args[1].count()) or original_in_blocks(*args),
    )
    result_df = cluster_near_duplicates(
        make_documents(spark, [f"{random_text(1)} at {n}" for n in range(3000)])
    )
    assert set(rows(result_df.select("component_id", "n_links"))) == {(0, 2999)}
    assert input_counts == [1]


def test_handles_edge_case_documents(spark):
    duplicate_rows = [
        (60, random_text(7)),
        (61, random_text(8)),
        (62, random_text(7)),
        (62, random_text(8)),
    ]
    docs_df = make_edge_case_documents(spark).unionByName(
        make_df(spark, "doc_id long, text string", duplicate_rows), True
    )
    actual = sorted(rows(cluster_near_duplicates(docs_df).drop("n_shingles")))
    assert actual[:5] == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 1), (4, 3, 1)]
    assert actual[5:11] == [
        (5, 5, 0),
        (6, 6, 0),
        (7, 7, 0),
        (8, 8, 0),
        (50, 50, 1),
        (50, 50, 1),
    ]
    assert actual[11:] == [(60, 60, 1), (61, 60, 1), (62, 60, 1), (62, 60, 1)]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
