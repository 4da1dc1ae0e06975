"""Tests for label propagation sharding: balanced sizes, small edge cuts and contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row

from crivo.llm.sharding import admit_moves, exact_duplicate_links, shard_documents
from tests.llm.support import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
)
from tests.support.tables import make_df


def relative_shard_sizes(manifest: list[dict]) -> list[float]:
    """Return each shard's size relative to the mean, asserting its slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    mean_size = sum(row["size"] for row in manifest) / len(shards)
    return [
        sum(row["size"] for row in shard_rows) / mean_size
        for shard_rows in shards.values()
    ]


def test_opposing_moves_free_capacity_and_lowest_ranked_moves_are_rejected():
    Move = Row("shard", "target", "rank", "size")
    moves = [Move(0, 1, 9, 30), Move(1, 0, 7, 30), Move(0, 1, 3, 10), Move(0, 2, 6, 50)]
    cutoffs, loads, rejecting_shards = admit_moves(
        moves, np.array([100, 100, 100]), 105
    )
    assert (cutoffs.tolist(), loads.tolist(), rejecting_shards) == (
        [0, 4, 7],
        [100, 100, 100],
        {2},
    )


def test_sharding_colocates_duplicates_and_is_deterministic(spark):
    texts = [
        random_text(n, 20 + n % 50)
        for n in range(400)
        for _ in range(1 + (n % 10 == 0) * (n % 7))
    ]
    docs = make_documents(spark, texts)
    manifest = records(shard_documents(docs, exact_duplicate_links(docs), 4))
    assert all(0.99 < load < 1.01 for load in relative_shard_sizes(manifest))
    assert len({(text, row["shard"]) for text, row in zip(texts, manifest)}) == 400
    assert manifest == records(
        shard_documents(docs.repartition(5), exact_duplicate_links(docs), 4)
    )


def test_oversized_duplicate_group_is_split_to_balance_shards(spark):
    docs = make_documents(
        spark, [random_text(n if n % 3 else 0, 30) for n in range(900)]
    )
    manifest = records(shard_documents(docs, exact_duplicate_links(docs), 8))
    assert all(0.97 < load < 1.02 for load in relative_shard_sizes(manifest))
    duplicates_per_shard = Counter(row["shard"] for row in manifest[::3])
    assert (
        duplicates_per_shard[manifest[0]["shard"]] > 100
        and len(duplicates_per_shard) == 3
    )


@pytest.mark.parametrize("groups, copies, free", [(24, 100, 0), (6, 200, 1200)])
def test_large_groups_within_capacity_are_not_split(spark, groups, copies, free):
    texts = [random_text(n) for n in range(groups)] * copies + [
        random_text(100 + n) for n in range(free)
    ]
    docs = make_documents(spark, texts)
    manifest = records(shard_documents(docs, exact_duplicate_links(docs), 8))
    assert all(0.99 < load < 1.01 for load in relative_shard_sizes(manifest))
    assert (
        len({(text, row["shard"]) for text, row in zip(texts, manifest)})
        == groups + free
    )


def test_edge_cut_of_small_graph_matches_exhaustive_search(spark):
    """Partition three star graphs of six, three and three nodes whose hubs form a chain."""
    edges = [
        *((0, n) for n in range(1, 6)),
        (6, 7),
        (6, 8),
        (9, 10),
        (9, 11),
        (0, 6),
        (6, 9),
    ]

    def count_cut_edges(shards) -> int:
        return sum(shards[src] != shards[dst] for src, dst in edges)

    min_cut = min(
        count_cut_edges(shards)
        for shards in product(range(2), repeat=12)
        if sum(shards) == 6
    )
    docs = make_documents(spark, ["text"] * 12)
    manifest = records(
        shard_documents(docs, make_df(spark, "a long, b long", edges), 2)
    )
    assert (
        relative_shard_sizes(manifest) == [1, 1]
        and count_cut_edges([row["shard"] for row in manifest]) == min_cut
    )


def test_graph_communities_are_colocated_within_capacity(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(4)
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(30)]
    docs = make_documents(spark, ["text"] * 400)
    manifest = records(
        shard_documents(docs, make_df(spark, "a long, b long", edges), 4, 0.1, 6)
    )
    assert max(relative_shard_sizes(manifest)) <= 1.1
    assert sum(
        manifest[a]["shard"] != manifest[b]["shard"] for a, b in edges
    ) < 0.25 * len(edges)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    edges = make_df(
        spark, "a long, b long", [(3, 4), (4, 3), (3, 3), (5, None), (6, 404), (50, 0)]
    )
    manifest = records(shard_documents(docs, edges, 3))
    assert [
        row["doc_id"] for row in manifest
    ] == EDGE_CASE_IDS and relative_shard_sizes(manifest)
    for row, text in zip(manifest, EDGE_CASE_TEXTS):
        content = (text or "").encode()
        assert (row["size"], row["crc32"]) == (len(content) + 1, zlib.crc32(content))
    assert manifest[3]["shard"] == manifest[4]["shard"]
    assert manifest[0]["shard"] == manifest[-1]["shard"] == manifest[-2]["shard"]
    assert (
        shard_documents(docs.limit(0), exact_duplicate_links(docs.limit(0)), 3).count()
        == 0
    )
