"""Tests for the distributed prefix trie against a naive reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from crivo.llm import prefix_trie
from crivo.llm.corpus import SCHEMAS
from crivo.llm.prefix_trie import build_prefix_trie, collect_turns
from tests.support.tables import assert_same_rows, make_df, rows

CONVERSATIONS_SCHEMA = (
    "conv_id long, messages array<struct<role: string, text: string>>"
)
METRIC_COLUMNS = """
    conv_id depth parent_conv_id n_chars n_convs n_ends n_children n_leaves saved_chars""".split()


def reference_trie(conversations: list[tuple[int, list]]) -> list[tuple]:
    members = defaultdict(list)
    end_counts = defaultdict(int)
    for conv_id, messages in conversations:
        end_counts[tuple(messages)] += 1
        for depth in range(len(messages) + 1):
            members[tuple(messages[:depth])].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    lengths = {node: len(node[-1][1]) if node else 0 for node in members}

    def compute_metrics(node: tuple) -> tuple:
        subtree = [other for other in members if other[: len(node)] == node]
        n_leaves = sum(not child_counts[other] for other in subtree)
        saved_chars = sum(
            (len(members[other]) - 1) * lengths[other] for other in subtree
        )
        position = (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
        )
        return (
            *position,
            lengths[node],
            len(members[node]),
            end_counts[node],
            child_counts[node],
            n_leaves,
            saved_chars,
        )

    return list(map(compute_metrics, members))


def make_branching_conversations(count: int) -> list[tuple[int, list]]:
    """Generate conversations where about a third are identical and another third share their prefix."""
    rng = random.Random(5)
    turns = [
        ("user", "hi"),
        ("user", ""),
        ("bot", "hi"),
        ("us", "erhi"),
        ("bot", "olá 😀"),
    ]
    common_turns = rng.choices(turns, k=4)

    def make_messages(conv_id: int) -> list:
        random_turns = rng.choices(turns, k=rng.randint(0, 4))
        return [common_turns, common_turns[:3] + random_turns, random_turns][
            conv_id % 3
        ]

    return [
        (conv_id, make_messages(conv_id))
        for conv_id in rng.sample(range(-500, 500), count)
    ]


@pytest.mark.parametrize("subtree_rows", [6, 40, 1000])
def test_trie_is_independent_of_subtree_size_limit(spark, subtree_rows):
    conversations = make_branching_conversations(400)
    trie = build_prefix_trie(
        make_df(spark, CONVERSATIONS_SCHEMA, conversations), subtree_rows
    )
    assert_same_rows(trie.nodes.select(METRIC_COLUMNS), reference_trie(conversations))

    nodes = {row["node_id"]: row for row in trie.nodes.toArrow().to_pylist()}
    messages = dict(conversations)
    for conv_id, node_id in rows(trie.ends):
        node = nodes[node_id]
        assert messages[node["conv_id"]][: node["depth"]] == messages[conv_id]
        assert node["parent_conv_id"] == nodes.get(node["parent_id"], {}).get("conv_id")


def test_long_shared_prefixes_need_few_passes_and_respect_subtree_limit(
    spark, monkeypatch
):
    max_subtree_sizes = []
    original_peel = prefix_trie._peel_subtrees

    def spy_peel_subtrees(paths_df):
        subtree_sizes = paths_df.groupBy(get("path", col("top").cast("int"))).count()
        max_subtree_sizes.append(subtree_sizes.agg(F.max("count")).first()[0])
        return original_peel(paths_df)

    monkeypatch.setattr(prefix_trie, "_peel_subtrees", spy_peel_subtrees)
    shared_prefix = [("user", str(turn)) for turn in range(300)]
    conversations = [
        (n, [*shared_prefix[: 300 - n % 3], ("bot", str(n % 90))]) for n in range(200)
    ]
    trie = build_prefix_trie(
        make_df(spark, CONVERSATIONS_SCHEMA, conversations), subtree_rows=20
    )
    assert_same_rows(trie.nodes.select(METRIC_COLUMNS), reference_trie(conversations))
    assert len(max_subtree_sizes) == 2 and max(max_subtree_sizes) <= 20


def test_handles_turns_with_nulls_ties_and_duplicates(spark):
    long_text = "x" * 300_000
    turns = [
        (1, 0, "b", "x"),
        (1, 0, "a", "z"),
        (1, None, None, None),
        (1, 0, "a", "y"),
    ]
    turns += [(2, 7, "", ""), (2, 7, "", ""), (None, 0, "a", "lost")]
    turns += [
        (3, 1, "a", long_text + "1"),
        (4, 1, "a", long_text + "2"),
        (5, 1, "a", long_text + "2"),
    ]
    conflicting_columns = dict.fromkeys(
        ["messages", "path", "n_convs", "top", "depth"], lit("extra")
    )
    conversations_df = collect_turns(
        make_df(spark, SCHEMAS["conversations"], turns).withColumns(conflicting_columns)
    )
    del conflicting_columns["messages"]
    expected = [
        (1, [("", ""), ("a", "y"), ("a", "z"), ("b", "x")]),
        (2, [("", "")] * 2),
    ]
    expected += [(conv_id, [(role, text)]) for conv_id, _, role, text in turns[-3:]]
    trie = build_prefix_trie(conversations_df.withColumns(conflicting_columns))
    assert_same_rows(trie.nodes.select(METRIC_COLUMNS), reference_trie(expected))


def test_handles_empty_conversations_duplicate_ids_and_empty_input(spark):
    edge_cases = [
        (1, None),
        (2, []),
        (3, [(None, None)]),
        (3, [None]),
        (None, [("a", "b")]),
    ]
    trie = build_prefix_trie(make_df(spark, CONVERSATIONS_SCHEMA, edge_cases))
    expected = [(1, []), (2, []), (3, [("", "")]), (3, [("", "")])]
    assert_same_rows(trie.nodes.select(METRIC_COLUMNS), reference_trie(expected))
    assert all(
        df.isEmpty()
        for df in build_prefix_trie(make_df(spark, CONVERSATIONS_SCHEMA, []))
    )
