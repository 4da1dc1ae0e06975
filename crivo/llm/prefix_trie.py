"""Build a trie of shared conversation prefixes and compute what a prefix cache would save.

The trie is built bottom-up by peeling. Starting at the maximum depth, conversations that end at the
current depth are merged with the nodes carried up from below; all of them drop their last turn and
are grouped by parent. A node's totals are final when it is emitted, so no second pass is needed.

One Spark job per depth would not scale to conversations with hundreds of turns. Instead, each pass
aggregates every sufficiently small subtree within a single task and replaces it with one row of
totals at its parent. Spark regroups those rows as input to the next pass. Duplicate conversations
are merged up front, and a hot prefix is processed only after its descendants have been reduced to
totals, which avoids skewed tasks.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from crivo.llm.batches import Columns, map_partitions
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

_ID_BYTES = 16
_ROWS_PER_BATCH = 4096
_SUMS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_chars")
_PATH_SCHEMA = "path array<binary>, lengths array<long>"
_PEELED_SCHEMA = f"""
    node_id binary, parent_id binary, depth long, n_chars long, conv_id long, parent_conv_id long,
    {", ".join(f"{name} long" for name in _SUMS)}, {_PATH_SCHEMA}"""


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its last ``node_id``."""

    nodes: DataFrame
    ends: DataFrame


def collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Collect ``conv_id, turn, role, text`` rows into ``messages`` per ``keys`` and ``conv_id``.

    Messages are sorted by turn (nulls first), then role, then text. A null role or text becomes an
    empty string, duplicate rows become separate messages, and rows with a null ``conv_id`` are
    dropped.
    """
    content = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct("turn", *content)))
    messages = transform(
        sorted_turns, lambda message: message.dropFields("turn")
    ).alias("messages")
    return (
        turns.where(col("conv_id").isNotNull()).groupBy(*keys, "conv_id").agg(messages)
    )


def build_prefix_trie(conversations: DataFrame, subtree_rows: int = 1000) -> PrefixTrie:
    """Build a trie from rows of ``conv_id`` and ``messages``, an array of ``role`` and ``text``.

    Each distinct message prefix is a node, with the root at depth 0. A node's members are the
    conversations that start with its prefix. Each node has:

    - ``node_id`` and ``parent_id``, 128-bit hashes of the respective prefixes, and ``depth``;
    - ``n_chars``, the length of its last message's text in code points;
    - ``conv_id`` and ``parent_conv_id``, the minimum member id of the node and of its parent;
    - ``n_convs`` members, of which ``n_ends`` end at the node, and ``n_children``;
    - totals over its subtree, itself included: ``n_leaves``, and ``saved_chars``, the characters
      saved by reading each node once instead of once per member.

    Conversations with null or empty ``messages`` end at the root, and a null role or text is
    treated as empty. Texts are compared in full regardless of length, and only their hashes are
    shuffled. Duplicate rows count as separate members. Rows with a null ``conv_id`` and any extra
    columns are ignored. Empty input produces no nodes, not even a root. Each task aggregates one
    subtree of up to ``subtree_rows`` distinct conversations at a time; this limit does not affect
    the result.
    """
    if subtree_rows < 1:
        raise ValueError(f"a subtree has at least one row, not {subtree_rows}")
    with Workspace() as workspace:
        paths = workspace.stage(_build_paths(conversations))
        initial_counts = {
            name: lit(int(name in ("n_convs", "n_ends"))) for name in _SUMS
        }
        stems, pass_results = (
            workspace.stage(_merge_by_end_node(paths.withColumns(initial_counts))),
            [],
        )
        while stems.count() > subtree_rows:
            assigned = _with_subtree_root_depth(workspace, stems, subtree_rows)
            is_oversized = col("top") == size("path")
            pass_results.append(
                workspace.stage(_peel_subtrees(assigned.where(~is_oversized)))
            )
            remaining = (
                assigned.where(is_oversized)
                .drop("top")
                .unionByName(_parent_contributions(pass_results[-1]))
            )
            stems = workspace.stage(_merge_by_end_node(remaining), replacing=assigned)
        pass_results.append(
            workspace.stage(_peel_subtrees(stems.withColumn("top", lit(0))))
        )

        ends = paths.select("conv_id", _last_node().alias("node_id"))
        return PrefixTrie(
            workspace.keep(_link_subtrees(pass_results)), workspace.keep(ends)
        )


def _last_node() -> Column:
    return element_at("path", -1)


def _build_paths(conversations: DataFrame) -> DataFrame:
    """Return each conversation's ``path`` of node ids from the root and their text ``lengths``."""

    def hash_message(message: Column) -> Column:
        role, text = (coalesce(message[name], lit("")) for name in ("role", "text"))
        return unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))

    def hash_prefixes(digests: list[bytes]) -> list[bytes]:
        hasher = hashlib.blake2b(digest_size=_ID_BYTES)
        path = []
        for digest in (b"", *digests):
            hasher.update(digest)
            path.append(hasher.digest())
        return path

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            paths = [hash_prefixes(digests.as_py()) for digests in batch["digests"]]
            yield batch["conv_id"], paths, batch["lengths"]

    messages = coalesce("messages", array())
    lengths = transform(
        messages, lambda message: coalesce(length(message["text"]), lit(0))
    )
    hashed = conversations.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        transform(messages, hash_message).alias("digests"),
        array_prepend(lengths, 0).alias("lengths"),
    )
    return map_partitions(hashed, compute_paths, f"conv_id long, {_PATH_SCHEMA}")


def _merge_by_end_node(stems: DataFrame) -> DataFrame:
    """Merge conversations and subtree totals into one row, called a *stem*, per end node."""
    sums = (F.sum(name).alias(name) for name in _SUMS)
    return stems.groupBy("path", "lengths").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )


def _with_subtree_root_depth(
    workspace: Workspace, stems: DataFrame, subtree_rows: int
) -> DataFrame:
    """Add ``top``, the depth of each path's first node with at most ``subtree_rows`` stems."""
    path_nodes = stems.select(
        _last_node().alias("stem"), explode("path").alias("node_id")
    )
    subtree_sizes = path_nodes.groupBy("node_id").agg(count("*").alias("n_rows"))
    oversized_nodes = workspace.stage(subtree_sizes.where(col("n_rows") > subtree_rows))
    root_depths = (
        salted_join(path_nodes, oversized_nodes, ["node_id"], "stem")
        .groupBy("stem")
        .count()
    )
    assigned = stems.join(root_depths, _last_node() == col("stem")).drop("stem")
    assigned = workspace.stage(
        assigned.withColumnRenamed("count", "top"), replacing=stems
    )
    workspace.release(oversized_nodes)
    return assigned


def _peel_subtrees(stems: DataFrame) -> DataFrame:
    """Emit the nodes from each stem up to depth ``top``; subtree roots carry the parent's path."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        subtrees = groupby(rows, key=itemgetter(0, 1))
        nodes = chain.from_iterable(
            _aggregate_subtree((_Node(*row[2:]) for row in group), root_depth)
            for (_, root_depth), group in subtrees
        )
        while chunk := list(islice(nodes, _ROWS_PER_BATCH)):
            yield list(map(list, zip(*chunk)))

    subtree_id = get("path", col("top").cast("int")).alias("subtree")
    keyed = stems.select(subtree_id, "top", "path", "lengths", "conv_id", *_SUMS)
    partitioned = keyed.repartition("subtree").sortWithinPartitions("subtree")
    return map_partitions(partitioned, aggregate_partition, _PEELED_SCHEMA)


@dataclass
class _Node:
    """Running totals for a trie node. ``path`` may extend past the node to a descendant."""

    path: list[bytes]
    lengths: list[int]
    conv_id: int
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_chars: int = 0

    def adopt(self, child: "_Node") -> None:
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_chars += child.saved_chars

    def close(self, depth: int) -> None:
        self.n_leaves = max(self.n_leaves, 1)
        self.saved_chars += (self.n_convs - 1) * self.lengths[depth]

    def row(self, depth: int, parent: "_Node | None") -> tuple:
        """Return the node as a tuple in ``_PEELED_SCHEMA`` column order."""
        position = self.path[depth], self.path[depth - 1] if depth else None, depth
        sums = (
            self.n_convs,
            self.n_ends,
            self.n_children,
            self.n_leaves,
            self.saved_chars,
        )
        parent_path_fields = (
            (None, None) if parent else (self.path[:depth], self.lengths[:depth])
        )
        return (
            *position,
            self.lengths[depth],
            self.conv_id,
            parent and parent.conv_id,
            *sums,
            *parent_path_fields,
        )


def _aggregate_subtree(stems: Iterable[_Node], root_depth: int) -> Iterator[tuple]:
    """Yield a row for every node in one subtree, deepest first."""
    stems_by_depth = defaultdict(list)
    for stem in stems:
        stems_by_depth[len(stem.path) - 1].append(stem)
    frontier: list[_Node] = []
    for depth in range(max(stems_by_depth), root_depth - 1, -1):
        level = {stem.path[depth]: stem for stem in stems_by_depth.pop(depth, ())}
        for child in frontier:
            if child.path[depth] not in level:
                level[child.path[depth]] = _Node(
                    child.path, child.lengths, child.conv_id
                )
            level[child.path[depth]].adopt(child)
        yield from (
            child.row(depth + 1, level[child.path[depth]]) for child in frontier
        )
        frontier = list(level.values())
        for node in frontier:
            node.close(depth)
    yield from (node.row(root_depth, None) for node in frontier)


def _parent_contributions(nodes: DataFrame) -> DataFrame:
    """Return the totals that each aggregated subtree contributes to its parent."""
    subtree_roots = nodes.where(col("path").isNotNull()).select(
        "path", "lengths", "conv_id", *_SUMS
    )
    return subtree_roots.withColumns({"n_ends": lit(0), "n_children": lit(1)})


def _link_subtrees(pass_results: list[DataFrame]) -> DataFrame:
    """Union all nodes, filling in each subtree root's ``parent_conv_id`` from a later pass."""
    nodes = reduce(DataFrame.union, pass_results).drop("path", "lengths")
    if len(pass_results) == 1:
        return nodes
    parents = reduce(DataFrame.union, pass_results[1:]).select(
        "node_id", "conv_id", "n_children"
    )
    parents = parents.toDF("parent_id", "parent_conv_id", "n_rows")
    is_subtree_root = col("parent_conv_id").isNull()
    subtree_roots = nodes.where(is_subtree_root).drop("parent_conv_id")
    linked = salted_join(subtree_roots, parents, ["parent_id"], "node_id", "left").drop(
        "n_rows"
    )
    return nodes.where(~is_subtree_root).unionByName(linked)
