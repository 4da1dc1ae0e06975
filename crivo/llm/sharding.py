"""Partition documents into balanced shards, co-locating linked documents by label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (WSDM
2013). Linked documents get an initial shard, then move in each sweep to the shard that holds most
of their neighbours, subject to its capacity.

A document with a single link is a *follower* of its only neighbour, the *leader*. Moving followers
straight to their leaders' current shards would fill some shards and block further moves. Leaders
therefore move first, weighted by the size of their followers, and followers then move into the
reserved capacity. Unlinked documents are assigned last to balance the shards. All steps are
DataFrame operations; only per-bucket totals are collected to the driver, and the number of buckets
depends only on the number of shards.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    crc32,
    desc,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    md5,
    min_by,
    octet_length,
    struct,
    unhex,
    when,
    xxhash64,
)

from crivo.llm.corpus import hash_bucket, select_texts
from crivo.llm.skew import with_exclusive_prefix_sum
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

log = logging.getLogger(__name__)

_BUCKETS_PER_SHARD = 128
# Moves are admitted in buckets. This is the approximate total number of buckets per gain level.
_MOVE_BUCKETS = 1 << 13
_GAIN_LEVELS = 8
# A bucket swap must reduce the largest shard's load by more than this fraction.
_BALANCE_TOLERANCE = 1e-4


def exact_duplicate_links(docs: DataFrame) -> DataFrame:
    """Link each exact duplicate to the lowest ``doc_id`` with the same text."""
    with Workspace() as workspace:
        digest = unhex(md5("text")).alias("digest")
        digests = workspace.stage(select_texts(docs).select("doc_id", digest))
        aggs = F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        groups = workspace.stage(
            digests.groupBy("digest").agg(*aggs).where(F.col("n_rows") > 1)
        )
        duplicates = salted_join(digests, groups, ["digest"], "doc_id").select(
            "doc_id", "first_id"
        )
        return workspace.keep(duplicates.where(F.col("doc_id") != F.col("first_id")))


def shard_documents(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.005,
    max_sweeps: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the shard manifest: ``doc_id``, ``size``, ``crc32``, ``shard`` and ``slot`` per row.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. ``links`` has two id
    columns; direction, duplicates, and links with a null or unknown endpoint are ignored. No move
    takes a shard above ``1 + slack`` times the mean size, so a group too large for one shard is
    split across as few shards as needed. Sweeps continue until no move that reduces the edge cut
    fits; reaching ``max_sweeps`` logs a warning. Slots are numbered from 0 in random order.

    A null or empty text has size 1 and checksum 0. Rows with the same id get the same shard but
    separate slots. A document stays in its current shard if another shard only ties with it.
    """
    size = (octet_length("text").cast("long") + 1).alias("size")
    with Workspace() as workspace:
        rows = workspace.stage(
            select_texts(docs).select("doc_id", size, crc32("text").alias("crc32"))
        )
        edges = workspace.stage(_symmetrize_edges(links))
        nodes = workspace.stage(_build_nodes(rows, edges))
        capacity = (1 + slack) * (nodes.agg(F.sum("size")).first()[0] or 0) / shards
        members = _with_leaders(
            workspace, nodes.where(F.col("n_rows") > 0), edges, capacity
        )

        def propagate(assigned: DataFrame, loads: np.ndarray, active_edges: DataFrame):
            return _propagate_labels(
                workspace, assigned, active_edges, loads, capacity, max_sweeps, seed
            )

        aggs = (F.sum(name).alias(name) for name in ("size", "n_rows"))
        groups = workspace.stage(
            members.groupBy(F.col("leader").alias("doc_id")).agg(*aggs)
        )
        groups, _ = propagate(
            *_assign_initial_shards(groups, np.zeros(shards, np.int64), seed), edges
        )

        leaders = groups.drop("size").join(members.select("doc_id", "size"), "doc_id")
        non_leaders = members.where(F.col("doc_id") != F.col("leader"))
        followers, loads = _assign_initial_shards(
            non_leaders.drop("leader"), _shard_loads(leaders, shards), seed
        )
        leader_edges = non_leaders.select("doc_id", F.col("leader").alias("peer"))
        linked, loads = propagate(leaders.unionByName(followers), loads, leader_edges)

        unlinked, _ = _assign_initial_shards(
            nodes.where(F.col("n_rows") == 0), loads, seed
        )
        assignments = linked.unionByName(unlinked).select("doc_id", "shard")
        return workspace.keep(
            _with_slots(workspace.stage(rows.join(assignments, "doc_id")), shards, seed)
        )


def _propagate_labels(
    workspace: Workspace,
    nodes: DataFrame,
    edges: DataFrame,
    loads: np.ndarray,
    capacity: float,
    max_sweeps: int | None,
    seed: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return the reassigned nodes and the final shard loads.

    If a sweep admits no moves, its target shards are excluded so that nodes try their next-best
    shard. The exclusions are cleared as soon as any move is applied.
    """
    nodes = workspace.stage(nodes)
    excluded_shards = set()
    for sweep in count() if max_sweeps is None else range(max_sweeps):
        tiebreaker = xxhash64("doc_id", lit(seed), lit(sweep))
        proposals = workspace.stage(
            _propose_moves(nodes, edges, excluded_shards, tiebreaker)
        )
        if proposals.isEmpty():
            break
        moves = workspace.stage(
            _rank_moves(_resolve_move_conflicts(proposals, edges), len(loads))
        )
        move_buckets = (
            moves.groupBy("shard", "target", "rank")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        cutoffs, loads, full_shards = admit_moves(move_buckets, loads, capacity)
        if full_shards == {move.target for move in move_buckets}:
            excluded_shards |= full_shards
        else:
            nodes = workspace.stage(
                _apply_moves(nodes, moves, cutoffs), replacing=nodes
            )
            excluded_shards = set()
        workspace.release(proposals, moves)
    else:
        log.warning("label propagation was stopped after %d sweeps", max_sweeps)
    return nodes, loads


def admit_moves(
    move_buckets: Sequence[Row], loads: np.ndarray, capacity: float
) -> tuple[np.ndarray, np.ndarray, set[int]]:
    """Return each shard's minimum admitted rank, the new loads, and shards that rejected all moves.

    All buckets are admitted at first, so that moves in opposite directions offset each other.
    Overloaded shards then roll back their lowest-ranked buckets until no shard is overloaded.
    """
    limits = np.maximum(loads, capacity)
    loads = loads.copy()
    incoming = defaultdict(list)
    for move in sorted(move_buckets, key=lambda move: -move.rank):
        incoming[move.target].append(move)
        loads[[move.shard, move.target]] += -move.size, move.size
    cutoffs = np.zeros(len(loads), np.int64)
    while len(overloaded := np.flatnonzero(loads > limits)):
        move = incoming[overloaded[0]].pop()
        loads[[move.shard, move.target]] += move.size, -move.size
        cutoffs[move.target] = move.rank + 1
    return (
        cutoffs,
        loads,
        {shard for shard, admitted in incoming.items() if not admitted},
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    src, dst = (F.col(name).cast("long") for name in links.columns)
    directions = [
        struct(a.alias("doc_id"), b.alias("peer")) for a, b in ((src, dst), (dst, src))
    ]
    return links.where(src != dst).select(inline(array(*directions))).distinct()


def _build_nodes(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document's ``size`` and its degree as ``n_rows``."""
    combined = rows.select("doc_id", "size").unionByName(
        edges, allowMissingColumns=True
    )
    nodes = combined.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.count("peer").alias("n_rows")
    )
    return nodes.where(F.col("size").isNotNull())


def _with_leaders(
    workspace: Workspace, nodes: DataFrame, edges: DataFrame, capacity: float
) -> DataFrame:
    """Add a ``leader`` column: the node's neighbour if it has exactly one, otherwise itself.

    In an isolated pair, the lower id is the leader. A group that exceeds the shard ``capacity`` is
    split into full parts and a remainder, each with its own leader.
    """
    leaf_edges = edges.join(nodes.where(F.col("n_rows") == 1), "doc_id", "left_semi")
    peers = nodes.select(F.col("doc_id").alias("peer"), "n_rows")
    is_follower = (F.col("n_rows") > 1) | (F.col("peer") < F.col("doc_id"))
    followers = (
        salted_join(leaf_edges, peers, ["peer"], "doc_id")
        .where(is_follower)
        .drop("n_rows")
    )
    leader = coalesce("peer", "doc_id").alias("leader")
    members = workspace.stage(
        nodes.join(followers, "doc_id", "left").select(*nodes.columns, leader)
    )

    groups = members.groupBy("leader").agg(
        F.sum("size").alias("all"), F.max("size").alias("most")
    )
    # There are fewer oversized groups than shards, so they and their parts are safe to broadcast.
    oversized = workspace.stage(groups.where(F.col("all") > capacity))
    if oversized.isEmpty():
        return members
    oversized_members = members.join(broadcast(oversized), "leader")
    bucket = hash_bucket(math.isqrt(oversized_members.count()) + 1, "doc_id")
    bucket = when(F.col("doc_id") == F.col("leader"), -1).otherwise(bucket)
    with_offsets = with_exclusive_prefix_sum(
        oversized_members, "leader", bucket, ["doc_id"], F.col("size"), "before"
    )
    part = floor(
        F.col("before") / greatest(capacity - F.col("most"), lit(capacity / 4))
    )
    parts = workspace.stage(with_offsets.withColumn("part", part))
    part_leaders = parts.groupBy("leader", "part").agg(
        min_by("doc_id", "before").alias("first")
    )
    reassigned = parts.join(broadcast(part_leaders), ["leader", "part"]).select(
        *nodes.columns, "first"
    )
    unchanged = members.join(broadcast(oversized), "leader", "left_anti").select(
        members.columns
    )
    return workspace.stage(unchanged.union(reassigned), replacing=members)


def _shard_loads(nodes: DataFrame, shards: int) -> np.ndarray:
    sizes = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
    return np.array([sizes.get(shard, 0) for shard in range(shards)], np.int64)


def _assign_initial_shards(
    nodes: DataFrame, loads: np.ndarray, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign a ``shard`` to balance loads: the largest nodes individually, the rest by bucket."""
    n_buckets = _BUCKETS_PER_SHARD * len(loads)
    largest = (
        nodes.orderBy(desc("size"), "doc_id")
        .limit(n_buckets)
        .select("doc_id")
        .toArrow()
    )
    singletons = largest.append_column("own_lot", [np.arange(len(largest)) + n_buckets])
    bucket = coalesce("own_lot", hash_bucket(n_buckets, "doc_id", lit(seed)))
    joined = nodes.join(
        broadcast(nodes.sparkSession.createDataFrame(singletons)), "doc_id", "left"
    )
    sizes = np.zeros(2 * n_buckets, np.int64)
    for bucket_id, size in joined.groupBy(bucket).agg(F.sum("size")).collect():
        sizes[bucket_id] = size
    assignments, loads = balance_loads(sizes, loads)
    return (
        joined.withColumn(
            "shard", _literal_array_get(assignments, bucket).cast("int")
        ).drop("own_lot"),
        loads,
    )


def balance_loads(
    sizes: np.ndarray, loads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard assigned to each bucket and the resulting loads.

    Buckets are assigned greedily, largest first, to the least loaded shard. The most loaded shard
    then swaps buckets with other shards for as long as that reduces its load.
    """
    assignments = np.zeros(len(sizes), np.int64)
    loads = loads.copy()
    for bucket_id in np.argsort(-sizes, kind="stable"):
        assignments[bucket_id] = loads.argmin()
        loads[assignments[bucket_id]] += sizes[bucket_id]
    while len(
        candidates := np.flatnonzero((assignments == loads.argmax()) & (sizes > 0))
    ):
        deltas = sizes[candidates, None] - sizes
        gains = np.minimum(deltas, loads.max() - loads[assignments] - deltas)
        if gains.max() <= _BALANCE_TOLERANCE * loads.max():
            break
        row, col = np.unravel_index(gains.argmax(), gains.shape)
        pair = [candidates[row], col]
        loads[assignments[pair]] += -deltas[row, col], deltas[row, col]
        assignments[pair] = assignments[pair[::-1]]
    return assignments, loads


def _propose_moves(
    nodes: DataFrame,
    edges: DataFrame,
    excluded_shards: Collection[int],
    tiebreaker: Column,
) -> DataFrame:
    """Return nodes with more neighbours in another eligible shard, with its ``target`` and gain."""
    peers = nodes.select(
        F.col("doc_id").alias("peer"), F.col("shard").alias("target"), "n_rows"
    )
    neighbour_counts = (
        salted_join(edges, peers, ["peer"], "doc_id")
        .groupBy("doc_id", "target")
        .count()
    )
    candidate = struct("count", xxhash64(tiebreaker, "target"), "target")
    best_targets = (
        neighbour_counts.join(nodes, "doc_id")
        .groupBy(*nodes.columns)
        .agg(
            F.max(when(~F.col("target").isin(*excluded_shards), candidate)).alias(
                "best"
            ),
            F.sum(
                when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
            ).alias("own"),
        )
    )
    gain = (F.col("best.count") - F.col("own")).alias("gain")
    priority = struct(gain, tiebreaker.alias("draw")).alias("urge")
    return best_targets.select(*nodes.columns, "best.target", priority).where(
        F.col("urge.gain") > 0
    )


def _resolve_move_conflicts(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep only moves with higher priority than every neighbour's, to prevent oscillation."""
    peers = proposals.select(F.col("doc_id").alias("peer"), "urge", "n_rows")
    conflicts = salted_join(edges, peers, ["peer"], "doc_id").groupBy("doc_id")
    joined = proposals.join(
        conflicts.agg(F.max("urge").alias("rival")), "doc_id", "left"
    )
    return joined.where(F.col("rival").isNull() | (F.col("urge") > F.col("rival")))


def _rank_moves(moves: DataFrame, shards: int) -> DataFrame:
    """Rank moves by gain level, then by bucket. Moves of equal rank share a source shard."""
    n_buckets = max(_MOVE_BUCKETS // shards**2, 1)
    gain_level = least(floor(log2("urge.gain")), lit(_GAIN_LEVELS - 1))
    rank = (
        gain_level * n_buckets + hash_bucket(n_buckets, "urge.draw")
    ) * shards + F.col("shard")
    return moves.select("doc_id", "size", "shard", "target", rank.alias("rank"))


def _apply_moves(nodes: DataFrame, moves: DataFrame, cutoffs: np.ndarray) -> DataFrame:
    admitted = moves.where(
        F.col("rank") >= _literal_array_get(cutoffs, F.col("target"))
    )
    joined = nodes.join(admitted.select("doc_id", "target"), "doc_id", "left")
    return joined.withColumn("shard", coalesce("target", "shard")).drop("target")


def _with_slots(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    hashed = rows.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    bucket = hash_bucket(math.isqrt(rows.count() // shards) + 1, "draw")
    order_by = ["draw", "doc_id", "size", "crc32"]
    return with_exclusive_prefix_sum(
        hashed, "shard", bucket, order_by, lit(1), "slot"
    ).drop("draw")


def _literal_array_get(values: np.ndarray, index: Column) -> Column:
    return get(expr(f"array({', '.join(map(str, values))})"), index.cast("int"))
