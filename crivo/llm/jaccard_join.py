"""An exact self-join of documents by the Jaccard similarity of their word shingles.

A link is a pair that meets the similarity threshold. Links are found by a dual traversal of
signature trees. A single tree over the whole corpus would not prune, because the bitmaps of its
upper nodes saturate. Instead, Spark partitions the sets into blocks of bounded size, and each task
joins the trees of two blocks, but only where a link is possible:

1. Documents with identical shingle sets are deduplicated into one set.
2. A set is filtered out if too many of its shingles are proven to occur in no other set.
3. Sets of equal size that differ only in their unique shingles, such as the same page with another
   timestamp, form an equivalence group (``twin_id``). They have the same overlap with every other
   set, so only one representative is compared.
4. Prefix filtering: with shingles ordered from rare to frequent, two similar sets must share one of
   their first few (Bayardo et al., "Scaling Up All Pairs Similarity Search", WWW 2007). A set is
   compared only with blocks where that can happen, so a widely quoted passage adds no comparisons.
5. If only the components are needed, a large cluster spanning many blocks is first connected by a
   few probes. Sets that are then known to be connected need not be compared, so the cost is linear
   rather than quadratic in the cluster size.

Steps 1 to 4 preserve every link, and step 5 preserves connectivity. Shingles are compared by their
64-bit hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from crivo.llm.batches import Columns, Ragged, arrow_schema, to_arrow_table, map_slices
from crivo.llm.corpus import hash_bucket, select_texts
from crivo.llm.signature_tree import find_similar_sets
from crivo.llm.skew import semi_join_ids, anti_join_ids
from crivo.llm.words import hash_lowercase_words, splitmix64, distinct_shingles
from crivo.operators.components import connected_components
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

_SET = ["set_id", "n_shingles"]
_VISIT = [*_SET, "block", "other"]
# A prefix shingle in more than _CROWD_BLOCKS blocks is a hot key that indicates a large cluster.
# Each pair of probed blocks then exchanges up to _PROBES probes.
_CROWD_BLOCKS = 8
_PROBES = 8

LinkReporter = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], Columns]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    A shingle has ``shingle_words`` words, ASCII-lowercased; a shorter text is a single shingle.
    A block holds about ``block_sets`` sets or ``block_shingles`` shingles, whichever limit is
    reached first. Neither limit affects the results.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    block_sets: int = 256
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"a threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return the hash of each text's shingle set, and the sets themselves."""
        sets = distinct_shingles(hash_lowercase_words(texts), self.shingle_words)
        return sets.sums(splitmix64(sets.values)).view(np.int64), sets

    def least_overlap(self) -> Column:
        """Return the minimum overlap a set of size ``n_shingles`` needs to meet the threshold."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return expr(
            f"int((n_shingles * {numerator} + {denominator - 1}) div {denominator})"
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``n_links`` counts
    the other rows linked to the row. Tasks return counts and spanning edges, never all pairs.
    Near-duplicates in different equivalence groups are compared block by block, so counts are
    exact. With ``count_links=False``, ``n_links`` is omitted and large clusters are much cheaper.

    A text that is null or has no words has an empty set and no links. Duplicate rows are linked
    to each other, and different texts with the same id merge their components.
    """
    with Workspace() as work:
        members, sets = _distinct_shingle_sets(work, docs, similarity)
        group_members, representatives = _group_equivalent_candidates(
            work, _find_candidates(work, docs, sets, similarity)
        )
        schema = "twin_id long, doc_id long, root long, n_links long"
        block_edges = _join_blocks(
            work, representatives, similarity, _spanning_edges, schema, count_links
        )
        block_edges = work.stage(block_edges)
        linked_sets = work.stage(
            _expand_group_links(group_members, representatives, block_edges, similarity)
        )

        edges = block_edges.select("doc_id", "root").union(
            linked_sets.select("first_id", "leader_id")
        )
        components = connected_components(edges.union(_shared_id_edges(members, sets)))
        labeled_sets = sets.join(
            linked_sets.select(*_SET, "n_links"), _SET, "left"
        ).join(components.toDF("first_id", "component"), "first_id", "left")
        n_links = coalesce(col("n_rows") - 1, lit(0)) + coalesce("n_links", lit(0))
        result = salted_join(
            members, labeled_sets, _SET, "doc_id", "left", sizes=sets
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "first_id", "doc_id").alias("component_id"),
            n_links.alias("n_links"),
        )
        return work.keep(result if count_links else result.drop("n_links"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have ``left_id``, ``right_id`` and ``jaccard``, with each set identified by its
    minimum ``doc_id``. The mapping gives that id as ``first_id`` for each ``doc_id`` with words.
    """
    with Workspace() as work:
        members, sets = _distinct_shingle_sets(work, docs, similarity)
        schema = "left_id long, right_id long, jaccard double"
        candidates = _find_candidates(work, docs, sets, similarity)
        pairs = work.keep(_join_blocks(work, candidates, similarity, _pairs, schema))
        membership = salted_join(members, sets, _SET, "doc_id").select(
            "doc_id", "first_id"
        )
        return pairs, work.keep(membership)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, unchanged.

    If several rows share that id, keep the longest text, breaking ties by the text and then by
    the other columns.
    """
    id_flags = (
        cluster_near_duplicates(docs, similarity, count_links=False)
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias("leads"),
            (count("*") > 1).alias("repeated"),
        )
    )
    unique_docs = anti_join_ids(docs, id_flags.where("repeated OR NOT leads"))
    duplicate_ids = id_flags.where("repeated AND leads")
    if duplicate_ids.isEmpty():
        return unique_docs
    sort_key = struct(octet_length("text"), "text", to_json(struct("*")))
    versions = semi_join_ids(docs, duplicate_ids).groupBy("doc_id")
    deduplicated = versions.agg(max_by(struct("*"), sort_key).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _distinct_shingle_sets(
    work: Workspace, docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set key, and the distinct non-empty sets with ``first_id`` and ``n_rows``."""

    def compute_set_keys(batch: pa.RecordBatch) -> Columns:
        set_ids, sets = similarity.sets_of(batch["text"])
        return batch["doc_id"], set_ids, sets.lengths()

    schema = "doc_id long, set_id long, n_shingles long"
    members = work.stage(map_slices(select_texts(docs), compute_set_keys, schema))
    sets = members.where(col("n_shingles") > 0).groupBy(_SET)
    aggregates = F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    return members, work.stage(sets.agg(*aggregates))


def _prefilter_sets(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter out sets that provably have too many unique shingles to meet the threshold.

    Only shingles in a hash range somewhat wider than the fraction by which linked sets may differ
    are sampled. The rest are assumed to be shared, so the filter has no false negatives.
    """
    max_hash = math.floor(min((1 - similarity.ratio) * 4 / 3, 1) * (2**64 - 1))

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        set_ids, shingles = similarity.sets_of(batch["text"])
        sampled = shingles.where(shingles.values <= max_hash)
        return sampled.values.view(np.int64), np.repeat(set_ids, sampled.lengths())

    by_shingle = map_slices(
        select_texts(docs), sample_shingles, "shingle long, set_id long"
    ).groupBy("shingle")
    id_bounds = by_shingle.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    )
    unique_counts = (
        id_bounds.where(col("set_id") == col("last")).groupBy("set_id").count()
    )
    max_shared = col("n_shingles") - coalesce("count", lit(0))
    sets_with_counts = sets.join(unique_counts, "set_id", "left")
    return sets_with_counts.where(max_shared >= similarity.least_overlap()).drop(
        "count"
    )


def _find_candidates(
    work: Workspace, docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets with enough shared shingles, listed in ``shared`` from rarest to commonest."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        set_ids, shingles = similarity.sets_of(batch["text"])
        shingle_lists = pa.LargeListArray.from_arrays(
            shingles.offsets, shingles.values.view(np.int64)
        )
        return set_ids, shingles.lengths(), shingle_lists

    prefiltered = work.stage(_prefilter_sets(docs, sets, similarity))
    texts = semi_join_ids(select_texts(docs), prefiltered.select("first_id"))
    shingled = map_slices(
        texts, extract_shingles, "set_id long, n_shingles long, shingles array<long>"
    )
    shingled = work.stage(shingled.dropDuplicates(_SET))
    postings = shingled.select(*_SET, explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(count("*").alias("n_rows"))
    counts = work.stage(counts.where(col("n_rows") > 1))
    shared_postings = work.stage(salted_join(postings, counts, ["shingle"], "set_id"))
    work.release(shingled, counts)

    by_rarity = sort_array(collect_list(struct("n_rows", "shingle")))["shingle"]
    shared_lists = (
        shared_postings.repartition(*_SET).groupBy(_SET).agg(by_rarity.alias("shared"))
    )
    candidates = shared_lists.where(size("shared") >= similarity.least_overlap())
    return work.stage(candidates.join(prefiltered, _SET), replacing=shared_postings)


def _group_equivalent_candidates(
    work: Workspace, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's equivalence group (``twin_id``), and one representative per group.

    A representative carries the minimum ``first_id`` and the total ``n_rows`` of its group.
    """
    with_group_id = candidates.withColumn("twin_id", xxhash64("shared", "n_shingles"))
    group_members = work.stage(with_group_id.drop("shared"))
    min_columns = (F.min(name).alias(name) for name in (*_SET, "first_id"))
    groups = group_members.groupBy("twin_id").agg(
        *min_columns, F.sum("n_rows").alias("n_rows")
    )
    representatives = candidates.select(*_SET, "shared").join(groups, _SET)
    return group_members, work.stage(representatives, replacing=candidates)


def _expand_group_links(
    group_members: DataFrame,
    representatives: DataFrame,
    block_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Propagate link counts from representatives to their groups, and return the linked sets.

    ``n_links`` includes the rest of a set's own group if its members meet the threshold.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    overlap = size("shared").cast("long")
    meets_threshold = (
        overlap * denominator >= (2 * col("n_shingles") - overlap) * numerator
    )
    inter_group_links = block_edges.groupBy("twin_id").agg(
        F.sum("n_links").alias("outward")
    )
    groups = representatives.select(
        "twin_id",
        "n_rows",
        col("first_id").alias("leader_id"),
        meets_threshold.alias("are_close"),
    ).join(inter_group_links, "twin_id", "left")
    member_sets = group_members.withColumnRenamed("n_rows", "own_rows")
    intra_group_links = when(
        col("are_close"), col("n_rows") - col("own_rows")
    ).otherwise(0)
    n_links = (intra_group_links + coalesce("outward", lit(0))).alias("n_links")
    joined = salted_join(
        member_sets, groups, ["twin_id"], "set_id", sizes=representatives
    )
    return joined.select(*_SET, "first_id", "leader_id", n_links).where(
        col("n_links") > 0
    )


def _in_blocks(
    work: Workspace, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each candidate a ``block`` and the ``prefix`` of rare shingles for prefix filtering.

    Sets are bucketed by the maximum hash of their frequent shingles, which similar sets usually
    share. An oversized bucket is split across several blocks.
    """
    min_overlap = similarity.least_overlap()
    n_shared = size("shared")
    n_buckets = 4 * candidates.count() // similarity.block_sets + 1
    bucketed = candidates.select(
        *_SET,
        n_shared.alias("volume"),
        F.slice("shared", 1, n_shared - min_overlap + 1).alias("prefix"),
        hash_bucket(n_buckets, _anchor_shingle(similarity)).alias("shelf"),
    )
    load_by_count = count("*") / similarity.block_sets
    load_factor = greatest(load_by_count, F.sum("volume") / similarity.block_shingles)
    bucket_splits = bucketed.groupBy("shelf").agg(
        count("*").alias("n_rows"), ceil(load_factor).alias("parts")
    )
    block = hash_bucket(col("parts"), "set_id") * n_buckets + col("shelf")
    joined = salted_join(bucketed, work.stage(bucket_splits), ["shelf"], "set_id")
    return work.stage(joined.select(*_SET, "prefix", block.alias("block")))


def _find_cross_block_shingles(
    work: Workspace, blocked_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the postings of prefix shingles found in several blocks, and per-shingle counts."""
    postings = blocked_sets.select(*_SET, "block", explode("prefix").alias("shingle"))
    block_counts = postings.groupBy("shingle", "block").count()
    shingle_stats = block_counts.groupBy("shingle").agg(
        F.sum("count").alias("n_rows"), count("*").alias("blocks")
    )
    shingle_stats = work.stage(shingle_stats.where(col("blocks") > 1))
    return (
        work.stage(salted_join(postings, shingle_stats, ["shingle"], "set_id")),
        shingle_stats,
    )


def _plan_block_comparisons(postings: DataFrame, shingle_stats: DataFrame) -> DataFrame:
    """Pair each set with the ``other`` blocks it must be compared against.

    An ``outsider`` is paired with every block that contains its shingle, and every set with that
    shingle is paired with the outsider's block.
    """
    by_block = postings.groupBy("shingle", col("block").alias("other"))
    accepted_flags = explode(array_distinct(array(lit(True), ~F.max("outsider"))))
    target_blocks = by_block.agg(accepted_flags.alias("outsider"))
    sizes = shingle_stats.withColumn("outsider", explode(lit([True, False])))
    join_keys = ["shingle", "outsider"]
    return salted_join(
        postings, target_blocks, join_keys, "set_id", sizes=sizes
    ).select(_VISIT)


def _plan_block_probes(hot_postings: DataFrame, shingle_stats: DataFrame) -> DataFrame:
    """Sample a few two-way comparisons between each block and the first block sharing a shingle."""
    sample_key = struct(xxhash64("set_id", "shingle").alias("draw"), *_SET, "block")
    samples = hot_postings.groupBy("shingle", "block").agg(
        F.min(sample_key).alias("own")
    )
    first_samples = samples.groupBy("shingle").agg(
        min_by("own", "block").alias("first")
    )
    joined = salted_join(
        samples, first_samples, ["shingle"], "block", sizes=shingle_stats
    )
    probe_groups = joined.groupBy(
        "block", col("first.block").alias("other"), hash_bucket(_PROBES, "shingle")
    )
    directions = (
        col(source).dropFields("draw").withField("other", col(f"{target}.block"))
        for source, target in (("pair.own", "pair.first"), ("pair.first", "pair.own"))
    )
    pairs = probe_groups.agg(F.min(struct("own", "first")).alias("pair"))
    return pairs.select(inline(array(*directions)))


def _flag_unconnected_sets(
    work: Workspace,
    postings: DataFrame,
    shingle_stats: DataFrame,
    candidates: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Flag a posting as ``outsider`` if its set is not in the shingle's most common component."""
    known_components = connected_components(edges).toDF("first_id", "component")
    component = coalesce("component", "first_id").alias("component")
    set_components = candidates.join(known_components, "first_id", "left").select(
        *_SET, component
    )
    labeled_postings = work.stage(postings.join(set_components, _SET))
    counts = labeled_postings.groupBy("shingle", "component").count().groupBy("shingle")
    dominant_components = counts.agg(
        F.max(struct("count", "component"))["component"].alias("usual")
    )
    joined = salted_join(
        labeled_postings,
        dominant_components,
        ["shingle"],
        "set_id",
        sizes=shingle_stats,
    )
    is_unconnected = (col("component") != col("usual")).alias("outsider")
    return work.stage(
        joined.select(*_SET, "block", "shingle", is_unconnected),
        replacing=labeled_postings,
    )


def _join_blocks(
    work: Workspace,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    report: LinkReporter,
    schema: str,
    find_all_links: bool = True,
) -> DataFrame:
    """Find the links in each pair of blocks and return the output of ``report`` for them.

    With ``find_all_links``, each link is reported exactly once. Otherwise ``report`` must return
    spanning edges, and links within an already known component may be skipped.
    """
    blocked_sets = _in_blocks(work, candidates, similarity)
    intra_block = blocked_sets.withColumn("other", col("block")).select(_VISIT)
    postings, shingle_stats = _find_cross_block_shingles(work, blocked_sets)

    def run_comparisons(visits: DataFrame) -> DataFrame:
        return _tiles(
            candidates, work.stage(visits.distinct()), similarity, report, schema
        )

    is_hot = col("blocks") > _CROWD_BLOCKS
    if find_all_links or shingle_stats.where(is_hot).isEmpty():
        return run_comparisons(
            intra_block.union(
                _plan_block_comparisons(
                    postings.withColumn("outsider", lit(True)), shingle_stats
                )
            )
        )
    first_pass = work.stage(
        run_comparisons(
            intra_block.union(_plan_block_probes(postings.where(is_hot), shingle_stats))
        )
    )
    flagged = _flag_unconnected_sets(
        work, postings, shingle_stats, candidates, first_pass.select("doc_id", "root")
    )
    return first_pass.union(
        run_comparisons(
            _plan_block_comparisons(flagged, shingle_stats).where(
                col("block") != col("other")
            )
        )
    )


def _tiles(
    candidates: DataFrame,
    visits: DataFrame,
    similarity: SimilarityConfig,
    report: LinkReporter,
    schema: str,
) -> DataFrame:
    """Group the sets in ``visits`` by block pair (tile) and run the signature tree join on each."""
    output_schema = arrow_schema(schema)

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [(name, "ascending") for name in ("block", "anchor", "n_shingles")]
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        split = None if low == high else np.searchsorted(tile["block"].to_numpy(), high)
        shared = Ragged.of_lists(tile["shared"])
        sizes = tile["n_shingles"].to_numpy()
        return to_arrow_table(
            report(tile, *find_similar_sets(shared, sizes, similarity.ratio, split)),
            output_schema,
        )

    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    anchored = candidates.withColumn("anchor", _anchor_shingle(similarity))
    tiles = anchored.join(visits.withColumns(tile_keys), _SET)
    return tiles.groupBy(*tile_keys).applyInArrow(join_tile, schema)


def _anchor_shingle(similarity: SimilarityConfig) -> Column:
    return array_max(
        F.slice("shared", -similarity.least_overlap(), similarity.least_overlap())
    )


def _pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, overlaps: np.ndarray
) -> Columns:
    ids = tile["first_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    union_sizes = sizes[left] + sizes[right] - overlaps
    return *np.sort([ids[left], ids[right]], axis=0), overlaps / union_sizes


def _spanning_edges(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> Columns:
    """Return each linked set with its minimum reachable id in the tile and its linked row count."""
    ids = tile["first_id"].to_numpy()
    src = np.append(left, right)
    dst = np.append(right, left)
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    n_links = np.bincount(src, tile["n_rows"].to_numpy()[dst], len(ids)).astype(
        np.int64
    )
    columns = tile["twin_id"].to_numpy(), ids, roots, n_links
    return [values[n_links > 0] for values in columns]


def _shared_id_edges(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return edges from each duplicated ``doc_id`` to the ``first_id`` of each of its sets."""
    duplicate_ids = members.groupBy("doc_id").count().where(col("count") > 1)
    duplicate_rows = members.join(duplicate_ids, "doc_id", "left_semi")
    return salted_join(duplicate_rows, sets, _SET, "doc_id").select(
        "doc_id", "first_id"
    )
