"""Exact top-k maximum inner product search.

Based on Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (SIGMOD
2017). Vectors are scanned in descending order of norm, and a query terminates when the product of
the norms falls below its k-th best score. Until then, a rotation onto the singular vectors
concentrates most of an inner product in its leading terms, and Cauchy-Schwarz bounds the rest. Only
pairs that pass both bounds are scored, using their original components.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
)
from pyspark.sql.types import IntegralType

from crivo.errors import DataQualityError
from crivo.llm.batches import Ragged, arrow_schema, to_arrow_table
from crivo.llm.corpus import hash_bucket
from crivo.operators.ordering import with_row_index
from crivo.scratch import Workspace

MAX_BLOCK_BYTES = 32 << 20

# Fraction of the total squared norm captured by the leading components.
_HEAD_ENERGY = 0.85
# Bounds are widened by this fraction of the product of the norms, far above any rounding error.
_MARGIN = 1e-9
_MIN_BLOCKS = 32
_QUERIES_PER_STEP = 2048
_VECTORS_PER_STEP = 256
_COMPONENTS_PER_STEP = 1 << 20


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` vectors, or all if fewer: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector`` columns. Scores are exact longs if both hold
    integers, and doubles otherwise. Integers large enough that a score might overflow a long raise
    ``DataQualityError``. Ties are broken by the smaller ``vec_id``.

    Each task processes one block of queries and one of vectors, each of about ``block_rows`` rows,
    and nothing is broadcast. Every row is replicated once per block of the other side, so by
    default the block size grows with the table, up to ``MAX_BLOCK_BYTES``. The block with the
    largest norms is searched first; its scores determine which other blocks a query must search.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded, rows are deduplicated, and queries with the same id share one ranking.
    Other columns are ignored, and an empty input yields no rows.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    ]
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    with Workspace() as workspace:
        prepared_queries = workspace.stage(_prepare_vectors(queries, kind))
        sorted_vectors = with_row_index(
            _prepare_vectors(vectors, kind), [desc("length"), "vec_id"], "place"
        )
        aggs = F.count("*"), F.max(size("vector")), coalesce(F.max("length"), lit(0.0))
        counts, max_dims, max_norms = zip(
            *(df.agg(*aggs).first() for df in (prepared_queries, sorted_vectors))
        )
        if kind == "long" and math.prod(max_norms) * (1 + _MARGIN) >= 2**63:
            raise DataQualityError(
                f"inner products of vectors as long as {max_norms} may overflow"
            )

        max_block_rows = (
            MAX_BLOCK_BYTES // (8 * max(filter(None, max_dims), default=1)) + 1
        )
        block_rows = block_rows or min(
            max(counts[1] // _MIN_BLOCKS, _QUERIES_PER_STEP), max_block_rows
        )
        sorted_vectors = sorted_vectors.withColumn(
            "block", floor(col("place") / block_rows)
        )
        n_query_blocks, n_blocks = (
            max(math.ceil(count / block_rows), 1) for count in counts
        )
        return workspace.keep(
            _search(
                workspace,
                prepared_queries,
                n_query_blocks,
                sorted_vectors,
                n_blocks,
                k,
                skip_own_id,
            )
        )


def _search(
    workspace: Workspace,
    queries: DataFrame,
    n_query_blocks: int,
    sorted_vectors: DataFrame,
    n_blocks: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    kind = queries.schema["vector"].dataType.elementType.simpleString()
    queries = queries.withColumn("query_block", hash_bucket(n_query_blocks, "vec_id"))
    each_query_block = explode(sequence(lit(0).cast("long"), lit(n_query_blocks - 1)))

    def search_tiles(probes: DataFrame, vectors: DataFrame) -> DataFrame:
        schema = f"query_id long, vec_id long, score {kind}"
        pa_schema = arrow_schema(schema)

        def search_tile(query_block: pa.Table, block: pa.Table) -> pa.Table:
            if not len(query_block) or not len(block):
                return pa_schema.empty_table()
            block, starts = block.sort_by("place"), range(
                0, len(query_block), _QUERIES_PER_STEP
            )
            chunks = (query_block.slice(start, _QUERIES_PER_STEP) for start in starts)
            results = (search_block(chunk, block, k, skip_own_id) for chunk in chunks)
            return pa.concat_tables(
                to_arrow_table(columns, pa_schema) for columns in results
            )

        tile_keys = "query_block", "block"
        replicated = vectors.withColumn("query_block", each_query_block)
        return (
            probes.groupBy(*tile_keys)
            .cogroup(replicated.groupBy(*tile_keys))
            .applyInArrow(search_tile, schema)
        )

    initial_probes = queries.withColumns(
        {"block": lit(0).cast("long"), "bar": lit(-math.inf)}
    )
    initial_top_k = _top_k_per_query(
        search_tiles(initial_probes, sorted_vectors.where(col("block") == 0)), k
    )
    if n_blocks == 1:
        return initial_top_k

    initial_top_k = workspace.stage(initial_top_k)
    remaining_vectors = sorted_vectors.where(col("block") > 0)
    thresholds = initial_top_k.where(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    max_norms = workspace.stage(
        remaining_vectors.groupBy("block").agg(F.max("length").alias("longest"))
    )
    probes = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("bar", coalesce(col("score").cast("double"), lit(-math.inf)))
        .withColumn("block", explode(sequence(lit(1).cast("long"), lit(n_blocks - 1))))
        .join(
            max_norms.withColumn("query_block", each_query_block),
            ["query_block", "block"],
        )
        .where(col("length") * col("longest") * (1 + _MARGIN) >= col("bar"))
    )
    return _top_k_per_query(
        search_tiles(probes, remaining_vectors).unionByName(initial_top_k.drop("rank")),
        k,
    )


def search_block(
    queries: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top ``k`` matches in a block.

    ``block`` must be sorted by descending norm. A pair that cannot reach its query's score
    threshold (the ``bar`` column) may be pruned.
    """
    left, right = _to_padded_matrices(queries["vector"], block["vector"])
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = block["vec_id"].to_numpy()
    query_norms = queries["length"].to_numpy()
    vector_norms = block["length"].to_numpy()
    thresholds = queries["bar"].to_numpy().copy()
    left_factors, right_factors = bounding_factors(left, right)

    rows = np.empty(0, int)
    columns = np.empty(0, int)
    scores = np.empty(0, left.dtype)
    for start in range(0, len(right), _VECTORS_PER_STEP):
        norm_bounds = query_norms * vector_norms[start]
        cutoffs = thresholds - _MARGIN * norm_bounds
        active = np.flatnonzero(norm_bounds >= cutoffs)
        if not len(active):
            break
        upper_bounds = (
            left_factors[active] @ right_factors[start : start + _VECTORS_PER_STEP].T
        )
        query_idx, vector_idx = np.nonzero(upper_bounds >= cutoffs[active, None])
        query_idx = active[query_idx]
        vector_idx = vector_idx + start
        if skip_own_id:
            not_self = query_ids[query_idx] != vector_ids[vector_idx]
            query_idx = query_idx[not_self]
            vector_idx = vector_idx[not_self]

        scores = np.concatenate(
            [scores, *_inner_products(left, query_idx, right, vector_idx)]
        )
        rows = np.append(rows, query_idx)
        columns = np.append(columns, vector_idx)
        order = np.lexsort((vector_ids[columns], -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[rows[kth]] = np.maximum(thresholds[rows[kth]], scores[kth])
        rows = rows[top_k]
        columns = columns[top_k]
        scores = scores[top_k]
    return query_ids[rows], vector_ids[columns], scores


def bounding_factors(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return reduced-dimension rows whose inner products are upper bounds on the true ones.

    Each row keeps its components along the leading singular vectors, plus one component for the
    norm of the residual.
    """
    float_vectors = vectors.astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(float_vectors.T @ float_vectors)
    n_residual = np.searchsorted(
        np.cumsum(eigenvalues), (1 - _HEAD_ENERGY) * eigenvalues.sum()
    )

    def project(rows: np.ndarray) -> np.ndarray:
        rotated = rows @ eigenvectors
        return np.column_stack(
            [rotated[:, n_residual:], np.linalg.norm(rotated[:, :n_residual], axis=1)]
        )

    return project(queries.astype(float)), project(float_vectors)


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> list[np.ndarray]:
    chunk_size = max(_COMPONENTS_PER_STEP // left.shape[1], 1)
    return [
        np.einsum(
            "ij,ij->i",
            left[rows[start : start + chunk_size]],
            right[columns[start : start + chunk_size]],
        )
        for start in range(0, len(rows), chunk_size)
    ]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices of equal width."""
    ragged_arrays = [Ragged.of_lists(column) for column in columns]
    width = max(rows.lengths().max(initial=1) for rows in ragged_arrays)
    matrices = [
        np.zeros((len(rows), width), rows.values.dtype) for rows in ragged_arrays
    ]
    for matrix, rows in zip(matrices, ragged_arrays):
        matrix[rows.owners(), rows.places()] = rows.values
    return matrices


def _prepare_vectors(df: DataFrame, kind: str) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_rows = df.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{kind}>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return valid_rows.distinct().withColumn("length", sqrt(squared_norm))


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = pairs.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)
