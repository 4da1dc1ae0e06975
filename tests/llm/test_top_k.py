"""Tests for pruned top-k inner product search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from crivo.errors import DataQualityError
from crivo.llm import top_k
from crivo.llm.top_k import bounding_factors, search_block, top_inner_products
from tests.support.tables import assert_same_rows, make_df, rows


def make_anisotropic_vectors(count: int) -> np.ndarray:
    """Generate vectors with norms spanning 100x and most of the variance in a few directions."""
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    coefficients = rng.normal(size=(count, 12)) * 0.6 ** np.arange(12)
    return coefficients @ basis * 10 ** rng.uniform(0, 2, (count, 1))


@pytest.mark.parametrize(
    "kind, block_rows", [("long", 3), ("long", None), ("double", 100)]
)
def test_search_matches_brute_force(spark, kind, block_rows):
    matrix = make_anisotropic_vectors(60 if block_rows == 3 else 700).astype(
        int if kind == "long" else float
    )
    matrix[5::3], matrix[10] = matrix[5], 0
    vectors_df = make_df(
        spark, f"vec_id long, vector array<{kind}>", enumerate(matrix.tolist())
    )
    expected = []
    for query_id in range(0, len(matrix), 5):
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        ranked_ids = sorted(
            (n for n in range(len(matrix)) if n != query_id), key=lambda n: -scores[n]
        )
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:4], 1)
        ]
    actual_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 4, True, block_rows
    )
    assert_same_rows(actual_df, expected)


def test_upper_bounds_hold_and_prune_most_pairs(monkeypatch):
    matrix = make_anisotropic_vectors(6000)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    left, right = bounding_factors(matrix[::60], matrix)
    assert (
        left.shape[1] <= 4 and (left @ right.T >= matrix[::60] @ matrix.T - 1e-9).all()
    )

    pair_counts, score_fn = [], top_k._inner_products
    monkeypatch.setattr(
        top_k,
        "_inner_products",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    norms = np.linalg.norm(matrix, axis=1)
    thresholds = np.full(6000, -np.inf)
    block = pa.table(
        {
            "vec_id": range(6000),
            "vector": list(matrix),
            "length": norms,
            "bar": thresholds,
        }
    )
    search_block(block[::60], block, 5, False)
    assert len(pair_counts) < 20 and sum(pair_counts[1:]) < 0.01 * 100 * 6000


def test_raises_when_scores_could_overflow(spark):
    def search(component: int) -> list[tuple]:
        vectors_df = make_df(
            spark, "vec_id long, vector array<long>", [(1, [component, 1])]
        )
        return rows(top_inner_products(vectors_df, vectors_df, 1))

    assert search(3 * 10**9) == [(1, 1, 1, 9 * 10**18 + 1)]
    with pytest.raises(DataQualityError, match="overflow"):
        search(4 * 10**9)


def test_handles_edge_case_rows(spark):
    records = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    records += [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
    ]
    vectors_df = make_df(spark, "vec_id long, vector array<double>", records)
    vectors_df = vectors_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("length", "block", "score"))
    )
    assert sorted(
        rows(top_inner_products(vectors_df.where("vec_id != 2"), vectors_df, 5))
    ) == [
        (1, 1, 1, 5.0),
        (1, 2, 3, 0.0),
        (1, 3, 2, -3.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
        (3, 3, 3, 0.0),
    ]
    assert rows(top_inner_products(vectors_df.limit(0), vectors_df, 5)) == []
    assert rows(top_inner_products(vectors_df, vectors_df.limit(0), 5)) == []
