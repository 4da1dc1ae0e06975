"""Each daily series is collected into one row, and its change points match a brute-force search."""

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from crivo.operators import shifts
from crivo.plans.weather.network import compute_neighbour_differences
from tests.support.tables import make_df, rows


def test_station_pair_yields_one_row_with_sorted_common_dates(spark):
    first, second, third, fourth = (date(2024, 1, day) for day in range(1, 5))
    station_rows = [
        ("A", third, 13.0),
        ("A", first, 11.0),
        ("A", second, None),
        ("A", fourth, 9.0),
    ]
    neighbour_rows = [
        ("B", first, 10.0),
        ("B", second, 10.0),
        ("B", third, 10.5),
        ("C", first, 0.0),
    ]
    daily_df = make_df(
        spark,
        "station string, DATA date, TEMP_MEDIA_C double",
        station_rows + neighbour_rows,
    )
    pairs = [("A", "B", 500), ("A", "C", 500_000)]
    neighbours_df = make_df(
        spark, "station string, neighbour string, distance_m bigint", pairs
    )
    assert rows(compute_neighbour_differences(daily_df, neighbours_df)) == [
        ("A", "B", [first, third], [1.0, 2.5])
    ]


@pytest.mark.parametrize("min_rows", [1, 2, 3, 5])
def test_optimal_splits_match_brute_force(min_rows):
    values = np.random.default_rng(min_rows).normal(0, 2, 11)
    penalty = 0.5

    def compute_cost(splits: tuple[int, ...]) -> float:
        segments = np.split(values, splits)
        if min(map(len, segments)) < min_rows:
            return np.inf
        return sum(segment.var() * len(segment) + penalty for segment in segments)

    candidates = (
        splits for count in range(11) for splits in combinations(range(1, 11), count)
    )
    assert shifts._find_optimal_splits(values, penalty, min_rows) == list(
        min(candidates, key=compute_cost)
    )
