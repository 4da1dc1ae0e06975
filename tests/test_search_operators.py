"""Compare operators that avoid cross joins or full-series windows with brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, levenshtein, spark_partition_id

from crivo.operators import components, linkage, salting
from crivo.operators.components import connected_components
from crivo.operators.effects import fit_date_effects
from crivo.operators.fuzzy import edit_distance_join
from crivo.operators.nearest import find_nearest_neighbours
from crivo.operators.rollup import SUM, Measure
from crivo.operators.sequences import find_runs, with_adjacent_rows
from tests.support.tables import assert_same_rows, make_df, rows

POINTS_SCHEMA = "name string, latitude double, longitude double"


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def distance_matrix(points) -> np.ndarray:
    lat, lon = np.radians([point[1:] for point in points]).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    half_chord = np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term)
    return np.rint(2 * 6_371_000 * np.arcsin(np.minimum(half_chord, 1))).astype(int)


def make_named_points(positions, rng: random.Random) -> list[tuple]:
    point_ids = rng.sample(range(10_000), len(positions))
    return [
        (f"P{point_id:04d}", *position)
        for point_id, position in zip(point_ids, positions)
    ]


@pytest.fixture(scope="module")
def scattered_points():
    """Return dense clusters, duplicates, polar and antimeridian points, a chain and outliers."""
    rng = random.Random(5)
    cluster = [(rng.gauss(-23, 0.05), rng.gauss(-46, 0.05)) for _ in range(150)]
    near_duplicates = [
        (10 + rng.randrange(30) / 1e6, 10 + rng.randrange(30) / 1e6) for _ in range(40)
    ]
    boundaries = [
        (90.0, 0.0),
        (90.0, 77.0),
        (89.95, -100.0),
        (0.0, 180.0),
        (0.0, -179.95),
    ]
    chain = [(40 + step * 0.085, 5.0) for step in range(60)]
    outliers = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(40)]
    return make_named_points(
        cluster + near_duplicates + [cluster[0]] * 140 + boundaries + chain + outliers,
        rng,
    )


class TestSpatial:
    @pytest.mark.parametrize("rows_per_salt", [10, 10_000])
    def test_nearest_neighbours(
        self, split_spark, scattered_points, monkeypatch, rows_per_salt
    ):
        monkeypatch.setattr(salting, "ROWS_PER_SALT", rows_per_salt)
        names = [point[0] for point in scattered_points]
        expected = []
        for name, distances in zip(names, distance_matrix(scattered_points).tolist()):
            nearest = sorted(pair for pair in zip(distances, names) if pair[1] != name)[
                :3
            ]
            expected += [
                (name, rank, other, dist)
                for rank, (dist, other) in enumerate(nearest, 1)
            ]
        points_df = make_df(
            split_spark,
            POINTS_SCHEMA,
            [*scattered_points, ("A", None, 1.0), ("B", 91.0, 0.0)],
        )
        assert_same_rows(find_nearest_neighbours(points_df, "name", 3), expected)

    def test_fewer_points_than_neighbours(self, spark):
        points_df = make_df(spark, POINTS_SCHEMA, [("N", 90.0, 0.0), ("S", -90.0, 0.0)])
        expected = [("N", 1, "S", 20_015_087), ("S", 1, "N", 20_015_087)]
        assert_same_rows(find_nearest_neighbours(points_df, "name", 3), expected)

    @staticmethod
    def brute_force_groups(points) -> list[tuple]:
        names = [point[0] for point in points]
        edges = [
            (names[a], names[b])
            for a, b in np.argwhere(distance_matrix(points) <= 10_000)
        ]
        return list(reference_connected_components(names, edges).items())

    def test_connected_components(self, spark, scattered_points):
        points_df = make_df(spark, POINTS_SCHEMA, [*scattered_points, ("A", None, 1.0)])
        expected = [*self.brute_force_groups(scattered_points), ("A", "A")]
        assert_same_rows(
            linkage.find_connected_components(points_df, "name", 10_000), expected
        )

    def test_dense_cells_on_either_side_of_distance_threshold(self, spark):
        rng = random.Random(6)

        def make_line(latitude: float) -> list[tuple[float, float]]:
            return [(latitude, 30 + step / 10_000) for step in range(200)]

        points = make_named_points(
            make_line(20) + make_line(20.0899) + make_line(20.1799), rng
        )
        expected = self.brute_force_groups(points)
        assert len({component for _, component in expected}) == 2
        actual_df = linkage.find_connected_components(
            make_df(spark, POINTS_SCHEMA, points), "name", 10_000
        )
        assert_same_rows(actual_df, expected)


def test_connected_components_handle_long_chain_hub_and_self_loops(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, n) for n in range(200, 260)),
        (400, 400),
        (501, 500),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, component) for node, component in labels.items() if node != component
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges * 2)), expected
    )


def test_hub_edges_are_distributed_across_partitions(spark, monkeypatch):
    session = spark.newSession()
    row_counts = []
    original_with_least = components._with_least
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_with_least(*args):
        joined_df = original_with_least(*args)
        row_counts.extend(
            Counter(rows(joined_df.select(spark_partition_id(), "least"))).values()
        )
        return joined_df

    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(components, "_with_least", spy_with_least)
    edges = [(0, 1), *((hub, spoke) for hub in (1, 2002) for spoke in range(2, 2002))]
    actual_df = connected_components(make_df(session, "a int, b int", edges))
    assert_same_rows(actual_df, [(node, 0) for node in range(1, 2003)])
    assert max(row_counts) < 1000


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, edits):
    rng = random.Random(8)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", " "])
                + name[pos + rng.randrange(2) :]
            )
        return name

    names = {
        "".join(rng.choices("abc", k=size))
        for size in [*range(1, 30), 400]
        for _ in "12"
    }
    names_df = make_df(spark, "name string", [(name,) for name in sorted(names)])
    spellings = {add_typos(name) for name in sorted(names) for _ in range(12)}
    spellings_df = make_df(spark, "text string", [(text,) for text in spellings])
    all_pairs_df = spellings_df.join(names_df).withColumn(
        "edits", levenshtein("text", "name")
    )
    expected_df = all_pairs_df.where(col("edits") <= edits)
    assert_same_rows(
        edit_distance_join(spellings_df, "text", names_df, "name", edits), expected_df
    )


class TestSequences:
    @pytest.fixture
    def series(self):
        rng, records = random.Random(9), []
        for key in "ab":
            position, state = -50, None
            for _ in range(400):
                position += rng.choice([1, 1, 1, 2, 5, 6, 40])
                state = rng.choice([state] * 8 + [None, 1, 2])
                records.append((key, position, state, rng.randrange(30) / 10))
        return records

    @pytest.mark.parametrize("span", [3, 50])
    def test_runs_are_independent_of_block_size(self, spark, series, span):
        expected = []
        for _, group in groupby(series, key=lambda row: row[0]):
            runs = []
            for row in group:
                if (
                    not runs
                    or row[2] != runs[-1][-1][2]
                    or row[1] - runs[-1][-1][1] > 5
                ):
                    runs.append([])
                runs[-1].append(row)
            for run, next_start in zip(
                runs, [*(next_run[0][1] for next_run in runs[1:]), None]
            ):
                key, start, state, _ = run[0]
                total = sum(row[3] for row in run)
                expected.append(
                    (key, state, start, run[-1][1], len(run), total, next_start)
                )

        df = make_df(spark, "key string, at int, state int, x double", series)
        actual_df = find_runs(
            df.withColumn("block", floor(col("at") / span)),
            ["key"],
            "at",
            "block",
            alike=["state"],
            max_gap=5,
            min_rows=2,
            measures=[Measure("total", SUM, "x")],
        )
        assert_same_rows(actual_df, [run for run in expected if run[4] >= 2])

    @pytest.mark.parametrize("span", [3, 50])
    def test_adjacent_rows_are_found_across_blocks(self, spark, series, span):
        def get_adjacent_value(row, other):
            is_adjacent = other and other[0] == row[0] and abs(other[1] - row[1]) <= 5
            return other[3] if is_adjacent else None

        triples = zip(series, [None, *series], [*series[1:], None])
        expected = [
            (*row[:2], get_adjacent_value(row, lag), get_adjacent_value(row, lead))
            for row, lag, lead in triples
        ]
        df = make_df(spark, "key string, at int, state int, x double", series)
        actual_df = with_adjacent_rows(df, ["key"], "at", "x", reach=5, span=span)
        assert_same_rows(
            actual_df.select("key", "at", "previous.x", "next.x"), expected
        )


def test_date_effects_match_dense_least_squares_fit(spark):
    """Fit two networks with no dates in common: one with random gaps and one forming a chain."""
    rng = random.Random(10)
    with_gaps = [
        (unit, day)
        for unit in range(6)
        for day in range(0, 40, 2)
        if rng.random() < 0.7
    ]
    chain = [
        (10 + link, 1 + 2 * (link + step)) for link in range(5) for step in range(2)
    ]
    observations, expected = [], []
    for network in (with_gaps, chain):
        units, days = (
            np.unique(values, return_inverse=True) for values in zip(*network)
        )
        values = np.array([rng.gauss(20 + unit, 2) for unit, _ in network])
        design_matrix = np.hstack(
            [np.eye(len(days[0]))[days[1]], np.eye(len(units[0]))[units[1]]]
        )
        levels, offsets = np.split(
            np.linalg.lstsq(design_matrix, values)[0], [len(days[0])]
        )
        expected += zip(days[0].tolist(), (levels + offsets.mean()).tolist())
        observations += [
            (*unit_day, value) for unit_day, value in zip(network, values.tolist())
        ]

    start_date = date(2024, 1, 1)
    records = [
        (unit, start_date + timedelta(day), value) for unit, day, value in observations
    ]
    effects_df = fit_date_effects(
        make_df(spark, "unit int, d date, x double", records), "unit", "d", "x"
    )
    actual = [
        ((day - start_date).days, level)
        for day, level in rows(effects_df.select("d", "level"))
    ]
    assert_same_rows(actual, expected, tolerance=1e-6)
