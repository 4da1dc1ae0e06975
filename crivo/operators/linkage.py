"""Exact single-linkage clustering of geographic points at any density.

Grid cells are small enough that all points within a cell are linked, so only links between cells
matter, and one link is enough to connect two cells. Most nearby cell pairs are resolved by their
bounding boxes or by one representative pair of points. Of the rest, sparse pairs are compared
point by point, and dense pairs are subdivided and checked again.
"""

import json
import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    greatest,
    hypot,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from crivo.functions.geo import (
    chord_length_m,
    distance_m,
    to_cartesian,
    has_valid_coordinates,
)
from crivo.operators.components import connected_components
from crivo.operators.tables import spread, union_by_name
from crivo.scratch import Workspace, stage

MAX_DIRECT_PAIRS = 1024
"""Maximum number of point pairs for which two cells are compared by brute force."""

_AXES = ("x", "y", "z")
_SAME_LOCATION_TOLERANCE_M = 1e-6

# A link spans less than two cell widths. Using half of the offsets visits each cell pair once.
_FORWARD_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def find_connected_components(
    points_df: DataFrame, key: str, max_distance_m: int
) -> DataFrame:
    """Return each point's ``key`` and ``group``, the smallest key in its connected component.

    Points are linked if their distance, rounded to the metre, is at most ``max_distance_m``. A
    point without a valid latitude and longitude forms its own group.
    """
    if max_distance_m < 10:
        raise ValueError(
            "distances count to the metre, so links must be of 10 metres or more"
        )
    cell_size = chord_length_m(max_distance_m) / math.sqrt(3)
    position = [col("latitude"), col("longitude")]
    grid_df = stage(
        points_df.select(
            col(key).alias("key"), struct(*position).alias("position"), *position
        )
        .withColumns(dict(zip(_AXES, to_cartesian(*position))))
        .withColumn(
            "home", when(has_valid_coordinates(*position), _grid_cell(cell_size))
        )
    )
    valid_df = grid_df.where(col("home").isNotNull())
    nodes_df = stage(valid_df.groupBy("home").agg(F.min("key").alias("node")))

    links_df = _find_linked_cell_pairs(valid_df, cell_size, max_distance_m)
    for side in "ab":
        links_df = links_df.join(nodes_df.toDF(f"home_{side}", side), f"home_{side}")
    components_df = nodes_df.join(
        connected_components(links_df.select("a", "b")), "node", "left"
    )
    clustered_df = valid_df.join(components_df, "home").select(
        "key", coalesce("component", "node")
    )
    singletons_df = grid_df.where(col("home").isNull()).select("key", "key")
    return clustered_df.union(singletons_df).toDF(key, "group")


def _find_linked_cell_pairs(
    points_df: DataFrame, cell_size: float, max_distance_m: int
) -> DataFrame:
    """Return the cell pairs (``home_a``, ``home_b``) connected by at least one link."""
    pair_keys = ["home_a", "home_b"]
    is_link = distance_m(col("a.position"), col("b.position")) <= max_distance_m
    is_sparse = col("a.points") * col("b.points") <= MAX_DIRECT_PAIRS
    status = when(is_link, "LINKED").when(is_sparse, "SPARSE").otherwise("CROWDED")

    boxes_df = _cell_bounding_boxes(points_df, cell_size)
    pairs_df = _adjacent_cell_pairs(boxes_df)
    with Workspace() as workspace:
        link_dfs, classified_df = [], None
        while True:
            in_range_df = _join_cell_data(pairs_df, boxes_df).where(
                _min_box_distance() <= chord_length_m(max_distance_m + 0.5)
            )
            classified_df = workspace.stage(
                in_range_df.select(*pairs_df.columns, status.alias("verdict")),
                classified_df,
            )
            linked_df = classified_df.where(col("verdict") == "LINKED").select(
                *pair_keys
            )
            unresolved_df = classified_df.join(linked_df, pair_keys, "anti")
            sparse_df, dense_df = (
                unresolved_df.where(col("verdict") == v) for v in ("SPARSE", "CROWDED")
            )
            cell_points_df = points_df.select(
                _grid_cell(cell_size).alias("cell"), "position"
            )
            sparse_links_df = (
                _join_cell_data(sparse_df, cell_points_df)
                .where(is_link)
                .select(*pair_keys)
            )
            link_dfs.append(
                workspace.stage(linked_df.union(sparse_links_df).distinct())
            )
            if cell_size < _SAME_LOCATION_TOLERANCE_M or dense_df.isEmpty():
                return workspace.keep(union_by_name(*link_dfs))
            cell_size /= 2
            boxes_df = _cell_bounding_boxes(points_df, cell_size)
            pairs_df = _subdivide_cell_pairs(dense_df, boxes_df)


def _grid_cell(cell_size: float) -> Column:
    return array(*(floor(col(axis) / cell_size) for axis in _AXES))


def _cell_bounding_boxes(points_df: DataFrame, cell_size: float) -> DataFrame:
    """Return the point count, a representative point and the bounding box of each occupied cell."""
    return points_df.groupBy(_grid_cell(cell_size).alias("cell")).agg(
        count("*").alias("points"),
        F.min("position").alias("position"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )


def _adjacent_cell_pairs(boxes_df: DataFrame) -> DataFrame:
    offsets = from_json(lit(json.dumps(_FORWARD_OFFSETS)), "array<array<bigint>>")
    cell = col("cell")
    neighbour = array(*(cell[i] + col("offset")[i] for i in range(len(_AXES))))
    exploded_df = spread(boxes_df, "cell").withColumn("offset", explode(offsets))
    return exploded_df.select(cell, neighbour, cell, neighbour).toDF(
        "home_a", "home_b", "cell_a", "cell_b"
    )


def _join_cell_data(pairs_df: DataFrame, cell_data_df: DataFrame) -> DataFrame:
    """Join ``cell_data_df`` to both sides of each cell pair, as structs ``a`` and ``b``.

    The merge hint prevents a broadcast, because Spark's size estimates ignore the number of pairs
    per cell.
    """
    for side in "ab":
        side_df = cell_data_df.select(
            col("cell").alias(f"cell_{side}"), struct("*").alias(side)
        )
        pairs_df = pairs_df.hint("merge").join(side_df, f"cell_{side}")
    return pairs_df


def _min_box_distance() -> Column:
    """Return the minimum distance between bounding boxes ``a`` and ``b``."""
    a, b = col("a"), col("b")
    gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
        )
        for axis in _AXES
    )
    return reduce(hypot, gaps)


def _subdivide_cell_pairs(pairs_df: DataFrame, child_boxes_df: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of their occupied child cells."""
    parent_cell = transform("cell", lambda index: shiftright(index, 1))
    children_df = child_boxes_df.select(
        parent_cell.alias("cell"), col("cell").alias("half")
    )
    return _join_cell_data(pairs_df, children_df).select(
        "home_a", "home_b", col("a.half").alias("cell_a"), col("b.half").alias("cell_b")
    )
