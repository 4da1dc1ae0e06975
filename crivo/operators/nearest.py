"""Exact k-nearest-neighbour search over geographic points, without a cross join.

Consecutive points on a Z-order curve are usually close, and the distance to them is an upper
bound on the distance to the true neighbours. Each position then searches only that radius, using
a grid with a matching cell size: small in dense areas, large for isolated points. The join is
salted to handle the skew when a large cell covers a dense area.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from crivo.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    to_cartesian,
    has_valid_coordinates,
)
from crivo.operators.salting import salted_join
from crivo.scratch import stage

_POSITION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CELL_KEY = ["edge", *(f"cell_{axis}" for axis in _AXES)]
_MAX_SEARCH_RADIUS_M = 4 * EARTH_RADIUS_M

# 21 bits per axis fit in one bigint and cover the globe at this resolution, in metres.
_Z_ORDER_STEP_M = 8


def find_nearest_neighbours(points_df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point with a valid latitude and longitude.

    The output columns are ``key``, ``neighbour_rank``, ``neighbour`` and ``distance_m``. Distances
    are rounded to the metre, and ties are broken by the smaller key.
    """
    valid_df = stage(points_df.select(key, *_POSITION_COLUMNS)).where(
        has_valid_coordinates(*map(col, _POSITION_COLUMNS))
    )

    # Search for k + 1 points, since each point matches itself. Among points that share a
    # position, only the first k + 1 can be neighbours, and one search covers them all.
    search_k = k + 1
    rank_at_position = row_number().over(
        Window.partitionBy(*_POSITION_COLUMNS).orderBy(key)
    )
    candidates_df = (
        valid_df.withColumn("seat", rank_at_position)
        .where(col("seat") <= search_k)
        .withColumnRenamed(key, "neighbour")
        .withColumns(dict(zip(_AXES, to_cartesian(*map(col, _POSITION_COLUMNS)))))
    )
    queries_df = stage(_compute_search_radii(candidates_df, search_k))
    nearest_df = _top_k_per_group(
        _join_within_radius(queries_df, candidates_df), _POSITION_COLUMNS, search_k
    )

    entry = struct("distance_m", "neighbour")
    neighbour_lists_df = nearest_df.groupBy(*_POSITION_COLUMNS).agg(
        sort_array(collect_list(entry)).alias("nearest")
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour"] != col(key)
    )
    return (
        valid_df.join(stage(neighbour_lists_df), _POSITION_COLUMNS)
        .select(key, posexplode(F.slice(neighbours, 1, k)))
        .select(
            key,
            (col("pos") + 1).alias("neighbour_rank"),
            "col.neighbour",
            "col.distance_m",
        )
    )


def _compute_search_radii(candidates_df: DataFrame, k: int) -> DataFrame:
    """Compute each position's cell size (``edge``) and a ``radius`` covering ``k`` candidates."""
    z_order = struct(
        _interleave_bits([col(axis) / _Z_ORDER_STEP_M for axis in _AXES]),
        _interleave_bits([col(axis) % _Z_ORDER_STEP_M * 1024 for axis in _AXES]),
    )
    z_ordered_df = candidates_df.withColumn("curve", z_order).repartitionByRange(
        "curve"
    )
    window = Window.partitionBy("stretch").orderBy("curve").rowsBetween(-k, k)
    position = struct(*_POSITION_COLUMNS)
    distances = sort_array(
        transform("around", lambda other: distance_m(position, other))
    )
    radius = coalesce(get(distances, k - 1) + 1, lit(_MAX_SEARCH_RADIUS_M))
    return (
        z_ordered_df.withColumn("stretch", spark_partition_id())
        .withColumn("around", collect_list(position).over(window))
        .where(col("seat") == 1)
        .select(*_POSITION_COLUMNS, *_AXES, radius.alias("radius"))
        .withColumn("edge", F.pow(2, ceil(log2(2 * col("radius")))).cast("bigint"))
    )


def _interleave_bits(coordinates: list[Column]) -> Column:
    """Compute a 3D Morton code. Parsing binary digits as octal spaces them three bits apart."""
    dilated = (conv(F.bin(floor(value)), 8, 10).cast("bigint") for value in coordinates)
    return reduce(add, (shiftleft(bits, shift) for shift, bits in enumerate(dilated)))


def _join_within_radius(queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Join each position to the candidates within its radius, which spans at most eight cells."""
    cell_size, radius = col("edge"), col("radius")
    grid_df = _assign_search_grids(candidates_df, queries_df)
    for axis in _AXES:
        first, last = (
            floor((col(axis) + offset) / cell_size) for offset in (-radius, radius)
        )
        queries_df = queries_df.withColumn(
            f"cell_{axis}", explode(sequence(first, last))
        )
        grid_df = grid_df.withColumn(f"cell_{axis}", floor(col(axis) / cell_size))
    grid_df = stage(
        grid_df.select(
            *_CELL_KEY, "neighbour", struct(*_POSITION_COLUMNS).alias("there")
        )
    )
    cell_counts_df = grid_df.groupBy(*_CELL_KEY).agg(count("*").alias("n_rows"))
    return (
        salted_join(
            grid_df,
            stage(queries_df.drop(*_AXES)),
            _CELL_KEY,
            "neighbour",
            sizes=cell_counts_df,
        )
        .withColumn("distance_m", distance_m(struct(*_POSITION_COLUMNS), col("there")))
        .where(col("distance_m") <= radius)
        .select(*_POSITION_COLUMNS, "neighbour", "distance_m")
    )


def _assign_search_grids(candidates_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Pair each candidate with every cell size (``edge``) whose query bounding box contains it."""
    lower_bounds = (
        F.min(col(axis) - col("radius")).alias(f"low_{axis}") for axis in _AXES
    )
    upper_bounds = (
        F.max(col(axis) + col("radius")).alias(f"high_{axis}") for axis in _AXES
    )
    # Cell sizes are powers of two up to the size of the Earth, so there are fewer than 30 boxes.
    boxes_df = (
        queries_df.groupBy("edge")
        .agg(*lower_bounds, *upper_bounds)
        .select(collect_list(struct("*")))
    )
    grid_df = candidates_df.withColumn("boxes", boxes_df.scalar()).select(
        "*", inline("boxes")
    )
    for axis in _AXES:
        grid_df = grid_df.where(
            col(axis).between(col(f"low_{axis}"), col(f"high_{axis}"))
        )
    return grid_df


def _top_k_per_group(pairs_df: DataFrame, keys: list[str], k: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("distance_m", "neighbour")
    ranked_df = pairs_df.withColumn("rank", row_number().over(window))
    return ranked_df.where(col("rank") <= k)
