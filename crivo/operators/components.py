"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from crivo.operators import salting
from crivo.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node id of its ``component``.

    Component roots, including isolated nodes, are omitted. The algorithm concentrates a
    component's edges on one node, which skews the joins, so each iteration detects these
    high-degree *hubs* and salts their join keys.
    """
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    is_hub = col("n_rows") > salting.ROWS_PER_SALT
    # In a star, a node with a lower neighbour has no other edge.
    is_unconverged = col("has_lower") & (col("n_rows") > 1)
    with Workspace() as workspace:
        links = workspace.stage(
            edges.select(*endpoints).where(col("high") != col("low")).distinct()
        )
        while True:
            nodes = _node_stats(links)
            any_unconverged, any_hub = nodes.agg(
                bool_or(is_unconverged), bool_or(is_hub)
            ).first()
            if not any_unconverged:
                return workspace.keep(links).toDF("node", "component")
            hubs = workspace.stage(nodes.where(is_hub)) if any_hub else None
            links = workspace.stage(
                _small_star(_large_star(links, hubs), hubs), replacing=links
            )


def _node_stats(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree (``n_rows``) and whether it ``has_lower`` neighbours."""
    endpoints = links.select(posexplode(array("high", "low")).alias("end", "node"))
    has_lower = bool_or(col("end") == 0).alias("has_lower")
    return endpoints.groupBy("node").agg(count("*").alias("n_rows"), has_lower)


def _large_star(links: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of that node and its neighbours.

    ``giver`` records the original lower endpoint of each edge.
    """
    joined = _with_least(links, "low", "high", hubs)
    return joined.select("high", coalesce("least", "low"), "low").toDF(
        "high", "low", "giver"
    )


def _small_star(links: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = _with_least(links, "high", "giver", hubs)
    return joined.select(new_high, "least").toDF("high", "low").distinct()


def _with_least(
    links: DataFrame, end: str, spread_by: str, hubs: DataFrame | None
) -> DataFrame:
    """Add ``least``, the minimum lower neighbour of each edge's ``end`` node, or null if none."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF(end, "least")
    if hubs is None:
        return links.join(min_neighbours, end, "left")
    hub_degrees = hubs.withColumnRenamed("node", end)
    return salting.salted_join(
        links, min_neighbours, [end], spread_by, "left", hub_degrees
    )
