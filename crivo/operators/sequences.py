"""Run detection (gaps and islands) and lag/lead lookups for long time series.

A window partitioned only by series would put a busy station's entire history into one task. These
operators split each series into time blocks, process the blocks in parallel, and then reconcile
the block boundaries to produce the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    max_by,
    sequence,
    struct,
    when,
)

from crivo.operators.rollup import Measure, finalize_aggregates
from crivo.operators.tables import estimate_num_partitions


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_col: str,
    *,
    alike: Sequence[str] = (),
    max_gap: int | None = None,
    min_rows: int = 1,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Find the maximal runs of consecutive rows in each series.

    Args:
        df: the input rows, with each series identified by ``keys``.
        order_col: the ordering column, which must be unique within a series.
        block_col: a column that splits a series into blocks, non-decreasing in ``order_col``.
        alike: a run ends when any of these columns changes, using null-safe equality.
        max_gap: a run also ends when a numeric ``order_col`` increases by more than this.
        min_rows: the minimum run length; shorter runs are dropped.
        measures: additional aggregates to compute for each run.

    Returns:
        ``keys``, ``alike``, ``first_at``, ``last_at``, ``row_count``, the measures, and
        ``next_at``, the ``order_col`` of the row after the run, or null at the end of the series.
    """

    def is_run_start(window: WindowSpec, start_col: str, end_col: str) -> Column:
        previous_end = lag(end_col).over(window)
        is_start = previous_end.isNull()
        for name in alike:
            is_start |= ~col(name).eqNullSafe(lag(name).over(window))
        if max_gap is not None:
            is_start |= col(start_col) - previous_end > max_gap
        return is_start

    block_window = Window.partitionBy(*keys, block_col).orderBy(order_col)
    flagged_df = df.withColumns(
        {
            "_starts": is_run_start(block_window, order_col, order_col),
            "_opens_block": lag(order_col).over(block_window).isNull(),
            "next_at": lead(order_col).over(block_window),
        }
    )
    partial_runs_df = (
        _assign_run_ids(flagged_df, block_window)
        .groupBy(*keys, block_col, "_run", *alike)
        .agg(
            F.min(order_col).alias("first_at"),
            F.max(order_col).alias("last_at"),
            count("*").alias("row_count"),
            max_by("next_at", order_col).alias("next_at"),
            F.max("_opens_block").alias("_opens_block"),
            *(m.statistic.start(col(m.source)).alias(m.name) for m in measures),
        )
    )

    # Only a block's first and last runs can cross a boundary. These, at most two per block, share
    # one window partition per series; all others are complete and stay partitioned by block.
    at_boundary = col("_opens_block") | col("next_at").isNull()
    partial_runs_df = partial_runs_df.where(
        at_boundary | (col("row_count") >= min_rows)
    )
    partial_runs_df = partial_runs_df.withColumn(
        "_inside", when(~at_boundary, col(block_col))
    )
    merge_window = Window.partitionBy(*keys, "_inside").orderBy("first_at")
    flagged_df = partial_runs_df.withColumns(
        {
            "_starts": ~col("_opens_block")
            | is_run_start(merge_window, "first_at", "last_at"),
            "next_at": coalesce("next_at", lead("first_at").over(merge_window)),
        }
    )
    runs_df = (
        _assign_run_ids(flagged_df, merge_window)
        .groupBy(*keys, "_inside", "_run", *alike)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            *(m.statistic.merge(col(m.name)).alias(m.name) for m in measures),
            max_by("next_at", "last_at").alias("next_at"),
        )
    )
    long_runs_df = runs_df.where(col("row_count") >= min_rows).drop("_inside", "_run")
    return finalize_aggregates(long_runs_df, measures)


def _assign_run_ids(flagged_df: DataFrame, window: WindowSpec) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged_df.withColumn("_run", count_if("_starts").over(cumulative_window))


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    *,
    reach: int,
    span: int,
) -> DataFrame:
    """Append ``previous`` and ``next``, structs of the adjacent ``order_col`` and ``value_col``.

    A neighbour more than ``reach`` away is null. Blocks have length ``span``, and rows within
    ``reach`` of a boundary are replicated into the adjacent block. The input is counted first, so
    that the number of partitions grows with the data while their size stays bounded.
    """
    position = col(order_col)
    blocks = sequence(
        floor((position - reach) / span), floor((position + reach) / span)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)

    def get_neighbour(offset: int) -> Column:
        neighbour_position, neighbour_value = (
            lead(name, offset).over(block_window) for name in (order_col, value_col)
        )
        neighbour = struct(
            neighbour_position.alias(order_col), neighbour_value.alias(value_col)
        )
        return when(F.abs(neighbour_position - position) <= reach, neighbour)

    return (
        df.withColumn("_block", explode(blocks))
        .repartition(estimate_num_partitions(df), *keys, "_block")
        .withColumns({"previous": get_neighbour(-1), "next": get_neighbour(1)})
        .where(col("_block") == floor(position / span))
        .drop("_block")
    )
