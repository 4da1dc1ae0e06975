"""Row numbering and ranking without moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from crivo.operators.columns import column
from crivo.scratch import checkpoint_table, stage


def row_index_in_partition() -> Column:
    """Return the zero-based index in the partition: the low 33 bits of Spark's monotonic ID."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Sort a DataFrame, remove the ``drop`` columns, and prepend a zero-based row index.

    The sorted partitions are checkpointed, so the indices are stable across task retries.
    Only one row count per partition is collected. The result is sorted and can be filtered,
    cleaned and written without a second sort.
    """
    sorted_df = checkpoint_table(df.orderBy(*order_by).drop(*drop))
    row_counts = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    partitions = range(max(row_counts, default=0))
    offsets = list(
        accumulate(
            (row_counts.get(partition, 0) for partition in partitions), initial=0
        )
    )
    offset = get(lit(np.array(offsets, dtype=np.int64)), spark_partition_id())
    return sorted_df.select((offset + row_index_in_partition()).alias(output_col), "*")


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Append a one-based row number within each group. Rows with a null key are dropped."""
    indexed_df = with_row_index(df, [*keys, *order_by], "_index")
    offsets_df = stage(indexed_df.groupBy(*keys).agg(F.min("_index").alias("_start")))
    row_number = col("_index") - col("_start") + 1
    return indexed_df.join(offsets_df, list(keys)).select(
        *df.columns, row_number.alias(output_col)
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column, output_col: str
) -> DataFrame:
    """Append the descending rank of ``value_col`` within each group, with gaps after ties.

    ``bucket`` must be a coarse, non-decreasing function of the value. Equal values are counted
    first, then ranked within their bucket and offset by the row counts of the higher buckets.
    Keys and values must not be null.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    counts_df = counts_df.withColumn("_bucket", bucket)

    def count_higher_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(column(order_col).desc())
        return F.sum("_rows").over(window) - col("_rows")

    buckets_df = counts_df.groupBy(*keys, "_bucket").agg(F.sum("_rows").alias("_rows"))
    buckets_df = buckets_df.select(
        *keys, "_bucket", count_higher_rows(keys, "_bucket").alias("_above")
    )
    rank = col("_above") + count_higher_rows([*keys, "_bucket"], value_col) + 1
    ranks_df = counts_df.join(buckets_df, [*keys, "_bucket"]).select(
        *keys, value_col, rank.alias(output_col)
    )
    return df.join(ranks_df, [*keys, value_col]).select(*df.columns, output_col)
