"""Approximate statistics for large columns, using bounded-memory sketches.

Sketches are merged in two stages, first in up to ``NUM_MERGE_BUCKETS`` tasks and then in one, so
that no task receives a sketch from every input partition.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)

from crivo.functions.codes import TOTAL
from crivo.operators.columns import column

NUM_MERGE_BUCKETS = 64

QUANTILE_SKETCH_SIZE = 2048
"""KLL sketch size: a rank error of about 0.15%, using 50 KB."""

DISTINCT_SKETCH_BITS = 14
"""HyperLogLog precision: a standard error of 0.8% on distinct counts, using 16 KB."""


def quantiles_with_total(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    label: str,
) -> DataFrame:
    """Estimate named quantiles of double columns, per key and across all keys, in one pass.

    The output has ``key``, ``label`` (the source column name), the exact ``value_count`` and the
    quantiles, each an observed value from its group. Groups with no values are omitted.
    """

    def build_summary(name: str) -> Column:
        sketch = kll_sketch_agg_double(column(name), QUANTILE_SKETCH_SIZE)
        return struct(sketch.alias("sketch"), count(column(name)).alias("value_count"))

    wide_df = df.groupBy(key, _merge_bucket()).agg(
        *(build_summary(name).alias(name) for name in columns)
    )
    partials_df = (
        wide_df.unpivot([key, "lane"], list(map(column, columns)), label, "summary")
        .where(col("summary.value_count") > 0)
        .withColumn("lane", pmod(F.hash(key, "lane"), lit(NUM_MERGE_BUCKETS)))
        .withColumn(key, explode(array(key, lit(TOTAL))))
        .select(key, label, "lane", "summary.*")
    )
    merge_exprs = (
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.sum("value_count").alias("value_count"),
    )
    merged_df = (
        partials_df.groupBy(key, label, "lane")
        .agg(*merge_exprs)
        .groupBy(key, label)
        .agg(*merge_exprs)
    )
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in quantiles.items()
    )
    return merged_df.select(key, label, "value_count", *estimates)


def profile_columns(
    df: DataFrame, columns: Sequence[str], min_frequency: float = 0.01
) -> DataFrame:
    """Profile string columns with exact ``missing`` and ``present`` counts and two estimates.

    ``distinct_values`` is the approximate distinct count. ``frequent_values`` contains every value
    whose share of the non-null values exceeds ``min_frequency``, and none below half of that.
    """
    # The count error is below 3.5 / max_items_tracked of the rows, well within the margin.
    max_items_tracked = lit(math.ceil(20 / min_frequency))
    top_k = lit(math.ceil(2 / min_frequency))

    def build_summary(name: str) -> Column:
        values = column(name)
        return struct(
            count_if(values.isNull()).alias("missing"),
            count(values).alias("present"),
            hll_sketch_agg(values, DISTINCT_SKETCH_BITS).alias("distinct"),
            call_function("approx_top_k_accumulate", values, max_items_tracked).alias(
                "frequent"
            ),
        )

    wide_df = df.groupBy(_merge_bucket()).agg(
        *(build_summary(name).alias(name) for name in columns)
    )
    merged_df = (
        wide_df.unpivot([], list(map(column, columns)), "column_name", "summary")
        .groupBy("column_name")
        .agg(
            F.sum("summary.missing").alias("missing"),
            F.sum("summary.present").alias("present"),
            hll_sketch_estimate(hll_union_agg("summary.distinct")).alias(
                "distinct_values"
            ),
            call_function("approx_top_k_combine", col("summary.frequent")).alias(
                "frequent"
            ),
        )
    )
    top_items = call_function("approx_top_k_estimate", col("frequent"), top_k)
    frequent_items = F.filter(
        top_items, lambda entry: entry["count"] > 0.75 * min_frequency * col("present")
    )
    values = sort_array(array_compact(frequent_items["item"]))
    return merged_df.withColumn("frequent_values", values).drop("frequent")


def _merge_bucket() -> Column:
    return (spark_partition_id() % NUM_MERGE_BUCKETS).alias("lane")
