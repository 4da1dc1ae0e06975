"""Prefix sums over skewed keys, and id filters that avoid shuffling text where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from crivo.operators.salting import null_safe_join
from crivo.scratch import stage

MAX_BROADCAST_IDS = 1_000_000


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    bucket: Column,
    order_by: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over the preceding rows of the same key.

    Rows are ordered by ``bucket`` and then by ``order_by``. Each bucket is summed independently and
    offset by the totals of the preceding buckets, so no task receives all rows of a key. Both steps
    stay small when the number of buckets is close to the rows per bucket. The input is read twice.
    """

    def exclusive_sum(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_keys = [key, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *bucket_keys, exclusive_sum(col("_total"), [key], ["_bucket"]).alias("_start")
    )
    prefix_sum = col("_start") + exclusive_sum(amount, bucket_keys, order_by)
    return null_safe_join(bucketed, offsets, bucket_keys, "inner").select(
        *df.columns, prefix_sum.alias(name)
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the first column of ``ids``."""
    return _filter_by_ids(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in the first column of ``ids``."""
    return _filter_by_ids(docs.where(col("doc_id").isNotNull()), ids, "left_anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Count the distinct ids and broadcast up to ``MAX_BROADCAST_IDS``; more require a shuffle."""
    distinct_ids = stage(ids.select(col(ids.columns[0]).alias("listed_id")).distinct())
    right = (
        broadcast(distinct_ids)
        if distinct_ids.count() <= MAX_BROADCAST_IDS
        else distinct_ids
    )
    return docs.join(right, docs["doc_id"] == distinct_ids["listed_id"], how)
