"""Streaming job that finds clients marked as no-shows despite cancelling in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from crivo.operators.tables import union_by_name
from crivo.plans.salon.bookings import (
    BOOKING_KEY,
    WALK_IN,
    parse_cancellations,
    parse_no_shows,
)
from crivo.scratch import held
from crivo.sources.incremental import IncrementalTable, Period, by_period
from crivo.sources.stored import write_table
from crivo.streaming.running import start_foreach_batch


def start_matching(
    cancellations: DataFrame,
    no_shows: DataFrame,
    path: str,
    every: str | None = None,
    period: Period = "month",
) -> StreamingQuery:
    """Append to ``<path>/matches`` each cancellation whose booking is also a no-show.

    Both sides of the join are stored in one table partitioned by booking date, so they can arrive
    in either order and with any delay. Each match is written exactly once, by the batch in which
    its later side first arrived.
    """
    partitioning = by_period("booking_date", period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table = IncrementalTable(
            batch_df.sparkSession, f"{path}/entries", _deduplicate_events
        )
        valid_df = batch_df.dropna(subset=list(BOOKING_KEY)).where(
            col("code") != WALK_IN
        )
        with held(
            valid_df.withColumn("came_in", lit(batch_id).cast("bigint"))
        ) as new_df:
            events_table.merge(new_df, partitioning, load_id=batch_id)
            booking_keys_df = new_df.select(*BOOKING_KEY).distinct()
            affected_events_df = events_table.read(
                partitioning.numbers_in(new_df),
                lambda df: df.join(booking_keys_df, list(BOOKING_KEY), "semi"),
            )
            write_table(
                _find_new_matches(affected_events_df, batch_id),
                f"{path}/matches/batch={batch_id}",
            )

    notice_days = datediff("booking_date", "cancel_date").alias("notice_days")
    cancellations_df = parse_cancellations(cancellations).select(
        *BOOKING_KEY, "row_no", notice_days
    )
    no_shows_df = parse_no_shows(no_shows).select(*BOOKING_KEY)
    events_df = union_by_name(
        cancellations_df.where(col("notice_days") >= 0), no_shows_df
    )
    return start_foreach_batch(events_df, process_batch, path, every)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read all matches written so far."""
    return spark.read.parquet(f"{path}/matches").drop("batch")


def _deduplicate_events(entries: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest batch ID.

    No-shows have no ``row_no``, so they collapse to one row per booking.
    """
    grouped_events = entries.groupBy(*BOOKING_KEY, "row_no", "notice_days")
    return grouped_events.agg(F.min("came_in").alias("came_in"))


def _find_new_matches(entries: DataFrame, batch_id: int) -> DataFrame:
    is_no_show = col("row_no").isNull()
    no_shows_df = entries.where(is_no_show).select(
        *BOOKING_KEY, col("came_in").alias("marked_in")
    )
    return (
        entries.where(~is_no_show)
        .join(no_shows_df, list(BOOKING_KEY))
        .where(greatest("came_in", "marked_in") == batch_id)
        .select("row_no", *BOOKING_KEY, "notice_days")
    )
