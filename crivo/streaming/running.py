"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def build_checkpointed_writer(
    stream_df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    """Build a writer that triggers at the interval ``every``, or with ``availableNow`` if unset."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    The last batch may be replayed after a restart.
    """

    def configure_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query has its own session. Allow it to coalesce small cached results.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_PARTITIONS, "true")
        process_batch(batch_df, batch_id)

    return (
        build_checkpointed_writer(stream_df, f"{path}/checkpoint", every)
        .foreachBatch(configure_and_process)
        .start()
    )


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries) if isinstance(queries, Sequence) else [queries]
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
