"""Streaming job that cleans raw appointment rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crivo.operators.cleaning import split_valid_rejected
from crivo.operators.columns import underscore_headers
from crivo.plans.appointments.cleaning import TRUSTED_STEPS
from crivo.sources.layouts import APPOINTMENTS
from crivo.streaming.running import build_checkpointed_writer


def start_appointment_cleaning(
    exported: DataFrame, path: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append cleaned rows to ``<path>/trusted`` and raw rejected rows to ``<path>/quarantine``.

    Applies the same stateless rules as the batch job. Each row is written exactly once, because
    the metadata log of Spark's file sink exposes only files from committed batches to readers.
    """
    split_result = split_valid_rejected(
        APPOINTMENTS.with_headers(exported), TRUSTED_STEPS
    )
    outputs = {
        "trusted": underscore_headers(split_result.clean),
        "quarantine": split_result.rejected,
    }
    return [
        build_checkpointed_writer(df, f"{path}/checkpoint/{name}", every).start(
            f"{path}/{name}", "parquet"
        )
        for name, df in outputs.items()
    ]


def read_cleaned_appointments(spark: SparkSession, path: str) -> DataFrame:
    """Read all cleaned appointments written so far."""
    return spark.read.parquet(f"{path}/trusted")
