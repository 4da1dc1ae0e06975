"""Publish the trusted CSV files as typed Parquet tables, partitioned by month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, date_format, lit, to_date

from crivo.concurrency import run_concurrent_jobs
from crivo.functions.codes import or_unknown
from crivo.operators.columns import underscore_headers
from crivo.operators.tables import union_by_name
from crivo.plans.zone.datasets import Dataset, resolve_datasets
from crivo.sources.csv_files import read_csv
from crivo.sources.stored import publish_table


def load_tables(
    spark: SparkSession, root: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite each dataset's ``table`` folder with its trusted rows and return monthly stats.

    The load fails if a trusted file's header does not match the declared schema.
    """

    def load_dataset(dataset: Dataset) -> DataFrame:
        trusted_df = read_csv(
            spark, dataset.folder(root, "trusted"), dataset.trusted_schema
        )
        day = to_date(dataset.date_column)
        month = or_unknown(date_format(day, "yyyy-MM"))
        output_df = underscore_headers(trusted_df).withColumn("year_month", month)
        table_df = publish_table(
            output_df, dataset.folder(root, "table"), partition_by="year_month"
        )
        return table_df.select(
            lit(dataset.name).alias("dataset"), "year_month", day.alias("day")
        )

    published_df = union_by_name(
        *run_concurrent_jobs(spark, load_dataset, resolve_datasets(datasets))
    )
    return published_df.groupBy("dataset", "year_month").agg(
        count("*").alias("row_count"),
        count_distinct("day").alias("distinct_dates"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
