"""Replay the archive in batches to rebuild incrementally maintained tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from crivo.scratch import create_scratch_folder
from crivo.sources.archive import SCHEMAS, read_table, table_path

DEFAULT_NUM_BATCHES = 3


def build_batch_filters(
    df: DataFrame, sort_key: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[Column]:
    """Build filters that split rows into consecutive, similarly sized ranges of a numeric key.

    Each row matches exactly one filter; rows with a null key match the first.
    """
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(sort_key.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    if not boundaries:
        return [lit(True)]
    middle_filters = (
        (sort_key > low) & (sort_key <= high)
        for low, high in pairwise(map(int, boundaries))
    )
    return [
        sort_key.isNull() | (sort_key <= int(boundaries[0])),
        *middle_filters,
        sort_key > int(boundaries[-1]),
    ]


@dataclass(frozen=True)
class Inbox:
    """A landing folder that continuously receives Parquet files with an archive table's rows."""

    table: str
    path: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the folder as a stream, without skipping files because of their age."""
        reader = spark.readStream.schema(SCHEMAS[self.table])
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(self.path)


def replay_to_inbox(
    spark: SparkSession,
    archive: str,
    table: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Inbox:
    """Return an inbox that streams an archive table in several micro-batches.

    A table with enough files is read in place. Otherwise, the required ``columns`` are copied to a
    scratch folder, in enough files for every batch to use all cores.
    """
    df = read_table(spark, archive, table)
    path = table_path(archive, table)
    min_files = num_batches * spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < min_files:
        path = f"{create_scratch_folder(spark, 'inbox')}/{table}"
        rows_per_file = math.ceil(df.count() / min_files)
        df.select(*columns).write.option("maxRecordsPerFile", rows_per_file).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    return Inbox(table, path, math.ceil(len(df.inputFiles()) / num_batches))
