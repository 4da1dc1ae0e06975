"""Read and write the Parquet tables that jobs publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from crivo.operators.columns import column
from crivo.publication import Draft, Publication, resolve_committed_location
from crivo.session import LOW_FOOTPRINT_SETTINGS, default_settings
from crivo.sources.pieces import (
    REJECTED_CHUNK_ID,
    CHUNK_ID,
    serialize_rejected_row,
    deserialize_rejected_row,
)

_VALID_CHUNK_ID = 0
# Below this limit, a task keeps one file open per chunk instead of sorting its rows by chunk ID.
_SPLIT_WRITE_SETTINGS = {
    **LOW_FOOTPRINT_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


def write_table_draft(df: DataFrame, draft: Draft) -> DataFrame:
    """Write a table to a draft and read it back. The result is valid only until the commit."""
    df.write.parquet(str(draft.folder))
    return df.sparkSession.read.schema(df.schema).parquet(draft.folder.literal)


def write_valid_rows_draft(df: DataFrame, rejected_col: str, draft: Draft) -> DataFrame:
    """Write rows with a null ``rejected_col`` struct to a draft, and return the non-null structs.

    A single pass produces both outputs. Because a write has only one schema, the structs go to the
    draft's scratch folder as JSON in the table's first string column. They remain readable until
    the commit.
    """
    spark = df.sparkSession
    table_df = df.drop(rejected_col)
    is_rejected = column(rejected_col).isNotNull()
    string_col = next(name for name, dtype in table_df.dtypes if dtype == "string")
    payload = when(is_rejected, serialize_rejected_row(column(rejected_col))).otherwise(
        column(string_col)
    )
    tagged_df = df.withColumns(
        {
            string_col: payload,
            CHUNK_ID: when(is_rejected, REJECTED_CHUNK_ID).otherwise(_VALID_CHUNK_ID),
        }
    )
    with default_settings(spark, _SPLIT_WRITE_SETTINGS):
        tagged_df.drop(rejected_col).write.parquet(
            str(draft.scratch), partitionBy=CHUNK_ID
        )

    valid_folder, rejected_folder = (
        draft.scratch / f"{CHUNK_ID}={chunk_id}"
        for chunk_id in (_VALID_CHUNK_ID, REJECTED_CHUNK_ID)
    )
    if valid_folder.exists():
        valid_folder.move_to(draft.folder)
        (draft.folder / "_SUCCESS").touch()
    else:
        write_table_draft(table_df.limit(0), draft)
    rejected_df = spark.read.load(
        [rejected_folder.literal] if rejected_folder.exists() else [],
        "parquet",
        table_df.schema,
    )
    return rejected_df.select(
        deserialize_rejected_row(
            column(string_col), df.schema[rejected_col].dataType
        ).alias(rejected_col)
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the Parquet table at ``path``. A failure leaves the previous version intact."""
    rebalanced_df = df.hint("rebalance", partition_by) if partition_by else df
    with Publication(df.sparkSession) as publication:
        rebalanced_df.write.parquet(
            str(publication.draft(path).folder), partitionBy=partition_by
        )


def publish_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table with ``write_table`` and read it back from storage."""
    write_table(df, path, partition_by)
    spark = df.sparkSession
    stored_df = spark.read.schema(df.schema).parquet(
        resolve_committed_location(spark, path).literal
    )
    return stored_df.select(*map(column, df.columns)) if partition_by else stored_df


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's last committed version, even if its job was interrupted while moving it."""
    return spark.read.parquet(resolve_committed_location(spark, path).literal)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions for which ``df`` has rows.

    Rebalancing spreads large partitions across tasks and avoids many tiny files in small ones.
    """
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
