"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crivo.errors import SetupError
from crivo.session import LOW_FOOTPRINT_SETTINGS, default_settings
from crivo.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise SetupError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="crivo-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in the shared folder that lasts until the application exits."""
    return str(
        Location(spark, get_shared_folder(spark)).new_scratch_folder(f"crivo-{purpose}")
    )


def stage(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and return a DataFrame that reads it back.

    This truncates the lineage, avoids recomputation when the DataFrame is reused, and gives
    Spark accurate size statistics, so a join broadcasts it only if it really is small.
    """
    return _stage_to_parquet(create_scratch_folder(table.sparkSession, "stage"), table)


def _stage_to_parquet(folder: str, table: DataFrame) -> DataFrame:
    with default_settings(table.sparkSession, LOW_FOOTPRINT_SETTINGS):
        table.write.parquet(f"{folder}/rows")
    return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/rows")


class Workspace:
    """Context manager that stages a job's intermediate tables and deletes them on exit.

    A table's shuffle files are cleaned up as soon as it is written, so a long job's peak disk
    usage is that of its largest step rather than the sum of all steps.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Location] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error: object) -> None:
        self.release(*self._folders)

    def stage(self, table: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Stage a table, then release the ``replacing`` table, if given."""
        spark = table.sparkSession
        folder = create_scratch_folder(spark, "stage")
        staged_df = _stage_to_parquet(folder, table)
        self._folders[staged_df] = Location(spark, folder)
        if replacing is not None:
            self.release(replacing)
        return staged_df

    def keep(self, table: DataFrame) -> DataFrame:
        """Stage the job's result if needed and exclude it from the cleanup on exit."""
        staged_df = table if table in self._folders else self.stage(table)
        del self._folders[staged_df]
        return staged_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables staged in this workspace. They must no longer be in use."""
        for table in tables:
            self._folders.pop(table).discard_scratch()


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint a table. Unlike ``stage``, this preserves its partitions and their order."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def held(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table within a ``with`` block. It leaves no files, so it suits streaming jobs."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
