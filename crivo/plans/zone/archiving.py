"""Load the raw folders into the archive, the source for all audits, merges and models."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    substring_index,
    timestamp_add,
    unix_seconds,
    when,
    xxhash64,
)

from crivo.concurrency import run_concurrent_jobs
from crivo.errors import DataQualityError, SetupError
from crivo.functions.checks import FAULT
from crivo.operators.columns import column
from crivo.operators.tables import union_by_name
from crivo.publication import Draft, Publication
from crivo.scratch import Workspace
from crivo.sources import layouts
from crivo.sources.archive import export_schema, read_table, table_path
from crivo.sources.csv_files import ROW_INDEX, read_csv
from crivo.sources.folders import ALL_FILES_GLOB, find_files
from crivo.sources.layouts import STATION_DIALECT, STATION_FIELDS
from crivo.sources.records import parse_records, record_fault, with_fields
from crivo.sources.stored import write_valid_rows_draft, write_table_draft, write_table

log = logging.getLogger(__name__)

NETWORKS = ("weather", "observer")
EXPORTS = {
    "appointments": layouts.APPOINTMENTS,
    "cancellations": layouts.CANCELLATIONS,
    "no-shows": layouts.NO_SHOWS,
    "services": layouts.SERVICES,
    "products": layouts.PRODUCTS,
}
RAW_DATASETS = (*NETWORKS, *EXPORTS)

_ROW_NUMBERED_LAYOUTS = (layouts.APPOINTMENTS, layouts.CANCELLATIONS)
_METADATA_COLUMNS = ("file_id", "line_no", "row_no", "received_at")


def load_archive(
    spark: SparkSession,
    root: str,
    archive: str,
    datasets: Sequence[str] = RAW_DATASETS,
    strict: bool = False,
) -> list[str]:
    """Overwrite each dataset's archive tables with the contents of ``<root>/<dataset>/raw``.

    No cleaning is applied, and every station file is loaded regardless of extension, header or
    size. A file's ID is a hash of its name, so it is stable across loads, and its ``received_at``
    is its modification time. Malformed records go to ``<archive>/quarantine``, which is committed
    atomically with all tables. If a ``strict`` load finds any, it writes them to
    ``<archive>/refused`` instead and fails without changing anything else. Returns the table names.
    """
    if not datasets or not set(datasets) <= set(RAW_DATASETS):
        raise SetupError(
            f"cannot load the datasets {datasets}; there are {RAW_DATASETS}"
        )

    datasets = list(dict.fromkeys(datasets))
    table_names = [name for dataset in datasets for name in _get_table_names(dataset)]
    with Workspace() as workspace, Publication(spark) as publication:
        quarantine = publication.draft(f"{archive}/quarantine")
        drafts = {
            name: publication.draft(table_path(archive, name)) for name in table_names
        }

        def stage_dataset(dataset: str) -> DataFrame:
            raw_path = f"{root}/{dataset}/raw"
            if dataset in NETWORKS:
                errors_df = _stage_network(spark, workspace, raw_path, dataset, drafts)
            else:
                errors_df = _stage_export(spark, raw_path, dataset, drafts)
            return errors_df.select(lit(dataset).alias("dataset"), f"{FAULT}.*")

        errors_df = union_by_name(*run_concurrent_jobs(spark, stage_dataset, datasets))
        metrics = Observation()
        malformed_df = write_table_draft(
            errors_df.observe(metrics, count("*").alias("broken")), quarantine
        )
        if error_count := metrics.get["broken"]:
            if strict:
                write_table(malformed_df, f"{archive}/refused")
                raise DataQualityError(
                    f"{error_count} raw records are broken; see {archive}/refused"
                )
            log.warning(
                "%d raw records are broken; see %s", error_count, quarantine.target
            )
    return table_names


def profile_archive(
    spark: SparkSession, archive: str, table_names: Sequence[str]
) -> DataFrame:
    """Return the row, non-null, distinct and character counts of each source column."""

    def read_and_profile(table_name: str) -> DataFrame:
        return _profile_table(read_table(spark, archive, table_name), table_name)

    return union_by_name(*run_concurrent_jobs(spark, read_and_profile, table_names))


def _get_table_names(dataset: str) -> list[str]:
    if dataset in NETWORKS:
        return [f"{dataset}_files", f"{dataset}_readings"]
    return [EXPORTS[dataset].table]


def _stage_network(
    spark: SparkSession,
    workspace: Workspace,
    raw_path: str,
    network: str,
    drafts: Mapping[str, Draft],
) -> DataFrame:
    """Stage a network's files and readings tables; return the ``FAULT`` of each malformed line."""
    file_name = col("file_name")
    record_no = col("record_no")
    file_id = shiftrightunsigned(xxhash64(file_name), 1).alias("file_id")
    station = substring_index(file_name, "_", 1).alias("station")
    raw_files = find_files(spark, raw_path, ALL_FILES_GLOB)
    records_df = parse_records(raw_files, STATION_DIALECT).select(
        file_name, record_no, "record", "fault"
    )

    is_non_reading = (record_no <= 0) | col("fault").isNotNull()
    non_reading = when(is_non_reading, struct(*records_df.columns)).alias("other")
    line_no = (record_no + STATION_DIALECT.preamble_lines + 1).alias("line_no")
    parsed_df = with_fields(
        records_df, STATION_FIELDS, STATION_DIALECT, unless=is_non_reading
    )
    readings_df = parsed_df.select(
        file_id, line_no, station, *STATION_FIELDS, non_reading
    )
    non_readings_df = write_valid_rows_draft(
        readings_df, "other", drafts[f"{network}_readings"]
    )
    non_readings_df = workspace.stage(non_readings_df.select("other.*"))

    header_lines = sort_array(collect_list(struct(record_no, "record")))["record"]
    headers_df = (
        non_readings_df.where(record_no <= 0)
        .groupBy(file_name)
        .agg(header_lines.alias("head"))
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    files_df = headers_df.join(raw_files.table(), "file_name").select(
        file_id,
        file_name,
        station,
        timestamp_add("SECOND", unix_seconds("modified_at"), epoch).alias(
            "received_at"
        ),
        F.slice("head", 1, STATION_DIALECT.preamble_lines).alias("preamble"),
        get("head", STATION_DIALECT.preamble_lines).alias("header_line"),
    )
    write_table_draft(files_df, drafts[f"{network}_files"])
    return non_readings_df.where((record_no > 0) & col("fault").isNotNull()).select(
        record_fault()
    )


def _stage_export(
    spark: SparkSession, raw_path: str, dataset: str, drafts: Mapping[str, Draft]
) -> DataFrame:
    """Stage an export's table and return the ``FAULT`` of each malformed record."""
    export = EXPORTS[dataset]
    numbered = export in _ROW_NUMBERED_LAYOUTS
    raw_df = read_csv(
        spark, raw_path, export_schema(export), numbered=numbered, keep_broken=True
    )
    headers = {"row_no": ROW_INDEX, **export.headers} if numbered else export.headers
    columns = (column(header).alias(name) for name, header in headers.items())
    return write_valid_rows_draft(
        raw_df.select(*columns, FAULT), FAULT, drafts[export.table]
    )


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    if "preamble" in df.columns:
        df = df.withColumn("preamble", array_join("preamble", "\n", ""))
    dtypes = {
        col_name: dtype
        for col_name, dtype in df.dtypes
        if col_name not in _METADATA_COLUMNS
    }
    # A non-null sentinel column provides the row count for every column in the same scan.
    counts_df = _value_counts(df.select(*dtypes, lit("").alias("any_row")))
    is_sentinel = col("place") == len(dtypes)
    positions = lit(list(range(len(dtypes))))
    counts_df = counts_df.select(
        explode(when(is_sentinel, positions).otherwise(array("place"))).alias("place"),
        when(is_sentinel, col("count")).alias("rows"),
        *(when(~is_sentinel, col(name)).alias(name) for name in ("value", "count")),
    )
    # Add a zero-count null placeholder per column, so empty tables still get their profile rows.
    placeholders_df = df.sparkSession.range(0, len(dtypes), numPartitions=1)
    zeros = lit(0).alias("rows"), lit(0).alias("count")
    values_df = union_by_name(
        counts_df, placeholders_df.select(col("id").cast("int").alias("place"), *zeros)
    )
    col_name, dtype = (
        get(lit(list(names)), "place") for names in (dtypes, dtypes.values())
    )
    char_count = coalesce(F.sum(length("value") * col("count")), lit(0))
    profile_df = values_df.groupBy("place").agg(
        lit(table_name).alias("table_name"),
        col_name.alias("column_name"),
        F.sum("rows").alias("row_count"),
        F.sum("count").alias("filled"),
        count("value").alias("distinct_values"),
        when(dtype == "string", char_count).alias("characters"),
    )
    return profile_df.drop("place")


def _value_counts(df: DataFrame) -> DataFrame:
    """Count each ``value`` per column position (``place``). Nulls are dropped before hashing."""
    string_values = array(*(col(col_name).cast("string") for col_name in df.columns))
    unpivoted_df = df.select(posexplode(string_values).alias("place", "value"))
    return (
        unpivoted_df.where(col("value").isNotNull()).groupBy("place", "value").count()
    )
