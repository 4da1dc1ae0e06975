"""Queries that apply a single reader, writer or transformation to a full archive table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from crivo.functions import codes, dates, labels, numbers
from crivo.operators import cleaning, columns, tables
from crivo.operators.ordering import with_row_index
from crivo.operators.rollup import aggregate_measures
from crivo.plans.weather import days, readings
from crivo.plans.weather.daily_job import read_station_lines
from crivo.scratch import create_scratch_folder
from crivo.sources import csv_files, layouts
from crivo.sources.archive import export_schema, read_table
from crivo.sources.pieces import CHUNK_ID
from crivo.sources.restore import restore_export, restore_station_files

_LINE_KEY = ["file_id", "line_no"]
_FILES_PER_FOLDER = 4


def _read_weather_lines(spark: SparkSession, archive: str, *fields: str) -> DataFrame:
    return read_table(spark, archive, "weather_readings").select(*_LINE_KEY, *fields)


def _restore_export_folder(
    spark: SparkSession, archive: str, export: layouts.Export
) -> str:
    """Restore an export as multiple files in a scratch folder and return the folder path."""
    df = read_table(spark, archive, export.table)
    folder = f"{create_scratch_folder(spark, export.table)}/raw"
    restore_export(df, export, folder, math.ceil(df.count() / _FILES_PER_FOLDER))
    return folder


def scan_csv_folder(spark: SparkSession, archive: str) -> DataFrame:
    """Read the no-show report from a folder of CSV files using its declared schema."""
    folder = _restore_export_folder(spark, archive, layouts.NO_SHOWS)
    return csv_files.read_csv(spark, folder, export_schema(layouts.NO_SHOWS))


def scan_csv_inferred(spark: SparkSession, archive: str) -> DataFrame:
    """Read the product list from CSV files with schema inference."""
    folder = _restore_export_folder(spark, archive, layouts.PRODUCTS)
    return columns.underscore_headers(csv_files.read_csv_inferred(spark, folder))


def scan_csv_preamble(spark: SparkSession, archive: str) -> DataFrame:
    """Read raw fields from station files (Latin-1, semicolon-delimited, eight-line preamble)."""
    files = read_table(spark, archive, "weather_files")
    raw_folder = f"{create_scratch_folder(spark, 'weather')}/raw"
    restore_station_files(
        files, read_table(spark, archive, "weather_readings"), raw_folder
    )
    return read_station_lines(spark, raw_folder)


def sink_csv_bom(spark: SparkSession, archive: str) -> DataFrame:
    """Write the product list as CSV with a byte-order mark, for spreadsheets, and read it back."""
    products = read_table(spark, archive, "salon_products")
    folder = f"{create_scratch_folder(spark, 'products')}/csv"
    csv_files.write_csv(products, folder, byte_order_mark=True)
    return csv_files.read_csv(spark, folder, products.schema)


def sink_csv_indexed(spark: SparkSession, archive: str) -> DataFrame:
    """Write the cancellations as CSV with a leading unnamed 0-based index, and read them back."""
    cancellations = read_table(spark, archive, "salon_cancellations")
    indexed = with_row_index(cancellations, ["row_no"], csv_files.ROW_INDEX)
    folder = f"{create_scratch_folder(spark, 'cancellations')}/csv"
    with_chunk_id = indexed.withColumn(CHUNK_ID, spark_partition_id())
    csv_files.write_csv(with_chunk_id, folder, index=csv_files.ROW_INDEX)
    return csv_files.read_csv(spark, folder, indexed.schema)


def rename_positional(spark: SparkSession, archive: str) -> DataFrame:
    """Rename the 20 weather fields by position to their trusted-layer names."""
    column_names = [*_LINE_KEY, *map(str.upper, layouts.STATION_FIELDS)]
    return columns.rename_positional(
        _read_weather_lines(spark, archive, *layouts.STATION_FIELDS), column_names
    )


def drop_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Drop the extra column created by the trailing semicolon on weather lines."""
    return columns.drop_columns(
        read_table(spark, archive, "weather_readings"), ["descartar"]
    )


def select_rename(spark: SparkSession, archive: str) -> DataFrame:
    """Select the station-day columns for the prior-year lookup and add the prior-year suffix."""
    station_days = days.aggregate_station_days(
        read_table(spark, archive, "weather_readings")
    )
    lookup_columns = ["DATA", *days.PRIOR_YEAR_MEASURES]
    return tables.select_with_suffix(
        station_days, lookup_columns, tables.PRIOR_YEAR_SUFFIX, ["station"]
    )


def uppercase_headers(spark: SparkSession, archive: str) -> DataFrame:
    """Upper-case the column names of the cancellations."""
    return columns.uppercase_headers(read_table(spark, archive, "salon_cancellations"))


def union_by_name(spark: SparkSession, archive: str) -> DataFrame:
    """Union the cancellations and no-shows by column name."""
    table_names = ["salon_cancellations", "salon_no_shows"]
    return tables.union_by_name(
        *(read_table(spark, archive, name) for name in table_names)
    )


def ordered_preview(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first five rows of the appointment export."""
    return tables.preview(read_table(spark, archive, "appointments"), ["row_no"])


def uppercase_text(spark: SparkSession, archive: str) -> DataFrame:
    """Upper-case every text column of the appointments."""
    return cleaning.uppercase_text(read_table(spark, archive, "appointments"))


def strip_accents(spark: SparkSession, archive: str) -> DataFrame:
    """Fold every text column of the appointments to ASCII."""
    return cleaning.strip_accents(read_table(spark, archive, "appointments"))


def collapse_spaces(spark: SparkSession, archive: str) -> DataFrame:
    """Collapse repeated spaces in every text column of the products."""
    return cleaning.collapse_spaces(read_table(spark, archive, "salon_products"))


def standardize_sex_code(spark: SparkSession, archive: str) -> DataFrame:
    """Return each appointment's raw gender value and its standardized sex code (M or F)."""
    sex = codes.standardize_code(col("gender"), codes.SEX_CODES)
    return read_table(spark, archive, "appointments").select(
        "row_no", "gender", sex.alias("sex")
    )


def yes_no_to_binary(spark: SparkSession, archive: str) -> DataFrame:
    """Map ``no_show`` to 1 or 0 in two columns: one keeps unmapped values, one nulls them."""
    no_show = col("no_show")
    return read_table(spark, archive, "appointments").select(
        "row_no",
        no_show,
        codes.yes_no_to_binary(no_show).alias("flag_or_answer"),
        codes.yes_no_to_binary(no_show, unmapped="null").alias("flag"),
    )


def standardize_timestamp(spark: SparkSession, archive: str) -> DataFrame:
    """Reformat the appointments' ISO timestamps as day-first, dropping unparseable rows."""
    timestamp_columns = ["scheduled_day", "appointment_day"]
    df = read_table(spark, archive, "appointments").select("row_no", *timestamp_columns)
    return cleaning.split_valid_rejected(
        df, [cleaning.Step("standardize_timestamps", timestamp_columns)]
    ).clean


def standardize_date(spark: SparkSession, archive: str) -> DataFrame:
    """Reformat the cancellations' month-first dates as day-first, dropping unparseable rows."""
    date_columns = ["cancel_date", "booking_date"]
    df = read_table(spark, archive, "salon_cancellations").select(
        "row_no", *date_columns
    )
    return cleaning.split_valid_rejected(
        df, [cleaning.Step("standardize_dates", date_columns)]
    ).clean


def parse_date_lenient(spark: SparkSession, archive: str) -> DataFrame:
    """Return each weather line's raw and parsed date, the latter null if unparseable."""
    return _read_weather_lines(spark, archive, "data").withColumn(
        "day", dates.year_first_date(col("data"))
    )


def parse_time_of_day(spark: SparkSession, archive: str) -> DataFrame:
    """Return each weather line's raw and normalized time, the latter null if unparseable."""
    time_of_day = dates.time_of_day(col("hora_utc"))
    return _read_weather_lines(spark, archive, "hora_utc").withColumn(
        "time_of_day", time_of_day
    )


def parse_decimal_comma(spark: SparkSession, archive: str) -> DataFrame:
    """Parse all 17 weather measures as numbers, preserving sentinel values."""
    lines = _read_weather_lines(spark, archive, *layouts.STATION_MEASURES)
    return cleaning.parse_decimals(lines, columns.columns_except(lines, _LINE_KEY))


def replace_sentinel(spark: SparkSession, archive: str) -> DataFrame:
    """Replace the temperature sentinel with 0 in one column and with null in another."""
    temperature = numbers.parse_decimal(col(readings.TEMPERATURE))
    return _read_weather_lines(spark, archive, readings.TEMPERATURE).withColumns(
        {
            "as_zero": numbers.replace_sentinel(temperature),
            "as_missing": numbers.replace_sentinel(temperature, None),
        }
    )


def daily_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate weather lines by date across all stations, without rounding or labelling."""
    lines = read_table(spark, archive, "weather_readings")
    parsed = readings.parse_dated_readings(
        lines, readings.MAIN_MEASURES, readings.PUBLISHED_SENTINEL_REPLACEMENT
    )
    return aggregate_measures(parsed, ["DATA"], days.DAILY_MEASURES)


def round_half_even(spark: SparkSession, archive: str) -> DataFrame:
    """Round the products' monetary columns to two decimal places using half-even rounding."""
    amount_columns = ["cost", "cog", "ytd"]
    products = read_table(spark, archive, "salon_products").select(
        "salon_id", "code", *amount_columns
    )
    return cleaning.round_numbers(products, amount_columns)


def season_label(spark: SparkSession, archive: str) -> DataFrame:
    """Label each weather line with its Southern Hemisphere season."""
    return parse_date_lenient(spark, archive).withColumn(
        "season", labels.season(col("day"))
    )


def weekday_label(spark: SparkSession, archive: str) -> DataFrame:
    """Label each weather line with its Portuguese weekday name."""
    return parse_date_lenient(spark, archive).withColumn(
        "week_day", labels.weekday(col("day"))
    )


def temperature_band(spark: SparkSession, archive: str) -> DataFrame:
    """Label each weather line with its temperature band."""
    temp_c = col("as_missing")
    return replace_sentinel(spark, archive).select(
        *_LINE_KEY,
        temp_c.alias("temp_c"),
        labels.temperature_band(temp_c).alias("band"),
    )
