"""Station metadata parsed from the preambles of station files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    floor,
    get,
    max_by,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
)

from crivo.functions.numbers import parse_decimal
from crivo.functions.text import fold_to_ascii, null_if_empty
from crivo.operators.linkage import find_connected_components
from crivo.operators.ordering import with_group_row_number, with_row_index
from crivo.operators.sequences import find_runs
from crivo.scratch import stage

METADATA_COLUMNS = ("station_name", "latitude", "longitude", "altitude")
LOCALITY_MAX_DISTANCE_M = 10_000
FILES_PER_BLOCK = 100_000

_LABEL_DELIMITER = ":;"


def with_station_metadata(files: DataFrame) -> DataFrame:
    """Replace ``preamble`` with station name and position columns, null where missing.

    Label matching ignores case, accents and surrounding spaces. The first match is used.
    """

    def parse_entry(line: Column) -> Column:
        label = trim(upper(fold_to_ascii(substring_index(line, _LABEL_DELIMITER, 1))))
        value = trim(split(line, _LABEL_DELIMITER, 2)[1])
        return struct(label.alias("label"), value.alias("value"))

    def get_value(label: str) -> Column:
        return get(col("entries.value"), array_position("entries.label", label) - 1)

    labelled_lines = F.filter("preamble", lambda line: line.contains(_LABEL_DELIMITER))
    with_metadata = files.withColumn(
        "entries", transform(labelled_lines, parse_entry)
    ).withColumns(
        {
            "station_name": null_if_empty(get_value("ESTACAO")),
            "latitude": parse_decimal(get_value("LATITUDE")),
            "longitude": parse_decimal(get_value("LONGITUDE")),
            "altitude": parse_decimal(get_value("ALTITUDE")),
        }
    )
    return with_metadata.drop("preamble", "entries")


def build_station_catalog(files: DataFrame) -> DataFrame:
    """Return each station's file count and the metadata from its latest file."""
    latest = files.groupBy("station").agg(
        max_by("preamble", _arrival_order()).alias("preamble"),
        count("*").alias("file_count"),
    )
    return with_station_metadata(latest).select(
        "station", *METADATA_COLUMNS, "file_count"
    )


def build_station_history(files: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station's name and position, with validity periods.

    A network of loggers can send a large share of all files under one station code, even with
    the same timestamp. To avoid skew, files are split into blocks by global row index rather
    than by station or date.
    """
    arrivals = files.select("station", "preamble", _arrival_order().alias("arrival"))
    indexed = with_station_metadata(
        with_row_index(arrivals, ["station", "arrival"], "place")
    )
    with_block_id = indexed.withColumn("block", floor(col("place") / FILES_PER_BLOCK))
    versions = find_runs(
        with_block_id, ["station"], "arrival", "block", alike=METADATA_COLUMNS
    )
    return with_group_row_number(
        versions, ["station"], ["first_at"], "version_no"
    ).select(
        "station",
        col("version_no").cast("int"),
        *METADATA_COLUMNS,
        col("first_at.received_at").alias("valid_from"),
        col("next_at.received_at").alias("valid_to"),
        col("row_count").alias("file_count"),
    )


def assign_localities(
    stations: DataFrame, max_distance_m: int = LOCALITY_MAX_DISTANCE_M
) -> DataFrame:
    """Group stations into localities: connected components with edges up to ``max_distance_m``."""
    components = stage(
        find_connected_components(stations, "station", max_distance_m).toDF(
            "station", "locality"
        )
    )
    sizes = components.groupBy("locality").agg(count("*").alias("station_count"))
    return components.join(stage(sizes), "locality").select(
        "station", "locality", "station_count"
    )


def _arrival_order() -> Column:
    return struct("received_at", "file_id")
