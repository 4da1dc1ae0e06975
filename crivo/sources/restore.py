"""Restore raw files from the archive so that jobs can be rerun on past deliveries."""

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    struct,
    to_csv,
    transform,
    translate,
    when,
)

from crivo.operators.columns import column
from crivo.sources.csv_files import write_csv
from crivo.sources.layouts import STATION_DIALECT, STATION_FIELDS, Export
from crivo.storage import Location

# Maps Hadoop's object store URI schemes to Arrow's, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def restore_export(
    archived_df: DataFrame,
    export: Export,
    folder: str,
    rows_per_file: int | None = None,
) -> None:
    """Write archived rows in their original CSV export format, ordered by ``row_no`` if present."""
    if "row_no" in archived_df.columns:
        archived_df = archived_df.orderBy("row_no")
    export_df = export.with_headers(archived_df).select(
        *map(column, export.headers.values())
    )
    write_csv(export_df, folder, rows_per_file=rows_per_file)


def restore_station_files(
    files_df: DataFrame, readings_df: DataFrame, folder: str, prefix_ids: bool = True
) -> None:
    """Write each file in ``files_df`` to a raw weather folder, with its rows from ``readings_df``.

    With ``prefix_ids``, files are named ``<file_id>-<file_name>`` to avoid collisions. A file that
    Spark would otherwise treat as hidden always gets the prefix.
    """
    line = to_csv(struct(*STATION_FIELDS), STATION_DIALECT.options)
    write_station_files(
        files_df, readings_df.withColumn("text", line), folder, prefix_ids
    )


def write_station_files(
    files_df: DataFrame, lines_df: DataFrame, folder: str, prefix_ids: bool
) -> None:
    """Write files like ``restore_station_files``, from preformatted lines in a ``text`` column."""
    safe_name = regexp_replace("file_name", r"[/\\:\p{Cntrl}]", "_")
    needs_prefix = lit(prefix_ids) | safe_name.rlike(r"\A([_.]|\z)")
    name = concat_ws("-", when(needs_prefix, col("file_id")), safe_name)
    heads_df = files_df.select(
        "file_id", name.alias("name"), _station_file_head().alias("text")
    )
    lines_df = lines_df.join(files_df, "file_id", "semi").select(
        "file_id", "line_no", "text"
    )
    texts_df = heads_df.unionByName(lines_df, allowMissingColumns=True)
    sorted_df = texts_df.repartition("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
    write_named_files(
        sorted_df.select("name", "text"), folder, STATION_DIALECT.encoding
    )


def _station_file_head() -> Column:
    """Build the preamble, padded or truncated to the declared line count, and the header."""
    preamble = (
        get("preamble", index) for index in range(STATION_DIALECT.preamble_lines)
    )
    lines = transform(
        array(*preamble, "header_line"), lambda line: translate(line, "\r\n", "  ")
    )
    return array_join(lines, "\n", "")


def write_named_files(
    texts_df: DataFrame, folder: str, encoding: str, line_end: str = "\n"
) -> None:
    """Write ``text`` as lines, starting a new file at each row that has a ``name``.

    Spark's writers choose their own file names, so the tasks write through Arrow instead, one
    batch at a time. A file gets its final name only once complete, which makes retries safe.
    """
    location = Location(texts_df.sparkSession, folder)
    location.make_folder()
    scheme, _, address = location.url.partition(":")
    url = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{address}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(url)

        def iter_segments() -> Iterator[tuple[str, str]]:
            name = None
            for batch in batches:
                names, lines = (
                    values.to_numpy(zero_copy_only=False) for values in batch.columns
                )
                boundaries = sorted({0, *names.nonzero()[0], len(names)})
                for start, end in pairwise(boundaries):
                    name = names[start] or name
                    yield name, line_end.join(lines[start:end]) + line_end

        for name, segments in groupby(iter_segments(), key=itemgetter(0)):
            temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as output:
                for _, segment in segments:
                    output.write(segment.encode(encoding, errors="replace"))
            filesystem.move(temp_path, f"{base_path}/{name}")
            yield pa.record_batch({"name": [name]})

    texts_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
