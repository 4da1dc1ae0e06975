"""Write ordered output without a global sort.

Spark assigns files and splits to tasks in arbitrary order, but the rows of a *chunk* are
consecutive and belong to a single task. Each chunk is therefore written to its own file, and the
files are then renamed in chunk order, so no shuffle is needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct, to_json, when
from pyspark.sql.types import StructType

from crivo.concurrency import run_concurrent_requests
from crivo.publication import Draft
from crivo.storage import Location

CHUNK_ID = "_PIECE"
"""Column that identifies a row's chunk. Its value increases from one chunk to the next."""

CHUNK_POSITION = "_PLACE"
"""Column that orders the rows within a chunk."""

REJECTED_CHUNK_ID = -1
"""ID of the chunk that holds rejected rows as JSON lines and is excluded from the output."""

ChunkFiles = dict[str, list[Location]]
"""The ordered part files written for each chunk, keyed by chunk ID."""

# The default JSON options would truncate timestamps and reject long strings.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": str(2**31 - 1),
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_chunks(
    rows: DataFrame,
    draft: Draft,
    file_format: str = "text",
    **options: str | int | bool,
) -> ChunkFiles:
    """Write all columns but ``CHUNK_ID`` and ``CHUNK_POSITION`` to the draft's scratch folder."""
    sorted_df = rows.sortWithinPartitions(CHUNK_ID, CHUNK_POSITION).drop(CHUNK_POSITION)
    writer = sorted_df.write.option("maxRecordsPerFile", 0)
    scratch = draft.scratch
    writer.partitionBy(CHUNK_ID).save(str(scratch), file_format, **options)
    folders = [scratch / entry.name for entry in scratch.entries() if entry.is_folder]
    chunk_ids = (folder.name.removeprefix(f"{CHUNK_ID}=") for folder in folders)
    return dict(zip(chunk_ids, run_concurrent_requests(_list_part_files, folders)))


def _list_part_files(folder: Location) -> list[Location]:
    names = (entry.name for entry in folder.entries() if entry.name.startswith("part-"))
    return [folder / name for name in sorted(names, key=lambda name: (len(name), name))]


def with_headers(
    lines_df: DataFrame, is_first: Column, chunk_id: Column, header: Column
) -> DataFrame:
    """Select ``CHUNK_ID``, ``CHUNK_POSITION`` and ``line``, adding a header at each chunk start."""
    data_row = struct(CHUNK_ID, CHUNK_POSITION, "line")
    header_row = struct(
        chunk_id.alias(CHUNK_ID),
        lit(-1).cast("long").alias(CHUNK_POSITION),
        header.alias("line"),
    )
    return lines_df.select(
        inline(when(is_first, array(header_row, data_row)).otherwise(array(data_row)))
    )


def serialize_rejected_row(rejected: Column) -> Column:
    """Serialize a struct as a JSON line for the ``REJECTED_CHUNK_ID`` chunk."""
    return to_json(rejected, _JSON_OPTIONS)


def deserialize_rejected_row(line: Column, schema: StructType) -> Column:
    """Parse a JSON line from the ``REJECTED_CHUNK_ID`` chunk back into a struct."""
    return from_json(line, schema, _JSON_OPTIONS)


def pop_rejected_rows(
    spark: SparkSession, chunk_files: ChunkFiles, schema: StructType | str
) -> DataFrame:
    """Remove the rejected chunk from ``chunk_files`` and return its rows as a DataFrame."""
    rejected_files = chunk_files.pop(str(REJECTED_CHUNK_ID), None)
    folders = [rejected_files[0].parent.literal] if rejected_files else []
    return spark.read.load(folders, "json", schema, **_JSON_OPTIONS)


def move_part_files(parts: Mapping[str, Location], draft: Draft) -> None:
    """Move part files into a draft, renaming each to its key in ``parts``."""
    draft.folder.make_folder()
    run_concurrent_requests(
        lambda name: parts[name].move_to(draft.folder / name), list(parts)
    )


def finalize_csv_parts(chunk_files: ChunkFiles, draft: Draft, header_line: str) -> None:
    """Move chunks into a draft as ordered CSV parts, or write only the header if there are none."""
    parts = [
        part
        for chunk_id in sorted(chunk_files, key=int)
        for part in chunk_files[chunk_id]
    ]
    digits = max(len(str(len(parts))), 5)
    move_part_files(
        {f"part-{index:0{digits}d}.csv": part for index, part in enumerate(parts)},
        draft,
    )
    if not parts:
        (draft.folder / "part-00000.csv").create(header_line)
    (draft.folder / "_SUCCESS").create("")
