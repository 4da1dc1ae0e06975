"""Parse delimited files into records and flag the malformed ones.

``grammar`` defines the record syntax. File size affects only the execution plan, never the result:
a small file is parsed in the task that reads it, and a large one as described in ``splits``.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    from_csv,
    is_valid_utf8,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from crivo.concurrency import run_concurrent_requests
from crivo.errors import LayoutError
from crivo.functions.checks import FAULT, build_fault
from crivo.functions.text import is_ascii
from crivo.operators.tables import union_by_name
from crivo.sources.folders import CSV_GLOB, Files, file_sort_keys, find_files
from crivo.sources.grammar import (
    BYTE_PRESERVING_ENCODING,
    CsvGrammar,
    FileHead,
    swap_cr_lf,
    grammar_of,
    is_filled,
)
from crivo.sources.layouts import QUOTE, Dialect
from crivo.sources.splits import (
    FILE_COLUMNS,
    RecordChunks,
    broadcast_if_small,
    parse_split_files,
)
from crivo.storage import Location

SMALL_FILE_BYTES = 16 << 20

OPEN_QUOTE = "OPEN_QUOTE"
BAD_BYTE = "BAD_BYTE"
OTHER_WIDTH = "OTHER_WIDTH"

WHOLE_FILE = -1
"""Chunk ID (``piece``) of a file parsed in a single task, or of the head of a larger file."""

# Successively larger read sizes to try when looking for the end of a file's header.
_HEAD_BYTES = (1 << 13, 1 << 18, 1 << 25)
_PIECE = ["file_name", "piece"]

ColumnSteps = Sequence[dict[str, Column]]


def read_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    only: Sequence[str] | None = None,
    pattern: str = CSV_GLOB,
    preamble: bool = False,
) -> DataFrame:
    """Read records from the files at ``path`` matching ``pattern``, limited to ``only`` if given.

    The columns are ``file_name``, the file's ``header_fields``, ``record_no``, ``record`` and
    ``fault``. The header is record 0, and ``preamble`` lines, if requested, have negative numbers.
    Without a preamble, the header is the first non-blank record. Later blank lines count as records
    but are not returned. A file that ends before its header, including a zero-byte file, has a
    blank header.

    The fault is null or the first that applies of ``OPEN_QUOTE``, ``BAD_BYTE`` (the record is then
    decoded as Latin-1) and ``OTHER_WIDTH`` (the field count differs from the dialect's or, if the
    dialect defines none, from the header's).
    """
    files = find_files(spark, path, pattern)
    records_df = parse_records(files if only is None else files.only(only), dialect)
    filtered_df = records_df if preamble else records_df.where(col("record_no") >= 0)
    return filtered_df.select(
        "file_name", "header_fields", "record_no", "record", "fault"
    )


def parse_records(files: Files, dialect: Dialect, numbered: bool = False) -> DataFrame:
    """Return the ``read_records`` columns plus ``line_end``, ``header`` and each record's position.

    ``piece`` identifies a chunk, a contiguous part of a file whose records belong to one task, and
    ``row`` is the zero-based index of a data record in that chunk. If ``numbered``, ``rows_before``
    is the number of rows preceding the chunk across all files. This needs one count per chunk and
    no sort of the records.
    """
    grammar = grammar_of(dialect)
    heads = _read_heads_separately(files, grammar)
    whole_file_chunks = _parse_whole_files(
        _read_heads_and_bodies(files, heads, grammar), grammar, len(files.entries)
    )
    large_files = files.where(lambda entry: entry.size > SMALL_FILE_BYTES)
    split_chunks = (
        parse_split_files(large_files, heads, grammar) if large_files.entries else []
    )
    if numbered:
        records_df = _assign_record_numbers([whole_file_chunks, *split_chunks])
    elif split_chunks:
        records_df = whole_file_chunks.records.unionByName(
            _assign_record_numbers(split_chunks).drop("rows_before")
        )
    else:
        records_df = whole_file_chunks.records
    return _apply_steps(records_df, _validation_steps(grammar))


def read_headers(files: Files, dialect: Dialect) -> DataFrame:
    """Return the ``file_name``, ``line_end`` and undecoded ``header`` of each file."""
    grammar = grammar_of(dialect)
    files_df = _read_heads_and_bodies(
        files, _read_heads_separately(files, grammar), grammar
    )
    return files_df.select("file_name", "line_end", "header")


def read_file_head(file: Location, grammar: CsvGrammar) -> FileHead:
    """Read a file's head, fetching larger prefixes until the end of the header is unambiguous."""
    for limit in _HEAD_BYTES:
        prefix = file.read_bytes(limit)
        text = prefix.removeprefix(BOM_UTF8).decode(BYTE_PRESERVING_ENCODING)
        head = grammar.head_of(text)
        remainder = text[len(head.text) :].rstrip('"\r\n')
        has_open_quote = not grammar.dialect.preamble_lines and QUOTE in head.header
        has_open_quote = has_open_quote and re.match(
            grammar.ends_in_quotes, head.header
        )
        is_unambiguous = not has_open_quote or re.match(
            grammar.has_lone_quote, remainder
        )
        if len(prefix) < limit or (remainder and is_unambiguous):
            return head
    raise LayoutError(f"the header of {file} does not end in its first {limit} bytes")


def with_fields(
    records_df: DataFrame,
    names: Sequence[str],
    dialect: Dialect,
    unless: Column | None = None,
) -> DataFrame:
    """Append the fields of each valid record as strings, named by position. Empty fields are null.

    All fields of a malformed data record are null, so that no value lands in the wrong column.
    Records matching ``unless`` are not parsed, and their fields are null too.
    """
    parsable_record = when(
        col("fault").isNull() | (col("record_no") == 0), col("record")
    )
    if unless is not None:
        parsable_record = when(~unless, parsable_record)
    parsed_df = records_df.withColumn(
        "_fields", fields_of(parsable_record, len(names), dialect)
    )
    return (
        parsed_df.selectExpr("*", "_fields.*")
        .drop("_fields")
        .toDF(*records_df.columns, *names)
    )


def fields_of(record: Column, count: int, dialect: Dialect) -> Column:
    """Parse the first ``count`` fields of a record into a struct."""
    schema = ", ".join(f"field_{index} string" for index in range(count))
    return from_csv(record, schema, dialect.options)


@cache
def record_fault() -> Column:
    """Build a record's ``FAULT`` column, including its content and source location."""
    reason = col("fault")
    location = (col("file_name"), col("record_no"))
    return when(
        reason.isNotNull(), build_fault(reason, col("record"), None, *location)
    ).alias(FAULT)


def _read_heads_separately(files: Files, grammar: CsvGrammar) -> dict[str, FileHead]:
    """Read the heads of large and zero-byte files, which no task reads in full."""
    names = [
        entry.name for entry in files.entries if not 0 < entry.size <= SMALL_FILE_BYTES
    ]
    return dict(
        zip(
            names,
            run_concurrent_requests(
                lambda name: read_file_head(files.folder / name, grammar), names
            ),
        )
    )


def _read_heads_and_bodies(
    files: Files, heads: Mapping[str, FileHead], grammar: CsvGrammar
) -> DataFrame:
    """Return each file's ``FILE_COLUMNS``, ``head`` and, unless it is in ``heads``, ``body``."""
    decode_steps, split_steps = _head_body_split_steps(grammar)
    small_files = files.where(lambda entry: entry.name not in heads)
    texts_df = _apply_steps(small_files.contents(), decode_steps)
    if heads:
        head_rows = [(name, head.text, head.line_end) for name, head in heads.items()]
        heads_table = pa.table(
            list(map(list, zip(*head_rows))), ["file_name", "text", "line_end"]
        )
        texts_df = texts_df.select(heads_table.column_names).union(
            files.spark.createDataFrame(heads_table)
        )
    return _apply_steps(texts_df, split_steps)


@cache
def _head_body_split_steps(grammar: CsvGrammar) -> tuple[ColumnSteps, ColumnSteps]:
    content, text = col("content"), col("text")
    has_bom = substring(content, 1, len(BOM_UTF8)) == lit(BOM_UTF8)
    without_bom = when(has_bom, substr(content, lit(len(BOM_UTF8) + 1))).otherwise(
        content
    )
    decode_steps = (
        {"text": decode(without_bom, BYTE_PRESERVING_ENCODING)},
        {"line_end": grammar.line_end(text)},
        {"text": concat(swap_cr_lf(text, col("line_end")), lit(grammar.padding))},
    )
    header = regexp_extract("head", grammar.head, 1)
    derived_columns = {
        "header": header,
        "header_fields": grammar.field_count(header),
        "body": substr(text, length("head") + 1),
        "piece": lit(WHOLE_FILE),
    }
    return decode_steps, (
        {"head": regexp_extract(text, grammar.head, 0)},
        derived_columns,
    )


def _parse_whole_files(
    files_df: DataFrame, grammar: CsvGrammar, count: int
) -> RecordChunks:
    exploded_records, row_count = _explode_file_records(grammar)
    row_index = expr(f"place - {grammar.dialect.preamble_lines + 1} AS row")
    records_df = files_df.select("*", exploded_records).select(
        *FILE_COLUMNS, "piece", "one.*", row_index
    )
    return RecordChunks(
        records_df,
        files_df.select("file_name", "piece", lit(0).alias("records"), row_count),
        count,
    )


@cache
def _explode_file_records(grammar: CsvGrammar) -> tuple[Column, Column]:
    """Return a generator of a file's records and their positions, and its data row count."""
    preamble_lines = grammar.dialect.preamble_lines
    body_records = grammar.body_records

    def with_record_no(record: Column, index: Column) -> Column:
        return struct(
            record.alias("record"), (index - preamble_lines).alias("record_no")
        )

    head_records = F.slice(split("head", "\n"), 1, preamble_lines), array("header")
    all_records = transform(concat(*head_records, body_records), with_record_no)
    filtered_records = F.filter(
        all_records, lambda x: (x["record_no"] <= 0) | is_filled(x["record"])
    )
    return posexplode(filtered_records).alias("place", "one"), size(
        F.filter(body_records, is_filled)
    ).alias("rows")


def _assign_record_numbers(chunks: Sequence[RecordChunks]) -> DataFrame:
    """Number the records within each file, and add each chunk's ``rows_before`` offset.

    The cumulative sums run over just one row per file or split, and Spark already holds a list of
    those.
    """

    def cumulative_offset(name: str, partition_key: Column) -> Column:
        window = Window.partitionBy(partition_key).orderBy(*file_sort_keys(*_PIECE))
        return (F.sum(name).over(window) - col(name)).alias(f"{name}_before")

    record_dfs, size_dfs, chunk_counts = zip(*chunks)
    offsets = cumulative_offset("records", col("file_name")), cumulative_offset(
        "rows", col("rows") >= 0
    )
    offsets_df = broadcast_if_small(
        union_by_name(*size_dfs).select(*_PIECE, *offsets), sum(chunk_counts)
    )
    joined_df = union_by_name(*record_dfs).join(offsets_df, _PIECE, "left")
    record_no = col("records_before") + col("record_no")
    return joined_df.withColumn("record_no", record_no).drop("records_before")


@cache
def _validation_steps(grammar: CsvGrammar) -> ColumnSteps:
    """Return steps that strip the CR of a CRLF line ending, add ``fault`` and decode the text."""

    def to_source_encoding(text: Column) -> Column:
        stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
            text
        )
        if grammar.dialect.encoding == BYTE_PRESERVING_ENCODING:
            return stripped
        return when(is_ascii(text), stripped).otherwise(
            encode(stripped, BYTE_PRESERVING_ENCODING).cast("string")
        )

    def decode_text(text: Column) -> Column:
        decoded = coalesce(
            try_validate_utf8(text),
            decode(text.cast("binary"), BYTE_PRESERVING_ENCODING),
        )
        return swap_cr_lf(decoded, col("line_end"))

    text_columns = ("header", "record")
    record = col("record")
    reason = (
        when(col("record_no") < 0, None)
        .when(record.contains(QUOTE) & ~record.rlike(grammar.sound), OPEN_QUOTE)
        .when(~is_valid_utf8(record), BAD_BYTE)
        .when(grammar.field_count(record) != grammar.width, OTHER_WIDTH)
    )
    record_no_cast = {"record_no": col("record_no").cast("long")}
    return (
        {name: to_source_encoding(col(name)) for name in text_columns},
        # A generator stops Spark from inlining the checks into every filter on their result.
        {"fault": explode(array(reason))},
        {name: decode_text(col(name)) for name in text_columns} | record_no_cast,
    )


def _apply_steps(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    for columns in steps:
        df = df.withColumns(columns)
    return df
