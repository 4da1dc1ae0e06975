"""Read and write UTF-8 CSV files with a header row, for raw exports and the trusted zone."""

import csv
import io
import re
from collections.abc import Iterable, Sequence
from enum import IntFlag

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    assert_true,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from crivo.errors import LayoutError, MissingInputError
from crivo.functions import dates
from crivo.functions.checks import (
    FAULT,
    Parser,
    build_fault,
    is_unparseable,
    parse_or_fail,
)
from crivo.functions.numbers import format_plain_decimal
from crivo.functions.text import is_missing
from crivo.operators.cleaning import RAW, null_missing_marks
from crivo.operators.columns import (
    column,
    map_columns,
    quote_identifier,
    require_columns,
    require_unique_names,
)
from crivo.operators.ordering import row_index_in_partition
from crivo.publication import Draft, Publication
from crivo.sources.folders import Files, find_files
from crivo.sources.grammar import CsvGrammar, grammar_of
from crivo.sources.layouts import EXPORT_DIALECT, QUOTE
from crivo.sources.pieces import (
    REJECTED_CHUNK_ID,
    CHUNK_ID,
    CHUNK_POSITION,
    serialize_rejected_row,
    finalize_csv_parts,
    pop_rejected_rows,
    with_headers,
    write_chunks,
)
from crivo.sources.records import (
    parse_records,
    fields_of,
    read_file_head,
    record_fault,
    with_fields,
)

ROW_INDEX = "ROW_INDEX"
"""DataFrame name of the index column, which has an empty header in CSV files."""

BAD_VALUE = "BAD_VALUE"
"""Fault reason for a row with a value that cannot be parsed as its declared type."""

BYTE_ORDER_MARK = "\ufeff"

_WRITING_OPTIONS = EXPORT_DIALECT.options | {
    "dateFormat": dates.DATE_FORMAT,
    "timestampNTZFormat": dates.TIMESTAMP_FORMAT,
}

FILE_NAME, RECORD_NO = "_FILE_NAME", "_RECORD_NO"
"""Metadata columns holding each row's source file and record number."""


def read_csv_text(
    spark: SparkSession, path: str, *, numbered: bool = False, keep_broken: bool = False
) -> DataFrame:
    """Read a CSV file or directory with all columns as strings and empty fields as null.

    Quoted commas, quotes and line breaks are preserved, including in the header. Lines may end in
    LF, CRLF or CR. All non-blank files must have the same header.

    A malformed record (unclosed quote, invalid UTF-8 or wrong field count) fails the job or, with
    ``keep_broken``, becomes a row of nulls with a ``FAULT``. With ``numbered``, ``ROW_INDEX`` holds
    each row's zero-based position across all files. Files are ordered by name length and then by
    name, so ``part-9`` precedes ``part-10``.
    """
    df = read_csv_records(spark, path, numbered)
    if not keep_broken:
        message_args = RECORD_NO, FILE_NAME, f"{FAULT}.reason"
        error_message = format_string("record %d of %s is MALFORMED: %s", *message_args)
        df = df.where(assert_true(col(FAULT).isNull(), error_message).isNull()).drop(
            FAULT
        )
    return df.drop(FILE_NAME, RECORD_NO, CHUNK_ID)


def read_export(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read like ``read_csv_text``, keeping malformed records and, if ``numbered``, ``CHUNK_ID``.

    Numbered rows can be written in order without a sort, provided they are not shuffled.
    """
    return read_csv_records(spark, path, numbered).drop(FILE_NAME, RECORD_NO)


def read_csv_records(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read CSV records as ``FILE_NAME``, ``RECORD_NO``, one column per field, and ``FAULT``.

    If ``numbered``, ``CHUNK_ID`` and ``ROW_INDEX`` precede the data columns.
    """
    files = find_files(spark, path)
    grammar = grammar_of(EXPORT_DIALECT)
    header_line = _read_first_header(files, grammar)
    header = grammar.values_of(header_line)
    record = col("record")
    metadata_cols = {FILE_NAME: col("file_name"), RECORD_NO: col("record_no")}
    if numbered:
        metadata_cols |= {
            CHUNK_ID: col("rows_before"),
            ROW_INDEX: col("rows_before") + col("row"),
        }
    names = [*metadata_cols, *(name or ROW_INDEX for name in header), FAULT]
    require_unique_names(names)

    actual, expected = (
        fields_of(text, len(header), EXPORT_DIALECT)
        for text in (record, lit(header_line))
    )
    header_matches = (
        (col("header_fields") == len(header))
        & col("fault").isNull()
        & (actual == expected)
    )
    error_message = concat(lit(f"the header is not {header} in "), "file_name")
    header_check = assert_true((record == "") | header_matches, error_message)
    is_data = when(col("record_no") == 0, header_check.isNotNull()).otherwise(True)
    records_df = parse_records(files, EXPORT_DIALECT, numbered).where(is_data)
    fields = [f"field_{i}" for i in range(len(header))]
    df = with_fields(records_df, fields, EXPORT_DIALECT)
    return df.select(*metadata_cols.values(), *fields, record_fault()).toDF(*names)


def _read_first_header(files: Files, grammar: CsvGrammar) -> str:
    """Return the header record of the first file that has one."""
    for entry in files.entries:
        file = files.folder / entry.name
        try:
            header = read_file_head(file, grammar).stored_header.decode()
        except UnicodeDecodeError as error:
            raise LayoutError(f"the header of {file} is not UTF-8") from error
        if not re.match(grammar.sound, header):
            raise LayoutError(f"the header of {file} has an unclosed quote")
        if header:
            return header
    raise MissingInputError(f"{files.folder} holds no CSV file with a header")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    parse_dates: bool = True,
    numbered: bool = False,
    keep_broken: bool = False,
) -> DataFrame:
    """Read like ``read_csv_text`` and cast to ``schema``, whose names must match the header.

    A record is malformed if any value cannot be parsed as its declared type. Dates and timestamps
    are parsed day-first, or left as strings if ``parse_dates`` is false.
    """
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = read_csv_text(spark, path, numbered=numbered, keep_broken=keep_broken)
    header = df.drop(FAULT).columns[numbered:]
    if header != expected_schema.names:
        raise LayoutError(
            f"{path} has the header {header}, not {expected_schema.names}"
        )
    unparsed_types = (
        StringType,
        *(() if parse_dates else (DateType, TimestampNTZType)),
    )
    fields = [
        field
        for field in expected_schema
        if not isinstance(field.dataType, unparsed_types)
    ]
    if not keep_broken:
        return _cast_columns(df, fields)
    parsers = {field.name: _parser_for(field.dataType) for field in fields}
    record = to_csv(struct(*map(column, header)), EXPORT_DIALECT.options)
    parse_faults = (
        when(is_unparseable(column(name), parse), build_fault(BAD_VALUE, record, name))
        for name, parse in parsers.items()
    )
    parsed_cols = {name: parse(column(name)) for name, parse in parsers.items()}
    return df.withColumns({**parsed_cols, FAULT: coalesce(FAULT, *parse_faults)})


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with an inferred schema. Missing-value markers become null."""
    df = read_csv_text(spark, path)
    return null_missing_marks(_cast_columns(df, infer_schema(df)))


class _ValueKind(IntFlag):
    BOOLEAN = 1
    INTEGER = 2
    FRACTION = 4
    TEXT = 8


_SPARK_TYPE_BY_KINDS = {
    _ValueKind(0): DoubleType(),
    _ValueKind.BOOLEAN: BooleanType(),
    _ValueKind.INTEGER: LongType(),
    _ValueKind.FRACTION: DoubleType(),
    _ValueKind.INTEGER | _ValueKind.FRACTION: DoubleType(),
}
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type (boolean, bigint, double or string) for each column.

    Unlike Spark's inference, this ignores missing-value markers and leaves timestamps as strings.
    Integers that overflow a bigint also stay strings, since a double would lose precision. Only
    ``TRUE`` and ``FALSE`` are booleans, and a column with no values is inferred as double.
    """

    def classify_value(text: Column) -> Column:
        is_integer = text.rlike(_INTEGER_PATTERN)
        return (
            when(is_missing(text), 0)
            .when(
                is_integer & text.try_cast("bigint").isNotNull(),
                _ValueKind.INTEGER.value,
            )
            .when(~is_integer & text.rlike(_NUMBER_PATTERN), _ValueKind.FRACTION.value)
            .when(text.isin("TRUE", "FALSE"), _ValueKind.BOOLEAN.value)
            .otherwise(_ValueKind.TEXT.value)
        )

    kinds_per_column = df.agg(
        *(bit_or(classify_value(column(name))) for name in df.columns)
    ).first()
    types = (
        _SPARK_TYPE_BY_KINDS.get(kinds or 0, StringType()) for kinds in kinds_per_column
    )
    return StructType(list(map(StructField, df.columns, types)))


def _cast_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    return df.withColumns(
        {
            field.name: parse_or_fail(column(field.name), _parser_for(field.dataType))
            for field in fields
            if not isinstance(field.dataType, StringType)
        }
    )


def _parser_for(data_type: DataType) -> Parser:
    if isinstance(data_type, DateType):
        return dates.day_first_date
    if isinstance(data_type, TimestampNTZType):
        return dates.day_first_timestamp
    return lambda text: text.try_cast(data_type)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    order_by: str | None = None,
    index: str | None = None,
    byte_order_mark: bool = False,
    rows_per_file: int | None = None,
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with ``df`` as CSV, leaving existing output intact on failure.

    Args:
        df: Rows to write. Nulls are written as empty fields, booleans as ``TRUE`` and ``FALSE``,
            doubles as plain decimals without an exponent, and dates day-first.
        path: Output directory. Each part file has a header, and the parts preserve row order.
        order_by: Column to sort by.
        index: Column to sort by and write first, under an empty header. No sort is needed if the
            rows have a ``CHUNK_ID``, as those from ``read_export`` do.
        byte_order_mark: Start each file with a BOM so that spreadsheets detect UTF-8.
        rows_per_file: Maximum number of rows per part file when writing a directory.
        single_file: Write ``path`` as one file. This uses a single task, so it only suits small
            tables. Row order is guaranteed only with ``order_by`` or ``index``.
    """
    with Publication(df.sparkSession) as publication:
        draft = publication.draft(path, single_file)
        write_csv_draft(df, draft, order_by, index, byte_order_mark, rows_per_file)


def write_csv_draft(
    df: DataFrame,
    draft: Draft,
    order_by: str | None = None,
    index: str | None = None,
    byte_order_mark: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Write like ``write_csv``, but to a draft that can be committed together with others."""
    require_columns(df, filter(None, [order_by, index]))
    rows_per_file = 0 if draft.single_file else rows_per_file or 0
    df = df.drop(CHUNK_ID) if order_by or not index else df
    df = _order_for_write(df, order_by or index, draft)
    output_df = _select_output_columns(df, index)
    bom = BYTE_ORDER_MARK * byte_order_mark
    first_col, *other_cols = output_df.columns
    renamed_df = output_df.toDF(bom + first_col, *other_cols)
    output_dir = str(draft.folder)
    options = {**_WRITING_OPTIONS, "header": True, "maxRecordsPerFile": rows_per_file}
    if CHUNK_ID in other_cols:
        chunks = write_chunks(
            renamed_df.withColumn(CHUNK_POSITION, renamed_df[0]),
            draft,
            "csv",
            **options,
        )
        finalize_csv_parts(
            chunks, draft, _format_header_line(renamed_df.drop(CHUNK_ID).columns)
        )
    elif bom and _format_header_line([first_col, ""]).startswith(QUOTE):
        lines_df = _to_lines_with_bom(output_df, rows_per_file)
        lines_df.write.save(output_dir, "text", maxRecordsPerFile=rows_per_file)
        draft.folder.change_endings(".txt", ".csv")
    else:
        renamed_df.write.save(output_dir, "csv", **options)


def write_validated_csv_draft(
    validated_df: DataFrame, draft: Draft, observation: Observation
) -> DataFrame:
    """Write the valid rows from ``clean_and_validate`` as CSV and return the rejected rows.

    Both come from a single pass: the write tasks stage rejected rows, with their raw values and
    ``FAULT``, in the draft's scratch directory, so they are readable only until the draft is
    committed. If present, ``ROW_INDEX`` is written first, under an empty header, and determines the
    order of the part files. The same pass records the ``rows`` (total) and ``rejected`` counts in
    ``observation``.
    """
    index = ROW_INDEX if ROW_INDEX in validated_df.columns else None
    validated_df = _order_for_write(validated_df, index, draft)
    if CHUNK_ID in validated_df.columns:
        validated_df = validated_df.withColumn(CHUNK_POSITION, col(RAW)[ROW_INDEX])
    else:
        row_id = monotonically_increasing_id()
        validated_df = validated_df.withColumns(
            {CHUNK_ID: row_id - row_index_in_partition(), CHUNK_POSITION: row_id}
        )

    output_df = _select_output_columns(validated_df, index)
    data_cols = [
        name
        for name in output_df.columns
        if name not in (RAW, FAULT, CHUNK_ID, CHUNK_POSITION)
    ]
    is_valid = col(FAULT).isNull()
    chunk_start = col("start")
    csv_line = to_csv(struct(*map(column, data_cols)), _WRITING_OPTIONS)
    line = when(is_valid, csv_line).otherwise(
        serialize_rejected_row(struct(RAW, FAULT))
    )
    chunk_id = when(is_valid, col(CHUNK_ID)).otherwise(REJECTED_CHUNK_ID)
    lines_df = output_df.select(CHUNK_ID, chunk_id, CHUNK_POSITION, line).toDF(
        "start", CHUNK_ID, CHUNK_POSITION, "line"
    )
    rejected_count = count_if(col(CHUNK_ID) == REJECTED_CHUNK_ID).alias("rejected")
    lines_df = lines_df.observe(observation, count("*").alias("rows"), rejected_count)
    header = _format_header_line(data_cols)
    with_headers_df = with_headers(
        lines_df, col(CHUNK_POSITION) == chunk_start, chunk_start, lit(header[:-1])
    )
    chunks = write_chunks(with_headers_df, draft)
    rejected_schema = output_df.select(RAW, FAULT).schema
    rejected_df = pop_rejected_rows(validated_df.sparkSession, chunks, rejected_schema)
    finalize_csv_parts(chunks, draft, header)
    return rejected_df.select(f"{RAW}.*", FAULT)


def _order_for_write(df: DataFrame, sort_col: str | None, draft: Draft) -> DataFrame:
    """Sort by ``sort_col``, if given, and repartition to one partition for single-file output.

    For directory output, the sort is skipped if the rows already have a ``CHUNK_ID``.
    """
    if draft.single_file:
        df = df.drop(CHUNK_ID).repartition(1)
        return df.sortWithinPartitions(column(sort_col)) if sort_col else df
    return (
        df.orderBy(column(sort_col)) if sort_col and CHUNK_ID not in df.columns else df
    )


def _select_output_columns(df: DataFrame, index: str | None) -> DataFrame:
    def columns_of_type(data_type: DataType) -> list[str]:
        return [field.name for field in df.schema if field.dataType == data_type]

    boolean_cols = columns_of_type(BooleanType())
    double_cols = columns_of_type(DoubleType())
    df = map_columns(
        df, lambda flag: when(flag, "TRUE").when(~flag, "FALSE"), boolean_cols
    )
    df = df.withColumns(
        {name: format_plain_decimal(quote_identifier(name)) for name in double_cols}
    )
    if index is None:
        return df
    other_cols = [name for name in df.columns if name != index]
    return df.select(*map(column, [index, *other_cols])).toDF("", *other_cols)


def _format_header_line(names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(names)
    return buffer.getvalue()


def _to_lines_with_bom(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Serialize rows to CSV lines, prepending the BOM and header to each file's first line.

    Needed when the first column name is quoted, because Spark would put the BOM inside the quotes.
    """
    header = BYTE_ORDER_MARK + _format_header_line(df.columns)
    if df.isEmpty():
        return df.sparkSession.range(0, 1, numPartitions=1).select(lit(header[:-1]))
    index_in_file = (
        row_index_in_partition() % rows_per_file
        if rows_per_file
        else row_index_in_partition()
    )
    line = to_csv(struct("*"), _WRITING_OPTIONS)
    return df.select(concat(when(index_in_file == 0, header).otherwise(""), line))
