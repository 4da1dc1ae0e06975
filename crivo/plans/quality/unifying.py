"""Normalize CSV exports of any dialect to UTF-8 with comma delimiters and LF line endings."""

import hashlib
import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    transform,
    when,
)

from crivo.errors import DataQualityError, LayoutError, MissingInputError
from crivo.functions.checks import FAULT
from crivo.operators.tables import union_by_name
from crivo.plans.csv_job import default_quarantine_path
from crivo.publication import Draft, Publication
from crivo.sources.dialects import SEPARATORS, detect_dialects
from crivo.sources.folders import Files, find_files
from crivo.sources.grammar import CsvGrammar, grammar_of
from crivo.sources.layouts import QUOTE, Dialect, Encoding
from crivo.sources.pieces import (
    REJECTED_CHUNK_ID,
    CHUNK_ID,
    CHUNK_POSITION,
    ChunkFiles,
    serialize_rejected_row,
    move_part_files,
    pop_rejected_rows,
    with_headers,
    write_chunks,
)
from crivo.sources.records import WHOLE_FILE, parse_records, record_fault
from crivo.sources.stored import write_table_draft

log = logging.getLogger(__name__)

_MALFORMED_RECORD_SCHEMA = (
    "file_name string, record_no long, reason string, content string"
)


@dataclass(frozen=True)
class NormalizedExport:
    """A raw file's detected dialect and the ordered file names of its output ``parts``."""

    file_name: str
    separator: str
    line_end: str
    parts: list[str]


def normalize_exports(
    spark: SparkSession,
    raw: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
    encoding: Encoding = "UTF-8",
) -> list[NormalizedExport]:
    """Normalize each CSV file at ``raw`` separately and overwrite the ``output`` folder.

    The files may differ in separator, line ending, byte-order mark and columns. Headers, values
    and record order are preserved; blank lines and blank files are dropped. Files keep their
    names, but large ones are split into ``<name>.part-00000.csv`` and so on, each with the header.

    Malformed records are written to a Parquet quarantine. A malformed header fails the job, as
    does any malformed record in ``strict`` mode; in both cases only the quarantine is published.
    """
    files = find_files(spark, raw)
    if not (dialects := detect_dialects(files)):
        raise MissingInputError(f"{raw} holds no CSV file with a header")
    files_by_dialect = defaultdict(list)
    for name, dialect in dialects.items():
        files_by_dialect[Dialect(dialect.separator, encoding)].append(name)
    lines_df = union_by_name(
        *(
            _build_output_lines(files.only(files_by_dialect[dialect]), dialect)
            for dialect in files_by_dialect
        )
    )

    quarantine = quarantine or default_quarantine_path(output)
    with Publication(spark) as publication:
        output_draft = publication.draft(output)
        quarantine_draft = publication.draft(quarantine)
        chunks = write_chunks(lines_df, output_draft)
        malformed_df = write_table_draft(
            pop_rejected_rows(spark, chunks, _MALFORMED_RECORD_SCHEMA), quarantine_draft
        )
        bad_records, bad_headers = malformed_df.agg(
            count("*"), count_if(col("record_no") == 0)
        ).first()
        message = f"{bad_records} records are broken, {bad_headers} of them headers; see {quarantine}"
        if bad_headers or (strict and bad_records):
            publication.commit(quarantine_draft)
            raise LayoutError(message) if bad_headers else DataQualityError(message)
        if bad_records:
            log.warning(message)
        output_names = _rename_part_files(chunks, list(dialects), output_draft)
    return [
        NormalizedExport(name, SEPARATORS[separator], line_end, output_names[name])
        for name, (separator, line_end) in sorted(dialects.items())
    ]


def _build_output_lines(files: Files, dialect: Dialect) -> DataFrame:
    """Build the input for ``write_chunks``: normalized records plus a header for each chunk."""
    grammar = grammar_of(dialect)
    is_valid = col("fault").isNull()
    chunk_id = concat_ws("_", sha2("file_name", 256), "piece")
    normalized = _to_comma_delimited(col("record"), grammar)
    lines_df = parse_records(files, dialect).select("*", record_fault())
    lines_df = lines_df.withColumns(
        {
            CHUNK_ID: when(is_valid, chunk_id).otherwise(str(REJECTED_CHUNK_ID)),
            CHUNK_POSITION: col("record_no"),
            "line": when(is_valid, normalized).otherwise(
                serialize_rejected_row(col(FAULT))
            ),
        }
    )
    is_split_start = (col("row") == 0) & (col("piece") != WHOLE_FILE)
    return with_headers(
        lines_df, is_split_start, chunk_id, _to_comma_delimited(col("header"), grammar)
    )


def _to_comma_delimited(record: Column, grammar: CsvGrammar) -> Column:
    """Convert a record to comma delimiters, keeping quoted fields and quoting others as needed."""
    separator = lit(grammar.dialect.separator)

    def quote_if_needed(field: Column) -> Column:
        escaped = replace(field, lit(QUOTE), lit(2 * QUOTE))
        needs_quotes = ~field.startswith(QUOTE) & field.rlike('[",\r\n]')
        return when(needs_quotes, concat(lit(QUOTE), escaped, lit(QUOTE))).otherwise(
            field
        )

    fields = regexp_extract_all(concat(record, separator), lit(grammar.field), 1)
    has_no_special_chars = ~replace(record, separator).rlike('[",\r\n]')
    rejoined = array_join(transform(fields, quote_if_needed), ",")
    return when(has_no_special_chars, replace(record, separator, lit(","))).otherwise(
        rejoined
    )


def _rename_part_files(
    chunks: ChunkFiles, file_names: list[str], draft: Draft
) -> dict[str, list[str]]:
    """Move the written part files into the draft, naming them after their source files."""
    chunks_by_digest = defaultdict(dict)
    for chunk_id, parts in chunks.items():
        digest, _, chunk_no = chunk_id.partition("_")
        chunks_by_digest[digest][int(chunk_no)] = parts

    output_names, moves = {}, {}
    for name in file_names:
        file_chunks = chunks_by_digest[hashlib.sha256(name.encode()).hexdigest()]
        # Every split already includes the header, so skip a large file's header-only chunk.
        parts = [
            part
            for chunk_no in sorted(file_chunks.keys() - {WHOLE_FILE} or file_chunks)
            for part in file_chunks[chunk_no]
        ]
        part_names = [f"{name}.part-{part_no:05d}.csv" for part_no in range(len(parts))]
        output_names[name] = part_names if len(parts) > 1 else [name]
        moves.update(zip(output_names[name], parts))
    if len(moves) < sum(map(len, output_names.values())):
        raise LayoutError("a raw file has the name that a part of another one needs")
    move_part_files(moves, draft)
    return output_names
