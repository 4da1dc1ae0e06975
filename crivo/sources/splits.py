"""Parse records from files that are too large for a single task.

A task reading a split cannot tell how many records precede it, or whether it starts inside a quoted
field. The first pass therefore aggregates each block of lines into a few statistics, and shuffles
only those to determine both. In the second pass, *plain* splits, where every line is a record, are
numbered without a shuffle. Only the lines of the remaining splits are shuffled, once, and are then
parsed in groups the same way as small files.
"""

import math
from codecs import BOM_UTF8
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    desc,
    expr,
    floor,
    is_valid_utf8,
    last,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from crivo.functions.text import is_ascii
from crivo.operators.ordering import row_index_in_partition
from crivo.scratch import stage
from crivo.session import clone_session
from crivo.sources.folders import Files
from crivo.sources.grammar import (
    BYTE_PRESERVING_ENCODING,
    CR,
    CsvGrammar,
    FileHead,
    swap_cr_lf,
    is_filled,
)
from crivo.sources.layouts import QUOTE

BLOCK_LINES = 4096
MAX_BROADCAST_BYTES = 256 << 20

FILE_COLUMNS = ("file_name", "line_end", "header", "header_fields")

_MIN_SPLIT_BYTES = 4 << 20
_BYTES_PER_ENTRY = 200
_SPLIT = ["file_no", "split"]


class RecordChunks(NamedTuple):
    """Undecoded records in *chunks* (whole files or splits) that each belong to a single task.

    Attributes:
        records: ``FILE_COLUMNS``, the chunk ID ``piece``, ``record``, and its ``record_no`` and
            ``row`` within the chunk. Blank lines are omitted, and only ``record_no`` counts them.
        sizes: the counts of data ``records`` and ``rows`` per ``file_name`` and ``piece``.
        pieces: an upper bound on the number of chunks.
    """

    records: DataFrame
    sizes: DataFrame
    pieces: int


def broadcast_if_small(df: DataFrame, entries: int, text_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if the size estimated from the entry count and text bytes allows it."""
    is_small = entries * _BYTES_PER_ENTRY + text_bytes <= MAX_BROADCAST_BYTES
    return broadcast(df) if is_small else df


def parse_split_files(
    files: Files, heads: Mapping[str, FileHead], grammar: CsvGrammar
) -> list[RecordChunks]:
    """Parse file bodies, returning one ``RecordChunks`` per split type (plain or multiline)."""
    scanner = _SplitScanner(files, heads, grammar)
    splits_df = stage(
        _summarize_splits(
            _resolve_quote_state(_summarize_blocks(scanner.lines(files), grammar))
        )
    )
    split_types_df = splits_df.groupBy("is_plain").agg(
        collect_set("file_no"), F.count("*"), F.sum(F.size("seams"))
    )
    chunks = []
    for is_plain, file_numbers, count, continuation_count in split_types_df.collect():
        group_df = splits_df.where(col("is_plain") == is_plain)
        group_files = files.only(
            [files.entries[file_no].name for file_no in file_numbers]
        )
        lines = scanner.lines(group_files).join(
            broadcast_if_small(group_df, count + continuation_count), _SPLIT
        )
        records_df, sizes_df = (
            _parse_plain_splits(lines, group_df)
            if is_plain
            else _parse_multiline_splits(lines, count, grammar)
        )
        record_columns = "piece", "record", (col("place") + 1).alias("record_no"), "row"
        records_df = records_df.join(scanner.heads, "file_no").select(
            *FILE_COLUMNS, *record_columns
        )
        sizes_df = sizes_df.join(scanner.heads, "file_no").select(
            "file_name", "piece", "records", "rows"
        )
        chunks.append(RecordChunks(records_df, sizes_df, count))
    return chunks


class _SplitScanner:
    """Reads files in deterministic, sequentially numbered splits, with one task per split.

    Spark sizes splits by the number of cores currently available. A scan uses the settings of the
    session that created it, so these scans come from a session with a fixed split size.
    """

    def __init__(
        self, files: Files, heads: Mapping[str, FileHead], grammar: CsvGrammar
    ) -> None:
        head_bytes = [len(heads[entry.name].text) for entry in files.entries]
        # The first split must hold the entire head plus a byte-order mark.
        self._size = max(_compute_split_size(files), max(head_bytes) + len(BOM_UTF8))
        self._session = _session_with_split_size(files.spark, self._size)
        self._line_ends = {name: head.line_end for name, head in heads.items()}
        split_counts = (math.ceil(entry.size / self._size) for entry in files.entries)
        split_offsets = accumulate(split_counts, initial=0)
        file_metadata = [
            {
                "file_no": file_no,
                "file_name": entry.name,
                "stored_name": (files.folder / entry.name).url_path.rpartition("/")[2],
                "first_split": first_split,
                "line_end": heads[entry.name].line_end,
                "header": heads[entry.name].header,
                "head_lines": heads[entry.name].text.count("\n"),
            }
            for file_no, (entry, first_split) in enumerate(
                zip(files.entries, split_offsets)
            )
        ]
        metadata_df = files.spark.createDataFrame(pa.Table.from_pylist(file_metadata))
        metadata_df = metadata_df.withColumn(
            "header_fields", grammar.field_count(col("header"))
        )
        self.heads = broadcast_if_small(
            metadata_df, len(file_metadata), sum(head_bytes)
        )

    def lines(self, files: Files) -> DataFrame:
        """Read each ``line`` with its ``file_no``, ``header_fields``, ``split`` and ``place``."""
        # A union inherits the session of its first DataFrame, which here is the caller's.
        scanned_df = files.spark.sql(
            "SELECT '' stored_name, 0L start, 0L place, '' line WHERE false"
        )
        value = col("value")
        decoded = decode(value.cast("binary"), BYTE_PRESERVING_ENCODING)
        line = when(is_ascii(value) & is_valid_utf8(value), value).otherwise(decoded)
        for has_cr, separator in ((False, "\n"), (True, "\r")):
            matching_files = files.where(
                lambda entry: (self._line_ends[entry.name] == CR) == has_cr
            )
            if matching_files.entries:
                text_df = self._session.read.text(
                    matching_files.paths(), lineSep=separator
                )
                split_columns = "_metadata.file_name", "_metadata.file_block_start"
                scanned_df = scanned_df.union(
                    text_df.select(*split_columns, row_index_in_partition(), line)
                )
        lines_to_skip = when(col("start") == 0, col("head_lines")).otherwise(0)
        lines = scanned_df.join(self.heads, "stored_name").select(
            "file_no",
            expr(f"int(first_split + start div {self._size}) AS split"),
            "header_fields",
            (col("place") - lines_to_skip).alias("place"),
            swap_cr_lf(col("line"), col("line_end")).alias("line"),
        )
        return lines.where(col("place") >= 0)


def _compute_split_size(files: Files) -> int:
    """Size splits as Spark currently would: enough for all cores, up to ``maxPartitionBytes``."""
    spark = files.spark
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    bytes_per_core = (
        sum(entry.size for entry in files.entries)
        // spark.sparkContext.defaultParallelism
    )
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return min(
        java_utils.byteStringAsBytes(max_partition_bytes),
        max(bytes_per_core + 1, _MIN_SPLIT_BYTES),
    )


def _session_with_split_size(spark: SparkSession, size: int) -> SparkSession:
    settings = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": size,
    }
    session = clone_session(spark, settings)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _summarize_blocks(lines: DataFrame, grammar: CsvGrammar) -> DataFrame:
    """Aggregate each block's line statistics and its effect on the quote state.

    Only a line with a lone quote (``decides``) can change the state. A quote is open after that
    line if it ``opens`` one by itself or, when it ``closes`` an earlier one, if it ``reopens``
    another. A line therefore preserves the state, *sets* it unconditionally, or *flips* it. Flips
    are rare, and are the only lines collected individually.
    """
    line, position = col("line"), col("place")
    has_lone_quote, opens, closes, reopens = map(
        col, ["decides", "opens", "closes", "reopens"]
    )
    quote_prefixed = concat(lit(QUOTE), line)
    quote_suffixed = concat(line, lit(QUOTE))
    flagged_df = (
        lines.withColumn(
            "decides", line.contains(QUOTE) & line.rlike(grammar.has_lone_quote)
        )
        .withColumn("opens", has_lone_quote & line.rlike(grammar.ends_in_quotes))
        .withColumn("closes", has_lone_quote & line.rlike(grammar.closes_quote))
        .withColumn("reopens", closes & quote_prefixed.rlike(grammar.ends_in_quotes))
    )
    width = grammar.width
    # Each entry pairs a per-line value with the aggregate that merges lines or partial results.
    aggregations = {
        "lines": (lit(1), F.sum),
        "filled": (is_filled(line).cast("int"), F.sum),
        "last_filled": (when(is_filled(line), position), F.max),
        "fitting": (
            (~has_lone_quote & (grammar.field_count(line) == width)).cast("int"),
            F.sum,
        ),
        "any_opens": (opens, F.max),
        "way_out": (
            when(has_lone_quote & ~reopens, position + closes.cast("int")),
            F.min,
        ),
        "first": (when(has_lone_quote, position), F.min),
        "first_closes": (closes, lambda name: min_by(name, "first")),
        "last": (when(has_lone_quote, position), F.max),
        "last_set": (
            when(has_lone_quote & (~closes | (opens == reopens)), position),
            F.max,
        ),
        "set_to": (opens, lambda name: max_by(name, "last_set")),
        "fields_before": (
            when(opens & ~closes, grammar.field_count(quote_suffixed)),
            lambda name: max_by(name, "last"),
        ),
        "fields_after": (
            when(closes & ~reopens & ~opens, grammar.field_count(quote_prefixed) - 1),
            lambda name: min_by(name, "first"),
        ),
    }
    block_keys = [*_SPLIT, "block", "width"]
    line_stats_df = flagged_df.select(
        *_SPLIT,
        floor(position / BLOCK_LINES).alias("block"),
        width.alias("width"),
        when(opens & closes & ~reopens, position).alias("flip"),
        *(value.alias(name) for name, (value, _) in aggregations.items()),
    )
    agg_exprs = [
        agg_func(name).alias(name) for name, (_, agg_func) in aggregations.items()
    ]
    by_flip_df = line_stats_df.groupBy(*block_keys, "flip").agg(*agg_exprs)
    return by_flip_df.groupBy(block_keys).agg(
        *agg_exprs, collect_list("flip").alias("flips")
    )


def _resolve_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Add ``begins_inside``, which flags blocks that start in the middle of a record."""
    file_window = Window.partitionBy("file_no").orderBy("split", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("file_no").orderBy(desc("split"), desc("block"))
    has_lone_quote = col("first").isNotNull()
    flipped = col("flipped")
    set_to = col("set_to")

    # The quote state is the last value set, toggled once for each flip since then.
    flip_count = F.size(
        F.filter("flips", lambda position: position > coalesce("last_set", lit(-1)))
    )
    last_set = when(col("last_set").isNotNull(), set_to != flipped)
    was_open = (
        last(last_set, ignorenulls=True).over(preceding_window).eqNullSafe(True)
        != flipped
    )
    boundary_stats = when(
        has_lone_quote, struct("first_closes", "fields_before", "fields_after")
    )
    blocks_df = blocks_df.withColumn(
        "flipped", count_if(flip_count % 2 == 1).over(preceding_window) % 2 == 1
    )
    blocks_df = blocks_df.withColumns(
        {
            "was_open": was_open,
            "stretch": count_if(has_lone_quote).over(preceding_window),
            "behind": last(boundary_stats, ignorenulls=True).over(preceding_window),
            "ahead": last(boundary_stats, ignorenulls=True).over(reverse_window),
        }
    )

    # If the statistics prove that a multiline record would be split back into lines, those lines
    # need not be colocated. This keeps two stray quotes gigabytes apart from skewing one task.
    span_window = Window.partitionBy("file_no", "stretch")
    valid_line_count = F.sum(when(~has_lone_quote, col("fitting"))).over(span_window)
    has_wrong_width = col("behind.fields_before") + col("ahead.fields_after") != col(
        "width"
    )
    is_spurious = has_wrong_width & (
        2 * valid_line_count > F.sum("lines").over(span_window) + BLOCK_LINES
    )
    is_closed = col("ahead.first_closes").eqNullSafe(True) & ~is_spurious.eqNullSafe(
        True
    )
    return blocks_df.withColumn("begins_inside", col("was_open") & is_closed)


def _summarize_splits(blocks_df: DataFrame) -> DataFrame:
    """Aggregate each split's ``lines`` and non-blank ``filled`` counts, ``is_plain`` and ``seams``.

    ``seams`` has an entry for each block that starts in the middle of a record. The block's lines
    before position ``way_out``, or all of them if that is null, belong to the line group
    (``chunk``) of an earlier block, possibly in an earlier split (``piece``).
    """
    begins_inside = col("begins_inside")
    file_window = Window.partitionBy("file_no").orderBy("split", "block")
    block_key = struct(col("split").alias("piece"), col("block").alias("chunk"))
    group_start = when(~begins_inside | col("way_out").isNotNull(), block_key)
    target_group = last(group_start, True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continuation = when(
        begins_inside, struct("block", struct("way_out", "home.piece", "home.chunk"))
    )
    has_gaps = F.sum("filled") <= coalesce(F.max("last_filled"), lit(-1))
    return (
        blocks_df.withColumn("home", target_group)
        .groupBy(_SPLIT)
        .agg(
            (~F.max(col("any_opens") | begins_inside) & ~has_gaps).alias("is_plain"),
            F.sum("lines").alias("lines"),
            F.sum("filled").alias("filled"),
            map_from_entries(collect_list(continuation)).alias("seams"),
        )
    )


def _parse_plain_splits(
    lines: DataFrame, splits_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the records of plain splits, and each split's ``records`` and ``rows`` counts."""
    records_df = lines.where(is_filled(col("line"))).select(
        *_SPLIT, "place", "place", "line"
    )
    sizes_df = splits_df.select(*_SPLIT, "lines", "filled").toDF(
        "file_no", "piece", "records", "rows"
    )
    return records_df.toDF("file_no", "piece", "place", "row", "record"), sizes_df


def _parse_multiline_splits(
    lines: DataFrame, count: int, grammar: CsvGrammar
) -> tuple[DataFrame, DataFrame]:
    """Like ``_parse_plain_splits``, for the other splits. Tasks parse one line group at a time."""
    block = floor(col("place") / BLOCK_LINES)
    continuation = try_element_at("seams", block)
    should_reassign = coalesce(col("place") < continuation["way_out"], lit(True))

    def resolve_target(name: str, default: Column) -> Column:
        return coalesce(when(should_reassign, continuation[name]), default).alias(name)

    partition_keys = ["file_no", "piece"]
    indexed_line = struct("split", "place", "line").alias("placed")
    target_keys = resolve_target("piece", col("split")), resolve_target("chunk", block)
    shuffled_df = lines.select(
        "file_no", *target_keys, "header_fields", indexed_line
    ).repartitionById(count, "piece")
    body = array_join(sort_array(collect_list("placed"))["line"], "\n").alias("body")
    bodies_df = shuffled_df.groupBy(*partition_keys, "chunk", "header_fields").agg(body)
    exploded_records = posexplode(grammar.body_records).alias("order", "record")
    records_df = bodies_df.select(*partition_keys, "chunk", exploded_records)

    is_non_blank = is_filled(col("record"))
    window = Window.partitionBy(partition_keys).orderBy("chunk", "order")
    sizes_df = records_df.groupBy(partition_keys).agg(
        F.count("*").alias("records"), count_if(is_non_blank).alias("rows")
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positions = {
        "place": F.count("*").over(window) - 1,
        "row": count_if(is_non_blank).over(window) - 1,
    }
    return records_df.withColumns(positions).where(is_non_blank), sizes_df
