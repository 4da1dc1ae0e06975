"""Tests for CSV record parsing, checked against a character-by-character reference parser.

All file contents are synthetic, and many are deliberately corrupted.
"""

import csv
import io
import random
import re
from codecs import BOM_UTF8

import pytest
from pyspark.sql.functions import coalesce, col

from crivo.errors import LayoutError
from crivo.functions.checks import FAULT
from crivo.plans.salon.cleaning import clean_cancellations
from crivo.sources import csv_files, records, splits
from crivo.sources.csv_files import read_csv_text, read_export
from crivo.sources.folders import find_files
from crivo.sources.layouts import EXPORT_DIALECT, Dialect
from crivo.sources.stored import read_published
from tests.support.files import read_csv_lines, read_csv_parts, write_file
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import assert_same_rows, get_physical_plan, rows

PREAMBLE_DIALECT = Dialect(preamble_lines=2, width=3)


def scan_record(
    text: str, start: int, terminators: str = "\n"
) -> tuple[int, int, bool]:
    """Return (end offset, field count, all quotes closed) for the record at ``start``."""

    def find_quoted_field_end(pos: int) -> int | None:
        while (pos := text.find('"', pos + 1)) > 0 and text[pos + 1 : pos + 2] == '"':
            pos += 1
        lookahead = text[pos + 1 : pos + 3]
        return (
            pos + 1
            if pos > 0
            and (lookahead[:1] in f",{terminators}" or lookahead in ("\r", "\r\n"))
            else None
        )

    pos, num_fields, quotes_closed = start, 1, True
    while pos < len(text) and text[pos] not in terminators:
        if text[pos] == '"' and (pos == start or text[pos - 1] == ","):
            end = find_quoted_field_end(pos)
            if end and (quotes_closed or not set(text[pos:end]) & set(terminators)):
                pos = end
                continue
            quotes_closed = False
        num_fields, pos = num_fields + (text[pos] == ","), pos + 1
    return pos, num_fields, quotes_closed


def reference_records(content: bytes, dialect: Dialect) -> list[tuple]:
    """Return the expected record number, text and error code for each data record."""
    text = content.removeprefix(BOM_UTF8).decode("latin-1")
    sniff_text = (
        text.replace('"', "'") if dialect.preamble_lines else text.lstrip("\r\n")
    )
    remainder = sniff_text[scan_record(sniff_text, 0, "\r\n")[0] :]
    has_cr_endings = remainder.startswith("\r") and not remainder.lstrip(
        "\r"
    ).startswith("\n")
    newline_swap = str.maketrans("\r\n", "\n\r") if has_cr_endings else {}
    text = text.translate(newline_swap)
    if dialect.preamble_lines:
        text, width = "".join(text.split("\n", 3)[3:]), dialect.width
    else:
        text = re.sub(r"\A(\r?\n)+", "", text)
        end, width, _ = scan_record(text, 0)
        text = text[end + 1 :]

    raw_records, start = [], 0
    while start < len(text):
        end, num_fields, _ = scan_record(text, start)
        lines = text[start:end].split("\n")
        width_matches = sum(scan_record(line, 0)[1] == width for line in lines)
        raw_records += (
            lines
            if num_fields != width and 2 * width_matches > len(lines)
            else [text[start:end]]
        )
        start = end + 1

    def decode_and_validate(record: str) -> tuple[str, str | None]:
        _, num_fields, quotes_closed = scan_record(record, 0)
        error_code = None if num_fields == width else "OTHER_WIDTH"
        try:
            record = record.encode("latin-1").decode()
        except UnicodeDecodeError:
            error_code = "BAD_BYTE"
        return record.translate(newline_swap), (
            error_code if quotes_closed else "OPEN_QUOTE"
        )

    stripped = (record.removesuffix("\r") for record in raw_records)
    return [
        (number, *decode_and_validate(record))
        for number, record in enumerate(stripped, 1)
        if record
    ]


def make_corrupted_files() -> list[bytes]:
    """Generate file contents from random bytes and random lines with quoting edge cases."""
    rng = random.Random(4)
    tokens = [b'"', b'"', b",", b",", b"\n", b"\n", b"\r\n", b"\r", b"a"] * 5
    tokens += [b"\xc9", "é".encode()]
    contents = [
        b"".join(rng.choices(tokens, k=size)) for size in [*range(12), *[700] * 6]
    ]
    edge_cases = [
        b'1,a,"open',
        b'4,12",ok',
        b'1,b,"',
        b'"',
        b'",x,"',
        b'z",,',
        b'"q",,',
        b"",
        b'a""b',
    ]
    for line_ending, valid_weight in [
        (b"\n", 1),
        (b"\r\n", 10),
        (b"\r", 40),
        (b"\n", 200),
    ]:
        lines = rng.choices(
            [*edge_cases, b"2,b,ok"], [*[1] * len(edge_cases), valid_weight], k=400
        )
        contents.append(line_ending.join([b'n,"two\nlines",c', *lines]))
    return [
        BOM_UTF8 * (number % 2) + content for number, content in enumerate(contents)
    ]


@pytest.mark.parametrize(
    "dialect", [EXPORT_DIALECT, PREAMBLE_DIALECT], ids=["export", "preamble"]
)
def test_parsing_and_numbering_match_reference_parser(
    split_spark, tmp_path, any_plan, dialect
):
    expected = []
    for number, content in enumerate(make_corrupted_files()):
        (tmp_path / f"{number}.csv").write_bytes(content)
        expected += [
            (f"{number}.csv", *record) for record in reference_records(content, dialect)
        ]
    assert {record[-1] for record in expected} == {
        None,
        "OPEN_QUOTE",
        "BAD_BYTE",
        "OTHER_WIDTH",
    }

    parsed_df = records.parse_records(
        find_files(split_spark, str(tmp_path)), dialect, numbered=True
    )
    index = col("rows_before") + col("row")
    actual = parsed_df.where("record_no > 0").select(
        index, "file_name", "record_no", "record", "fault"
    )
    assert_same_rows(actual, [(i, *record) for i, record in enumerate(expected)])


def test_parses_long_multiline_fields_and_headers_with_any_line_ending(
    spark, tmp_path, any_plan
):
    session, expected = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    for name, line_ending in [
        ("a b+é%.csv", "\n"),
        ("b[1]{x}.csv", "\r\n"),
        ("much longer.csv", "\r"),
    ]:
        note = "start" + f'{line_ending}7,"a"' * 20_000
        buffer = io.StringIO()
        file_rows = [("1", note), ("2", "x\ry\nz\r\n"), ("3", "plain")]
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [("id", "two\r\nlines"), *file_rows]
        )
        write_file(tmp_path / name, buffer.getvalue())
        expected += file_rows
    df = read_csv_text(session, str(tmp_path), numbered=True)
    assert df.columns == ["ROW_INDEX", "id", "two\r\nlines"]
    assert sorted(rows(df)) == [(i, *row) for i, row in enumerate(expected)]


def test_inch_mark_does_not_close_unterminated_quote(split_spark, tmp_path, any_plan):
    lines = [
        "n,a,b",
        '1,a,"open',
        "2,b,ok",
        "3,c,ok",
        '4,12",ok',
        "5,e,ok",
        '6,"x',
        'y",ok,more',
    ]
    write_file(tmp_path / "a.csv", "\n".join(lines))
    df = read_export(split_spark, str(tmp_path))
    assert sorted(
        rows(df.select("ROW_INDEX", coalesce(f"{FAULT}.reason", "a")))
    ) == list(enumerate(["OPEN_QUOTE", "b", "c", '12"', "e", "OTHER_WIDTH"]))


@pytest.mark.parametrize("header", [b'id,"open', b"id,JOS\xc9"])
def test_malformed_header_raises_layout_error(spark, tmp_path, header):
    (tmp_path / "a.csv").write_bytes(header + b"\n1,x" * 5000)
    with pytest.raises(LayoutError, match="the header of .*a.csv"):
        read_csv_text(spark, str(tmp_path))


def test_blank_files_have_a_blank_header_and_no_rows(spark, tmp_path, any_plan):
    for name, content in [("a.csv", ""), ("b.csv", "\r\n\n"), ("c.csv", "\nx\n1")]:
        write_file(tmp_path / name, content)
    assert rows(read_csv_text(spark, str(tmp_path), numbered=True)) == [(0, "1")]
    df = records.read_records(spark, str(tmp_path), PREAMBLE_DIALECT, only=["a.csv"])
    assert rows(df) == [("a.csv", 1, 0, "", "OTHER_WIDTH")]


def test_preserves_order_of_many_files_in_path_with_glob_characters(
    spark, tmp_path, any_plan
):
    folder = tmp_path / "salon [1] {a,b}"
    for number in range(40):
        text = f"Cancel Date,Booking Date,Note\n1/2/2024,,{number}\nnever,,x\n"
        write_file(folder / f"raw/{number}.csv", text)
    counts = clean_cancellations(spark, str(folder / "raw"), str(folder / "trusted"))
    assert read_csv_lines(folder / "trusted")[1:] == [
        f"{2 * n},02/01/2024,,{n}" for n in range(40)
    ]
    quarantine_df = read_published(spark, str(folder / "trusted_quarantine"))
    assert counts.rows_dropped == quarantine_df.count() == 40


class TestLargeFiles:
    HEADER = "Cancel Date,Booking Date,Note"

    @pytest.fixture
    def session(self, spark, monkeypatch):
        monkeypatch.setattr(records, "SMALL_FILE_BYTES", 1000)
        monkeypatch.setattr(splits, "BLOCK_LINES", 50)
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return session

    def export(self, path, notes: list[str]) -> None:
        write_file(
            path,
            "\n".join([self.HEADER, *(f"1/2/2024,,{note}" for note in notes), "", ""]),
        )

    def test_shuffles_only_splits_with_multiline_fields(self, session, tmp_path):
        notes = [f'"{number}, quoted"' for number in range(3000)]
        self.export(tmp_path / "plain/a.csv", notes)
        single_line_df = read_export(session, str(tmp_path / "plain"))
        assert not re.search(
            "rangepartitioning|ExistingRDD|Python|InArrow",
            get_physical_plan(single_line_df),
        )
        assert count_shuffled_rows(single_line_df) < 100

        self.export(
            tmp_path / "one/a.csv", [*notes[:1500], '"two\nlines"', *notes[1500:]]
        )
        assert (
            100 < count_shuffled_rows(read_export(session, str(tmp_path / "one"))) < 400
        )
        self.export(tmp_path / "all/a.csv", ['"two\nlines"'] * 1500)
        assert (
            3000
            < count_shuffled_rows(read_export(session, str(tmp_path / "all")))
            < 3100
        )

    def test_part_files_preserve_row_order_without_sorting(self, session, tmp_path):
        notes = [f'"{n},\n"' if n == 700 else str(n) for n in range(2000)]
        for name, start, end in [
            ("9.csv", 0, 900),
            ("10.csv", 900, 905),
            ("11.csv", 905, 2000),
        ]:
            self.export(tmp_path / "raw" / name, notes[start:end])
        clean_cancellations(session, str(tmp_path / "raw"), str(tmp_path / "trusted"))
        expected = "\n".join(f"{n},02/01/2024,,{note}" for n, note in enumerate(notes))
        assert len(read_csv_parts(tmp_path / "trusted")) > 6
        assert read_csv_lines(tmp_path / "trusted")[1:] == expected.split("\n")

        odd_rows_df = (
            read_export(session, str(tmp_path / "raw"))
            .where("ROW_INDEX % 2 = 1")
            .drop(FAULT)
        )
        csv_files.write_csv(
            odd_rows_df, str(tmp_path / "odd"), index="ROW_INDEX", rows_per_file=100
        )
        expected = [
            f",{self.HEADER}",
            *(f"{n},1/2/2024,,{n}" for n in range(1, 2000, 2)),
        ]
        assert read_csv_lines(tmp_path / "odd") == expected

    def test_row_index_is_stable_when_split_size_changes(self, session, tmp_path):
        self.export(tmp_path / "a.csv", list(map(str, range(2000))))
        df = read_export(session, str(tmp_path)).select(
            "ROW_INDEX", col("Note").cast("long")
        )
        session.conf.set("spark.sql.files.maxPartitionBytes", "7k")
        session.conf.set("spark.sql.files.maxPartitionNum", "2")
        assert sorted(rows(df)) == [(number, number) for number in range(2000)]

    def test_distant_unmatched_quotes_do_not_merge_lines(self, session, tmp_path):
        lines = ["a,b,c", '1,a,"open', *["2,b,ok"] * 5000, '4,12",ok']
        write_file(tmp_path / "a.csv", "\n".join(lines))
        df = read_export(session, str(tmp_path))
        assert count_shuffled_rows(df) < 1300
        reason_counts_df = df.groupBy(f"{FAULT}.reason").count()
        assert_same_rows(reason_counts_df, [("OPEN_QUOTE", 1), (None, 5001)])

    def test_output_is_unchanged_when_split_totals_exceed_broadcast_limit(
        self, session, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(splits, "MAX_BROADCAST_BYTES", 0)
        self.export(tmp_path / "raw/a.csv", list(map(str, range(1000))))
        assert "Broadcast" not in get_physical_plan(
            read_export(session, str(tmp_path / "raw"))
        )
        clean_cancellations(session, str(tmp_path / "raw"), str(tmp_path / "trusted"))
        assert read_csv_lines(tmp_path / "trusted")[1:] == [
            f"{n},02/01/2024,,{n}" for n in range(1000)
        ]
