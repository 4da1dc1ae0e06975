"""Tests for file readers and writers. All file contents are synthetic."""

import csv
import io
import random
from codecs import BOM_UTF8
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit, raise_error

from crivo.errors import LayoutError, MissingInputError
from crivo.functions.checks import FAULT
from crivo.sources import csv_files, records
from crivo.sources.folders import folder_fingerprint, list_csv_files
from crivo.sources.layouts import EXPORT_DIALECT, STATION_DIALECT
from crivo.sources.restore import restore_station_files
from tests.support.files import (
    STATION_PREAMBLE,
    read_csv_lines,
    read_csv_parts,
    write_file,
)
from tests.support.tables import assert_same_rows, make_df, rows

EDGE_CASE_FIELDS = [
    "",
    "plain",
    " é ",
    '"',
    '""',
    'a"b',
    ";",
    ",",
    "x\ny",
    "\n\n",
    '"\n"',
    "\n" * 150,
]


def make_edge_case_csv(separator: str, row_count: int) -> tuple[str, list[list[str]]]:
    """Return CSV text with quoted separators, line breaks and stray quotes, and its parsed rows."""
    rng, buffer = random.Random(11), io.StringIO()
    writer = csv.writer(buffer, delimiter=separator, lineterminator="\n")
    for i in range(row_count):
        if i % 7 == 3:
            buffer.write(separator.join([str(i), 'a 12" ruler', "x\n"]))
        else:
            writer.writerow([i, *rng.choices(EDGE_CASE_FIELDS, k=2)])
    return buffer.getvalue(), list(
        csv.reader(io.StringIO(buffer.getvalue()), delimiter=separator)
    )


class TestFolders:
    def test_reads_only_top_level_csv_files(self, spark, tmp_path):
        folder = tmp_path / "03. Medições + 100%"
        for name in [
            "a b+é.csv",
            "b.CSV",
            "c.csv.tmp",
            "d.txt",
            "old/e.csv",
            "year=2023/f.csv",
        ]:
            write_file(folder / name, f"name\n{name}\n")
        expected = [("a b+é.csv",), ("b.CSV",)]
        assert_same_rows(
            list_csv_files(spark, str(folder)).select("file_name"), expected
        )
        assert_same_rows(csv_files.read_csv_text(spark, str(folder)), expected)

    @pytest.mark.parametrize("subfolder", ["", "old/2023/", "folder.csv/"])
    def test_lists_empty_files_and_skips_subfolders(self, spark, tmp_path, subfolder):
        names = [f"{i}.csv" for i in range(5)]
        for name in [*names, f"{subfolder}other.txt", "_hidden.csv", "_a=1.csv"]:
            write_file(tmp_path / name, f"name\n{name}\n")
        write_file(tmp_path / "empty.csv", "")
        files_df = list_csv_files(spark, str(tmp_path)).select("file_name", "size")
        assert rows(files_df) == [*((name, 11) for name in names), ("empty.csv", 0)]
        result_df = csv_files.read_csv_text(spark, str(tmp_path))
        assert_same_rows(result_df, [(name,) for name in names])
        assert not subfolder or not any(
            subfolder in path for path in result_df.inputFiles()
        )

    def test_fingerprint_changes_only_when_csv_files_change(self, spark, tmp_path):
        write_file(tmp_path / "a.csv", "x\n1\n")
        initial_fingerprint = folder_fingerprint(spark, str(tmp_path))
        write_file(tmp_path / "notes.txt", "x")
        assert folder_fingerprint(spark, str(tmp_path)) == initial_fingerprint
        write_file(tmp_path / "a.csv", "x\n12\n")
        assert folder_fingerprint(spark, str(tmp_path)) != initial_fingerprint

    @pytest.mark.parametrize("name", ["", "absent"])
    def test_empty_or_missing_folder_raises(self, spark, tmp_path, name):
        with pytest.raises(MissingInputError):
            csv_files.read_csv_text(spark, str(tmp_path / name))


class TestRecords:
    @pytest.mark.parametrize("limit", [0, 500, 10**6])
    def test_whole_file_and_split_reads_match(
        self, split_spark, tmp_path, monkeypatch, limit
    ):
        monkeypatch.setattr(records, "SMALL_FILE_BYTES", limit)
        body, parsed_rows = make_edge_case_csv(";", 150)
        header = "\n".join([*STATION_PREAMBLE, "Nº;A;B"])
        write_file(tmp_path / "big.csv", f"{header}\n{body}", "latin-1")
        write_file(
            tmp_path / "dos.csv",
            f"{header};\n1;ç;\n\n3;;z".replace("\n", "\r\n"),
            "latin-1",
        )

        dialect = replace(STATION_DIALECT, width=3)
        raw_df = records.read_records(split_spark, str(tmp_path), dialect)
        result_df = records.with_fields(raw_df, ["n", "a", "b"], dialect).drop(
            "record", "fault"
        )
        big_csv_rows = enumerate([["Nº", "A", "B"], *parsed_rows])
        assert_same_rows(
            result_df,
            [
                *(
                    ("big.csv", 3, i, *(value or None for value in row))
                    for i, row in big_csv_rows
                ),
                ("dos.csv", 4, 0, "Nº", "A", "B"),
                ("dos.csv", 4, 1, "1", "ç", None),
                ("dos.csv", 4, 3, "3", None, "z"),
            ],
        )

    @pytest.mark.parametrize(
        "dialect", [EXPORT_DIALECT, replace(EXPORT_DIALECT, preamble_lines=2)]
    )
    def test_read_plans_match_on_random_bytes(
        self, split_spark, tmp_path, monkeypatch, dialect
    ):
        rng = random.Random(4)
        tokens = [b'"', b'"', b",", b",", b"\n", b"\n", b"\r\n", b"\r", b"a"]
        for i, size in enumerate([1, 2, 3, 5, 8, 3000, 3000]):
            content = b"".join(
                rng.choices([*tokens * 5, b"\xc9", "é".encode()], k=size)
            )
            (tmp_path / f"{i}.csv").write_bytes(BOM_UTF8 * (i % 2) + content)

        def read_with_threshold(small_file_bytes: int) -> list[tuple]:
            monkeypatch.setattr(records, "SMALL_FILE_BYTES", small_file_bytes)
            return rows(
                records.read_records(split_spark, str(tmp_path), dialect, preamble=True)
            )

        unsplit_rows = read_with_threshold(10**6)
        assert {row[-1] for row in unsplit_rows} == {
            None,
            "OPEN_QUOTE",
            "BAD_BYTE",
            "OTHER_WIDTH",
        }
        assert_same_rows(read_with_threshold(0), unsplit_rows)

    def test_malformed_records_do_not_affect_valid_records(
        self, split_spark, tmp_path, any_plan
    ):
        lines = [
            b"",
            b'n,"text"',
            b'1,"open',
            b'2,"x\r\ny"',
            b"3,JOS\xc9",
            b"4",
            b"5,a,b",
        ]
        lines += [
            b'6,"far',
            b"7,a",
            b"8,b",
            b"9,c",
            b'12",10',
            b'11,"cut off',
            "12,JOSÉ".encode(),
        ]
        (tmp_path / "a.csv").write_bytes(b"\r\n".join(lines))
        df = csv_files.read_csv_text(
            split_spark, str(tmp_path), numbered=True, keep_broken=True
        )
        df = df.orderBy(csv_files.ROW_INDEX)
        assert [
            row[0] for row in rows(df.select(coalesce(f"{FAULT}.reason", "text")))
        ] == [
            *[
                "OPEN_QUOTE",
                "x\r\ny",
                "BAD_BYTE",
                "OTHER_WIDTH",
                "OTHER_WIDTH",
                "OPEN_QUOTE",
            ],
            *["a", "b", "c", "10", "OPEN_QUOTE", "JOSÉ"],
        ]


class TestReadingCsv:
    def test_rows_are_numbered_in_file_order(self, split_spark, tmp_path, any_plan):
        body, parsed_rows = make_edge_case_csv(",", 150)
        write_file(tmp_path / "part-9.csv", "\ufeffn,a.b,c d\n" + body)
        write_file(tmp_path / "part-10.csv", "n,a.b,c d\r\nlast,,\r\n")
        df = csv_files.read_csv_text(split_spark, str(tmp_path), numbered=True)
        assert df.columns == ["ROW_INDEX", "n", "a.b", "c d"]
        expected = enumerate([*parsed_rows, ["last", "", ""]])
        assert_same_rows(
            df, [(i, *(value or None for value in row)) for i, row in expected]
        )

    @pytest.mark.parametrize(
        "other, error",
        [
            ("y,x\n2,1", "header"),
            ("X,Y", "header"),
            ("x,y,z", "header"),
            ("x,y\n1,2,3", "MALFORMED"),
        ],
    )
    def test_header_mismatch_or_malformed_row_raises(
        self, spark, tmp_path, any_plan, other, error
    ):
        write_file(tmp_path / "a.csv", "x,y\n1,2\n")
        write_file(tmp_path / "b.csv", other)
        with pytest.raises(Exception, match=error):
            csv_files.read_csv_text(spark, str(tmp_path)).collect()

    def test_validates_and_applies_schema(self, spark, tmp_path):
        write_file(
            tmp_path / "a.csv", "n,day,at,text\nNA,02/05/2024,10/03/2024 02:30:00,NA\n"
        )
        path = str(tmp_path / "a.csv")
        common_fields = "at timestamp_ntz, text string"
        typed_df = csv_files.read_csv(spark, path, f"n int, day date, {common_fields}")
        assert rows(typed_df) == [
            (None, date(2024, 5, 2), datetime(2024, 3, 10, 2, 30), "NA")
        ]
        with pytest.raises(LayoutError):
            csv_files.read_csv(spark, path, f"day date, n int, {common_fields}")
        with pytest.raises(Exception, match="unreadable value: 02/05/2024"):
            csv_files.read_csv(
                spark, path, f"n int, day int, {common_fields}"
            ).collect()

    def test_infers_schema_from_all_values_in_all_files(self, spark, tmp_path):
        header = "flag,count,price,code,serial,at,word,limit,none\n"
        write_file(
            tmp_path / "a.csv",
            f"{header}TRUE,N/A,2,007,{10**20},2024-01-01,true,inf,\n",
        )
        write_file(tmp_path / "b.csv", f"{header}null,-3,1.5E3, x,1,nan,False,1,NA\n")
        result_df = csv_files.read_csv_inferred(spark, str(tmp_path))
        dtypes = [dtype for _, dtype in result_df.dtypes]
        assert dtypes == ["boolean", "bigint", "double"] + ["string"] * 5 + ["double"]
        assert_same_rows(
            result_df,
            [
                (
                    True,
                    None,
                    2.0,
                    "007",
                    str(10**20),
                    "2024-01-01",
                    "true",
                    "inf",
                    None,
                ),
                (None, -3, 1500.0, " x", "1", None, "False", "1", None),
            ],
        )


class TestWritingCsv:
    def test_writes_values_verbatim_with_bom(self, spark, tmp_path):
        schema = "a string, b string, c double, d string, e boolean, f date"
        df = make_df(
            spark, schema, [(" á ", None, 92.0, 'q"x', True, date(2024, 5, 2))]
        )
        csv_files.write_csv(
            df, str(tmp_path / "out.csv"), byte_order_mark=True, single_file=True
        )
        expected = 'a,b,c,d,e,f\n á ,,92.0,"q""x",TRUE,02/05/2024\n'
        assert (tmp_path / "out.csv").read_bytes() == expected.encode("utf-8-sig")

    @pytest.mark.parametrize("count, parts", [(0, [""]), (3, ["0,x\n1,x\n", "2,x\n"])])
    def test_bom_precedes_quoted_header(self, spark, tmp_path, count, parts):
        df = (
            spark.range(0, count, numPartitions=1)
            .select("id", lit("x"))
            .toDF("a,b", "c")
        )
        csv_files.write_csv(
            df, str(tmp_path / "out"), byte_order_mark=True, rows_per_file=2
        )
        assert read_csv_parts(tmp_path / "out") == [
            '\ufeff"a,b",c\n' + part for part in parts
        ]

    def test_writes_doubles_in_shortest_form_without_exponent(self, spark, tmp_path):
        rng = random.Random(2)
        values = [
            92.0,
            0.5,
            0.0,
            12345678.9,
            -1e-5,
            2e23,
            2.82879384806159e17,
            1e7,
            0.1 + 0.2,
        ]
        values += [
            round(rng.random(), rng.randrange(1, 14)) * 10.0**n for n in range(-12, 13)
        ]
        df = make_df(spark, "x double", [(value,) for value in values]).coalesce(1)
        csv_files.write_csv(df, str(tmp_path / "out"))
        expected = [np.format_float_positional(value, trim="0") for value in values]
        assert read_csv_lines(tmp_path / "out")[1:] == expected

    def test_writes_index_column_first_with_empty_header(self, spark, tmp_path):
        df = make_df(spark, "A string, place int", [("a", 0), ("b", 1)])
        csv_files.write_csv(
            df, str(tmp_path / "out.csv"), index="place", single_file=True
        )
        assert (tmp_path / "out.csv").read_text() == ",A\n0,a\n1,b\n"

    def test_rows_are_sorted_across_part_files(self, split_spark, tmp_path):
        df = split_spark.range(99, -1, -1)
        csv_files.write_csv(df, str(tmp_path / "out"), order_by="id", rows_per_file=10)
        assert len(read_csv_parts(tmp_path / "out")) >= 10
        assert read_csv_lines(tmp_path / "out") == ["id", *map(str, range(100))]

    def test_failed_write_preserves_previous_output(self, spark, tmp_path):
        target = tmp_path / "out"
        csv_files.write_csv(spark.range(1), str(target))
        with pytest.raises(Exception, match="broken"):
            failing_df = spark.range(0, 5, numPartitions=1).where(
                raise_error("broken").isNull()
            )
            csv_files.write_csv(failing_df, str(target))
        assert read_csv_lines(target) == ["id", "0"]
        assert [path.name for path in tmp_path.iterdir()] == ["out"]

        csv_files.write_csv(spark.range(7, 8), str(target))
        assert read_csv_lines(target) == ["id", "7"]
        (backup_path,) = (tmp_path / "_replaced").iterdir()
        assert read_csv_lines(backup_path) == ["id", "0"]

    @settings(max_examples=4)
    @given(
        st.lists(st.text(' ,;"\\\r\n\t\0#aé🙂', min_size=1), min_size=40, max_size=60)
    )
    def test_arbitrary_text_round_trips(self, spark, tmp_path_factory, texts):
        path = str(tmp_path_factory.mktemp("csv") / "out")
        df = make_df(spark, "a string, b string", list(zip(texts, reversed(texts))))
        csv_files.write_csv(df, path)
        assert_same_rows(csv_files.read_csv_text(spark, path), df)


def test_restore_station_files_is_idempotent(spark, tmp_path):
    """Cover a file spanning several Arrow batches, a file without readings and an orphan row."""
    metadata = {"preamble": ["ESTAÇÃO:;Sé", None], "header_line": "Dia;"}
    files = [{"file_id": n, "file_name": "../a.csv", **metadata} for n in (1, 2)]
    count = 12_000
    lines = [
        {"file_id": 1, "line_no": n, "data": str(n)} for n in reversed(range(count))
    ]
    lines += [{"file_id": n, "line_no": count, "hora_utc": ' é€;"\n'} for n in (1, 3)]
    folder = tmp_path / "dados brutos é"

    header = "ESTAÇÃO:;Sé" + "\n" * 8 + "Dia;\n"
    body = (
        "".join(f"{n}{';' * 19}\n" for n in range(count))
        + ';" é?;""\n"'
        + ";" * 18
        + "\n"
    )
    for _ in range(2):
        dfs = make_df(spark, "weather_files", files), make_df(
            spark, "weather_readings", lines
        )
        restore_station_files(*dfs, str(folder))
        written = {
            path.name: path.read_bytes().decode("latin-1") for path in folder.iterdir()
        }
        assert written == {"1-.._a.csv": header + body, "2-.._a.csv": header}
