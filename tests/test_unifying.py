"""Tests for normalizing spreadsheet exports, using synthetic files, some deliberately corrupted."""

import csv
import io
import json
import random
from itertools import product

import pytest

from crivo.cli import main
from crivo.errors import DataQualityError, LayoutError, MissingInputError
from crivo.plans.quality.unifying import normalize_exports
from crivo.sources.dialects import SEPARATORS, detect_dialects
from crivo.sources.folders import find_files
from tests.support.files import write_file
from tests.support.tables import rows

LINE_ENDS = {"\n": "LF", "\r\n": "CRLF", "\r": "CR"}
CELLS = [
    "",
    "NA",
    " é ",
    '12"',
    '"',
    "a,b",
    "a;b",
    "a|b\tc",
    "x\ny",
    "x\r\ny",
    "\r",
    "plain",
]


def read_csv_rows(path) -> list[list[str]]:
    return list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))


def test_preserves_field_values_for_every_dialect(split_spark, tmp_path, any_plan):
    rng = random.Random(3)
    rows_by_file = {}
    expected_dialects = {}
    for i, (separator, line_end) in enumerate(product(SEPARATORS, LINE_ENDS)):
        header = ["Notes\n(free, or not)", "", "same", "same"][: 2 + i % 3]
        name, buffer = f"{i}=é.csv", io.StringIO()
        rows_by_file[name] = [
            header,
            *(rng.choices(CELLS, k=len(header)) for _ in range(3 * i)),
        ]
        expected_dialects[name] = SEPARATORS[separator], LINE_ENDS[line_end]
        csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(
            rows_by_file[name]
        )
        write_file(tmp_path / "raw" / name, "\ufeff" * (i % 2) + buffer.getvalue())

    exports = normalize_exports(
        split_spark, str(tmp_path / "raw"), str(tmp_path / "out"), strict=True
    )
    assert {
        e.file_name: (e.separator, e.line_end) for e in exports
    } == expected_dialects
    for export in exports:
        header, *records = rows_by_file[export.file_name]
        parts = [read_csv_rows(tmp_path / "out" / part) for part in export.parts]
        assert all(part[0] == header for part in parts)
        assert [record for part in parts for record in part[1:]] == records


def test_detects_separator_from_records_when_header_is_ambiguous(spark, tmp_path):
    cases = {
        "a.csv": ("Name;Weight, kg, dry\nAna;70\nRui;81,5\n", ";"),
        "b.csv": ("Name,Sizes (S;M;L)\nAna,S\nRui,M;L\n", ","),
        "c.csv": ("Price\n1,5\n2\n", ";"),
        "d.csv": ('Name;Note, free\nAna;"' + "a,b\n" * 500 + '"\nRui;\n', ";"),
        "e.csv": ("Only\n", ","),
    }
    for name, (content, _) in {
        **cases,
        "blank.csv": ("\n", None),
        "z.csv": ("", None),
    }.items():
        write_file(tmp_path / name, content)
    dialects = detect_dialects(find_files(spark, str(tmp_path)))
    assert dialects == {
        name: (separator, "LF") for name, (_, separator) in cases.items()
    }


def test_rejects_malformed_records_and_headers(spark, tmp_path, capsys):
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    write_file(tmp_path / "raw/notes.txt", "x")
    with pytest.raises(MissingInputError):
        normalize_exports(spark, raw_dir, output_dir)

    write_file(tmp_path / "raw/a.csv", "Preço;b\r1,5;ç\r\rragged\r3;\r", "latin-1")
    with pytest.raises(LayoutError):
        normalize_exports(spark, raw_dir, output_dir)
    with pytest.raises(DataQualityError):
        normalize_exports(
            spark, raw_dir, output_dir, strict=True, encoding="ISO-8859-1"
        )
    assert not (tmp_path / "out").exists()

    assert main(["unify", raw_dir, output_dir, "--encoding", "ISO-8859-1"]) == 0
    assert json.loads(capsys.readouterr().out)["line_end"] == "CR"
    assert (tmp_path / "out/a.csv").read_bytes().decode() == 'Preço,b\n"1,5",ç\n3,\n'
    quarantine_df = spark.read.parquet(f"{output_dir}_quarantine")
    assert rows(quarantine_df) == [("a.csv", 3, "OTHER_WIDTH", "ragged")]


def test_part_file_name_collision_raises(split_spark, tmp_path, monkeypatch):
    monkeypatch.setattr("crivo.sources.records.SMALL_FILE_BYTES", 100)
    write_file(tmp_path / "raw/a.csv", "n;m\n" + "1;2\n" * 50)
    write_file(tmp_path / "raw/a.csv.part-00000.csv", "n;m\n3;4\n")
    with pytest.raises(LayoutError, match="a part of another"):
        normalize_exports(split_spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
