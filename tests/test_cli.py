"""Tests for the command-line interface, using synthetic files."""

import json
import shutil

import pytest

from crivo.catalog import queries
from crivo.cli import main
from crivo.streaming.board import read_station_status
from tests.support.files import read_csv_lines, write_file

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main(list(map(str, args)))


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries().keys()


def test_clean_prints_counts_and_fails_on_invalid_rows_in_strict_mode(tmp_path, capsys):
    raw = tmp_path / "raw"
    trusted = tmp_path / "trusted"
    write_file(
        raw / "a.csv", "Salon,Date,Code,Service,Staff\n1,5/2/2024,á,b,c\n1,logo,a,b,c\n"
    )
    assert run("clean", "no-shows", raw, trusted, "--strict") == 1
    assert run("clean", "no-shows", raw, trusted) == 0
    counts = json.loads(capsys.readouterr().out)
    assert counts == {"rows_read": 2, "rows_dropped": 1, "rows_written": 1}


def test_applies_rules_in_config_file_order(tmp_path):
    rules = tmp_path / "rules.json"
    raw = tmp_path / "raw.csv"
    trusted = tmp_path / "trusted"
    write_file(raw, "Sexo,Nome\nmulher,  maria   josé\n")
    steps = [
        {
            "rule": "standardize_codes",
            "columns": ["Sexo"],
            "options": {"mapping": {"Mulher": "F"}},
        },
        {"rule": "collapse_spaces"},
        {"rule": "uppercase_text"},
    ]
    write_file(rules, json.dumps(steps))
    assert run("apply-rules", rules, raw, trusted, "--index") == 0
    assert read_csv_lines(trusted) == [",Sexo,Nome", "0,F,MARIA JOSÉ"]
    write_file(rules, json.dumps([{"rule": "polish"}]))
    assert run("apply-rules", rules, raw, trusted) == 1


def test_failed_refresh_returns_nonzero_exit_code(tmp_path):
    assert run("refresh", tmp_path, "--datasets", "appointments") == 1


def test_query_writes_parquet_output(spark, odd_archive, tmp_path):
    assert (
        run("query", "ordered_preview", odd_archive, "--output", tmp_path / "out") == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_saved_model_scores_edge_case_appointments(
    spark, odd_archive, tmp_path, capsys
):
    model_path = tmp_path / "model"
    scores_path = tmp_path / "scores"
    assert run("train-risk", odd_archive, model_path, "--before", "2024-04-01") == 0
    assert json.loads(capsys.readouterr().out)["outcomes"] > 0
    assert (
        run("score-risk", odd_archive, model_path, scores_path, "--since", "2024-07-01")
        == 0
    )
    probabilities = [
        row.probability for row in spark.read.parquet(str(scores_path)).collect()
    ]
    assert probabilities and all(0 < probability < 1 for probability in probabilities)


def test_stream_processes_available_input_files(spark, odd_archive, tmp_path):
    (tmp_path / "weather_readings").mkdir()
    shutil.copy(
        f"{odd_archive}/weather_readings.parquet", tmp_path / "weather_readings"
    )
    assert run("stream", "board", tmp_path, tmp_path / "board") == 0
    assert read_station_status(spark, str(tmp_path / "board")).count() == 8
