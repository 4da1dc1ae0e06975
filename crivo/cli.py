"""Turn raw weather, clinic and salon exports into trusted tables and reports."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from crivo import publication
from crivo.catalog import queries
from crivo.errors import CrivoError, SetupError
from crivo.operators.cleaning import Step
from crivo.plans.appointments import risk
from crivo.plans.appointments.cleaning import clean_appointments
from crivo.plans.appointments.current import get_current_appointments, upsert_export
from crivo.plans.csv_job import clean_and_publish
from crivo.plans.quality.screening import LAYOUT_READERS, validate_folder
from crivo.plans.quality.unifying import normalize_exports
from crivo.plans.salon import cleaning as salon
from crivo.plans.weather import days
from crivo.plans.weather.daily_job import clean_weather
from crivo.plans.weather.daily_loads import load_new_files
from crivo.plans.weather.versions import upsert_deliveries, with_arrival_time
from crivo.plans.zone.archiving import RAW_DATASETS, load_archive
from crivo.plans.zone.datasets import DATASETS
from crivo.plans.zone.refined import publish_daily_summary
from crivo.plans.zone.refresh import refresh_zone
from crivo.plans.zone.restore import restore_raw_zone
from crivo.plans.zone.tables import load_tables
from crivo.session import build_session
from crivo.sources.archive import read_table
from crivo.sources.csv_files import read_export
from crivo.sources.incremental import PERIODS, IncrementalTable
from crivo.sources.layouts import Encoding
from crivo.sources.replay import Inbox
from crivo.sources.stored import write_table
from crivo.streaming.appointments import start_appointment_cleaning
from crivo.streaming.board import start_board
from crivo.streaming.rain_alerts import start_rain_alerts
from crivo.streaming.running import await_all
from crivo.streaming.salon_matches import start_matching
from crivo.streaming.station_days import start_station_days

log = logging.getLogger("crivo")

CLEANING_JOBS = {
    "weather": clean_weather,
    "appointments": clean_appointments,
    "cancellations": salon.clean_cancellations,
    "no-shows": salon.clean_no_shows,
    "services": salon.clean_services,
    "products": salon.clean_products,
}

# Each streaming job, and the tables whose rows it reads.
STREAMING_JOBS = {
    "station-days": (start_station_days, ["weather_readings"]),
    "board": (start_board, ["weather_readings"]),
    "rain-alerts": (start_rain_alerts, ["weather_readings"]),
    "appointments": (start_appointment_cleaning, ["appointments"]),
    "salon-matches": (start_matching, ["salon_cancellations", "salon_no_shows"]),
}


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean one dataset from a raw path to a trusted folder."""
    job = CLEANING_JOBS[args.dataset]
    options = {"strict": args.strict, "single_file": args.single_file}
    counts = job(spark, args.raw, args.trusted, args.quarantine, **options)
    print(json.dumps(asdict(counts)))


def apply_rules(spark: SparkSession, args: Namespace) -> None:
    """Clean any CSV export by the chain of rules in a JSON file."""
    try:
        steps = [
            Step(**step) for step in json.loads(Path(args.rules).read_text("utf-8"))
        ]
    except (OSError, ValueError, TypeError) as error:
        raise SetupError(f"cannot read the rules in {args.rules}: {error}") from error
    rows = read_export(spark, args.raw, numbered=args.index)
    options = {"strict": args.strict, "single_file": args.single_file}
    counts = clean_and_publish(rows, steps, args.trusted, args.quarantine, **options)
    print(json.dumps(asdict(counts)))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring the trusted datasets under a root folder up to date, resuming after a stop."""
    for outcome in refresh_zone(
        spark, args.root, args.datasets, args.strict, args.force
    ):
        print(json.dumps(asdict(outcome)))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the trusted datasets under a root folder as typed tables by month."""
    load_tables(spark, args.root, args.datasets).orderBy("dataset", "year_month").show(
        1000
    )


def refine(spark: SparkSession, args: Namespace) -> None:
    """Join the trusted datasets under a root folder into one table of days."""
    trusted = (dataset.folder(args.root, "trusted") for dataset in DATASETS.values())
    publish_daily_summary(spark, *trusted, args.refined)


def screen(spark: SparkSession, args: Namespace) -> None:
    """Divide the records of a raw folder into a table of sound ones and a quarantine."""
    outputs = args.sound, args.quarantine
    sound, broken = validate_folder(spark, args.raw, args.layout, *outputs, args.strict)
    print(json.dumps({"sound": sound.count(), "broken": broken.count()}))


def unify(spark: SparkSession, args: Namespace) -> None:
    """Rewrite spreadsheet exports of any separator and line end as UTF-8 with commas and LF."""
    options = args.quarantine, args.strict, args.encoding
    for export in normalize_exports(spark, args.raw, args.output, *options):
        print(json.dumps(asdict(export)))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the raw files under a root folder into an archive, which the queries read."""
    tables = load_archive(spark, args.root, args.archive, args.datasets, args.strict)
    print(
        json.dumps(
            {name: read_table(spark, args.archive, name).count() for name in tables}
        )
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the raw files under a root folder from an archive."""
    restore_raw_zone(spark, args.archive, args.root)


def load_weather(spark: SparkSession, args: Namespace) -> None:
    """Add the new station files of a raw folder to a stored table of days."""
    print(
        json.dumps(
            {"new_files": load_new_files(spark, args.raw, args.table, args.strict)}
        )
    )


def merge_readings(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive's new weather files into a stored table of current readings."""
    lines = read_table(spark, args.archive, "weather_readings")
    files = read_table(spark, args.archive, "weather_files")
    upsert_deliveries(with_arrival_time(lines, files), args.table, args.period)


def merge_appointments(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive's new appointment rows into a stored table of current appointments."""
    upsert_export(read_table(spark, args.archive, "appointments"), args.table)


def settle(spark: SparkSession, args: Namespace) -> None:
    """Move a committed output into place, if its job was killed before it had done so."""
    publication.recover_publication(spark, args.output)


def retired(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a merged or streamed table that have been out of use for some hours."""
    folders = IncrementalTable(spark, args.table).retired_folders(
        timedelta(hours=args.hours)
    )
    for (folder,) in folders.toLocalIterator():
        print(folder)


def station_days(spark: SparkSession, args: Namespace) -> None:
    """Store each station's days by year, for all years of an archive or for some."""
    lines = read_table(spark, args.archive, "weather_readings")
    days.write_station_days(lines, args.table, args.years)


def train_risk(spark: SparkSession, args: Namespace) -> None:
    """Train and save the no-show model before a date, and tell how it does from then on."""
    examples = _load_risk_examples(spark, args.archive)
    risk.train_risk_model(examples, args.before, args.model)
    report = risk.evaluate_risk(risk.score_risk(examples, args.before, args.model))
    print(json.dumps(asdict(report)))


def score_risk(spark: SparkSession, args: Namespace) -> None:
    """Store a saved no-show model's probability for each appointment from a date on."""
    scored = risk.score_risk(
        _load_risk_examples(spark, args.archive), args.since, args.model
    )
    write_table(scored, args.output)


def _load_risk_examples(spark: SparkSession, archive: str) -> DataFrame:
    return risk.build_risk_examples(
        get_current_appointments(read_table(spark, archive, "appointments")),
        read_table(spark, archive, "neighbourhoods"),
        days.aggregate_station_days(read_table(spark, archive, "weather_readings")),
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in INBOX/<table name>."""
    start, tables = STREAMING_JOBS[args.job]
    options = {"period": args.period} if args.period else {}
    if not options.keys() <= inspect.signature(start).parameters.keys():
        raise SetupError(f"the output of {args.job} is not divided by period")
    sources = (Inbox(table, f"{args.inbox}/{table}").stream(spark) for table in tables)
    await_all(start(*sources, args.output, args.every, **options))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over an archive, and show its first rows or store all of them."""
    result = queries()[args.name](spark, args.archive)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.rows)


def build_parser() -> ArgumentParser:
    """The commands and their arguments. A command is named and described by its function."""
    parser = ArgumentParser(prog="crivo", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *paths: str, **choices: Sequence[str]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for choice, values in choices.items():
            added.add_argument(
                choice, choices=values, metavar=choice.upper(), help="%(choices)s"
            )
        for path in paths:
            added.add_argument(path, metavar=path.upper())
        return added

    cleaning = command(clean, "raw", "trusted", dataset=CLEANING_JOBS)
    applying = command(apply_rules, "rules", "raw", "trusted")
    applying.add_argument(
        "--index", action="store_true", help="keep the row order, and number it"
    )
    refreshing = command(refresh, "root")
    refreshing.add_argument(
        "--force", action="store_true", help="redo datasets that are current"
    )
    publishing = command(publish, "root")
    screening = command(screen, "raw", "sound", "quarantine", layout=LAYOUT_READERS)
    ingesting = command(ingest, "root", "archive")
    ingesting.add_argument(
        "--datasets", nargs="+", choices=RAW_DATASETS, default=RAW_DATASETS
    )
    loading = command(load_weather, "raw", "table")
    unifying = command(unify, "raw", "output")
    unifying.add_argument("--encoding", choices=get_args(Encoding), default="UTF-8")
    for added in (cleaning, applying, unifying):
        added.add_argument(
            "--quarantine", help="default: the output's name and _quarantine"
        )
    for added in (cleaning, applying):
        added.add_argument(
            "--single-file", action="store_true", help="one file, for small data"
        )
    for added in (
        cleaning,
        applying,
        refreshing,
        screening,
        unifying,
        ingesting,
        loading,
    ):
        added.add_argument(
            "--strict", action="store_true", help="stop on what cannot be read"
        )
    for added in (refreshing, publishing):
        added.add_argument(
            "--datasets", nargs="+", choices=DATASETS, help="default: all"
        )

    command(restore, "archive", "root")
    command(refine, "root", "refined")
    command(settle, "output")
    command(retired, "table").add_argument("--hours", type=float, default=24)
    merging = command(merge_readings, "archive", "table")
    merging.add_argument(
        "--period", choices=PERIODS, default="month", help="of one partition"
    )
    command(merge_appointments, "archive", "table")
    command(station_days, "archive", "table").add_argument(
        "--years", nargs="+", type=int
    )
    training = command(train_risk, "archive", "model")
    training.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="DATE"
    )
    scoring = command(score_risk, "archive", "model", "output")
    scoring.add_argument(
        "--since", required=True, type=date.fromisoformat, metavar="DATE"
    )
    streaming = command(stream, "inbox", "output", job=STREAMING_JOBS)
    streaming.add_argument(
        "--every", help="keep running, with a batch every '1 minute', say"
    )
    streaming.add_argument(
        "--period", choices=PERIODS, help="of one partition; default: month"
    )
    querying = command(query, "archive", name=queries())
    querying.add_argument("--output", help="a folder for the whole result, as Parquet")
    querying.add_argument("--rows", type=int, default=20, help="how many rows to show")
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in queries().items():
            print(f"{name:32}{inspect.getdoc(function)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or build_session(master=args.master), args
        )
    except CrivoError as error:
        log.error("%s", error)
        return 1
    return 0
