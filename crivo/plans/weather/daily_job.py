"""Daily weather job: aggregate a folder of raw station files into one trusted row per day."""

import logging
from collections.abc import Sequence
from operator import call

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    struct,
    substring_index,
    when,
)

from crivo.concurrency import run_concurrent_jobs
from crivo.errors import DataQualityError, MissingInputError
from crivo.functions import dates
from crivo.functions.numbers import COMMON_FIELD_PATTERN, any_bad_number
from crivo.operators.rollup import (
    finalize_aggregates,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from crivo.operators.tables import ROWS_PER_TASK
from crivo.plans.csv_job import JobCounts, default_quarantine_path
from crivo.plans.weather.days import (
    DAILY_MEASURES_WITH_COUNT,
    DAILY_MEASURES,
    LABEL_NAMES,
    MEASURE_NAMES,
    round_and_label,
)
from crivo.plans.weather.readings import (
    MAIN_MEASURES,
    PUBLISHED_SENTINEL_REPLACEMENT,
    with_typed_measures,
)
from crivo.publication import Draft, Publication
from crivo.scratch import Workspace
from crivo.sources.csv_files import write_csv_draft
from crivo.sources.layouts import STATION_DIALECT, STATION_FIELDS, STATION_MEASURES
from crivo.sources.records import (
    BAD_BYTE,
    OPEN_QUOTE,
    OTHER_WIDTH,
    read_records,
    with_fields,
)
from crivo.sources.stored import write_table_draft

log = logging.getLogger(__name__)

TRUSTED_SCHEMA = ", ".join(
    [
        "DATA date",
        *(f"{name} double" for name in MEASURE_NAMES),
        *(f"{name} string" for name in LABEL_NAMES),
    ]
)

_PROBLEMS = (
    OTHER_WIDTH,
    OPEN_QUOTE,
    BAD_BYTE,
    "OTHER_HEADER",
    "BAD_DATE",
    "BAD_NUMBER",
)

_PLAIN_FIELD = r'[^;"\r\n]*+'
_USUAL_LINE = rf"\A(?:{_PLAIN_FIELD};){{2}}{COMMON_FIELD_PATTERN * len(STATION_MEASURES)}{_PLAIN_FIELD}\z"


def read_station_lines(spark: SparkSession, raw: str) -> DataFrame:
    """Read ``file_name``, ``record_no`` and the raw fields of well-formed lines in accepted files."""
    records = read_records(spark, raw, STATION_DIALECT)
    valid_records = records.where(_is_accepted_line() & col("fault").isNull())
    parsed = with_fields(valid_records, STATION_FIELDS, STATION_DIALECT)
    return parsed.select("file_name", "record_no", *STATION_FIELDS)


def clean_weather(
    spark: SparkSession,
    raw: str,
    trusted: str,
    quarantine: str | None = None,
    strict: bool = False,
    single_file: bool = False,
    sentinel_as: float | None = PUBLISHED_SENTINEL_REPLACEMENT,
) -> JobCounts:
    """Aggregate the station files in ``raw`` by day and overwrite the trusted CSV.

    Invalid records are handled by ``quarantine_problems`` and committed together with the daily
    output. If a ``strict`` job fails on them, the trusted folder is left unchanged.
    """
    with Workspace() as workspace, Publication(spark) as publication:
        summary = workspace.stage(
            summarise_records(read_records(spark, raw, STATION_DIALECT), sentinel_as)
        )
        draft = publication.draft(trusted, single_file)

        def write_quarantine() -> int:
            if (expected_header := get_most_common_header(summary)) is None:
                raise MissingInputError(f"{raw} holds no CSV file")
            path = quarantine or default_quarantine_path(trusted)
            return quarantine_problems(
                summary, expected_header, publication, path, strict
            )

        results = run_concurrent_jobs(
            spark, call, [write_quarantine, lambda: _write_staged_days(summary, draft)]
        )
    dropped_count, (day_count, line_count) = results
    return JobCounts(line_count + dropped_count, dropped_count, day_count)


def _write_staged_days(summary: DataFrame, draft: Draft) -> tuple[int, int]:
    """Write the daily aggregates to ``draft`` and return the day count and source line count."""
    observation = Observation()
    metrics = F.count("*").alias("days"), F.sum("line_count").alias("lines")
    with Workspace() as workspace:
        merged = merge_partial_aggregates(
            filter_daily_aggregates(summary), ["DATA"], DAILY_MEASURES_WITH_COUNT
        )
        totals = workspace.stage(merged.observe(observation, *metrics))
        day_count = observation.get["days"]
        line_count = observation.get["lines"]
        # If the output fits in one partition, sorting it needs no sampling pass and no shuffle.
        totals = totals.drop("line_count").coalesce(day_count // ROWS_PER_TASK + 1)
        days = round_and_label(finalize_aggregates(totals, DAILY_MEASURES))
        write_csv_draft(days, draft, order_by="DATA", byte_order_mark=True)
    return day_count, line_count or 0


def quarantine_problems(
    summary: DataFrame,
    expected_header: str | None,
    publication: Publication,
    path: str,
    strict: bool,
) -> int:
    """Quarantine each ``problem`` with its file and record, and return the dropped line count.

    - ``OTHER_WIDTH``: the line does not have 20 fields and is dropped. If it is the header, the
      whole file is dropped. Also reported for files that are empty or end before the header.
    - ``OPEN_QUOTE``: the line has an unclosed quote and is dropped.
    - ``OTHER_HEADER``: the header differs from the expected one. Fields are still read by position.
    - ``BAD_DATE``: the line has no parseable date and is dropped.
    - ``BAD_NUMBER``: the line has unparseable measures, which are treated as missing.

    If ``strict``, any problem other than ``BAD_DATE`` raises ``DataQualityError`` after the
    quarantine is committed.
    """
    draft = publication.draft(path)
    observation = Observation()
    is_dropped = (col("record_no") > 0) & (col("problem") != "BAD_NUMBER")
    metrics = [
        count_if(col("problem") == problem).alias(problem) for problem in _PROBLEMS
    ]
    metrics.append(count_if(is_dropped).alias("left_out"))
    write_table_draft(
        _find_problems(summary, expected_header).observe(observation, *metrics), draft
    )
    problem_counts = {
        problem: count for problem in _PROBLEMS if (count := observation.get[problem])
    }
    if problem_counts:
        message = f"the station files have the problems {problem_counts}; see {path}"
        if strict and problem_counts.keys() - {"BAD_DATE"}:
            publication.commit(draft)
            raise DataQualityError(message)
        log.warning(message)
    return observation.get["left_out"]


def count_problems_per_file(quarantined: DataFrame) -> DataFrame:
    """Summarise quarantined records by file and problem, as a report for station operators."""
    return quarantined.groupBy("file_name", "problem").agg(
        F.count("*").alias("record_count"), F.min("record_no").alias("first_record_no")
    )


def _is_accepted_line() -> Column:
    return (col("record_no") > 0) & (col("header_fields") == len(STATION_FIELDS))


def summarise_records(
    records: DataFrame, sentinel_as: float | None, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates and collect headers and invalid lines in a single pass.

    Valid lines are partially aggregated by date and ``keys``. Each header and invalid line keeps
    its own row, with the original record in ``noted``.
    """
    is_header = col("record_no") == 0
    selected_records = records.where(is_header | _is_accepted_line())
    lines = _with_daily_fields(selected_records)
    parsed_date = dates.year_first_date(col("data"))
    # The explode splits the codegen method, which would otherwise be too large for the JVM to compile.
    lines = lines.withColumns(
        {"DATA": explode(array(parsed_date)), "is_header": is_header}
    )
    should_retain_record = is_header | col("DATA").isNull() | col("has_bad_number")
    lines = lines.withColumn(
        "noted", when(should_retain_record, struct(*records.columns))
    )
    readings = with_typed_measures(lines, MAIN_MEASURES, sentinel_as)
    return compute_partial_aggregates(
        readings, [*keys, "is_header", "DATA", "noted"], DAILY_MEASURES_WITH_COUNT
    )


def _with_daily_fields(records: DataFrame) -> DataFrame:
    """Add the fields needed for daily aggregation and a ``has_bad_number`` flag.

    As a fast path, a single regex validates unquoted lines with numbers in the common format, and
    their five fields are extracted by substring. Only the remaining lines use the CSV parser.
    """
    record = col("record")
    is_fast_path = col("is_usual")
    separator = STATION_DIALECT.separator

    def extract_field(name: str) -> Column:
        prefix = substring_index(record, separator, STATION_FIELDS.index(name) + 1)
        extracted = substring_index(prefix, separator, -1)
        return when(is_fast_path, extracted).otherwise(col(name)).alias(name)

    flagged = records.withColumn(
        "is_usual", col("fault").isNull() & record.rlike(_USUAL_LINE)
    )
    parsed = with_fields(flagged, STATION_FIELDS, STATION_DIALECT, unless=is_fast_path)
    has_bad_number = when(is_fast_path, False).otherwise(
        any_bad_number(*STATION_MEASURES)
    )
    fields = map(extract_field, ["data", *MAIN_MEASURES])
    return parsed.select(
        *records.columns, *fields, has_bad_number.alias("has_bad_number")
    )


def filter_daily_aggregates(summary: DataFrame) -> DataFrame:
    """Return the summary rows used for daily aggregation: non-header rows with a valid date."""
    return summary.where(~col("is_header") & col("DATA").isNotNull())


def get_most_common_header(summary: DataFrame) -> str | None:
    """Return the most common header, preferring the expected field count, or None without files."""
    header_counts = (
        summary.where("is_header")
        .groupBy("noted.header_fields", "noted.record")
        .count()
    )
    has_expected_width = col("header_fields") == len(STATION_FIELDS)
    most_common = header_counts.orderBy(
        has_expected_width.desc(), desc("count"), "record"
    ).first()
    return most_common and most_common.record


def _find_problems(summary: DataFrame, expected_header: str | None) -> DataFrame:
    problem = (
        when(col("header_fields") != len(STATION_FIELDS), OTHER_WIDTH)
        .when(col("is_header"), when(col("record") != expected_header, "OTHER_HEADER"))
        .when(col("DATA").isNull(), coalesce("fault", lit("BAD_DATE")))
        .otherwise("BAD_NUMBER")
    )
    retained_records = summary.where(col("noted").isNotNull()).select(
        "is_header", "DATA", "noted.*"
    )
    classified = retained_records.select(
        "file_name", "record_no", problem.alias("problem"), "record"
    )
    return classified.where(col("problem").isNotNull())
