"""Publish unaggregated weather lines through a cleaning pipeline with strict number parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, col, lit

from crivo.functions.checks import FAULT
from crivo.operators.cleaning import Step
from crivo.operators.tables import union_by_name
from crivo.plans.csv_job import clean_and_publish
from crivo.sources.csv_files import read_csv_text
from crivo.sources.layouts import STATION_MEASURES
from crivo.sources.stored import read_published

_MEASURES = [name.upper() for name in STATION_MEASURES]

STRICT_NUMBER_STEPS = (
    Step("uppercase_headers"),
    Step("parse_year_first_dates", ["DATA"]),
    Step("parse_decimals", _MEASURES, {"strict": True}),
    Step("replace_sentinels", _MEASURES),
    Step("format_dates", ["DATA"]),
)


def publish_lines(
    lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    steps: Sequence[Step] = STRICT_NUMBER_STEPS,
    strict: bool = False,
) -> DataFrame:
    """Publish or quarantine archived lines, then read both outputs to return each line's outcome."""
    clean_and_publish(lines, steps, output_path, quarantine_path, strict)
    spark = lines.sparkSession
    key_cols = [col(name).cast("bigint").alias(name) for name in ("FILE_ID", "LINE_NO")]
    quarantined = read_published(spark, quarantine_path).select(
        *key_cols,
        lit("QUARANTINED").alias("outcome"),
        col(FAULT)["column"].alias("failed_column"),
        col(FAULT)["content"].alias("raw_value"),
    )
    measures = array_join(array(*_MEASURES), ",", "").alias("measures")
    outcome = lit("PUBLISHED").alias("outcome")
    published = read_csv_text(spark, output_path).select(
        *key_cols, outcome, "DATA", measures
    )
    return union_by_name(quarantined, published)
