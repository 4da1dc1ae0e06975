"""Audits of raw text columns. Each scans its table once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from crivo.functions import dates
from crivo.functions.checks import Parser, is_unparseable
from crivo.functions.text import fold_to_ascii, is_ascii, is_missing
from crivo.operators.cleaning import null_missing_marks
from crivo.operators.columns import (
    ColumnRule,
    column,
    text_columns,
    with_required_column,
)
from crivo.operators.tables import collect_check_results

# Exclude combining diacritics, since ASCII folding removes them by design.
_NON_ASCII_NON_DIACRITIC_PATTERN = r"[^\p{ASCII}\p{InCombiningDiacriticalMarks}]"


def find_invalid_dates(
    df: DataFrame, columns: Sequence[str], parse: Parser
) -> DataFrame:
    """Return ``row_no``, ``field`` and ``raw_value`` for each value that ``parse`` rejects."""
    checks = {
        name: when(is_unparseable(column(name), parse), column(name))
        for name in columns
    }
    return collect_check_results(df, ["row_no"], checks, "field", "raw_value")


def classify_date_format(text: Column) -> Column:
    """Classify a raw date's format. ``EITHER`` means it is valid month-first and day-first."""
    is_day_first = dates.day_first_date(text).isNotNull()
    is_month_first = dates.month_first_date(text).isNotNull()
    return (
        when(is_missing(text), "MISSING")
        .when(dates.year_first_date(text).isNotNull(), "YEAR_FIRST")
        .when(dates.iso_timestamp(text).isNotNull(), "ISO_TIMESTAMP")
        .when(is_month_first, when(is_day_first, "EITHER").otherwise("MONTH_FIRST"))
        .when(is_day_first, "DAY_FIRST")
        .otherwise("OTHER")
    )


def profile_date_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values per column and date format, with the minimum value as an example."""
    unpivoted_df = df.unpivot([], list(map(column, columns)), "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    return counts_df.groupBy(
        "column_name", classify_date_format(col("value")).alias("form")
    ).agg(F.sum("count").alias("value_count"), F.min("value").alias("example"))


def count_convention_violations(df: DataFrame) -> DataFrame:
    """Count missing, non-uppercase, non-ASCII and badly spaced values in each text column."""

    def count_violations(name: str) -> Column:
        text = column(name)
        has_bad_spacing = (
            text.startswith(" ") | text.endswith(" ") | text.contains("  ")
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(text.isNull()).alias("missing"),
            count_if(upper(text) != text).alias("not_upper"),
            count_if(~is_ascii(text)).alias("non_ascii"),
            count_if(has_bad_spacing).alias("bad_spacing"),
        )

    all_counts = array(*map(count_violations, text_columns(df))).alias("counts")
    return null_missing_marks(df).agg(all_counts).select(inline("counts"))


def find_ascii_fold_losses(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the characters that ASCII folding drops, per column, with counts and first row."""
    checks = {name: when(~is_ascii(column(name)), column(name)) for name in columns}
    non_ascii_df = collect_check_results(df, ["row_no"], checks, "column_name", "text")
    characters = regexp_extract_all("text", lit(_NON_ASCII_NON_DIACRITIC_PATTERN), 0)

    # Explode two arrays per value: all characters to count occurrences, distinct ones to count rows.
    is_occurrence = col("listing") == 0
    counts_df = (
        non_ascii_df.select("row_no", "column_name", characters.alias("characters"))
        .withColumn("listings", array("characters", array_distinct("characters")))
        .select(
            "row_no",
            "column_name",
            posexplode("listings").alias("listing", "characters"),
        )
        .withColumn("character", explode("characters"))
        .groupBy("column_name", "character")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("row_count"),
            F.min("row_no").alias("first_row_no"),
        )
    )
    dropped_code_point = when(
        fold_to_ascii(col("character")) == "", F.ascii("character")
    )
    return with_required_column(counts_df, "code_point", dropped_code_point).select(
        "column_name", "code_point", "occurrences", "row_count", "first_row_no"
    )


def find_orphan_values(
    child_df: DataFrame, parent_df: DataFrame, normalize: ColumnRule
) -> DataFrame:
    """Return each ``orphan_value`` in ``child_df`` but not ``parent_df``, with its ``row_count``.

    Both inputs must have a single column. Values are compared after ``normalize``, and nulls are
    ignored. Aggregating first normalizes each distinct value only once and avoids join skew: even
    a key that appears in a third of the rows is a single row in the join.
    """
    raw_counts_df = child_df.toDF("raw").groupBy("raw").count()
    grouped = raw_counts_df.groupBy(normalize(col("raw")).alias("value"))
    key_counts_df = grouped.agg(F.sum("count").alias("row_count"))
    parent_keys_df = (
        parent_df.toDF("raw").distinct().select(normalize(col("raw")).alias("value"))
    )
    orphans_df = key_counts_df.dropna().join(parent_keys_df, "value", "anti")
    return orphans_df.select(
        col("value").cast("string").alias("orphan_value"), "row_count"
    )
