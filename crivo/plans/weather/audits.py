"""Data quality checks for delivered weather files and their values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    explode,
    expr,
    last_day,
    lead,
    sequence,
    trunc,
    when,
)

from crivo.functions import dates
from crivo.functions.checks import is_unparseable
from crivo.functions.labels import temperature_band
from crivo.functions.numbers import (
    SENTINEL,
    any_bad_number,
    is_bad_number,
    replace_sentinel,
)
from crivo.functions.text import count_char
from crivo.operators.cleaning import round_numbers
from crivo.operators.rollup import COUNT, MEAN, Measure, aggregate_measures
from crivo.operators.tables import collect_check_results
from crivo.plans.weather.readings import (
    MAIN_MEASURES,
    PUBLISHED_SENTINEL_REPLACEMENT,
    TEMPERATURE,
    parse_dated_readings,
)
from crivo.sources.layouts import STATION_DIALECT, STATION_FIELDS, STATION_MEASURES

_CHECKED_MEASURES = (
    *MAIN_MEASURES,
    "temp_orvalho_c",
    "temp_max_c",
    "temp_min_c",
    "vento_direcao_graus",
    "vento_rajada_max_ms",
)


def _header_field_count() -> Column:
    return count_char(col("header_line"), STATION_DIALECT.separator) + 1


def _file_rejection_reason() -> Column:
    """Return the reason the daily job would skip an archived file, or null if it is accepted."""
    not_csv = ~col("file_name").rlike(r"(?i)\.csv\z")
    return when(not_csv, "NOT_CSV").when(
        _header_field_count() != len(STATION_FIELDS), "BAD_HEADER"
    )


def filter_accepted_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Keep only the archived lines from files that the daily job accepts."""
    return lines.join(files.where(_file_rejection_reason().isNull()), "file_id", "semi")


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each delivered file's status, line counts, date range and delivery delay."""
    parsed_date = dates.year_first_date(col("data"))
    file_stats = lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        count_if(parsed_date.isNull()).alias("undated_lines"),
        count_if(dates.second_of_day(col("hora_utc")).isNull()).alias("untimed_lines"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )
    accepted_status = when(col("line_count").isNull(), "EMPTY").otherwise("OK")
    count_columns = ["line_count", "undated_lines", "untimed_lines"]
    audit = files.join(file_stats, "file_id", "left").select(
        "file_id",
        "file_name",
        coalesce(_file_rejection_reason(), accepted_status).alias("status"),
        _header_field_count().alias("header_fields"),
        *count_columns,
        "first_date",
        "last_date",
        datediff("received_at", "last_date").alias("delay_days"),
    )
    return audit.fillna(0, count_columns)


def find_invalid_values(lines: DataFrame) -> DataFrame:
    """Return one row per unparseable date, time or measure, with its file and line number.

    The date is required, so a missing date is also invalid. Times and measures may be missing.
    """

    def is_bad_date(text: Column) -> Column:
        return dates.year_first_date(text).isNull()

    def is_bad_time(text: Column) -> Column:
        return is_unparseable(text, dates.second_of_day)

    has_bad_datetime = is_bad_date(col("data")) | is_bad_time(col("hora_utc"))
    field, value = col("field"), col("raw_value")
    reason = (
        when(field == "data", when(is_bad_date(value), "BAD_DATE"))
        .when(field == "hora_utc", when(is_bad_time(value), "BAD_TIME"))
        .when(is_bad_number(value), "BAD_NUMBER")
    )
    checked_columns = ["data", "hora_utc", *STATION_MEASURES]
    return (
        lines.where(has_bad_datetime | any_bad_number(*STATION_MEASURES))
        .unpivot(
            ["file_id", "line_no", "station"], checked_columns, "field", "raw_value"
        )
        .select(
            "file_id",
            "line_no",
            "field",
            "station",
            "raw_value",
            reason.alias("reason"),
        )
        .where(col("reason").isNotNull())
    )


def check_plausibility(lines: DataFrame) -> DataFrame:
    """Return one row per reading and violated physical rule, with the ``observed`` value."""
    rain = col("PRECIPITACAO_MM")
    humidity = col("UMIDADE_RELATIVA")
    direction = col("VENTO_DIRECAO_GRAUS")
    gust = col("VENTO_RAJADA_MAX_MS")
    air_temp = col("TEMP_AR_C")
    dew_point = col("TEMP_ORVALHO_C")
    rules = {
        "NEGATIVE_RAIN": when(rain < 0, rain),
        "HUMIDITY_RANGE": when(~humidity.between(0, 100), humidity),
        "DIRECTION_RANGE": when(~direction.between(0, 360), direction),
        "GUST_BELOW_SPEED": when(gust < col("VENTO_VELOCIDADE_MS"), gust),
        "TEMP_ABOVE_MAX": when(air_temp > col("TEMP_MAX_C"), air_temp),
        "TEMP_BELOW_MIN": when(air_temp < col("TEMP_MIN_C"), air_temp),
        "DEW_ABOVE_TEMP": when(dew_point > air_temp, dew_point),
    }
    id_columns = ["file_id", "line_no", "station", "DATA"]
    readings = parse_dated_readings(lines, _CHECKED_MEASURES)
    violations = collect_check_results(
        readings, id_columns, rules, "rule_name", "observed"
    )
    return violations.select(
        "file_id", "line_no", "rule_name", "station", "DATA", "observed"
    )


def measure_sentinel_impact(lines: DataFrame) -> DataFrame:
    """Compare the daily mean temperature and band with sentinels treated as zero versus null.

    Only station days with at least one sentinel temperature are returned.
    """
    temperature = col("TEMP_AR_C")
    readings = parse_dated_readings(
        lines, [TEMPERATURE], sentinel_as=SENTINEL
    ).withColumns(
        {
            "sentinel": when(temperature == SENTINEL, temperature),
            "as_zero": replace_sentinel(temperature, PUBLISHED_SENTINEL_REPLACEMENT),
            "as_missing": replace_sentinel(temperature, None),
        }
    )
    measures = [
        Measure("sentinel_lines", COUNT, "sentinel"),
        Measure("mean_as_zero", MEAN, "as_zero"),
        Measure("mean_as_missing", MEAN, "as_missing"),
    ]
    affected_days = aggregate_measures(readings, ["station", "DATA"], measures).where(
        col("sentinel_lines") > 0
    )
    return (
        round_numbers(affected_days, ["mean_as_zero", "mean_as_missing"])
        .withColumn("band_as_zero", temperature_band(col("mean_as_zero")))
        .withColumn("band_as_missing", temperature_band(col("mean_as_missing")))
        .withColumn(
            "band_changed", ~col("band_as_zero").eqNullSafe(col("band_as_missing"))
        )
    )


def compute_monthly_completeness(lines: DataFrame) -> DataFrame:
    """Count reported days, and days with a value for each main measure, per station and month.

    Missing months between a station's first and last reported month are zero-filled.
    """
    count_columns = [
        "days_with_rain_value",
        "days_with_temp",
        "days_with_humidity",
        "days_with_wind",
    ]
    daily_counts = (
        parse_dated_readings(lines, MAIN_MEASURES)
        .groupBy("station", "DATA")
        .agg(
            *(
                count(measure).alias(name)
                for measure, name in zip(MAIN_MEASURES, count_columns)
            )
        )
    )
    monthly_counts = daily_counts.groupBy(
        "station", trunc("DATA", "month").alias("reported_month")
    ).agg(
        count("*").alias("days_reported"),
        *(count_if(col(name) > 0).alias(name) for name in count_columns),
    )

    # Explode each reported month to also cover the missing months before the next reported one.
    month = col("reported_month")
    next_month = lead(month).over(Window.partitionBy("station").orderBy(month))
    monthly_counts = monthly_counts.withColumn(
        "until", coalesce(add_months(next_month, -1), month)
    )
    calendar = monthly_counts.withColumn(
        "month_start", explode(sequence(month, "until", expr("INTERVAL 1 MONTH")))
    )

    def count_or_zero(name: str) -> Column:
        return when(col("month_start") == month, col(name)).otherwise(0).cast("int")

    return calendar.select(
        "station",
        "month_start",
        count_or_zero("days_reported").alias("days_reported"),
        (dayofmonth(last_day("month_start")) - count_or_zero("days_reported")).alias(
            "days_absent"
        ),
        *(count_or_zero(name).alias(name) for name in count_columns),
    )
