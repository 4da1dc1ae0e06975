"""Patient-level analyses: consistency checks, attendance history and rebookings.

A placeholder id can heavily skew ``patient_id``, so these analyses avoid self-joins and
per-patient windows over individual appointments. They reduce the data to patient-day grain,
whose size is bounded by the calendar, and join the results back on patient and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    lit,
    posexplode,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from crivo.operators.tables import collect_check_results

MAX_AGE = 120
RECENT_DAYS = 90

VISIT_COLUMNS = (
    "appointment_id",
    "patient_id",
    "scheduled_at",
    "appointment_date",
    "no_show",
)
"""Columns required by the attendance history and rebooking analyses."""


def check_consistency(appointments: DataFrame) -> DataFrame:
    """Return one row per appointment and violated rule, whether row-level or patient-level."""
    patient_window = Window.partitionBy("patient_id")
    has_both_sexes = F.max("as_male").over(patient_window) & F.max("as_female").over(
        patient_window
    )
    flagged_days = (
        _filter_known_patients(appointments)
        .groupBy("patient_id", "appointment_date")
        .agg(
            (count("*") > 1).alias("same_day"),
            F.max(col("sex") == "M").alias("as_male"),
            F.max(col("sex") == "F").alias("as_female"),
        )
        .withColumn("sex_conflict", has_both_sexes)
        .where(col("same_day") | col("sex_conflict"))
    )
    rules = {
        "BOOKED_AFTER_VISIT": col("lead_days") < 0,
        "AGE_RANGE": ~col("age").between(0, MAX_AGE),
        "NO_PATIENT": col("patient_id").isNull(),
        "UNKNOWN_OUTCOME": col("no_show").isNull(),
        "SEX_CONFLICT": col("sex_conflict"),
        "SAME_DAY": col("same_day"),
    }
    violations = collect_check_results(
        appointments.join(flagged_days, ["patient_id", "appointment_date"], "left"),
        ["appointment_id", "patient_id", "appointment_date"],
        {name: when(is_violated, True) for name, is_violated in rules.items()},
        "rule_name",
        "is_broken",
    )
    return violations.select(
        "appointment_id", "rule_name", "patient_id", "appointment_date"
    )


def with_attendance_history(appointments: DataFrame) -> DataFrame:
    """Add the patient's point-in-time attendance history as of the booking day.

    Adds ``prior_appointments``, ``prior_no_shows``, ``recent_no_shows`` and
    ``days_since_attended``. An appointment booked after its visit date would count towards its
    own history, so its contribution is subtracted.
    """
    booking_day = col("day")
    visit_day = unix_date("appointment_date")
    no_show = col("no_show")
    in_own_history = no_show.isNotNull() & (visit_day < booking_day)
    is_own_no_show = in_own_history & (no_show == 1)

    def exclude_self(count_col: str, includes_self: Column) -> Column:
        return coalesce(col(count_col) - includes_self.cast("int"), lit(0))

    last_visit = col("last_visit")
    last_visit_is_self = (
        in_own_history
        & (no_show == 0)
        & (last_visit["day"] == visit_day)
        & (last_visit["attended"] == 1)
    )
    last_attended_day = when(last_visit_is_self, last_visit["visit_before"]).otherwise(
        last_visit["day"]
    )
    return (
        appointments.withColumn("day", _booking_day())
        .join(_attendance_by_booking_day(appointments), ["patient_id", "day"], "left")
        .select(
            *appointments.columns,
            exclude_self("known", in_own_history).alias("prior_appointments"),
            exclude_self("missed", is_own_no_show).alias("prior_no_shows"),
            exclude_self(
                "recent", is_own_no_show & (booking_day - visit_day <= RECENT_DAYS)
            ).alias("recent_no_shows"),
            (booking_day - last_attended_day).alias("days_since_attended"),
        )
    )


def _attendance_by_booking_day(appointments: DataFrame) -> DataFrame:
    """Compute each patient's attendance history as of the start of each booking day."""
    event_days = array(_booking_day(), unix_date("appointment_date"))
    is_visit = col("role") == 1
    patient_days = (
        _filter_known_patients(appointments)
        .select("patient_id", "no_show", posexplode(event_days).alias("role", "day"))
        .groupBy("patient_id", "day")
        .agg(
            F.max(~is_visit).alias("has_booking"),
            count_if(is_visit & (col("no_show") == 0)).alias("attended"),
            count_if(is_visit & (col("no_show") == 1)).alias("no_shows"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    prior_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    has_attended = col("attended") > 0
    visit = when(has_attended, struct("day", "attended", "visit_before"))
    return (
        patient_days.withColumn(
            "visit_before", F.max(when(has_attended, col("day"))).over(prior_window)
        )
        .select(
            "patient_id",
            "day",
            "has_booking",
            F.sum(col("attended") + col("no_shows")).over(prior_window).alias("known"),
            F.sum("no_shows").over(prior_window).alias("missed"),
            F.sum("no_shows")
            .over(patient_window.rangeBetween(-RECENT_DAYS, -1))
            .alias("recent"),
            last(visit, ignorenulls=True).over(prior_window).alias("last_visit"),
        )
        .where("has_booking")
    )


def find_rebookings(appointments: DataFrame) -> DataFrame:
    """Match each no-show to the patient's first other booking made on or after the missed day."""
    no_shows = _filter_known_patients(appointments).where(col("no_show") == 1)
    no_shows = no_shows.withColumn("day", unix_date("appointment_date"))

    # The first booking may be the missed appointment itself, so keep the second as a fallback.
    booking = struct("scheduled_at", "appointment_id", "no_show")
    day_window = Window.partitionBy("patient_id", "day").orderBy("booking")
    first_bookings = (
        _filter_known_patients(appointments)
        .select("patient_id", _booking_day().alias("day"), booking.alias("booking"))
        .withColumn("place", row_number().over(day_window))
        .where(col("place") <= 2)
    )
    no_show_days = no_shows.select(
        "patient_id", "day", lit(0).alias("place")
    ).distinct()
    descending_window = Window.partitionBy("patient_id").orderBy(
        desc("day"), desc("place")
    )
    future_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    is_booking = col("place") > 0
    next_bookings = (
        first_bookings.unionByName(no_show_days, allowMissingColumns=True)
        .withColumn("first", last("booking", ignorenulls=True).over(future_window))
        .withColumn(
            "second", last(when(is_booking, col("first")), True).over(future_window)
        )
        .where(~is_booking)
        .select("patient_id", "day", "first", "second")
    )

    is_self_match = col("first.appointment_id") == col("appointment_id")
    rebooking = when(is_self_match, col("second")).otherwise(col("first"))
    return no_shows.join(next_bookings, ["patient_id", "day"]).select(
        "appointment_id",
        "patient_id",
        "appointment_date",
        rebooking["appointment_id"].alias("next_appointment_id"),
        datediff(rebooking["scheduled_at"], "appointment_date").alias("days_to_rebook"),
        rebooking["no_show"].alias("next_no_show"),
    )


def _filter_known_patients(appointments: DataFrame) -> DataFrame:
    return appointments.where(col("patient_id").isNotNull())


def _booking_day() -> Column:
    return unix_date(to_date("scheduled_at"))
