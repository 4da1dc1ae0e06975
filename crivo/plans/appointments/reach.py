"""Approximate distinct patient counts from mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
)

from crivo.functions.codes import TOTAL
from crivo.operators.sketches import DISTINCT_SKETCH_BITS, NUM_MERGE_BUCKETS
from crivo.operators.tables import union_by_name


def build_patient_sketches(appointments: DataFrame) -> DataFrame:
    """Build an appointment count and a patient HyperLogLog sketch per neighbourhood and month."""
    return (
        appointments.dropna(subset=["patient_id", "place"])
        .groupBy(
            "place", date_format("appointment_date", "yyyy-MM").alias("year_month")
        )
        .agg(
            count("*").alias("appointment_count"),
            hll_sketch_agg("patient_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per neighbourhood and month, with subtotals and a grand total.

    Totals across neighbourhoods are first merged within hash buckets, so that no single task
    receives every sketch.
    """
    group_keys = ["place", "year_month"]
    merge_aggs = (
        F.sum("appointment_count").alias("appointment_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    place_totals = (
        sketches.withColumn("year_month", lit(TOTAL))
        .groupBy(*group_keys)
        .agg(*merge_aggs)
    )
    cross_place_totals = (
        sketches.withColumn("lane", pmod(F.hash("place"), lit(NUM_MERGE_BUCKETS)))
        .groupBy("year_month", "lane")
        .agg(*merge_aggs)
        .withColumn("place", lit(TOTAL))
        .withColumn("year_month", explode(array("year_month", lit(TOTAL))))
        .groupBy(*group_keys)
        .agg(*merge_aggs)
    )
    return union_by_name(sketches, place_totals, cross_place_totals).select(
        *group_keys,
        "appointment_count",
        hll_sketch_estimate("sketch").alias("patients")
    )
