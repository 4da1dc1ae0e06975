"""Salon retail inventory reports. Exact duplicate rows are dropped before aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from crivo.functions.codes import TOTAL, or_unknown
from crivo.functions.sums import (
    exact_difference,
    exact_product,
    exact_sum,
    merge_tallies,
    tally,
    tally_sum,
)
from crivo.functions.text import single_spaced
from crivo.plans.salon.cleaning import salon_key

BOOK_VALUE_TOLERANCE = 0.0005


def build_reorder_list(products: DataFrame) -> DataFrame:
    """Aggregate reorder units and cost per salon and supplier.

    Active products below their minimum stock level are restocked to their maximum.
    """
    on_hand = col("on_hand")
    needs_reorder = (
        col("is_active") & (on_hand < col("minimum")) & (on_hand < col("maximum"))
    )
    quantity = col("maximum").cast("bigint") - on_hand
    return (
        products.where(needs_reorder)
        .distinct()
        .groupBy("salon_id", _clean_company_name("supplier"))
        .agg(
            count("*").alias("product_count"),
            F.sum(quantity).alias("units"),
            exact_sum(exact_product(quantity, col("cost"))).alias("order_cost"),
        )
    )


def compute_stock_value(products: DataFrame) -> DataFrame:
    """Compute stock value and book value mismatches per supplier and brand, with subtotals."""
    stock_value = exact_product(col("on_hand"), col("cost"))
    amounts = {
        "stock_value": stock_value,
        "book_value": col("cog"),
        "ytd_sales": col("ytd"),
    }
    is_mismatch = (
        F.abs(exact_difference(col("cog"), stock_value)) > BOOK_VALUE_TOLERANCE
    )
    brand_aggregates = (
        products.distinct()
        .groupBy(_clean_company_name("supplier"), _clean_company_name("brand"))
        .agg(
            count("*").alias("product_count"),
            *(tally(amount).alias(name) for name, amount in amounts.items()),
            count_if(is_mismatch).alias("mismatches"),
        )
    )
    with_totals = brand_aggregates.rollup("supplier", "brand").agg(
        F.sum("product_count").alias("product_count"),
        *(tally_sum(merge_tallies(col(name))).alias(name) for name in amounts),
        F.sum("mismatches").alias("mismatches"),
    )
    return with_totals.fillna(TOTAL, ["supplier", "brand"])


def _clean_company_name(column_name: str) -> Column:
    return or_unknown(single_spaced(salon_key(col(column_name)))).alias(column_name)
