"""Entry points that run the salon jobs and analyses against an archive folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crivo.operators.cleaning import apply_steps
from crivo.operators.columns import underscore_headers
from crivo.plans.csv_job import restore_dataset
from crivo.plans.salon import bookings, cleaning, forecast, losses, stock
from crivo.plans.weather.days import aggregate_station_days
from crivo.scratch import create_scratch_folder
from crivo.sources.archive import read_table
from crivo.sources.csv_files import read_csv
from crivo.sources.layouts import CANCELLATIONS, NO_SHOWS, PRODUCTS, SERVICES
from crivo.sources.stored import publish_table

FORECAST_FROM = date(2024, 12, 1)


def _load_cancellations(spark: SparkSession, archive: str) -> DataFrame:
    return bookings.parse_cancellations(
        read_table(spark, archive, "salon_cancellations")
    )


def _load_missed_bookings(spark: SparkSession, archive: str) -> DataFrame:
    no_shows_df = bookings.parse_no_shows(read_table(spark, archive, "salon_no_shows"))
    return bookings.build_missed_bookings(
        _load_cancellations(spark, archive), no_shows_df
    )


def cancellations_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Run the cancellation job on the restored export, and return the trusted CSV's rows."""
    raw, trusted = restore_dataset(spark, archive, CANCELLATIONS)
    cleaning.clean_cancellations(spark, raw, trusted)
    trusted_df = read_csv(
        spark, trusted, cleaning.CANCELLATIONS_SCHEMA, parse_dates=False
    )
    return underscore_headers(trusted_df)


def no_shows_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Run the no-show job on the restored report, and return the trusted CSV's rows."""
    raw, trusted = restore_dataset(spark, archive, NO_SHOWS)
    cleaning.clean_no_shows(spark, raw, trusted)
    return read_csv(spark, trusted, cleaning.NO_SHOWS_SCHEMA, parse_dates=False)


def listings_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the restored service and product lists, and return them as one price list."""
    raw_services, trusted_services = restore_dataset(spark, archive, SERVICES)
    raw_products, trusted_products = restore_dataset(spark, archive, PRODUCTS)
    cleaning.clean_services(spark, raw_services, trusted_services)
    cleaning.clean_products(spark, raw_products, trusted_products)
    return cleaning.build_price_list(
        read_csv(spark, trusted_services, cleaning.SERVICES_SCHEMA),
        read_csv(spark, trusted_products, cleaning.PRODUCTS_SCHEMA),
    )


def text_nulls_as_nan(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the no-show report's text columns for consumers that expect NAN for missing text."""
    no_shows_df = read_table(spark, archive, "salon_no_shows")
    return apply_steps(no_shows_df.drop("no_show_date"), cleaning.NAN_STEPS)


def cancellation_days_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Validate the recorded days of notice against the cancellation and booking dates."""
    return bookings.audit_cancellation_notice(_load_cancellations(spark, archive))


def cancellation_notice_by_staff(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise cancellation counts and days of notice by salon and staff member."""
    return bookings.summarise_notice_by_staff(_load_cancellations(spark, archive))


def salon_missed_bookings(spark: SparkSession, archive: str) -> DataFrame:
    """Publish a table with one row per booking that was cancelled, a no-show, or both."""
    return publish_table(
        _load_missed_bookings(spark, archive),
        f"{create_scratch_folder(spark, 'salon')}/missed",
    )


def salon_lost_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Compute revenue lost to no-shows and late cancellations by salon, month and category."""
    services_df = read_table(spark, archive, "salon_services")
    return losses.compute_lost_revenue(
        _load_missed_bookings(spark, archive), services_df
    )


def salon_client_reliability(spark: SparkSession, archive: str) -> DataFrame:
    """Find clients with repeated no-shows or cancellations."""
    return losses.summarise_client_reliability(_load_missed_bookings(spark, archive))


def salon_misses_by_weather(spark: SparkSession, archive: str) -> DataFrame:
    """Compare missed bookings per salon-day across weather conditions."""
    salons_df = read_table(spark, archive, "salons")
    station_days_df = aggregate_station_days(
        read_table(spark, archive, "weather_readings")
    )
    return losses.missed_bookings_by_weather(
        _load_missed_bookings(spark, archive), salons_df, station_days_df
    )


def salon_miss_forecast(
    spark: SparkSession, archive: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Forecast daily missed bookings for each salon over a four-week horizon."""
    return forecast.forecast_missed_bookings(
        _load_missed_bookings(spark, archive), forecast_from
    ).days


def product_reorder_list(spark: SparkSession, archive: str) -> DataFrame:
    """Build the product reorder list for each salon and supplier."""
    return stock.build_reorder_list(read_table(spark, archive, "salon_products"))


def product_stock_value(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the chain's stock value by supplier and brand, with subtotals."""
    return stock.compute_stock_value(read_table(spark, archive, "salon_products"))
