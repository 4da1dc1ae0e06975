"""Jobs that clean the salon cancellation, no-show, service and product exports into trusted CSVs.

Unlike the appointment job, these uppercase text before stripping accents, so the sharp s (U+00DF)
becomes ``SS``. Their ``options`` are ``strict`` and ``single_file``; see ``clean_and_publish``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, trim, upper

from crivo.functions.text import fold_to_ascii, null_if_empty, null_if_missing
from crivo.operators.cleaning import Step
from crivo.operators.tables import union_by_name
from crivo.plans.csv_job import JobCounts, clean_and_publish
from crivo.sources.archive import export_schema
from crivo.sources.csv_files import ROW_INDEX, read_csv, read_export
from crivo.sources.layouts import NO_SHOWS, PRODUCTS, SERVICES

LISTING_STEPS = (
    Step("null_missing_marks"),
    Step("uppercase_headers"),
    Step("uppercase_text"),
    Step("strip_accents"),
    Step("null_empty_text"),
)
CANCELLATION_STEPS = (
    Step("standardize_dates", ["Cancel Date", "Booking Date"]),
    *LISTING_STEPS,
)
NO_SHOW_STEPS = (Step("standardize_dates", ["Date"]), *LISTING_STEPS)

NAN_STEPS = (Step("fill_missing_text"), Step("uppercase_text"), Step("strip_accents"))
"""Steps for consumers of legacy trusted files, which use the string NAN for missing text."""

CANCELLATIONS_SCHEMA = f"""
    {ROW_INDEX} bigint, SALON bigint, `CANCEL DATE` date, CODE string, SERVICE string,
    STAFF string, `BOOKING DATE` date, `CANCELED BY` string, DAYS int"""
NO_SHOWS_SCHEMA = "SALON bigint, DATE date, CODE string, SERVICE string, STAFF string"
SERVICES_SCHEMA = (
    "CODE string, ISACTIVE boolean, DESC string, CATE string, PRICE int, COST int"
)
PRODUCTS_SCHEMA = """
    SALON bigint, ISACTIVE boolean, CODE string, DESCRIPTION string, SUPPLIER string,
    BRAND string, CATEGORY string, PRICE double, `ON HAND` int, MINIMUM int, MAXIMUM int,
    COST double, COG double, YTD double, PACKAGE boolean"""


def salon_key(text: Column) -> Column:
    """Normalize text as the salon jobs do and trim it, for use as a grouping or join key."""
    return null_if_empty(trim(fold_to_ascii(upper(null_if_missing(text)))))


def clean_cancellations(
    spark: SparkSession,
    raw: str,
    trusted: str,
    quarantine: str | None = None,
    **options: bool,
) -> JobCounts:
    """Clean the cancellation CSV at ``raw`` and overwrite the trusted CSV.

    ``Cancel Date`` and ``Booking Date`` are required; any other columns are allowed. Row order
    is preserved, and gaps in the row index show where rows were rejected.
    """
    raw_df = read_export(spark, raw)
    return clean_and_publish(raw_df, CANCELLATION_STEPS, trusted, quarantine, **options)


def clean_no_shows(
    spark: SparkSession,
    raw: str,
    trusted: str,
    quarantine: str | None = None,
    **options: bool,
) -> JobCounts:
    """Clean the no-show report at ``raw`` and overwrite the trusted CSV."""
    raw_df = read_csv(spark, raw, export_schema(NO_SHOWS), keep_broken=True)
    return clean_and_publish(raw_df, NO_SHOW_STEPS, trusted, quarantine, **options)


def clean_services(
    spark: SparkSession,
    raw: str,
    trusted: str,
    quarantine: str | None = None,
    **options: bool,
) -> JobCounts:
    """Clean the service list at ``raw`` and overwrite the trusted CSV."""
    raw_df = read_csv(spark, raw, export_schema(SERVICES), keep_broken=True)
    return clean_and_publish(raw_df, LISTING_STEPS, trusted, quarantine, **options)


def clean_products(
    spark: SparkSession,
    raw: str,
    trusted: str,
    quarantine: str | None = None,
    **options: bool,
) -> JobCounts:
    """Clean the product list at ``raw`` and overwrite the trusted CSV."""
    raw_df = read_csv(spark, raw, export_schema(PRODUCTS), keep_broken=True)
    return clean_and_publish(raw_df, LISTING_STEPS, trusted, quarantine, **options)


def build_price_list(services_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Union the trusted services and products, with a ``KIND`` column identifying the source."""
    services_df = services_df.withColumnsRenamed(
        {"DESC": "DESCRIPTION", "CATE": "CATEGORY"}
    )
    return union_by_name(
        services_df.withColumn("KIND", lit("SERVICE")),
        products_df.withColumn("KIND", lit("PRODUCT")),
    ).select(
        "KIND", "SALON", "ISACTIVE", "CODE", "DESCRIPTION", "CATEGORY", "PRICE", "COST"
    )
