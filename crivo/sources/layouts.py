"""CSV dialects and column layouts of the raw input files."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from crivo.operators.columns import rename_columns

QUOTE = '"'

Encoding = Literal["UTF-8", "ISO-8859-1"]


@dataclass(frozen=True)
class Dialect:
    """The format of a delimited file.

    ``preamble_lines`` is the number of lines before the header. ``width`` is the expected field
    count per record; if unset, the header's field count is used.
    """

    separator: str = ","
    encoding: Encoding = "UTF-8"
    preamble_lines: int = 0
    width: int | None = None

    @property
    def options(self) -> dict[str, str]:
        """Spark CSV options for reading and writing every value verbatim.

        By default, Spark trims values, escapes quotes with a backslash, and drops NUL characters.
        """
        return {
            "sep": self.separator,
            "escape": QUOTE,
            "charToEscapeQuoteEscaping": QUOTE,
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


EXPORT_DIALECT = Dialect()
STATION_DIALECT = Dialect(
    separator=";", encoding="ISO-8859-1", preamble_lines=8, width=20
)

# Station file fields, in file order. The last one comes from the trailing semicolon.
STATION_FIELDS = (
    "data",
    "hora_utc",
    "precipitacao_mm",
    "pressao_estacao_mb",
    "pressao_max_mb",
    "pressao_min_mb",
    "radiacao_kj_m2",
    "temp_ar_c",
    "temp_orvalho_c",
    "temp_max_c",
    "temp_min_c",
    "temp_orvalho_max_c",
    "temp_orvalho_min_c",
    "umidade_max",
    "umidade_min",
    "umidade_relativa",
    "vento_direcao_graus",
    "vento_rajada_max_ms",
    "vento_velocidade_ms",
    "descartar",
)
STATION_MEASURES = STATION_FIELDS[2:-1]


@dataclass(frozen=True)
class Export:
    """A CSV export's archive table and its column-to-header mapping, in file order."""

    table: str
    headers: dict[str, str]

    def with_headers(self, archive_df: DataFrame) -> DataFrame:
        """Rename archive columns to their CSV header names."""
        return rename_columns(archive_df, self.headers)


APPOINTMENTS = Export(
    "appointments",
    {
        "patient_id": "PatientId",
        "appointment_id": "AppointmentID",
        "gender": "Gender",
        "scheduled_day": "ScheduledDay",
        "appointment_day": "AppointmentDay",
        "age": "Age",
        "neighbourhood": "Neighbourhood",
        "scholarship": "Scholarship",
        "hypertension": "Hypertension",
        "diabetes": "Diabetes",
        "sms_received": "SMS_received",
        "notes": "Notes",
        "no_show": "No-show",
    },
)

CANCELLATIONS = Export(
    "salon_cancellations",
    {
        "salon_id": "Salon",
        "cancel_date": "Cancel Date",
        "code": "Code",
        "service": "Service",
        "staff": "Staff",
        "booking_date": "Booking Date",
        "canceled_by": "Canceled By",
        "days": "Days",
    },
)

NO_SHOWS = Export(
    "salon_no_shows",
    {
        "salon_id": "Salon",
        "no_show_date": "Date",
        "code": "Code",
        "service": "Service",
        "staff": "Staff",
    },
)

SERVICES = Export(
    "salon_services",
    {
        "code": "Code",
        "is_active": "IsActive",
        "description": "Desc",
        "category": "Cate",
        "price": "Price",
        "cost": "Cost",
    },
)

PRODUCTS = Export(
    "salon_products",
    {
        "salon_id": "Salon",
        "is_active": "IsActive",
        "code": "Code",
        "description": "Description",
        "supplier": "Supplier",
        "brand": "Brand",
        "category": "Category",
        "price": "Price",
        "on_hand": "On Hand",
        "minimum": "Minimum",
        "maximum": "Maximum",
        "cost": "Cost",
        "cog": "COG",
        "ytd": "YTD",
        "is_package": "Package",
    },
)
