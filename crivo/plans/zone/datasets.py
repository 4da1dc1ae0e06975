"""Dataset definitions for the zone.

Each dataset has a folder named after it under the zone root, with the subfolders ``raw``,
``trusted``, ``quarantine``, ``table`` and ``runs``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from crivo.errors import SetupError
from crivo.plans.appointments import cleaning as appointments
from crivo.plans.csv_job import JobCounts
from crivo.plans.salon import cleaning as salon
from crivo.plans.weather import daily_job as weather


@dataclass(frozen=True)
class Dataset:
    """A dataset's cleaning job, trusted schema and date column."""

    name: str
    clean: Callable[..., JobCounts]
    trusted_schema: str
    date_column: str

    def folder(self, root: str, subfolder: str) -> str:
        return f"{root}/{self.name}/{subfolder}"


WEATHER = Dataset("weather", weather.clean_weather, weather.TRUSTED_SCHEMA, "DATA")
APPOINTMENTS = Dataset(
    "appointments",
    appointments.clean_appointments,
    appointments.TRUSTED_SCHEMA,
    "APPOINTMENTDAY",
)
CANCELLATIONS = Dataset(
    "cancellations",
    salon.clean_cancellations,
    salon.CANCELLATIONS_SCHEMA,
    "BOOKING_DATE",
)
DATASETS = {dataset.name: dataset for dataset in (WEATHER, APPOINTMENTS, CANCELLATIONS)}


def resolve_datasets(names: Sequence[str] | None) -> list[Dataset]:
    """Return the named datasets without duplicates, or all datasets if ``names`` is None."""
    unknown = sorted(set(names or ()) - DATASETS.keys())
    if unknown:
        raise SetupError(f"unknown datasets {unknown}; there are {list(DATASETS)}")
    return [
        DATASETS[name] for name in dict.fromkeys(DATASETS if names is None else names)
    ]
