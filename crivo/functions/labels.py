"""Categorical labels for daily data: season, temperature band, weekday and rain."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, get, lit, month, when, year

from crivo.functions.numbers import nan_to_null


@dataclass(frozen=True)
class Bands:
    """Labelled bins defined by ascending cut points. Each bin includes its lower bound."""

    labels: Sequence[str]
    cuts: Sequence[float]

    def __post_init__(self) -> None:
        if not self.cuts or len(self.labels) != len(self.cuts) + 1:
            raise ValueError(
                "bands need at least one cut, and one label more than cuts"
            )
        if list(self.cuts) != sorted(set(self.cuts)):
            raise ValueError("the cuts of bands must ascend")

    def label(self, value: Column) -> Column:
        """Return the label of the band containing ``value``, or null for null input."""
        label_expr = when(value >= self.cuts[-1], self.labels[-1])
        for label, upper_bound in zip(self.labels, self.cuts):
            label_expr = label_expr.when(value < upper_bound, label)
        return label_expr


# Southern Hemisphere seasons and their start dates, encoded as month * 100 + day.
SEASONS = Bands(
    ("VERAO", "OUTONO", "INVERNO", "PRIMAVERA", "VERAO"), (321, 621, 922, 1221)
)

# Daily mean temperature bands, in degrees Celsius.
TEMPERATURE_BANDS = Bands(
    ("MUITO_FRIO", "FRIO", "AGRADAVEL", "QUENTE", "MUITO_QUENTE"), (10, 17, 24, 30)
)

# Portuguese weekday names, starting with Monday.
WEEKDAYS = (
    "SEGUNDA-FEIRA",
    "TERÇA-FEIRA",
    "QUARTA-FEIRA",
    "QUINTA-FEIRA",
    "SEXTA-FEIRA",
    "SÁBADO",
    "DOMINGO",
)

RAINY_DAY_MM = 1.0
RAIN_BANDS = Bands(("DRY", "RAINY"), (RAINY_DAY_MM,))


def season(day: Column, seasons: Bands = SEASONS) -> Column:
    """Return the season of a date."""
    return seasons.label(month(day) * 100 + dayofmonth(day))


def season_year(day: Column, seasons: Bands = SEASONS) -> Column:
    """Return the year a date's season ends in, so a season spanning New Year is not split."""
    in_last_season = month(day) * 100 + dayofmonth(day) >= seasons.cuts[-1]
    return year(day) + in_last_season.cast("int")


def temperature_band(celsius: Column, bands: Bands = TEMPERATURE_BANDS) -> Column:
    """Return the temperature band, or null for null and NaN input."""
    return bands.label(nan_to_null(celsius))


def weekday(day: Column, names: Sequence[str] = WEEKDAYS) -> Column:
    """Return the weekday name of a date, given seven ``names`` starting with Monday."""
    return get(lit(list(names)), F.weekday(day))
