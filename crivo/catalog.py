"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crivo.plans.appointments import queries as appointments
from crivo.plans.quality import queries as quality
from crivo.plans.salon import queries as salon
from crivo.plans.stations import queries as stations
from crivo.plans.toolkit import queries as toolkit
from crivo.plans.weather import queries as weather
from crivo.plans.zone import queries as zone
from crivo.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (zone, weather, stations, appointments, salon, quality, streaming, toolkit)


def queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
