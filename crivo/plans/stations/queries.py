"""Station queries that run against an archive folder."""

from pyspark.sql import DataFrame, SparkSession

from crivo.operators.nearest import find_nearest_neighbours
from crivo.plans.stations import catalog
from crivo.scratch import create_scratch_folder
from crivo.sources.archive import read_table
from crivo.sources.stored import publish_table

NEIGHBOURS = 3


def station_catalog(spark: SparkSession, archive: str) -> DataFrame:
    """List each station with the name and position from its latest file."""
    return catalog.build_station_catalog(read_table(spark, archive, "weather_files"))


def station_history(spark: SparkSession, archive: str) -> DataFrame:
    """Publish each station's name and position history with validity periods."""
    history = catalog.build_station_history(read_table(spark, archive, "weather_files"))
    return publish_table(history, f"{create_scratch_folder(spark, 'stations')}/history")


def station_nearest_neighbours(spark: SparkSession, archive: str) -> DataFrame:
    """Find each station's three nearest neighbours, for use as fallbacks during an outage."""
    return find_nearest_neighbours(
        station_catalog(spark, archive), "station", NEIGHBOURS
    )


def station_localities(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster stations into localities by transitively linking those within 10 km."""
    return catalog.assign_localities(station_catalog(spark, archive))
