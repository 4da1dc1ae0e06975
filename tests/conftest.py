"""Shared Spark session and archive fixtures."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from crivo.session import build_session
from crivo.sources import records, splits
from tests.support.odd_archive import make_edge_case_tables, write_archive

settings.register_profile(
    "spark", max_examples=10, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a daylight saving time zone. Results must not depend on the time zone."""
    session = build_session(
        "crivo-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Limit JIT compilation, which takes longer than execution on tiny datasets.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def split_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs by using many small splits and partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=[0, 10**6], ids=["in splits", "whole"])
def any_plan(request, monkeypatch) -> None:
    """Run a test twice: once treating every file as large, and once treating every file as small."""
    monkeypatch.setattr(records, "SMALL_FILE_BYTES", request.param)
    monkeypatch.setattr(splits, "BLOCK_LINES", 3)


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """Return the path to an archive with two years of realistic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an archive of a few thousand rows with many data quality issues and return its path."""
    return write_archive(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
