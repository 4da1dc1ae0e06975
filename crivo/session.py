"""Spark session setup for the CLI.

The library also works with other sessions, provided column names remain case-insensitive.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

LOW_FOOTPRINT_SETTINGS = {
    # Limits a long job's peak disk usage to its largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark keeps several copies of each Arrow batch in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

SETTINGS = {
    **LOW_FOOTPRINT_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Joins can be heavily skewed towards a single station, neighbourhood or patient.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so Spark must split generated code at this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job compiles more classes than the 100 cached by default, and loads and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for each expression takes longer than planning the wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_conf_override_lock = threading.Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "crivo",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone a session with config overrides, which apply to its scans wherever they execute."""
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in [*inherited_conf, *settings.items()]:
        session.conf.set(key, value)
    return session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the session has not already set.

    Blocks may overlap across threads. Settings are reference-counted, and each is unset when the
    last block using it exits.
    """
    with _conf_override_lock:
        applied_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _conf_override_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in applied_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)
