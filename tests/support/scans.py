"""Collect runtime scan metrics from Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ScanMetrics:
    """Number of rows read from files and stages executed by a set of Spark jobs."""

    rows_read: int = 0
    stages: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ScanMetrics]:
    """Aggregate metrics for all jobs run in the ``with`` block. Values are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = ScanMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.stages += stage.numCompleteTasks() > 0
