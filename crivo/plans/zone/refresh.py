"""Refresh the trusted datasets with one command that is safe to rerun after an interruption."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from crivo.concurrency import run_concurrent_jobs
from crivo.errors import CrivoError
from crivo.plans.zone.datasets import Dataset, resolve_datasets
from crivo.sources.folders import folder_fingerprint
from crivo.storage import Journal, Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The result of one run of a dataset's job. A failed run has an ``error`` and no counts."""

    dataset: str
    strict: bool
    raw_fingerprint: str | None = None
    trusted_fingerprint: str | None = None
    rows_read: int | None = None
    rows_dropped: int | None = None
    rows_written: int | None = None
    error: str | None = None
    ended_at: str = field(default_factory=lambda: datetime.now(UTC).isoformat())


class RefreshError(CrivoError):
    """Raised when any job fails. ``outcomes`` holds all results, including successful ones."""

    def __init__(self, results: Sequence[RunResult]) -> None:
        failures = (
            f"{result.dataset}: {result.error}" for result in results if result.error
        )
        super().__init__("the refresh failed for " + "; ".join(failures))
        self.outcomes = results


def refresh_zone(
    spark: SparkSession,
    root: str,
    datasets: Sequence[str] | None = None,
    strict: bool = False,
    force: bool = False,
) -> list[RunResult]:
    """Refresh the trusted folders under ``root`` from the raw folders.

    Every run is recorded in its dataset's ``runs`` folder. Unless ``force`` is set, a dataset
    is skipped if its last run succeeded and neither its raw nor its trusted files have changed
    since. A failed job leaves its trusted folder intact and does not stop the other jobs; a
    ``RefreshError`` is raised once all of them have finished.
    """

    def refresh_dataset(dataset: Dataset) -> RunResult:
        journal = Journal(spark, dataset.folder(root, "runs"))
        last_run = None if force else journal.last()
        if last_run and _is_up_to_date(
            spark, root, dataset, RunResult(**last_run), strict
        ):
            log.info("%s is up to date", dataset.name)
            return RunResult(**last_run)
        result = _run_dataset_job(spark, root, dataset, strict)
        journal.append(asdict(result))
        return result

    results = run_concurrent_jobs(spark, refresh_dataset, resolve_datasets(datasets))
    if any(result.error for result in results):
        raise RefreshError(results)
    return results


def _run_dataset_job(
    spark: SparkSession, root: str, dataset: Dataset, strict: bool
) -> RunResult:
    raw_path = dataset.folder(root, "raw")
    trusted_path = dataset.folder(root, "trusted")
    try:
        raw_fingerprint = folder_fingerprint(spark, raw_path)
        quarantine_path = dataset.folder(root, "quarantine")
        counts = dataset.clean(
            spark, raw_path, trusted_path, quarantine_path, strict=strict
        )
        trusted_fingerprint = folder_fingerprint(spark, trusted_path)
    except Exception as error:
        log.error(
            "the job of %s failed",
            dataset.name,
            exc_info=not isinstance(error, CrivoError),
        )
        return RunResult(dataset.name, strict, error=f"{type(error).__name__}: {error}")
    return RunResult(
        dataset.name, strict, raw_fingerprint, trusted_fingerprint, **asdict(counts)
    )


def _is_up_to_date(
    spark: SparkSession, root: str, dataset: Dataset, last_run: RunResult, strict: bool
) -> bool:
    def is_unchanged(subfolder: str, fingerprint: str | None) -> bool:
        folder = dataset.folder(root, subfolder)
        return (
            Location(spark, folder).exists()
            and folder_fingerprint(spark, folder) == fingerprint
        )

    return (
        last_run.error is None
        and (last_run.strict or not strict)
        and is_unchanged("raw", last_run.raw_fingerprint)
        and is_unchanged("trusted", last_run.trusted_fingerprint)
    )
