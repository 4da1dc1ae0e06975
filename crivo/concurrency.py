"""Run independent Spark jobs and file system requests concurrently to keep the cluster busy."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_OPEN_REQUESTS = 32

_REQUESTS_PER_TURN = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrent_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on each item in the caller's job group and return the results.

    Uses one thread per item, so it is only suitable for a small number of items.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrent_requests(
    request: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a file system request for any number of items and return the results in input order.

    Requests are I/O-bound, so up to ``MAX_OPEN_REQUESTS`` run at a time. Errors are raised only
    after all in-flight requests have finished, so the caller can safely clean up.
    """
    offsets = range(0, len(items), _REQUESTS_PER_TURN)
    batches = (
        map(request, items[offset : offset + _REQUESTS_PER_TURN]) for offset in offsets
    )
    with ThreadPoolExecutor(MAX_OPEN_REQUESTS) as pool:
        return list(chain.from_iterable(pool.map(list, batches)))
