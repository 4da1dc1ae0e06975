"""Tests for concurrent file system requests."""

import threading
import time

import pytest

from crivo import concurrency
from crivo.concurrency import run_concurrent_requests


class SlowStore:
    """Fake store that simulates latency and tracks in-flight requests."""

    def __init__(self, failing: int | None = None) -> None:
        self._failing = failing
        self._lock = threading.Lock()
        self.open = self.most_open = self.asked = 0

    def square(self, number: int) -> int:
        with self._lock:
            self.open, self.asked = self.open + 1, self.asked + 1
            self.most_open = max(self.most_open, self.open)
        time.sleep(0.002 * (1 + number % 3))
        with self._lock:
            self.open -= 1
        if number == self._failing:
            raise OSError("refused")
        return number * number


@pytest.mark.parametrize("count", [0, 1, 8, 9, 500])
def test_results_preserve_input_order(count):
    assert run_concurrent_requests(SlowStore().square, range(count)) == [
        n * n for n in range(count)
    ]


def test_requests_run_concurrently_within_limit(monkeypatch):
    monkeypatch.setattr(concurrency, "MAX_OPEN_REQUESTS", 5)
    store = SlowStore()
    run_concurrent_requests(store.square, range(200))
    assert 1 < store.most_open <= 5


def test_error_cancels_pending_requests_and_leaves_none_in_flight():
    store = SlowStore(failing=3)
    with pytest.raises(OSError, match="refused"):
        run_concurrent_requests(store.square, range(50_000))
    assert store.open == 0 and store.asked < 50_000
