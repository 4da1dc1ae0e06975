"""Fault injection for failing a job at a chosen file system operation."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from crivo.storage import Location, OwnLocation


class SimulatedCrash(BaseException):
    """Simulated process termination that bypasses ``except Exception`` handlers."""


@contextmanager
def stop_at(
    step: int, error: type[BaseException] = SimulatedCrash, for_good: bool = True
) -> Iterator[None]:
    """Fail the move or remove call at index ``step`` and, if ``for_good``, all later calls."""
    call_counter = count()

    def inject_failure(operation: Callable) -> Callable:
        def wrapper(*args: object) -> None:
            call_index = next(call_counter)
            if call_index == step or (for_good and call_index > step):
                raise error(f"stopped at step {step}")
            operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", inject_failure(Location.move_to))
        patch.setattr(OwnLocation, "remove", inject_failure(OwnLocation.remove))
        yield
