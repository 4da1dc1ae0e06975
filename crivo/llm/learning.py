"""Shared utilities for the small neural models: named views of a parameter vector, and Adam."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]

_CACHE_LINE_BYTES = 64


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype | type) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so SIMD accesses do not straddle two lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def zero_parameters(shapes: Shapes) -> np.ndarray:
    """Allocate a flat zero vector large enough to hold arrays of all the given shapes."""
    return aligned_zeros((sum(map(math.prod, shapes.values())),), np.float32)


def named_views(parameters: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Return named array views of a flat vector. Writing to a view modifies the vector."""
    views, offset = {}, 0
    for name, shape in shapes.items():
        views[name] = parameters[offset : offset + math.prod(shape)].reshape(shape)
        offset += math.prod(shape)
    return SimpleNamespace(**views)


class Adam:
    """An Adam optimizer that updates the parameters in place.

    See Kingma and Ba, "Adam: A Method for Stochastic Optimization" (ICLR 2015).
    """

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._sum, self._squares, self._change = (
            aligned_zeros(parameters.shape, parameters.dtype) for _ in range(3)
        )

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # Track exponentially decayed sums; the first and second moments are 0.1 and 0.01 times them.
        # The epsilons keep zero-gradient entries from decaying into slow subnormal numbers.
        self._sum *= 0.9
        self._sum += np.add(gradient, 1e-20, out=self._change)
        self._squares *= 0.99
        self._squares += np.square(gradient, out=self._change)
        self._squares += 1e-16
        update = np.divide(
            self._sum, np.sqrt(self._squares, out=self._change), out=self._change
        )
        update *= self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._parameters -= update
