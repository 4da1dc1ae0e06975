"""Helpers for running numpy code over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array. Row ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Build from a non-null string or binary column, reinterpreting its bytes as ``dtype``."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a list column that contains no nulls."""
        lengths = pc.list_value_length(column).to_numpy()
        return cls.of_lengths(pc.list_flatten(column).to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.offsets))

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(
            len(self), np.int64 if weights.dtype == bool else weights.dtype
        )
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def to_bytes(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = pa.py_buffer(self.offsets * self.values.itemsize), pa.py_buffer(
            self.values
        )
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from columns in schema order, casting them to the schema's types."""
    return pa.table(list(columns), names=schema.names).cast(schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``column``. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from to_arrow_table(columns, output_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice of about ``size`` bytes of a string or binary column."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, column, size)), schema
    )
