"""Incrementally loaded Parquet tables with merge-on-read semantics."""

import time
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    dayofmonth,
    explode,
    floor,
    lit,
    log1p,
    month,
    pmod,
    to_date,
    trunc,
    year,
)
from pyspark.sql.types import StructType

from crivo.errors import MissingInputError, SetupError
from crivo.operators.salting import fits_broadcast, null_safe_join
from crivo.storage import Journal, Location

Period = Literal["year", "month", "week", "day"]
PERIODS: tuple[Period, ...] = ("year", "month", "week", "day")

MAX_SEGMENTS = 12
MAX_PATCH_BYTES = 32 << 20

# A base is scanned twice to avoid shuffling it, which only pays off if its deltas are much smaller.
_MAX_PATCH_SHARE = 0.25

Reducer = Callable[[DataFrame], DataFrame]
Segments = dict[str, dict[str, int]]
"""Maps each partition to its segment directories and their sizes in bytes, oldest first."""


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme. ``number`` is a non-null, low-cardinality partition id per row."""

    name: str
    number: Column

    def numbers_in(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition ids of ``rows``."""
        return [
            partition_id
            for (partition_id,) in rows.select(self.number).distinct().collect()
        ]


def by_period(name: str, period: Period) -> Partitioning:
    """Partition a date or timestamp column by period. Shorter periods let lookups scan less."""
    if period not in PERIODS:
        raise SetupError(f"unknown period {period!r}; there are {PERIODS}")
    period_start = to_date(name) if period == "day" else trunc(to_date(name), period)
    partition_id = (year(period_start) * 100 + month(period_start)) * 100 + dayofmonth(
        period_start
    )
    return Partitioning(f"{period} of {name}", partition_id)


def by_hash(name: str, num_partitions: int) -> Partitioning:
    """Partition evenly by the hash of a key column."""
    return Partitioning(
        f"{num_partitions} hashes of {name}", pmod(F.hash(name), lit(num_partitions))
    )


def by_id_range(
    name: str, first_range_size: int = 100_000, growth_rate: float = 0.01
) -> Partitioning:
    """Range-partition by an id that increases over time, so each load touches few partitions.

    Each range is slightly wider than the last, which keeps the partition count low for any ids.
    """
    partition_id = floor(
        log1p(F.abs(col(name) / first_range_size) * growth_rate) / growth_rate
    )
    return Partitioning(
        f"ranges of {name} from {first_range_size} growing by {growth_rate}",
        partition_id,
    )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


@dataclass(frozen=True)
class _Commit:
    """A snapshot of the table after a load, plus the directories that the load made obsolete."""

    load_id: int = -1
    partitioning: str | None = None
    schema: dict[str, Any] | None = None
    rows: Segments = field(default_factory=dict)
    receipts: Segments = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)
    committed_at: float = field(default_factory=time.time)


class IncrementalTable:
    """A single-writer Parquet table that merges each load exactly once.

    A load writes only its own rows, as one new segment per affected partition, and commits them
    atomically with one journal entry, so an interrupted load has no effect. Readers apply
    ``combine`` to a partition's segments to get one row per key; the default drops exact
    duplicates. When a partition exceeds ``MAX_SEGMENTS``, its newest segments are compacted.

    The largest segment of a partition is its *base*, and the others are *deltas* (patches). If the
    ``keys`` used by ``combine`` are given, a read shuffles only small deltas and the base rows they
    update, so a late-arriving record does not make every later read shuffle the whole partition.

    Files are never modified or deleted, so readers are isolated from any number of later loads.
    ``retired_folders`` lists the directories that a retention job may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Reducer = _deduplicate,
        receipts_by: Partitioning | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._combine = combine
        self._receipts_by = receipts_by
        self._keys = keys
        self._journal = Journal(spark, f"{path}/journal")

    def next_load_id(self) -> int:
        return self._last_commit().load_id + 1

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Reducer = lambda rows: rows,
    ) -> DataFrame:
        """Read the latest committed snapshot, optionally limited to the given partitions.

        ``key_filter`` is applied before segments are combined, so excluded keys are not shuffled.
        """
        commit = self._last_commit()
        if commit.schema is None:
            raise MissingInputError(f"nothing has been loaded into {self._path}")
        schema = StructType.fromJson(commit.schema)
        selected = _select_partitions(commit.rows, partitions)
        single_segment = [segments for segments in selected if len(segments) == 1]
        multi_segment = [segments for segments in selected if len(segments) > 1]

        def scan_filtered(segments: Iterable[dict[str, int]]) -> DataFrame:
            return key_filter(self._scan(segments, schema))

        keys, (bases, deltas, remaining) = self._keys, _split_base_and_delta_segments(
            multi_segment
        )
        delta_keys_df = (
            self._scan(deltas, schema).select(*keys) if keys and deltas else None
        )
        if delta_keys_df is None or not fits_broadcast(delta_keys_df):
            return scan_filtered(single_segment).unionByName(
                self._combine(scan_filtered(multi_segment))
            )
        unmatched_df, matched_df = (
            null_safe_join(scan_filtered(bases), broadcast(delta_keys_df), keys, how)
            for how in ("anti", "semi")
        )
        combined_df = self._combine(
            matched_df.unionByName(scan_filtered(deltas + remaining))
        )
        return (
            scan_filtered(single_segment)
            .unionByName(unmatched_df)
            .unionByName(combined_df)
        )

    def not_yet_loaded(self, incoming_df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is not in the receipts of any committed load.

        With ``receipts_by``, the receipts scan is pruned to the partitions of the incoming keys.
        """
        receipts = self._last_commit().receipts
        if not receipts:
            return incoming_df
        partition_ids = (
            self._receipts_by.numbers_in(incoming_df) if self._receipts_by else None
        )
        loaded_keys_df = self._scan(
            _select_partitions(receipts, partition_ids),
            StructType([incoming_df.schema[key]]),
        )
        return incoming_df.join(loaded_keys_df, key, "anti")

    def merge(
        self,
        changes_df: DataFrame,
        partitioning: Partitioning,
        *,
        load_id: int | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        """Merge a load into the table.

        Args:
            changes_df: New rows, which are evaluated only once.
            partitioning: Must be the same for all loads. Rows to be combined must share a
                partition.
            load_id: Monotonically increasing id, such as a streaming batch id. The load is skipped
                unless this exceeds the last committed id. Defaults to the next id.
            receipts: Keys of the input processed by this load, recorded for ``not_yet_loaded``.
        """
        last_commit = self._last_commit()
        if last_commit.partitioning not in (None, partitioning.name):
            raise SetupError(
                f"{self._path} is divided by {last_commit.partitioning}, and must stay so"
            )
        load_id = last_commit.load_id + 1 if load_id is None else load_id
        if load_id <= last_commit.load_id:
            return

        combined_df = self._combine(changes_df)
        data_segments, retired_data = self._append(
            last_commit.rows, combined_df, partitioning.number, self._combine
        )
        receipt_segments = last_commit.receipts
        retired_receipts = []
        if receipts is not None:
            partition_id = self._receipts_by.number if self._receipts_by else lit(0)
            receipt_segments, retired_receipts = self._append(
                receipt_segments, receipts, partition_id, _deduplicate
            )
        schema = combined_df.schema.jsonValue()
        commit = _Commit(
            load_id,
            partitioning.name,
            schema,
            data_segments,
            receipt_segments,
            retired_data + retired_receipts,
        )
        self._journal.append(asdict(commit))

    def retired_folders(self, retention: timedelta) -> DataFrame:
        """Return each ``folder`` that was retired at least ``retention`` ago.

        Readers that started within the retention period do not need these directories.
        """
        reader = self._spark.read.schema("retired array<string>, committed_at double")
        commits_df = reader.json(f"{self._path}/journal", multiLine=True)
        expired_df = commits_df.where(
            col("committed_at") <= time.time() - retention.total_seconds()
        )
        folders_df = expired_df.select(explode("retired").alias("folder"))
        return folders_df.select(
            concat(lit(f"{self._path}/"), "folder").alias("folder")
        )

    def _append(
        self, existing: Segments, rows: DataFrame, number: Column, combine: Reducer
    ) -> tuple[Segments, list[str]]:
        """Write ``rows`` as new segments and compact partitions that exceed ``MAX_SEGMENTS``.

        Return the updated segments and the directories retired by compaction.
        """
        updated = _merge_segments(existing, self._write(rows, number))
        to_compact = [
            _select_segments_to_compact(segments)
            for segments in updated.values()
            if len(segments) > MAX_SEGMENTS
        ]
        if not to_compact:
            return updated, []
        compacted = self._write(combine(self._scan(to_compact, rows.schema)), number)
        retired = {folder for segments in to_compact for folder in segments}
        return _merge_segments(updated, compacted, without=retired), sorted(retired)

    def _write(self, rows: DataFrame, number: Column) -> Segments:
        folder = f"segments/{uuid.uuid4().hex}"
        partitioned_df = rows.withColumn("part", number).hint("rebalance", "part")
        partitioned_df.write.parquet(f"{self._path}/{folder}", partitionBy="part")
        sizes = Location(self._spark, f"{self._path}/{folder}").subfolder_sizes()
        return {
            name.removeprefix("part="): {f"{folder}/{name}": sizes[name]}
            for name in sizes
        }

    def _scan(
        self, partitions: Iterable[dict[str, int]], schema: StructType
    ) -> DataFrame:
        root = Location(self._spark, self._path)
        folders = [
            (root / folder).literal for segments in partitions for folder in segments
        ]
        return self._spark.read.schema(schema).parquet(*folders)

    def _last_commit(self) -> _Commit:
        return _Commit(**(self._journal.last() or {}))


def _select_partitions(
    segments: Segments, partitions: Collection[int] | None
) -> list[dict[str, int]]:
    selected_ids = segments.keys() if partitions is None else set(map(str, partitions))
    return [
        sizes
        for partition_id, sizes in segments.items()
        if partition_id in selected_ids
    ]


def _split_base_and_delta_segments(
    partitions: Iterable[dict[str, int]],
) -> tuple[list[dict[str, int]], ...]:
    """Split the partitions with the lowest delta-to-base size ratios into bases and deltas.

    Return the bases, the deltas, and the remaining partitions whose deltas exceed the size limits.
    """
    bases = []
    deltas = []
    remaining = []
    budget_bytes = MAX_PATCH_BYTES
    for segments in sorted(
        partitions, key=lambda sizes: sum(sizes.values()) / max(sizes.values())
    ):
        base = max(segments, key=segments.get)
        delta_segments = {
            folder: size for folder, size in segments.items() if folder != base
        }
        if (delta_bytes := sum(delta_segments.values())) <= min(
            budget_bytes, _MAX_PATCH_SHARE * segments[base]
        ):
            bases.append({base: segments[base]})
            deltas.append(delta_segments)
            budget_bytes -= delta_bytes
        else:
            remaining.append(segments)
    return bases, deltas, remaining


def _merge_segments(
    older: Segments, newer: Segments, without: Collection[str] = ()
) -> Segments:
    return {
        partition_id: {
            folder: size
            for folder, size in (
                older.get(partition_id, {}) | newer.get(partition_id, {})
            ).items()
            if folder not in without
        }
        for partition_id in older | newer
    }


def _select_segments_to_compact(segments: dict[str, int]) -> dict[str, int]:
    """Select the newest segments (at least two), stopping at one over twice their total size.

    This size-tiered compaction keeps small loads from rewriting a large segment.
    """
    tier: dict[str, int] = {}
    for folder, size in reversed(segments.items()):
        if len(tier) >= 2 and size > 2 * sum(tier.values()):
            break
        tier[folder] = size
    return tier
