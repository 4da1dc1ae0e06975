"""Atomically replace one or more outputs, so a crash at any step leaves all old or all new.

Outputs remain plain files and folders at their own paths. A publication has three steps:

1. Each new output is written as a draft in a staging folder next to its target.
2. A commit marker listing all drafts is written next to each target. The first target's marker is
   written last and is the *commit record*: the drafts become the outputs only once it exists.
3. The old outputs are moved to ``_replaced``, the drafts are moved to their targets, and the
   markers are deleted.

Readers locate an output with ``resolve_committed_location``, which may still return its draft
during step 3. If a run is killed in that step, ``recover_publication`` or the next publication
completes it. This assumes one writer per output at a time and a file system with atomic renames.
"""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from crivo.errors import SetupError
from crivo.storage import Location, OwnLocation

REPLACED_FOLDER = "_replaced"


@dataclass(frozen=True)
class Draft:
    """A staged output. It is written to ``folder``, with temporary files in ``scratch``."""

    target: Location
    room: OwnLocation
    single_file: bool

    @property
    def folder(self) -> Location:
        return self.room / "new"

    @property
    def scratch(self) -> Location:
        return self.room / "scratch"

    @property
    def content(self) -> Location:
        """The location that replaces the target: the folder, or its single part file."""
        if not self.single_file:
            return self.folder
        (part,) = (
            entry.name
            for entry in self.folder.entries()
            if entry.name.startswith("part-")
        )
        return self.folder / part


class Publication:
    """Context manager that atomically commits its drafts on exit, unless the block raises."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._drafts: list[Draft] = []

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, exc_type: type | None, *error: object) -> None:
        try:
            if exc_type is None and self._drafts:
                self.commit(*self._drafts)
        finally:
            for draft in self._drafts:
                if not _is_referenced_by_commit(self._spark, draft):
                    draft.room.remove()

    def draft(self, path: str, single_file: bool = False) -> Draft:
        """Create a draft of an output's next version: a folder, or one file if ``single_file``."""
        target = Location(self._spark, path)
        for other in self._drafts:
            shorter, longer = sorted([f"{other.target}/", f"{target}/"], key=len)
            if longer.startswith(shorter):
                raise SetupError(f"the outputs {other.target} and {target} overlap")
        self._drafts.append(
            Draft(target, target.parent.new_subfolder("_draft"), single_file)
        )
        return self._drafts[-1]

    def commit(self, *drafts: Draft) -> None:
        """Commit the given drafts immediately, e.g. to publish a quarantine before a job aborts.

        If a move fails, earlier moves are rolled back. If the rollback also fails, the commit
        remains in effect.
        """
        swaps = [
            _OutputSwap(draft.target, draft.content, _backup_path(draft.target))
            for draft in drafts
        ]
        for swap in swaps:
            if not swap.new.exists():
                raise SetupError(f"nothing has been written to replace {swap.target}")
            recover_publication(self._spark, str(swap.target))
        manifest = [list(map(str, swap)) for swap in swaps]
        markers = []
        try:
            for swap in reversed(swaps):
                markers.append(_commit_marker_path(swap.target).create_json(manifest))
            for swap in swaps:
                swap.carry_out()
        except Exception:
            for swap in swaps:
                swap.undo()
            _delete_commit_markers(markers)
            raise
        _delete_commit_markers(markers)
        for draft in drafts:
            self._drafts.remove(draft)
            draft.room.remove()


def resolve_committed_location(spark: SparkSession, path: str) -> Location:
    """Locate an output's last committed version: its own path, or its draft if not yet moved."""
    target = Location(spark, path)
    for swap in _get_committed_swaps(spark, target):
        if str(swap.target) == str(target) and swap.new.exists():
            return swap.new
    return target


def recover_publication(spark: SparkSession, path: str) -> None:
    """Complete an interrupted publication of an output and all outputs committed with it."""
    target = Location(spark, path)
    swaps = _get_committed_swaps(spark, target)
    for swap in swaps:
        swap.carry_out()
    for location in reversed([swap.target for swap in swaps] or [target]):
        if (marker := _commit_marker_path(location)).exists():
            _move_to_backup(marker, _backup_path(marker))


class _OutputSwap(NamedTuple):
    """The two moves that replace an output. Apply and rollback can be retried from any point."""

    target: Location
    new: Location
    kept_as: Location

    def carry_out(self) -> None:
        if self.new.exists():
            if self.target.exists():
                _move_to_backup(self.target, self.kept_as)
            self.new.move_to(self.target)

    def undo(self) -> None:
        if not self.new.exists():
            self.target.move_to(self.new)
        if self.kept_as.exists():
            self.kept_as.move_to(self.target)


def _get_committed_swaps(spark: SparkSession, target: Location) -> list[_OutputSwap]:
    """Return the swaps of the committed but unfinished publication that includes ``target``."""
    marker = _commit_marker_path(target)
    if not marker.exists():
        return []
    manifest = marker.read_json()
    swaps = [
        _OutputSwap(*(Location(spark, path) for path in paths)) for paths in manifest
    ]
    commit_record = _commit_marker_path(swaps[0].target)
    return (
        swaps
        if commit_record.exists() and commit_record.read_json() == manifest
        else []
    )


def _is_referenced_by_commit(spark: SparkSession, draft: Draft) -> bool:
    """Return whether a commit record references the draft, which must then outlive its run."""
    swaps = _get_committed_swaps(spark, draft.target)
    return any(str(swap.new).startswith(str(draft.room)) for swap in swaps)


def _commit_marker_path(target: Location) -> Location:
    # Spark ignores names that start with an underscore, unless they look like a partition.
    return target.parent / f"_commit-{target.name.replace('=', '%3D')}.json"


def _backup_path(location: Location) -> Location:
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return location.parent / f"{REPLACED_FOLDER}/{location.name}-{suffix}"


def _move_to_backup(source: Location, backup: Location) -> None:
    backup.parent.make_folder()
    source.move_to(backup)


def _delete_commit_markers(markers: list[OwnLocation]) -> None:
    """Delete the markers, starting with the commit record to invalidate the rest atomically."""
    for marker in reversed(markers):
        marker.remove()
