"""File operations and small metadata records on any file system that Spark supports."""

import json
import re
import uuid
from bisect import bisect_left
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from crivo.concurrency import run_concurrent_requests


class FileEntry(NamedTuple):
    """A file or subfolder, with its size in bytes and modification time in epoch milliseconds."""

    name: str
    is_folder: bool
    size: int
    modified_ms: int


class Location:
    """A file or folder, accessed through a session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return self._nearby(f"{self._text.rstrip('/')}/{name}")

    def _nearby(self, path: str, location_class: type | None = None) -> "Location":
        """Build another location on this file system, skipping the JVM calls that resolve it."""
        location = object.__new__(location_class or Location)
        location._spark, location._path_class, location._fs = (
            self._spark,
            self._path_class,
            self._fs,
        )
        location._text = path
        return location

    @cached_property
    def _path(self) -> Any:
        return self._path_class(self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def parent(self) -> "Location":
        return self._nearby(self._path.getParent().toString())

    @property
    def literal(self) -> str:
        """The path with glob characters such as ``[`` and ``*`` escaped for Spark's readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)

    @property
    def url(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def url_path(self) -> str:
        """The percent-encoded path without scheme and host, as in Spark's file metadata."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def entries(self) -> list[FileEntry]:
        """List this folder's direct children in one listing. For a file, return its own entry."""
        jvm = self._spark._jvm
        commons = "org.apache.commons.collections4"
        collect = getattr(jvm, f"{commons}.CollectionUtils").collect
        getter = getattr(jvm, f"{commons}.TransformerUtils").invokerTransformer
        iterator_utils = getattr(jvm, f"{commons}.IteratorUtils")
        # Fetch each property for all entries at once to minimize JVM round trips.
        statuses = iterator_utils.toList(
            iterator_utils.getIterator(self._fs.listStatus(self._path))
        )
        names = collect(collect(statuses, getter("getPath")), getter("getName"))
        properties = (
            json.loads(collect(statuses, getter(method)).toString())
            for method in ("isDirectory", "getLen", "getModificationTime")
        )
        return list(
            map(
                FileEntry, jvm.java.lang.String.join("/", names).split("/"), *properties
            )
        )

    def subfolder_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each subfolder, keyed by name."""
        paths = (
            status.getPath()
            for status in self._fs.listStatus(self._path)
            if status.isDirectory()
        )
        return {
            path.getName(): self._fs.getContentSummary(path).getLength()
            for path in paths
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_scratch_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    def new_subfolder(self, prefix: str) -> "OwnLocation":
        """Create a uniquely named subfolder that persists until explicitly removed."""
        folder = self._nearby(str(self / f"{prefix}-{uuid.uuid4().hex}"), OwnLocation)
        folder.make_folder()
        return folder

    def discard_scratch(self) -> None:
        """Delete one of this application's scratch folders early. No-op for any other path."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def change_endings(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the files in this folder that end in ``old_suffix`` to end in ``new_suffix``."""
        names = [
            entry.name for entry in self.entries() if entry.name.endswith(old_suffix)
        ]
        run_concurrent_requests(
            lambda name: (self / name).move_to(
                self / (name.removesuffix(old_suffix) + new_suffix)
            ),
            names,
        )

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._fs.createNewFile(self._path)

    def create(self, content: str) -> "OwnLocation":
        """Create this file atomically, so readers never see a partial write. It must not exist."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return self._nearby(self._text, OwnLocation)

    def create_json(self, record: Any) -> "OwnLocation":
        return self.create(json.dumps(record, indent=1))


class OwnLocation(Location):
    """A file or folder that the current run created and may therefore delete."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class Journal:
    """An append-only log of numbered, immutable JSON records in a folder. Appends are atomic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Location(spark, folder)

    def last(self) -> dict[str, Any] | None:
        sequence_no = self._last_number()
        return self._entry(sequence_no).read_json() if sequence_no else None

    def append(self, record: dict[str, Any]) -> None:
        self._entry(self._last_number() + 1).create_json(record)

    def _entry(self, sequence_no: int) -> Location:
        return self._folder / f"{sequence_no:010d}.json"

    def _last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty.

        The numbers have no gaps, so a binary search avoids listing a long-running stream's records.
        """
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._entry(n).exists()
        )
