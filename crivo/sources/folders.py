"""File discovery for raw input directories.

Spark's own listing recurses into subdirectories, treats names like ``year=2023`` as partitions,
and skips zero-byte files. This module lists a directory non-recursively instead and tells Spark
which files to scan.
"""

import hashlib
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, url_decode

from crivo.errors import MissingInputError
from crivo.publication import resolve_committed_location
from crivo.session import clone_session
from crivo.storage import FileEntry, Location

CSV_GLOB = "*.[cC][sS][vV]"
ALL_FILES_GLOB = "*"

# Opening a file takes about as long as parsing this many bytes into records.
_OPEN_COST_BYTES = 64 << 10
_SMALL_LISTING_THRESHOLD = 32

# Names that Spark's readers ignore: marker files, checksums, drafts and incomplete uploads.
_HIDDEN_FILE_PATTERN = re.compile(r"\A[_.]|\._COPYING_\Z")


@dataclass(frozen=True)
class Files:
    """The selected ``entries`` of a directory ``listing``, sorted by name length and then name."""

    spark: SparkSession
    folder: Location
    listing: list[FileEntry]
    entries: list[FileEntry]

    def where(self, predicate: Callable[[FileEntry], bool]) -> "Files":
        return replace(self, entries=list(filter(predicate, self.entries)))

    def only(self, names: Collection[str]) -> "Files":
        selected_names = set(names)
        return self.where(lambda entry: entry.name in selected_names)

    def paths(self) -> list[str]:
        """Return the literal file paths to pass to a Spark reader."""
        return [(self.folder / entry.name).literal for entry in self.entries]

    def scan(self, reader: DataFrameReader) -> DataFrame:
        """Load only the selected files. Zero-byte files produce no rows.

        Spark resolves each input path separately. So when only a few files are excluded and there
        are no subdirectories, this loads the whole directory and filters those files out by name.
        """
        unselected = set(self.listing) - set(self.entries)
        excluded = [
            entry for entry in unselected if "=" in entry.name or _is_visible(entry)
        ]
        exclusion_threshold = min(len(self.entries) - 1, _SMALL_LISTING_THRESHOLD)
        if len(excluded) >= exclusion_threshold or any(
            entry.is_folder for entry in excluded
        ):
            return reader.load(self.paths())
        all_files_df = reader.load(self.folder.literal)
        return all_files_df.where(~file_name().isin([entry.name for entry in excluded]))

    def contents(self) -> DataFrame:
        """Return the ``file_name`` and ``content`` of each non-empty file.

        Spark's default open cost of 4 MB would create a task and an output file for every few
        small files. For large selections, this lowers the open cost so that tasks are packed by
        actual file size, and caps listing parallelism to avoid one lookup task per path.
        """

        def read_binary_files(session: SparkSession) -> DataFrame:
            df = self.scan(session.read.format("binaryFile"))
            return df.select(file_name().alias("file_name"), "content")

        if len(self.entries) <= _SMALL_LISTING_THRESHOLD:
            return read_binary_files(self.spark)
        parallelism = self.spark.sparkContext.defaultParallelism
        conf_overrides = {
            "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        }
        # A union uses the session of its left side, so the result stays in the caller's session.
        empty_df = self.spark.sql("SELECT '' file_name, X'' content WHERE false")
        return empty_df.union(
            read_binary_files(clone_session(self.spark, conf_overrides))
        )

    def table(self) -> DataFrame:
        """Return the ``file_name``, ``size`` and ``modified_at`` of each file."""
        names, _, sizes, modified_times = (
            zip(*self.entries) if self.entries else [()] * 4
        )
        columns = {
            "file_name": pa.array(names, pa.string()),
            "size": pa.array(sizes, pa.int64()),
            "modified_at": pa.array(modified_times, pa.timestamp("ms", "UTC")),
        }
        return self.spark.createDataFrame(pa.table(columns))


def find_files(spark: SparkSession, path: str, pattern: str = CSV_GLOB) -> Files:
    """Find the file at ``path`` or, for a directory, its top-level files matching ``pattern``.

    Empty files are included.
    """
    location = resolve_committed_location(spark, path)
    if not location.exists():
        raise MissingInputError(f"{path} does not exist")
    listing = location.entries()
    if not location.is_folder():
        return Files(spark, location.parent, listing, listing)
    visible_files = (
        entry for entry in listing if _is_visible(entry) and not entry.is_folder
    )
    matching_files = (
        entry for entry in visible_files if fnmatchcase(entry.name, pattern)
    )
    sorted_files = sorted(
        matching_files, key=lambda entry: (len(entry.name.encode()), entry.name)
    )
    return Files(spark, location, listing, sorted_files)


def list_csv_files(
    spark: SparkSession, path: str, pattern: str = CSV_GLOB
) -> DataFrame:
    """List the ``file_name``, ``size`` and ``modified_at`` of each CSV file without opening it."""
    return find_files(spark, path, pattern).table()


def folder_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short fingerprint that changes when a CSV file is added, removed or rewritten."""
    entries = find_files(spark, path).entries
    return f"{len(entries)}:{hashlib.sha256(repr(entries).encode()).hexdigest()[:16]}"


def file_name() -> Column:
    """Return the source file name of a scanned row, with Spark's percent-encoding decoded."""
    return url_decode(F.replace("_metadata.file_name", lit("+"), lit("%2B")))


def file_sort_keys(name_col: str, *tiebreakers: str) -> list[Column]:
    """Return sort keys ordering files by name length, then name: ``part-9`` before ``part-10``."""
    return [octet_length(name_col), *map(col, [name_col, *tiebreakers])]


def _is_visible(entry: FileEntry) -> bool:
    return not _HIDDEN_FILE_PATTERN.search(entry.name)
