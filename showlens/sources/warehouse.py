"""Versioned Parquet tables with atomic, idempotent writes.

A table is a folder of numbered Parquet parts, such as ``facts/000002-<attempt>/``. A part is
committed once Spark writes its ``_SUCCESS`` marker and is immutable from then on. An interrupted
write therefore leaves the table unchanged, and writing an existing part number (a replayed batch)
is a no-op. Each table supports one writer at a time.

A run deletes its own superseded parts once they are no longer retained. Parts from earlier runs
must be cleaned up by the folder's owner.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.sources.folders import Folder, OwnedFolder
from showlens.sources.scratch import (
    COMPACT_WRITE_OPTIONS,
    scratch_folder,
    write_and_read,
)

PART_COLUMN = "part_no"
PARTS_PER_COMPACTION = 32
MAX_ROWS_PER_FILE = 20_000_000

CompactionFn = Callable[[DataFrame], DataFrame]


class Layout(Protocol):
    """The physical file layout of a table part."""

    def write(self, df: DataFrame, part: Folder) -> DataFrame:
        """Write a new part with a ``_SUCCESS`` marker and read it back."""

    def scan(self, parts: list[Folder]) -> DataFrame:
        """Read one or more committed parts."""


class _FlatLayout:
    def write(self, df: DataFrame, part: Folder) -> DataFrame:
        return write_and_read(
            df, part, maxRecordsPerFile=MAX_ROWS_PER_FILE, **COMPACT_WRITE_OPTIONS
        )

    def scan(self, parts: list[Folder]) -> DataFrame:
        return parts[0].spark.read.parquet(*(part.path for part in parts))


class _Parts:
    """Manages the numbered parts in one folder."""

    def __init__(self, folder: Folder, layout: Layout = _FlatLayout()):
        self._folder = folder
        self._layout = layout
        self._own: dict[int, OwnedFolder] = {}

    def finished(self) -> dict[int, Folder]:
        names = self._folder.children_holding("_SUCCESS")
        return {int(name.split("-")[0]): self._folder / name for name in names}

    def newest(self) -> tuple[int, list[Folder]]:
        """Return ``(part_no, [folder])`` for the latest committed part, or ``(-1, [])`` if none."""
        parts = self.finished()
        return (max(parts), [parts[max(parts)]]) if parts else (-1, [])

    def scan(self, parts: list[Folder]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"no finished table in {self._folder.path}")
        return self._layout.scan(parts)

    def write(self, df: DataFrame, part_no: int) -> DataFrame:
        self._own[part_no] = OwnedFolder(self._folder, f"{part_no:06d}")
        return self._layout.write(df, self._own[part_no])

    def remove_own(self, below: int) -> None:
        for part_no in [part_no for part_no in self._own if part_no < below]:
            self._own.pop(part_no).remove()


class StoredTable:
    """A snapshot table: each write replaces all rows, and the latest committed part is current."""

    def __init__(self, folder: Folder):
        self._parts = _Parts(folder)

    @property
    def version(self) -> int:
        """The current zero-based version, or -1 before the first commit."""
        return self._parts.newest()[0]

    def exists(self) -> bool:
        return self.version >= 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or an earlier ``version`` that is still retained."""
        parts = (
            self._parts.newest()[1]
            if version is None
            else [self._parts.finished()[version]]
        )
        return self._parts.scan(parts)

    def ensure(self, build: Callable[[], DataFrame], version: int = 0) -> DataFrame:
        """Return the table, building it first if it has not reached ``version``.

        ``build`` is not called for an up-to-date table, so its inputs are never opened.
        """
        return self.read() if self.version >= version else self._write(build(), version)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the next version. ``df`` may be derived from the current version."""
        return self._write(df, self.version + 1)

    def _write(self, df: DataFrame, version: int) -> DataFrame:
        previous_version = self.version
        stored_df = self._parts.write(df, version)
        # Retain the previous version for in-flight readers.
        self._parts.remove_own(below=previous_version)
        return stored_df


class StoredLog:
    """An append-only table with one part per batch. Each row is tagged with its ``part_no``.

    Older parts are periodically compacted into one to avoid the small files problem in
    long-running streams. ``fold`` runs during compaction and can drop outdated rows or sort.
    """

    def __init__(
        self,
        folder: Folder,
        fold: CompactionFn | None = None,
        layout: Layout = _FlatLayout(),
    ):
        self._parts = _Parts(folder, layout)
        self._compacted = _Parts(folder / "compacted", layout)
        self._fold = fold

    @property
    def version(self) -> int:
        """The latest part number, or -1 before the first commit."""
        return self._parts.newest()[0]

    def exists(self) -> bool:
        return self.version >= 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the full log, or only the parts ``before`` the current batch's part number."""
        return self._parts.scan(self.parts(before))

    def parts(self, before: int | None = None) -> list[Folder]:
        """Return the part folders that ``read`` scans."""
        last_compacted, parts = self._compacted.newest()
        for part_no, part in self._parts.finished().items():
            if last_compacted < part_no and (before is None or part_no < before):
                parts.append(part)
        return parts

    def append(self, df: DataFrame, part_no: int | None = None) -> DataFrame:
        """Write part ``part_no`` (default: the next one) unless it exists, and return its rows."""
        committed_parts = self._parts.finished()
        if part_no in committed_parts:
            return self._parts.scan([committed_parts[part_no]])
        if part_no is None:
            part_no = max(committed_parts, default=-1) + 1
        stored_df = self._parts.write(
            df.withColumn(PART_COLUMN, F.lit(part_no)), part_no
        )
        # Exclude the latest part from compaction, since its batch may still be replayed.
        if part_no - self._compacted.newest()[0] > PARTS_PER_COMPACTION:
            self.compact(before=part_no)
        return stored_df

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Append only rows whose key is not yet in the log, for batches without a batch ID."""
        self.append(df.join(self.read(), key, "left_anti") if self.exists() else df)

    def compact(self, before: int | None = None) -> None:
        """Compact all parts, or those numbered below ``before``, into a single part."""
        before = self.version + 1 if before is None else before
        last_compacted, _ = self._compacted.newest()
        if any(last_compacted < part_no < before for part_no in self._parts.finished()):
            df = self.read(before)
            self._compacted.write(self._fold(df) if self._fold else df, before - 1)
            for parts in (self._compacted, self._parts):
                parts.remove_own(below=last_compacted)


class Warehouse:
    """Stored tables under one root folder. Without a path, they are deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or scratch_folder(spark, "warehouse").path)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / name)

    def log(self, name: str, fold: CompactionFn | None = None) -> StoredLog:
        return StoredLog(self.folder / name, fold)
