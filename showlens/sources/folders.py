"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path resolved using a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> Folder:
        """Return a child path that is unique across runs and attempts."""
        return self / f"{prefix}-{uuid4().hex[:12]}"

    def uri(self) -> str:
        """Return the fully qualified URI, so the path resolves consistently on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> Folder:
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def children(self) -> list[str]:
        fs, path = self._resolve()
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def children_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the subfolders that contain ``file_name``."""
        fs, pattern = (self / "*" / file_name)._resolve()
        matches = fs.globStatus(pattern) or []
        return sorted(status.getPath().getParent().getName() for status in matches)

    def rename_to(self, target: Folder) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A uniquely named folder owned by the current run. Only owned folders support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent.fresh(prefix).path)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self.create()._resolve()
        fs.deleteOnExit(path)
