"""Utilities for any file system that Spark can read, using the session's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper for the Hadoop file system containing ``root``. For metadata only; Spark reads and writes all rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def children(self, folder: str, pattern: str = "*") -> list[str]:
        """The names in a folder that match a glob, ascending; none if the folder does not exist."""
        statuses = self._system.globStatus(self._path(f"{folder}/{pattern}")) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False and change nothing if the path already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )
        if not published:
            self._system.delete(temp_path, False)
        return published

    def new_folder(self, parent: str) -> OwnedFolder:
        """Generate a unique folder path under ``parent`` and return a handle that can delete it."""
        return OwnedFolder(self, parent)


class OwnedFolder:
    """Handle to a folder named and written by this run. The library deletes data only through these handles."""

    def __init__(self, files: Files, parent: str):
        self._files, self.name = files, uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder, or one of its immediate subfolders."""
        self._files._system.delete(self._files._path(f"{self.path}/{child}"), True)
