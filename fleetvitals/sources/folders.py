"""Lightweight metadata operations on any file system accessible to the Spark session.

This is the only module in the library that deletes anything, and it deletes only paths created by the current process.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_made_here: set[str] = set()


class Folder:
    """A folder at any path that Spark supports. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._sequence = getattr(
            spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        self._files = self._path(str(path)).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = (
            self._files.makeQualified(self._path(str(path))).toString().rstrip("/")
        )

    def _at(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        folder = self._at(name)
        if not self._files.exists(folder):
            return []
        # Fetch the listing as a single string to keep the number of JVM calls constant regardless of its size.
        joined_paths = self._sequence(
            self._paths_of(self._files.listStatus(folder))
        ).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def modified_at(self, name: str) -> datetime:
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._at(name)).getModificationTime() / 1000, UTC
        )

    def size_bytes(self, name: str = "") -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.uri}/{name}")
        self.claim(name)

    def claim(self, name: str = "") -> None:
        """Register a path as owned by this process. Use only for names that the process has just generated."""
        _made_here.add(f"{self.uri}/{name}")

    def release(self, name: str = "") -> bool:
        """Delete a claimed path or a direct child of one and return True. For any other path, only return False."""
        entry_uri = f"{self.uri}/{name}"
        parent_uri, _, base_name = entry_uri.rpartition("/")
        if entry_uri not in _made_here and (
            parent_uri not in _made_here or base_name == ".."
        ):
            return False
        self._files.delete(self._at(name), True)
        _made_here.discard(entry_uri)
        return True
