"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that operates on paths relative to a base folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.location}/{relative_path}"

    @property
    def qualified(self) -> str:
        """The fully qualified URI, for clients that do not know Spark's default file system."""
        return self._files.makeQualified(self._path("")).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically greatest name that matches a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, relative_path: str = "") -> int:
        """Return the total size in bytes of all files under a path."""
        return self._files.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, content: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(relative_path)
        temp_path = self._path(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.url(relative_path))

    def create(self) -> "Folder":
        """Create this folder, which must not already exist."""
        if self._files.exists(self._path("")):
            raise FileExistsError(self.location)
        self._files.mkdirs(self._path(""))
        return self

    def create_temporary(self) -> "Folder":
        """Create this folder, which must not already exist, and mark it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._path(""))
        return self

    def remove_temporary(self) -> None:
        """Delete this folder now rather than at exit, if it was created with ``create_temporary``."""
        if self._files.cancelDeleteOnExit(self._path("")):
            self.remove("")

    def remove(self, relative_path: str) -> None:
        """Recursively delete a file or subfolder. Use only on paths that the caller created."""
        self._files.delete(self._path(relative_path), True)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def _path(self, relative_path: str):
        return self._path_class(self.url(relative_path))
