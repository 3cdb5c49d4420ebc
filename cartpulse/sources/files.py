"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> SharedPath:
        """Create a path from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def is_same(self, other: SharedPath) -> bool:
        """Return whether both paths resolve to the same fully qualified location."""
        this_path, other_path = (
            path._system.makeQualified(path._path) for path in (self, other)
        )
        return this_path.equals(other_path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and modification time, for change detection."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._location)

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time. Raise ``OSError`` if the file system ignores the request."""
        self._system.setTimes(self._path, epoch_millis, -1)
        if self._system.getFileStatus(self._path).getModificationTime() != epoch_millis:
            raise OSError(f"cannot set the modification time of {self}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths written by the current process."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. Use only on paths written by this process."""
        self._system.deleteOnExit(self._path)
