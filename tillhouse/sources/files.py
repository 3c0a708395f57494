"""File system helpers for any storage that Spark supports."""

import re

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match this path followed by a glob pattern."""
        statuses = self._fs.globStatus(
            self._new_path(literal_path(self.absolute()) + pattern)
        )
        return [status.getPath().toString() for status in statuses]

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fails if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; fails if it already exists."""
        self.write_bytes(text.encode())

    def rename(self, target: "Location") -> bool:
        """Move to `target` in a single rename. Returns False without changes if `target` exists."""
        return not target.exists() and self._fs.rename(self._path, target._path)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
