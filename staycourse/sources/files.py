"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `root`. It can create files but not delete them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        return (
            self.exists(path)
            and self._files.getFileStatus(self._path(path)).isDirectory()
        )

    def depth(self, path: str) -> int:
        """Return the number of path components, counted from the file system root."""
        return self._files.makeQualified(self._path(path)).depth()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.is_folder(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, content: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")
