"""Inspect directories on any file system configured for Spark (HDFS, object stores, local)."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A listing has the format "{scheme:/folder/first,scheme:/folder/second}".
_LISTING_NAME_PATTERN = re.compile(r"/([^/]+)(?:,(?=[\w+.-]+:/)|\}\Z)")


class Folder:
    """A read-only view of a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        self._make_path = hadoop.fs.Path
        self._paths_of = hadoop.fs.FileUtil.stat2Paths
        self._as_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._path = self._make_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        # Fetch the listing as one string: per-entry Py4J calls cost a millisecond each.
        listing = self._as_text(
            self._paths_of(self._file_system.listStatus(self._path))
        )
        return _LISTING_NAME_PATTERN.findall(listing)

    def size_of(self, relative_path: str) -> int:
        """Return the size in bytes of the file or directory at ``relative_path``."""
        return self._file_system.getContentSummary(
            self._below(relative_path)
        ).getLength()

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._file_system.exists(self._below(relative_path))

    def written_at(self, relative_path: str) -> int:
        """Return a file's modification time in milliseconds, by the file system's clock."""
        return self._file_system.getFileStatus(
            self._below(relative_path)
        ).getModificationTime()

    def _below(self, relative_path: str) -> JavaObject:
        return self._make_path(self._path, relative_path)
