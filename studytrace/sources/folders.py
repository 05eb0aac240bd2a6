"""Folder operations for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A folder path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._storage = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that fully match the regex ``pattern``."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._location)
        )
        return sorted(name for name in names if re.fullmatch(pattern, name))

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._storage.isFile(self._location)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
        return self._storage.exists(self._location.suffix(f"/{SUCCESS_MARKER}"))

    def mark_complete(self) -> None:
        self._storage.create(self._location.suffix(f"/{SUCCESS_MARKER}"), False).close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._storage.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on exit. Use only on folders that this application has just created."""
        self._storage.deleteOnExit(self._location)
