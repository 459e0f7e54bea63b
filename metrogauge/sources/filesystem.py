"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from metrogauge.session import scratch_folder


class Folder:
    """A handle to a folder that may not exist yet. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString().rstrip("/")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator["Folder"]:
        """Create a temporary folder in the shared scratch space and delete it on exit."""
        folder = cls(spark, scratch_folder(spark, prefix))
        temp_path = folder._path_class(folder.path)
        folder._files.mkdirs(temp_path)
        try:
            yield folder
        finally:
            folder._files.delete(temp_path, True)

    def exists(self) -> bool:
        return self._files.exists(self._path_class(self.path))

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries that match a glob pattern."""
        return [
            self._name(status)
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._files.globStatus(self._child(pattern))
        return self._name(matches[-1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer.")
