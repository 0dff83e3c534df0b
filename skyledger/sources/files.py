"""Small-file I/O and directory listing on any file system accessible to the cluster's Hadoop client."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class FilePath:
    """A path such as ``s3a://bucket/lake`` or ``/data/lake``. Use the ``/`` operator to append segments."""

    def __init__(self, spark: SparkSession, path: "str | FilePath") -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "FilePath":
        return FilePath(self.spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "FilePath":
        """Return the absolute path, including its scheme."""
        return FilePath(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def required(self) -> "FilePath":
        """Return the qualified path, raising if it is missing so that readers don't treat it as an empty table."""
        if not self.exists():
            raise FileNotFoundError(self._text)
        return self.qualified()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = FilePath(self.spark, f"{self._text}.{uuid.uuid4().hex}.draft")._path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self._text)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def make_temporary(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._text)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
