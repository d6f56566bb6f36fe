"""Hadoop FileSystem directory operations that PySpark does not expose."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def hidden_sibling(self, purpose: str) -> "Folder":
        """Return a unique sibling directory, dot-prefixed so that Spark readers ignore it."""
        parent, separator, name = self.path.rpartition("/")
        return Folder(
            self.spark, f"{parent}{separator}.{name}-{purpose}-{uuid.uuid4().hex}"
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def read_note(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        stream = self._files.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to `target`, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _entry(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
