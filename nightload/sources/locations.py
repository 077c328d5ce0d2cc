"""Paths on any Hadoop-compatible file system, used for config and marker files."""

import json
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def hadoop_path(self):
        return self._path_class(self.path)

    def local_path(self) -> str | None:
        """Return the absolute OS path, or None if this is not on the local file system."""
        uri = self.file_system.makeQualified(self.hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total bytes of all files at or under this path, or 0 if it doesn't exist."""
        if not self.exists():
            return 0
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8-sig")

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def replace_json(self, value: object) -> None:
        """Write JSON to a backup and then this file, so an interruption leaves one copy intact."""
        for file in (self._spare, self):
            file.write_text(json.dumps(value))

    def read_json(self):
        """Read the array or object from ``replace_json``, using the backup if this file is corrupt."""
        try:
            return json.loads(self.read_text())
        except json.JSONDecodeError:
            return json.loads(self._spare.read_text())

    @property
    def _spare(self) -> "Location":
        backup = copy(self)
        backup.path = f"{self.path}.spare"
        return backup
