"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_RECORD_FILE = "record.json"


class Folder:
    """A folder identified by a path or URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    @cached_property
    def _location(self):
        return self._hadoop_path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, independent of the working directory and default file system."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def make(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def subfolders(self) -> list[str]:
        entries = self._file_system.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def modified(self) -> datetime:
        milliseconds = self._file_system.getFileStatus(
            self._location
        ).getModificationTime()
        return datetime.fromtimestamp(milliseconds / 1000, UTC)

    def move_to(self, destination: Folder) -> None:
        if not self._file_system.rename(self._location, destination._location):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def read_record(self) -> dict:
        """Read the JSON record written by :meth:`claim`."""
        stream = self._file_system.open(
            self._hadoop_path(f"{self.path}/{_RECORD_FILE}")
        )
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, record: dict) -> bool:
        """Atomically create this folder containing ``record``. Return False if another writer created it first.

        The record is written to a temporary folder, which is then renamed. A rename never replaces a non-empty
        folder, so exactly one concurrent writer reads back its own record.
        """
        writer_id = uuid4().hex
        temp_folder = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{writer_id}"
        )
        stream = self._file_system.create(
            self._hadoop_path(f"{temp_folder.path}/{_RECORD_FILE}"), False
        )
        try:
            stream.write(json.dumps({**record, "writer": writer_id}).encode())
        finally:
            stream.close()
        self._file_system.rename(temp_folder._location, self._location)
        return self.read_record()["writer"] == writer_id


class TemporaryFolder(Folder):
    """A new, uniquely named folder. It is the only kind of path that this library ever removes."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
