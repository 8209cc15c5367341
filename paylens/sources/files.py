"""List directories and read or write small text files on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    size: int
    modified: int


class Folder:
    """A folder identified by a path or URI. Existing files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its entry ``name``, exists."""
        return self._system.exists(self._child(name))

    def entries(self, name: str = "") -> list[FileEntry]:
        """List the contents of the folder, or of its entry ``name``, sorted by name."""
        statuses = (
            self._system.listStatus(self._child(name)) if self.exists(name) else []
        )
        return sorted(
            FileEntry(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        )

    def files(self, name: str) -> Iterator[FileEntry]:
        """Recursively yield the files at or under ``name`` in sorted order, each named by its relative path."""
        if not self.exists(name):
            return
        status = self._system.getFileStatus(self._child(name))
        if status.isFile():
            yield FileEntry(name, status.getLen(), status.getModificationTime())
            return
        for child in sorted(
            self._system.listStatus(self._child(name)),
            key=lambda child: child.getPath().getName(),
        ):
            path = f"{name}/{child.getPath().getName()}"
            yield from (
                [FileEntry(path, child.getLen(), child.getModificationTime())]
                if child.isFile()
                else self.files(path)
            )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} already exists")
