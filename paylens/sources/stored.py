"""Versioned Parquet tables with atomic commits."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.files import Folder


class TableVersion(NamedTuple):
    """A table snapshot: its Parquet folders, oldest first, and the label of the commit that created it."""

    number: int = 0
    label: str | None = None
    parts: Sequence[str] = ()


class VersionedTable:
    """A versioned Parquet table that supports one writer at a time.

    Each write goes to a new Parquet folder and is committed by a small version file that references it. Partial
    writes are therefore never visible, and a restarted writer can check the latest label to see whether its write
    was already committed. Folders that the latest version no longer references may be deleted by a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = Folder(spark, f"{path}/versions")
        version_files = [
            entry.name
            for entry in self._versions.entries()
            if entry.name.endswith(".json")
        ]
        self.version = (
            TableVersion(**json.loads(self._versions.read_text(version_files[-1])))
            if version_files
            else TableVersion()
        )

    def exists(self) -> bool:
        return self.version.number > 0

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        return self._read(self.version.parts)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._publish(rows, label, kept=())

    def append(self, rows: DataFrame, label: str) -> None:
        self._publish(rows, label, kept=self.version.parts)

    def accumulate(self, rows: DataFrame, label: str) -> None:
        """Append with binary-counter compaction: n writes leave O(log n) parts and rewrite each row O(log n) times."""
        kept = self.version.parts[: (self.version.number + 1).bit_count() - 1]
        if parts_to_compact := self.version.parts[len(kept) :]:
            rows = rows.unionByName(self._read(parts_to_compact))
        self._publish(rows, label, kept)

    def _read(self, parts: Sequence[str]) -> DataFrame:
        return self._spark.read.parquet(*[f"{self._path}/{part}" for part in parts])

    def _publish(self, rows: DataFrame, label: str, kept: Sequence[str]) -> None:
        new_part = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._path}/{new_part}")
        version = TableVersion(self.version.number + 1, label, [*kept, new_part])
        self._versions.create_text(
            f"{version.number:012d}.json", json.dumps(version._asdict())
        )
        self.version = version
