"""File-based streaming sources and an upsert sink for micro-batches."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from paylens.sources.schemas import to_ddl
from paylens.sources.stored import VersionedTable
from paylens.sources.tables import TABLE_SUFFIX


@dataclass(frozen=True)
class StreamConfig:
    """Batch size and trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        interval: Processing-time trigger interval for a long-running query, such as '5 minutes'. If unset, the job
            processes the available files and stops, and the next run resumes from the checkpoint.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: Mapping[str, str],
    config: StreamConfig,
) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    # The file stream source requires a plain path to be a directory, while a glob also matches a single-file table.
    path_glob = f"{folder}/{{{table}{TABLE_SUFFIX}}}"
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxFilesPerTrigger", config.files_per_batch)
        .parquet(path_glob)
    )


def run_stream(writer: DataStreamWriter, folder: str, config: StreamConfig) -> None:
    """Run a streaming query, checkpointing under ``folder`` so that a restart neither skips nor reprocesses files."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{folder}/progress").trigger(
        **trigger
    ).start().awaitTermination()


class UpsertTable:
    """A merge-on-read table with one current row per ``key``: the one with the highest ``newest_by`` (default: batch ID).

    Batches are appended until the table has ``most_parts`` parts; the next batch compacts them into one. This
    avoids rewriting a large table on every batch. Upserts are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        newest_by: str = "batch_id",
        most_parts: int = 1,
    ):
        self._table = VersionedTable(spark, path)
        self._newest_first = Window.partitionBy(key).orderBy(desc(newest_by))
        self._most_parts = most_parts

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must have at most one row per key."""
        updates_df = updates_df.withColumn("batch_id", lit(batch_id).cast("long"))
        label = f"batch {batch_id}"
        if len(self._table.version.parts) < self._most_parts:
            self._table.append(updates_df, label)
        else:
            self._table.replace(
                self._newest(updates_df.unionByName(self._table.read())), label
            )

    def read(self) -> DataFrame:
        df = self._table.read()
        return (self._newest(df) if len(self._table.version.parts) > 1 else df).drop(
            "batch_id"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_age", row_number().over(self._newest_first))
            .filter(col("_age") == 1)
            .drop("_age")
        )
