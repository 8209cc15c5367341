"""Exports and reports that a job writes alongside its main result."""

import json
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paylens.runtime import run_concurrently, new_temp_path
from paylens.sources.files import Folder

log = logging.getLogger(__name__)

# Standard CSV: escape quotes by doubling them, and keep the leading and trailing whitespace that Spark would trim.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


class Outputs:
    """Writer for one run's named outputs. Reusing a name raises an error, so existing outputs are never overwritten."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self._spark = spark
        self.folder = str(folder or new_temp_path(spark, job))
        log.info("%s writes to %s", job, self.folder)

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as Parquet and read the table back, so that downstream steps do not recompute it."""
        rows.write.parquet(f"{self.folder}/{name}")
        return self._spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def csv(self, **exports: DataFrame) -> None:
        """Write the DataFrames concurrently, each as a folder of CSV files with a header."""
        writers = {
            name: df.write.options(**CSV_WRITE_OPTIONS) for name, df in exports.items()
        }
        run_concurrently(
            self._spark,
            [
                partial(writer.csv, f"{self.folder}/{name}")
                for name, writer in writers.items()
            ],
        )

    def lines(self, name: str, text_df: DataFrame) -> None:
        """Write a DataFrame with a single string column as text, one line per row."""
        text_df.write.text(f"{self.folder}/{name}")

    def figures(self, name: str, metrics: Mapping) -> None:
        """Log a small set of metrics and save them as a JSON file."""
        metrics_json = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", name, metrics_json)
        Folder(self._spark, self.folder).create_text(f"{name}.json", metrics_json)


def read_metrics(spark: SparkSession, folder: str, name: str) -> dict:
    """Read the metrics that a previous run saved in its output folder."""
    output_folder = Folder(spark, folder)
    file_name = f"{name}.json"
    if not output_folder.exists(file_name):
        raise FileNotFoundError(f"{folder} holds no {file_name}")
    return json.loads(output_folder.read_text(file_name))
