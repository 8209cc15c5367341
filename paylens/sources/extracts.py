"""Read a client's raw payroll extract from a Parquet table or CSV files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from paylens.operators.ordering import with_row_number
from paylens.runtime import checkpoint
from paylens.sources.files import Folder
from paylens.sources.schemas import (
    EXTRACT_COLUMNS,
    to_ddl,
    get_extract_table_name,
    get_stored_extract_columns,
)
from paylens.sources.tables import TABLE_SUFFIX, read_table

# Headers and comment fields contain line breaks. Every file's header is validated to catch reordered columns.
CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "enforceSchema": False,
}


def find_extract_names(folder: Folder, client: str) -> list[str]:
    """Return the name of the client's extract table, falling back to CSV files named like 'April Run 1.4.csv'."""
    table = get_extract_table_name(client) + TABLE_SUFFIX
    if folder.exists(table):
        return [table]
    suffix = f"_{client}.csv"
    names = [
        entry.name
        for entry in folder.entries()
        if entry.name.lower().replace(" ", "_").endswith(suffix)
    ]
    if not names:
        raise FileNotFoundError(
            f"{folder.path} holds neither {table} nor any *{suffix}"
        )
    return names


def read_extract(spark: SparkSession, folder: str, client: str) -> DataFrame:
    """Read the client's extract with its schema columns and the row number ``line_no``."""
    names = find_extract_names(Folder(spark, folder), client)
    if names[0].endswith(TABLE_SUFFIX):
        return read_table(spark, folder, get_extract_table_name(client))
    return read_extract_csv(spark, [f"{folder}/{name}" for name in names], client)


def read_extract_csv(
    spark: SparkSession, paths: Sequence[str], client: str
) -> DataFrame:
    """Read CSV files that share one header, matching normalized header names to the client's schema.

    Unparseable numbers become null. Unless the files have their own ``line_no`` column, records are numbered
    consecutively across files in path order.
    """
    expected_schema = StructType.fromDDL(to_ddl(get_stored_extract_columns(client)))
    headers = spark.read.options(**CSV_READ_OPTIONS).csv(paths[0]).columns
    column_names = [
        re.sub("[^a-z0-9]+", "_", header.lower()).strip("_") for header in headers
    ]
    if sorted(name for name in column_names if name != "line_no") != sorted(
        EXTRACT_COLUMNS[client]
    ):
        mismatched_columns = sorted(
            (set(column_names) ^ set(EXTRACT_COLUMNS[client])) - {"line_no"}
        )
        raise ValueError(
            f"{paths[0]} does not have client {client}'s columns once each; missing or unknown: {mismatched_columns}"
        )

    read_schema = StructType(
        [
            StructField(header, expected_schema[name].dataType)
            for header, name in zip(headers, column_names)
        ]
    )
    records_df = (
        spark.read.options(**CSV_READ_OPTIONS).schema(read_schema).csv(list(paths))
    )
    records_df = (
        records_df.select("*", "_metadata.file_path")
        .toDF(*column_names, "_file")
        .replace(float("nan"), None)
    )
    if "line_no" not in column_names:
        # Each file is read sequentially by one task, so monotonically increasing IDs preserve its record order.
        indexed_df = checkpoint(
            records_df.withColumn("_place", monotonically_increasing_id())
        )
        records_df = with_row_number(indexed_df, ["_file", "_place"], "line_no")
    return records_df.select(*expected_schema.names)
