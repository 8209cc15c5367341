"""Route and parse CSV files delivered by branches, stored as (file_id, file_name, content) rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from paylens.functions.text import column_name, csv_fields, split_csv_records
from paylens.sources.schemas import EXTRACT_COLUMNS

# The pattern that a raw field must match to be cast to each type.
FIELD_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "boolean": r"\A(?i:true|false)\z",
}


def _with_name_and_client(files_df: DataFrame) -> DataFrame:
    clean_name = translate(lower("file_name"), " ", "_")
    client = coalesce(
        *[
            when(clean_name.endswith(f"_{client}.csv"), client)
            for client in EXTRACT_COLUMNS
        ]
    )
    return files_df.withColumns({"clean_name": clean_name, "client": client})


def _with_lines_and_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``lines`` and ``header``.

    Both are wrapped in a single-element ``explode``, which stops the optimizer from inlining the parsing into
    every filter and expression that uses them.
    """
    lines = when(col("client").isNotNull(), split_csv_records(col("content")))
    header = transform(csv_fields(get("lines", 0)), column_name)
    return files_df.withColumn("lines", explode(array(lines))).withColumn(
        "header", explode(array(header))
    )


def _header_matches_schema(client: str) -> Column:
    return sort_array("header") == lit(sorted(EXTRACT_COLUMNS[client]))


def route_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``clean_name``, ``client`` and ``status``, plus a ``records`` count if the status is 'ok'."""
    is_header_valid = coalesce(
        *[
            when(col("client") == client, _header_matches_schema(client))
            for client in EXTRACT_COLUMNS
        ]
    )
    status = (
        when(col("client").isNull(), "unrouted")
        .when(col("header").isNull(), "empty")
        .when(is_header_valid, "ok")
        .otherwise("bad_header")
    )
    return (
        _with_lines_and_header(_with_name_and_client(files_df))
        .withColumn("status", status)
        .withColumn(
            "records", when(col("status") == "ok", size("lines").cast("long") - 1)
        )
        .drop("lines", "header")
    )


def _cast_field(raw_value: Column, data_type: str) -> Column:
    if data_type == "string":
        return when(raw_value != "", raw_value)
    value = raw_value.try_cast(data_type)
    matches_pattern = raw_value.rlike(FIELD_PATTERNS[data_type])
    return when(
        (
            matches_pattern & (F.abs(value) < float("inf"))
            if data_type == "double"
            else matches_pattern
        ),
        value,
    )


def parse_records(files_df: DataFrame, client: str) -> DataFrame:
    """Parse the client's files with valid headers into rows of schema columns, a ``status`` and the raw ``record``.

    A record with the wrong field count is marked 'bad_width' and all its data columns are null. A record with an
    unparseable field is marked 'bad_number' and only that field is set to null.
    """
    columns = EXTRACT_COLUMNS[client]
    field_indices = transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int") - 1
    )
    records_df = (
        _with_lines_and_header(
            _with_name_and_client(files_df).filter(col("client") == client)
        )
        .filter(_header_matches_schema(client))
        .select("file_id", field_indices.alias("places"), "lines")
        .select("file_id", "places", posexplode("lines").alias("record_no", "record"))
        .filter(col("record_no") > 0)
        .withColumn("fields", csv_fields(col("record")))
        .withColumn("fields", when(size("fields") == len(columns), col("fields")))
    )
    raw_values = {
        name: get("fields", col("places")[index]) for index, name in enumerate(columns)
    }
    records_df = records_df.withColumns(
        {
            name: _cast_field(raw_values[name], data_type)
            for name, data_type in columns.items()
        }
    )
    cast_failures = [
        (raw_values[name] != "") & col(name).isNull()
        for name, data_type in columns.items()
        if data_type != "string"
    ]
    status = (
        when(col("fields").isNull(), "bad_width")
        .when(array_contains(array(*cast_failures), True), "bad_number")
        .otherwise("ok")
    )
    return records_df.select(
        "file_id", "record_no", status.alias("status"), *columns, "record"
    )
