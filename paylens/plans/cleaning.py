"""Ingestion jobs for raw extracts: validate delivered files, then clean and export each client's records."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from paylens.operators.levels import unpivot_features
from paylens.plans import clients
from paylens.runtime import checkpoint, repartition_small_scan, materialise_as_parquet
from paylens.sources.deliveries import route_files, parse_records
from paylens.sources.extracts import read_extract
from paylens.sources.outputs import Outputs
from paylens.sources.tables import read_table


def _drop_and_sort_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(sorted(set(df.columns) - set(columns)))


def _size(df: DataFrame) -> dict[str, int]:
    return {"rows": df.count(), "columns": len(df.columns)}


def clean_client_1_4(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Map client 1.4's complete records to the canonical schema and export them with and without ethnicity.

    Also reports the distinct locations and maternity flags, because the analyses assume one site and nobody on leave.
    """
    raw_df = read_extract(spark, source, "1.4")
    cleaned_df = clients.clean_1_4(raw_df)
    writer = Outputs(spark, output, "clean_client_1_4")
    writer.csv(
        cleaned=cleaned_df,
        without_ethnicity=cleaned_df.drop("ethnic_category"),
        distinct_values=unpivot_features(raw_df, ["location", "mat"]).distinct(),
    )
    return cleaned_df


def clean_client_1_5(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime.date = clients.SNAPSHOT_DATE,
) -> DataFrame:
    """Export client 1.5's full-pay employees with age, tenure and 35-hour FTE pay, with and without ethnicity."""
    cleaned_df = clients.clean_1_5(read_extract(spark, source, "1.5"), as_of)
    Outputs(spark, output, "clean_client_1_5").csv(
        cleaned=cleaned_df,
        without_ethnicity=cleaned_df.drop(
            "ethnic_origin", "ethnic_grouping", "white_bame"
        ),
    )
    return cleaned_df


def clean_client_a(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate, foreign-site and incomplete records from client a's extract.

    Exports the result in full, without ethnicity and without tax columns.
    """
    raw_df = read_extract(spark, source, "a")
    cleaned_df = materialise_as_parquet(
        clients.clean_a(raw_df, read_table(spark, source, "site_list")), "cleaned-a"
    )
    export_df = clients.with_amount_markers(cleaned_df)
    writer = Outputs(spark, output, "clean_client_a")
    writer.figures("size", {"before": _size(raw_df), "after": _size(cleaned_df)})
    writer.csv(
        cleaned=export_df,
        without_ethnicity=export_df.drop("ethnic_origin"),
        without_tax=_drop_and_sort_columns(export_df, "tax", "net_pay", "total_gross"),
    )
    return cleaned_df


def clean_client_extra(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the public-sector records with total allowances and 35-hour FTE pay, with and without ethnicity."""
    cleaned_df = clients.clean_extra(read_extract(spark, source, "extra"))
    writer = Outputs(spark, output, "clean_client_extra")
    writer.figures("size", {"after": _size(cleaned_df)})
    writer.csv(
        cleaned=cleaned_df,
        without_ethnicity=_drop_and_sort_columns(
            cleaned_df, "ethnicity", "ethnic_origin"
        ),
    )
    return cleaned_df


def rejected_rows_a(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the rejection reason for each record removed from client a's extract, and write out the full records."""
    rejected_df = clients.rejected_a(
        read_extract(spark, source, "a"), read_table(spark, source, "site_list")
    )
    written_df = Outputs(spark, output, "rejected_rows_a").table(
        "rejected_lines", rejected_df
    )
    return written_df.select("line_no", "reason", "first_line_no", "null_columns")


def _read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, source, "extract_files"), "file_id")


def route_extract_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each delivered file's client and validation status, and quarantine copies of rejected files."""
    routed_df = route_files(_read_deliveries(spark, source))
    is_rejected = col("status") != "ok"
    routed_df = checkpoint(
        routed_df.withColumn("content", when(is_rejected, col("content")))
    )
    Outputs(spark, output, "route_extract_files").table(
        "set_aside", routed_df.filter(is_rejected).drop("records")
    )
    return routed_df.select("file_id", "clean_name", "client", "status", "records")


def read_extract_files(
    spark: SparkSession, source: str, output: str | None = None, client: str = "1.4"
) -> DataFrame:
    """Parse a client's delivered files into typed rows by header name, and quarantine copies of invalid records."""
    records_df = checkpoint(parse_records(_read_deliveries(spark, source), client))
    invalid_df = records_df.filter(col("status") != "ok").select(
        "file_id", "record_no", "status", "record"
    )
    Outputs(spark, output, "read_extract_files").table("set_aside", invalid_df)
    return records_df.drop("record")
