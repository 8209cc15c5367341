"""Data quality jobs that profile the raw and stored tables before downstream use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from paylens.operators.cleaning import SPARSE_NULL_THRESHOLD
from paylens.operators.profiles import (
    estimate_distinct_counts,
    profile_completeness,
    profile_numeric_strings,
    value_counts,
)
from paylens.operators.upsert import common_columns, union_all
from paylens.sources.extracts import read_extract
from paylens.sources.schemas import (
    EXTRACT_COLUMNS,
    get_extract_table_name,
    get_staff_table_name,
)
from paylens.sources.tables import read_table

# Raw columns to profile before cleaning, by client.
INSPECTED_COLUMNS = {
    "1.4": ("location", "mat", "gender"),
    "1.5": ("location", "new_location", "relevant_employee", "gender"),
    "a": ("location", "team", "gender"),
}

# Client a's numeric columns that are stored as strings.
NUMERIC_STRING_COLUMNS_A = (
    "role_level",
    "career_level",
    "hours_per_week",
    "tax",
    "net_pay",
    "total_gross",
    "total_bonus_amount",
    "salary_plus_bonus_35ft",
)


def _with_table_name(table_name: str, profile: DataFrame) -> DataFrame:
    return profile.select(lit(table_name).alias("table_name"), "*")


def stored_column_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List each column of the stored staff tables with its completeness and whether it is shared across clients."""
    tables = {
        client: read_table(spark, source, get_staff_table_name(client))
        for client in EXTRACT_COLUMNS
    }
    private_sector_tables = [
        table for client, table in tables.items() if client != "extra"
    ]
    return union_all(
        _with_table_name(get_staff_table_name(client), profile_completeness(table))
        for client, table in tables.items()
    ).withColumns(
        {
            "shared_by_three": col("column_name").isin(
                common_columns(private_sector_tables)
            ),
            "shared_by_four": col("column_name").isin(common_columns(tables.values())),
        }
    )


def null_share_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the null rate of each raw extract column and flag those at or above the sparsity threshold."""
    profiles = union_all(
        _with_table_name(
            get_extract_table_name(client),
            profile_completeness(read_extract(spark, source, client).drop("line_no")),
        )
        for client in EXTRACT_COLUMNS
    )
    null_count = col("row_count") - col("filled_count")
    null_rate = try_divide(null_count, "row_count")
    metrics = {
        "null_count": null_count,
        "null_share": null_rate,
        "too_sparse": null_rate >= SPARSE_NULL_THRESHOLD,
    }
    return profiles.withColumns(metrics).drop("filled_count")


def numeric_text_check(
    spark: SparkSession, source: str, columns: Sequence[str] = NUMERIC_STRING_COLUMNS_A
) -> DataFrame:
    """Check which of client a's string columns are fully numeric, as required to include a benefit in the target."""
    return profile_numeric_strings(read_table(spark, source, "staff_a"), columns)


def extract_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and relative frequency of each distinct raw value in ``INSPECTED_COLUMNS``."""
    return union_all(
        _with_table_name(
            get_extract_table_name(client),
            value_counts(read_extract(spark, source, client), columns),
        )
        for client, columns in INSPECTED_COLUMNS.items()
    )


def approx_distinct_levels(
    spark: SparkSession, source: str, client: str = "a"
) -> DataFrame:
    """Estimate the cardinality of an extract's string columns, to detect constants and choose an encoding."""
    extract = read_extract(spark, source, client)
    return estimate_distinct_counts(
        extract, [name for name, dtype in extract.dtypes if dtype == "string"]
    )


def reconcile_annual_pay(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the public-sector client's reported annual salaries with 35-hour salaries derived from monthly pay."""
    reported_salary = col("annualised_salaries_fte")
    derived_salary = col("salary_annual_35_ft")
    return read_table(spark, source, "staff_extra").agg(
        count("*").alias("employees"),
        count(reported_salary - derived_salary).alias("compared"),
        avg(reported_salary - derived_salary).alias("mean_difference"),
        F.sum(reported_salary).alias("total_client"),
        F.sum(derived_salary).alias("total_derived"),
    )
