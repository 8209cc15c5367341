"""Streaming jobs. Each writes its table and checkpoint under ``store`` and returns the table's current snapshot.

When rerun with the same ``store``, a job processes only the files that have arrived since the previous run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from paylens.functions.numbers import rounded
from paylens.functions.pay import PAY_THRESHOLD, annual_from_hourly, pay_status
from paylens.operators.cleaning import flag_allowed_values
from paylens.operators.equity import gender_pay
from paylens.operators.peers import compute_peer_means, with_expected_pay
from paylens.plans.clients import RENAMES_1_4
from paylens.plans.studies import EXACT_PACKAGE_1_4, PEER_COLUMNS_1_4, with_package
from paylens.runtime import cached, new_temp_path
from paylens.sources.price_pages import select_usable_pages, get_fetch_metadata
from paylens.sources.schemas import (
    PRICE_PAGE_COLUMNS,
    get_extract_table_name,
    get_stored_extract_columns,
)
from paylens.sources.stored import VersionedTable
from paylens.sources.tables import read_table
from paylens.streaming.arrivals import (
    UpsertTable,
    StreamConfig,
    read_table_stream,
    run_stream,
)

PERSON_COLUMNS = (
    "line_no",
    "division",
    "team",
    "job_title",
    "location",
    "gender",
    "hourly_equivalent",
)


def _get_job_folder(spark: SparkSession, store: str | None, job_name: str) -> str:
    return f"{store or new_temp_path(spark, 'store')}/{job_name}"


def _read_extract_stream(
    spark: SparkSession, source: str, client: str, pace: StreamConfig
) -> DataFrame:
    return read_table_stream(
        spark,
        source,
        get_extract_table_name(client),
        get_stored_extract_columns(client),
        pace,
    )


def _upsert_aggregates(
    aggregates_df: DataFrame, folder: str, key: str, pace: StreamConfig
) -> DataFrame:
    table = UpsertTable(aggregates_df.sparkSession, f"{folder}/table", key)
    run_stream(
        aggregates_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
        pace,
    )
    return table.read()


def _validate_lines(payroll_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return each record's person columns, plus a ``refused`` struct with the full record and reason if it is invalid."""
    rejection_reason = (
        when(col("payroll_number").isNull(), "no_payroll_number")
        .when(col("hourly_equivalent").isNull(), "no_hourly_rate")
        .when(~col("listed"), "site")
    )
    rejected_record = when(
        rejection_reason.isNotNull(),
        struct(*payroll_df.columns, rejection_reason.alias("reason")),
    ).alias("refused")
    return flag_allowed_values(payroll_df, "location", sites_df, "line_no").select(
        "payroll_number", *PERSON_COLUMNS, rejected_record
    )


def _get_latest_per_person(payroll_df: DataFrame) -> DataFrame:
    latest_df = payroll_df.groupBy("payroll_number").agg(
        F.max(struct(*PERSON_COLUMNS)).alias("line")
    )
    annual_salary = rounded(annual_from_hourly(col("line.hourly_equivalent")), 2)
    return latest_df.select(
        "payroll_number", "line.*", annual_salary.alias("salary_annual_35ft")
    ).fillna({"gender": "Unknown"})


def stream_upsert_payroll(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert the valid record with the highest ``line_no`` per client 'a' employee, tolerating late and duplicate data.

    Records without a payroll number, an hourly rate or an allowed site are quarantined.
    """
    folder = _get_job_folder(spark, store, "people_a")
    sites_df = read_table(spark, source, "site_list")
    people_table = UpsertTable(
        spark, f"{folder}/table", "payroll_number", newest_by="line_no", most_parts=8
    )
    quarantine_table = VersionedTable(spark, f"{folder}/set_aside")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_validate_lines(batch_df, sites_df)) as validated_df:
            people_table.upsert(
                _get_latest_per_person(validated_df.filter(col("refused").isNull())),
                batch_id,
            )
            if quarantine_table.version.label != (label := f"batch {batch_id}"):
                quarantine_table.accumulate(
                    validated_df.filter(col("refused").isNotNull()).select("refused.*"),
                    label,
                )

    run_stream(
        _read_extract_stream(spark, source, "a", pace).writeStream.foreachBatch(
            process_batch
        ),
        folder,
        pace,
    )
    return people_table.read()


def stream_gender_pay_ratio(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update headcounts, mean pay packages and the gender pay ratio per division for client 1.5."""
    payroll_df = _read_extract_stream(spark, source, "1.5", pace).filter(
        "full_pay_relevant_employee"
    )
    packages_df = payroll_df.withColumn(
        "package", annual_from_hourly(col("hourly_pay")) + col("aggregate_bonus")
    )
    folder = _get_job_folder(spark, store, "gender_pay_1_5")
    return _upsert_aggregates(
        gender_pay(packages_df, ["division"], "package"), folder, "division", pace
    )


def stream_pay_status(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamConfig = StreamConfig(),
    pay_threshold: float = PAY_THRESHOLD,
    peer_columns: Sequence[str] = PEER_COLUMNS_1_4,
) -> DataFrame:
    """Classify each new client 1.4 record once as underpaid, fairly paid or overpaid against the staff table's peer means."""
    staff_df = with_package(
        read_table(spark, source, "staff_1_4"), EXACT_PACKAGE_1_4, "actual"
    )
    payroll_df = _read_extract_stream(spark, source, "1.4", pace).withColumnsRenamed(
        RENAMES_1_4
    )
    packages_df = with_package(payroll_df, EXACT_PACKAGE_1_4, "actual")
    scored_df = with_expected_pay(
        packages_df, compute_peer_means(staff_df, "actual", peer_columns), key="line_no"
    ).select(
        "line_no",
        "gender",
        "actual",
        col("quasi_predicted").alias("predicted"),
        pay_status(col("actual"), col("quasi_predicted"), pay_threshold).alias(
            "status"
        ),
    )
    folder = _get_job_folder(spark, store, "pay_status_1_4")
    run_stream(
        scored_df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
        pace,
    )
    return spark.read.schema(scored_df.schema).parquet(f"{folder}/table")


def stream_city_pages(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update the selected page for each city, handling late fetches, duplicates and error pages.

    There is no watermark, so every page ID stays in the deduplication state. Page HTML is never stored in state.
    """
    pages_df = read_table_stream(spark, source, "price_pages", PRICE_PAGE_COLUMNS, pace)
    city_pages_df = select_usable_pages(
        get_fetch_metadata(pages_df).dropDuplicates(["page_id"])
    )
    return _upsert_aggregates(
        city_pages_df, _get_job_folder(spark, store, "city_pages"), "city", pace
    )
