"""Test streaming jobs with out-of-order files, incremental runs and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paylens.sources.stored import VersionedTable
from paylens.streaming import jobs, jobs_sql
from paylens.streaming.arrivals import UpsertTable, StreamConfig
from tests.tables import assert_same_rows, run_sql, write_in_parts

ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1)
STREAM_CASES = {
    jobs.stream_upsert_payroll: ("payroll_a", jobs_sql.CURRENT_PEOPLE),
    jobs.stream_gender_pay_ratio: ("payroll_1_5", jobs_sql.DIVISION_PAY_RATIOS),
    jobs.stream_pay_status: ("payroll_1_4", jobs_sql.LINE_STATUSES),
    jobs.stream_city_pages: ("price_pages", jobs_sql.CHOSEN_PAGES),
}


def write_to_inbox(source: str, inbox: Path, table_name: str, parts: list[int]) -> None:
    """Split a table into four parts and write the selected ones to the inbox. Every price page is duplicated."""
    rows = pq.read_table(f"{source}/{table_name}.parquet")
    write_in_parts(
        inbox,
        table_name,
        rows.take([*range(len(rows))] * 2) if table_name == "price_pages" else rows,
        parts,
        of=4,
    )


@pytest.fixture
def inbox(source, tmp_path) -> Path:
    for table_name in ("site_list", "staff_1_4"):
        write_to_inbox(source, tmp_path / "inbox", table_name, [0, 1, 2, 3])
    return tmp_path / "inbox"


@pytest.mark.parametrize("job", STREAM_CASES)
def test_incremental_runs_process_only_new_files(spark, source, inbox, tmp_path, job):
    table_name, expected_sql = STREAM_CASES[job]
    for parts in ([3, 1], [0, 2], []):
        write_to_inbox(source, inbox, table_name, parts)
        assert_same_rows(
            job(spark, inbox, tmp_path / "store", ONE_FILE_PER_BATCH),
            run_sql(inbox, expected_sql),
        )


@pytest.mark.parametrize(
    "job, fatal_write",
    [
        (jobs.stream_upsert_payroll, 3),
        (jobs.stream_upsert_payroll, 4),
        (jobs.stream_gender_pay_ratio, 2),
        (jobs.stream_city_pages, 2),
    ],
)
def test_replaying_written_batch_is_idempotent(
    spark, source, inbox, tmp_path, job, fatal_write
):
    table_name, expected_sql = STREAM_CASES[job]
    write_to_inbox(source, inbox, table_name, [0, 1, 2, 3])
    original_publish = VersionedTable._publish
    writes = []

    def publish_then_crash(*args, **kwargs):
        writes.append(original_publish(*args, **kwargs))
        if len(writes) == fatal_write:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "_publish", publish_then_crash)
        job(spark, inbox, tmp_path / "store", ONE_FILE_PER_BATCH)
    assert_same_rows(
        job(spark, inbox, tmp_path / "store", ONE_FILE_PER_BATCH),
        run_sql(source, expected_sql),
    )

    if job is jobs.stream_upsert_payroll:
        rejected_sql = """
            SELECT line_no FROM payroll_a WHERE payroll_number IS NULL OR hourly_equivalent IS NULL
            OR (location IN (SELECT site FROM site_list)) IS NOT TRUE
        """
        rejected_df = VersionedTable(
            spark, f"{tmp_path}/store/people_a/set_aside"
        ).read()
        assert_same_rows(rejected_df.select("line_no"), run_sql(source, rejected_sql))


def test_compaction_keeps_latest_record_when_older_rows_arrive_late(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "person", newest_by="line", most_parts=2)
    for batch_id, rows in enumerate(
        [[(1, 5), (2, 1)], [(1, 3), (2, 2)], [(3, 9), (1, 4)], [(2, 0)]]
    ):
        table.upsert(spark.createDataFrame(rows, "person long, line long"), batch_id)
        assert len(VersionedTable(spark, tmp_path).version.parts) == batch_id % 2 + 1
    assert sorted(table.read().collect()) == [(1, 5), (2, 2), (3, 9)]
