"""Test failed, restarted and repeated loads into versioned tables and databases."""

import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from paylens.plans import equity, equity_sql
from paylens.sources.database import Database
from paylens.sources.stored import VersionedTable
from paylens.sources.tables import list_tables, read_table
from tests.tables import assert_same_rows, load, run_sql


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(spark.range(3), "first")
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        VersionedTable(spark, tmp_path).replace(failing_df, "second")
    table = VersionedTable(spark, tmp_path)
    assert (table.version.label, table.read().count()) == ("first", 3)


def test_stale_writer_is_rejected(spark, tmp_path):
    writer = VersionedTable(spark, tmp_path)
    stale_writer = VersionedTable(spark, tmp_path)
    writer.replace(spark.range(3), "first")
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(5), "second")
    assert VersionedTable(spark, tmp_path).read().count() == 3


def test_accumulated_parts_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for batch in range(6):
        table.accumulate(spark.range(batch, batch + 1), f"batch {batch}")
    assert len(table.version.parts) == 2 and sorted(
        row.id for row in table.read().collect()
    ) == list(range(6))


@pytest.fixture
def database(spark) -> Database:
    """Return an in-memory Derby database embedded in the driver JVM, so no server is needed."""
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def test_analyses_read_staff_from_a_database(spark, small_source):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    staff = read_table(spark, small_source, "staff_1_4")
    Database(spark, f"{url};create=true").create_table("staff_1_4", staff, "employee")
    assert list_tables(spark, url) == ["staff_1_4"]
    assert_same_rows(
        equity.equity_report(spark, url),
        run_sql(small_source, equity_sql.EQUITY_METRICS),
    )


def test_failed_upsert_leaves_database_unchanged(spark, database):
    database.create_table("pay", spark.range(4).selectExpr("id", "1.5D AS rate"), "id")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.upsert(
            "pay", spark.range(4).selectExpr("id % 2 AS id", "9D AS rate"), "id"
        )
    assert database.tables() == ["pay"]
    totals = database.read_query(
        'SELECT COUNT(*), SUM("rate") FROM "pay"', names=["people", "total"]
    )
    assert totals.first().asDict() == {"people": 4, "total": 6.0}
