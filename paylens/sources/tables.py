"""Read and list source tables, and create small DataFrames from driver-side results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.sources.database import Database
from paylens.sources.files import Folder
from paylens.sources.stored import VersionedTable

TABLE_SUFFIX = ".parquet"


def is_jdbc_source(source: str) -> bool:
    return str(source).startswith("jdbc:")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the latest version of table ``name`` in ``source``, or its Parquet file or folder if it is not versioned.

    For staff tables, ``source`` may also be a JDBC URL.
    """
    if is_jdbc_source(source):
        return Database(spark, source).read_table(name, key="employee")
    versioned_table = VersionedTable(spark, f"{source}/{name}")
    if versioned_table.exists():
        return versioned_table.read().drop("load_action")
    return spark.read.parquet(f"{source}/{name}{TABLE_SUFFIX}")


def list_tables(spark: SparkSession, source: str) -> list[str]:
    """List the names of the tables that ``read_table`` can find in ``source``."""
    if is_jdbc_source(source):
        return Database(spark, source).tables()
    names = [entry.name for entry in Folder(spark, source).entries()]
    tables = [
        name
        for name in names
        if name.endswith(TABLE_SUFFIX)
        or VersionedTable(spark, f"{source}/{name}").exists()
    ]
    return sorted({name.removesuffix(TABLE_SUFFIX) for name in tables})


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients or eigenvalues, via Arrow so that no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
