"""Read and write relational database tables over JDBC. The caller always supplies the URL and credentials."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

MAX_STAGING_ATTEMPTS = 3


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class Database:
    """JDBC client for a database that supports the standard MERGE statement, such as PostgreSQL 15 or later.

    ``connections`` limits how many tasks connect concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    def tables(self, schema: str | None = None) -> list[str]:
        """List the table names in ``schema``, or in all schemas if it is omitted."""
        names = []
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(None, schema, "%", None)
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "TABLE":
                    names.append(result_set.getString("TABLE_NAME"))
        return sorted(names)

    def count(self, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        return self.read_query(
            f"SELECT COUNT(*) AS row_count FROM {_quote_identifier(table)}"
        ).first()[0]

    def read_table(self, table: str, key: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column ``key``."""
        return self._read(_quote_identifier(table), key)

    def read_query(
        self, query: str, key: str | None = None, names: Sequence[str] = ()
    ) -> DataFrame:
        """Read a query result, optionally renaming its columns. Pass a partition ``key`` unless the result is small."""
        column_aliases = (
            f"({', '.join(map(_quote_identifier, names))})" if names else ""
        )
        return self._read(f"({query}) answer{column_aliases}", key)

    def create_table(self, table: str, df: DataFrame, key: str) -> None:
        """Write ``df`` to a new table in parallel, then create a unique index on ``key``."""
        writer = df.write.options(numPartitions=self._connections, batchsize=10_000)
        writer.jdbc(self._url, _quote_identifier(table), properties=self._properties)
        self._execute(
            f"CREATE UNIQUE INDEX {_quote_identifier(table + '_key')} ON {_quote_identifier(table)} ({_quote_identifier(key)})"
        )

    def upsert(self, table: str, df: DataFrame, key: str) -> None:
        """Upsert ``df`` on ``key`` in a single atomic MERGE. Only the columns in ``df`` are updated."""
        columns = [_quote_identifier(name) for name in df.columns]
        set_clause = ", ".join(
            f"{name} = s.{name}" for name in columns if name != _quote_identifier(key)
        )
        with self._staged(df, key) as staging_table:
            self._execute(
                f"MERGE INTO {_quote_identifier(table)} t USING {_quote_identifier(staging_table)} s ON t.{_quote_identifier(key)} = s.{_quote_identifier(key)} "
                f"WHEN MATCHED THEN UPDATE SET {set_clause} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
                f"VALUES ({', '.join(f's.{name}' for name in columns)})"
            )

    @contextmanager
    def _staged(self, df: DataFrame, key: str) -> Iterator[str]:
        """Yield the name of a temporary staging table that contains each row of ``df`` exactly once.

        A task that loses its executor just after committing is retried and writes duplicate rows. The unique
        index detects this, and the write is then retried against a new staging table.
        """
        names = [f"staging_{uuid.uuid4().hex}" for _ in range(MAX_STAGING_ATTEMPTS)]
        try:
            for name in names:
                try:
                    self.create_table(name, df, key)
                    break
                except Py4JJavaError:
                    if name == names[-1]:
                        raise
            yield name
        finally:
            for name in set(names) & set(self.tables()):
                self._execute(f"DROP TABLE {_quote_identifier(name)}")

    def _read(self, relation: str, key: str | None) -> DataFrame:
        reader = self._spark.read.option("fetchsize", 10_000)
        if key:
            bounds_query = f"SELECT MIN({_quote_identifier(key)}) AS lowest, MAX({_quote_identifier(key)}) AS highest FROM {relation}"
            lower_bound, upper_bound = self.read_query(bounds_query).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=key,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self._connections,
                )
        return reader.jdbc(self._url, relation, properties=self._properties)

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()
