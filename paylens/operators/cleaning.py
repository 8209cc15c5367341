"""Data cleaning for duplicate rows, sparse columns and incomplete rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    sha2,
    split,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from paylens.functions.numbers import rounded, normalise_negative_zero
from paylens.operators.lookup import join_lookup
from paylens.runtime import checkpoint

SPARSE_NULL_THRESHOLD = 0.4


def _dedup_key(df: DataFrame, order_col: str) -> Column:
    return struct(
        *[
            (
                normalise_negative_zero(col(column)).alias(column)
                if dtype == "double"
                else column
            )
            for column, dtype in df.dtypes
            if column != order_col
        ]
    )


def deduplicate_rows(
    df: DataFrame, order_col: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, returning its lowest value and the ``passthrough_cols``.

    ``gaps`` lists the columns that are null in the row. All other columns are compared by a SHA-256 digest, so they
    are never shuffled.
    """
    null_columns = concat_ws(
        ",", *[when(isnull(name), name) for name in df.columns]
    ).alias("gaps")
    digest = unhex(sha2(to_json(_dedup_key(df, order_col)), 256)).alias("_digest")
    projected = df.select(order_col, *passthrough_cols, null_columns, digest)
    deduplicated = projected.groupBy(projected.columns[1:]).agg(
        F.min(order_col).alias(order_col)
    )
    return deduplicated.select(
        order_col, *passthrough_cols, split("gaps", ",").alias("gaps")
    )


def flag_duplicates(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: for a duplicate row, the ``order_col`` value of its first occurrence, otherwise null.

    Only hashes are shuffled to find candidate duplicates, and only the candidates are compared in full.
    """
    dedup_key = _dedup_key(df, order_col)
    hashed = df.withColumn("_hash", xxhash64(dedup_key))
    shared_hashes = checkpoint(
        hashed.groupBy("_hash")
        .agg(F.count("*").alias("_alike"))
        .filter(col("_alike") > 1)
    )
    candidates = join_lookup(hashed, shared_hashes, ["_hash"], order_col).filter(
        col("_alike").isNotNull()
    )
    candidates = checkpoint(
        candidates.select(order_col, to_json(dedup_key).alias("_content"))
    )

    first_seen = checkpoint(
        candidates.groupBy("_content").agg(F.min(order_col).alias(output_col))
    )
    duplicates = join_lookup(candidates, first_seen, ["_content"], order_col).filter(
        col(output_col) < col(order_col)
    )
    return join_lookup(
        df, checkpoint(duplicates.drop("_content")), [order_col], order_col
    )


def flag_allowed_values(
    df: DataFrame, column: str, allowed: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``listed``: whether the column's value is in ``allowed``, a one-column table of distinct values."""
    lookup = allowed.toDF(column).dropna().withColumn("listed", lit(True))
    return join_lookup(df, lookup, [column], spread_by).fillna({"listed": False})


def filter_allowed_values(
    df: DataFrame, column: str, allowed: DataFrame, spread_by: str
) -> DataFrame:
    """Keep the rows whose value in ``column`` is in ``allowed``, a one-column table of distinct values."""
    return (
        flag_allowed_values(df, column, allowed, spread_by)
        .filter("listed")
        .select(*df.columns)
    )


def round_float_columns(df: DataFrame, places: int = 2) -> DataFrame:
    """Round every floating-point column, halves to even."""
    return df.withColumns(
        {
            name: rounded(col(name), places)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


@dataclass(frozen=True)
class NullCounts:
    """A table's row count and its null count per column."""

    rows: int
    nulls: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        row_count, *non_null_counts = df.agg(
            F.count("*"), *[F.count(name) for name in columns]
        ).first()
        return cls(
            row_count,
            {name: row_count - count for name, count in zip(columns, non_null_counts)},
        )

    @property
    def sparse(self) -> list[str]:
        """The columns whose null ratio is at least ``SPARSE_NULL_THRESHOLD``."""
        return [
            name
            for name, count in self.nulls.items()
            if self.rows and count / self.rows >= SPARSE_NULL_THRESHOLD
        ]

    @property
    def required(self) -> list[str]:
        """The non-sparse columns. A row with a null in any of them is incomplete."""
        sparse_columns = self.sparse
        return [name for name in self.nulls if name not in sparse_columns]

    def blanked(self, df: DataFrame) -> DataFrame:
        """Set sparse columns to null instead of dropping them, so the schema does not depend on the data."""
        sparse_fields = [field for field in df.schema if field.name in self.sparse]
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in sparse_fields}
        )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set the sparse ``columns`` to null and drop rows with a null in any of the others."""
    null_counts = NullCounts.of(df, columns)
    return null_counts.blanked(df.dropna(subset=null_counts.required))
