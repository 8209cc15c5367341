"""Key-based upserts and table unions."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

WidenFn = Callable[[DataFrame], DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when the source schema does not match the target table's schema."""


def validate_schema(
    target_df: DataFrame, source_df: DataFrame, not_loaded: Sequence[str] = ()
) -> None:
    """Raise unless column names and types match, ignoring column order and the target's ``not_loaded`` columns."""
    expected = set(target_df.drop(*not_loaded).dtypes)
    actual = set(source_df.dtypes)
    if expected != actual:
        raise SchemaMismatchError(
            f"only stored: {sorted(expected - actual)}; only incoming: {sorted(actual - expected)}"
        )


def as_they_are(rows: DataFrame) -> DataFrame:
    return rows


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    not_loaded: Sequence[str] = (),
    widen: WidenFn = as_they_are,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` and return the merged table with each row's ``load_action``.

    ``key`` must be unique and non-null on both sides. Matched rows are fully replaced, so their ``not_loaded`` columns
    become null. Target rows outside the source key range pass through without a shuffle. If the source keys are
    contiguous integers, only the key column is read for target rows inside that range.
    ``source_df`` may omit columns that ``widen`` adds, which keeps those columns out of the join.
    """
    validate_schema(target_df, widen(source_df), not_loaded)
    min_key, max_key, row_count = source_df.agg(
        F.min(key), F.max(key), count("*")
    ).first()
    in_range = col(key).between(min_key, max_key) if row_count else lit(False)

    unchanged_df = target_df.filter(~in_range)
    if not (isinstance(min_key, int) and max_key - min_key + 1 == row_count):
        unchanged_df = unchanged_df.unionByName(
            target_df.filter(in_range).join(source_df.select(key), key, "left_anti")
        )
    existing_keys_df = target_df.filter(in_range).select(
        key, lit("updated").alias("load_action")
    )
    upserted_df = widen(
        source_df.join(existing_keys_df, key, "left").fillna(
            {"load_action": "inserted"}
        )
    )
    return unchanged_df.withColumn("load_action", lit("kept")).unionByName(
        upserted_df, allowMissingColumns=True
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def common_columns(dfs: Iterable[DataFrame]) -> list[str]:
    """Return the sorted column names shared by all DataFrames."""
    return sorted(set.intersection(*[set(df.columns) for df in dfs]))
