"""Column profiling. Each profile takes a single pass, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from paylens.functions.numbers import decimal_number
from paylens.functions.pay import recode
from paylens.operators.levels import unpivot_features

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
SKETCH_BITS = 14


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    metrics_fn: Callable[[Column], Mapping[str, Column]],
):
    """Return one row per column, with its ``column_name`` and the aggregates defined by ``metrics_fn``."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            *[expr.alias(key) for key, expr in metrics_fn(col(name)).items()]
        )
        for name in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return the total ``row_count`` and the non-null count (``filled_count``) for each column."""
    counts_df = df.agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("filled")
    )
    non_null_counts = explode(map_from_arrays(lit(df.columns), "filled")).alias(
        "column_name", "filled_count"
    )
    return counts_df.select("row_count", non_null_counts).select(
        "column_name", "row_count", "filled_count"
    )


def profile_numeric_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the numeric, null and non-numeric values in each string column, and sum the numeric ones."""

    def build_metrics(value: Column) -> dict[str, Column]:
        non_numeric_count = count(value.text) - count(value.number)
        return {
            "number_count": count(value.number),
            "null_count": count("*") - count(value.text),
            "other_count": non_numeric_count,
            "convertible": non_numeric_count == 0,
            "number_sum": F.sum(value.number),
        }

    parsed = {
        name: struct(col(name).alias("text"), decimal_number(col(name)).alias("number"))
        for name in columns
    }
    return _aggregate_per_column(df.withColumns(parsed), columns, build_metrics)


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (``filled_count``) and approximate distinct count (``levels``)."""

    def build_metrics(value: Column) -> dict[str, Column]:
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return {"filled_count": count(value), "levels": hll_sketch_estimate(sketch)}

    return _aggregate_per_column(df, columns, build_metrics)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, level, row_count, share) for each distinct non-null value. Shares sum to 1 per column."""
    non_null_counts = dict(
        zip(columns, df.agg(*[count(name) for name in columns]).first())
    )
    grouped = unpivot_features(df, columns).groupBy(
        col("feature").alias("column_name"), "level"
    )
    return grouped.agg(count("*").alias("row_count")).withColumn(
        "share", col("row_count") / recode(col("column_name"), non_null_counts)
    )


def rows_at_minimum(df: DataFrame, value: Column) -> DataFrame:
    """Return all rows tied for the minimum ``value``, which must be deterministic because ``df`` is scanned twice."""
    return df.filter(value == lit(df.agg(F.min(value)).first()[0]))
