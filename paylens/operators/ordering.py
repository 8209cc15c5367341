"""Row numbers and running totals without moving a whole table or group into a single partition.

Rows are range partitioned, each partition is processed locally, and earlier partitions' totals are added as an offset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from paylens.operators.lookup import null_safe_join
from paylens.runtime import checkpoint
from paylens.sources.tables import create_small_dataframe

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the bits above.
ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Set ``output_col`` to a 1-based row number ordered by ``order_by``, which must uniquely identify a row."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_range", shiftright("_id", ROW_OFFSET_BITS))

    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, np.cumsum([1, *partition_sizes.values()]))
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range bigint, _start bigint"
    )
    row_number = col("_start") + col("_id").bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    return (
        indexed_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, row_number)
        .drop("_range", "_start", "_id")
    )


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``, the group total.

    ``order_by`` must uniquely identify a row within its group. Large groups span multiple partitions.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    weighted_df = checkpoint(
        partitioned_df.withColumns({"_range": spark_partition_id(), "_weight": weight})
    )

    group_window = Window.partitionBy(*group_by)
    subtotals_df = weighted_df.groupBy("_range", *group_by).agg(
        F.sum("_weight").alias("_piece")
    )
    offsets_df = subtotals_df.select(
        "_range",
        *group_by,
        (F.sum("_piece").over(group_window.orderBy("_range")) - col("_piece")).alias(
            "_offset"
        ),
        F.sum("_piece").over(group_window).alias("group_weight"),
    )
    local_window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(weighted_df, offsets_df, ["_range", *group_by])
        .withColumn(
            "weight_before",
            col("_offset") + F.sum("_weight").over(local_window) - col("_weight"),
        )
        .drop("_range", "_offset", "_weight")
    )


def with_group_row_index(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 0-based row index within each group."""
    totals_df = with_running_totals(df, group_by, order_by, lit(1))
    return totals_df.withColumnRenamed("weight_before", output_col).drop("group_weight")
