"""Summary statistics for box, density and scatter plots."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
)

from paylens.operators.lookup import join_lookup, null_safe_join
from paylens.operators.outliers import INNER_FENCE, iqr_fences
from paylens.operators.quantiles import group_quantiles, rank_values
from paylens.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

BINS_PER_BANDWIDTH = 8
KERNEL_CUTOFF = 6


def box_summary(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute each group's size, exact quartiles, whiskers, outlier count and mean.

    The whiskers are the most extreme values within the inner fences.
    """
    ranked = rank_values(df, group_cols, column)
    quartiles = checkpoint(group_quantiles(ranked, group_cols, QUARTILES))
    value, count = col("value"), col("count")
    is_inlier = value.between(*iqr_fences(col("q1"), col("q3"), INNER_FENCE))
    return (
        join_lookup(ranked, quartiles, group_cols, spread_by="value")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(count)).alias("outliers"),
            (F.sum(value * count) / F.sum(count)).alias("mean"),
        )
    )


def kernel_density(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    grid_end: float,
    num_points: int,
) -> DataFrame:
    """Estimate each group's Gaussian kernel density, with Scott's bandwidth, on a uniform grid from 0 to ``grid_end``.

    Values are first aggregated into bins an eighth of a bandwidth wide, each represented by its mean. This changes the
    density by less than 0.3% of its peak and makes the smoothing cost independent of the row count. Constant groups
    are skipped.
    """
    value = col(column)
    bandwidth = col("bandwidth")
    max_index = num_points - 1
    group_stats = df.groupBy(*group_cols).agg(
        F.count(value).alias("employees"),
        (stddev_samp(value) * F.pow(F.count(value), -0.2)).alias("bandwidth"),
        (F.min(value) < F.max(value)).alias("varies"),
    )
    group_stats = checkpoint(group_stats.filter("varies").drop("varies"))
    bins = (
        join_lookup(df, group_stats, group_cols, spread_by="employee")
        .dropna(subset=["bandwidth", column])
        .groupBy(*group_stats.columns, floor(value / bandwidth * BINS_PER_BANDWIDTH))
        .agg(F.count("*").alias("count"), avg(value).alias("centre"))
    )

    grid_value = col("grid_no") / max_index * grid_end
    z = (grid_value - col("centre")) / bandwidth
    kernel = exp(-z * z / 2) / (bandwidth * math.sqrt(2 * math.pi))
    densities = (
        bins.withColumn(
            "grid_no",
            explode(
                _grid_points_near(
                    col("centre"), bandwidth, grid_end / max_index, max_index
                )
            ),
        )
        .groupBy(*group_cols, "grid_no")
        .agg(F.sum(kernel * col("count") / col("employees")).alias("density"))
    )
    grid = group_stats.withColumn("grid_no", explode(sequence(lit(0), lit(max_index))))
    return (
        null_safe_join(grid, densities, [*group_cols, "grid_no"], "left")
        .fillna({"density": 0.0})
        .select(
            *group_cols,
            "grid_no",
            grid_value.alias(column),
            "employees",
            "bandwidth",
            "density"
        )
    )


def _grid_points_near(
    centre: Column, bandwidth: Column, step: float, max_index: int
) -> Column:
    if step == 0:
        return sequence(lit(0), lit(max_index))
    bounds = [
        rint((centre + sign * KERNEL_CUTOFF * bandwidth) / step) for sign in (-1, 1)
    ]
    return sequence(
        *[
            least(greatest(bound, lit(0)), lit(max_index)).cast("int")
            for bound in bounds
        ]
    )


def bin_start(value: Column, width: int) -> Column:
    return floor(value / width) * width


def scatter_counts(
    df: DataFrame, x_bins: Mapping[str, Column], y_bin: Column, y_name: str
) -> DataFrame:
    """Count employees per (x, y) bin, for each measure in ``x_bins`` against a shared y axis."""
    binned = df.select(
        y_bin.alias(y_name), *[x_bin.alias(name) for name, x_bin in x_bins.items()]
    )
    unpivoted = binned.unpivot(y_name, list(x_bins), "measure", "x_from").dropna()
    return unpivoted.groupBy("measure", "x_from", y_name).agg(
        F.count("*").alias("employees")
    )
