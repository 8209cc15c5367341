"""Exact, linearly interpolated quantiles.

Spark's built-in ``percentile`` gathers every distinct value of a group in one task. Both algorithms here avoid that.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
)

from paylens.operators.ordering import with_running_totals

BINS_PER_DOUBLING = 64
BINS_PER_REFINEMENT = 16_384


class _Bin(NamedTuple):
    """A histogram bin's minimum and maximum values, and the number of values below and within it."""

    low: float
    high: float
    before: int
    size: int


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles of a column's non-null values. Each quantile is None if there are no such values.

    The initial histogram has bins about 1% wide. Each further pass subdivides the bins containing a target rank until
    each holds one distinct value. Monetary amounts converge in two or three passes. Only bin summaries are collected.
    """
    value = col("value")
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    magnitude = floor(log2(F.abs(value)) * BINS_PER_DOUBLING)
    bins = _histogram(values_df.withColumn("before", lit(0)), signum(value), magnitude)
    if not bins:
        return [None] * len(probabilities)

    # Use Fraction to avoid floating-point error, so a position such as 0.05 * 60 is an exact integer rank.
    positions = [
        Fraction(str(probability)) * (sum(bin_.size for bin_ in bins) - 1)
        for probability in probabilities
    ]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    bin_by_rank = {rank: _find_bin_for_rank(bins, rank) for rank in ranks}
    while unresolved := {bin_ for bin_ in bin_by_rank.values() if bin_.low < bin_.high}:
        bins = _refine_bins(values_df, unresolved)
        bin_by_rank = {
            rank: _find_bin_for_rank(bins, rank) if bin_ in unresolved else bin_
            for rank, bin_ in bin_by_rank.items()
        }

    bounds = [
        (bin_by_rank[math.floor(position)].low, bin_by_rank[math.ceil(position)].low)
        for position in positions
    ]
    return [
        lower + (upper - lower) * float(position % 1)
        for position, (lower, upper) in zip(positions, bounds)
    ]


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    return next(bin_ for bin_ in bins if bin_.before <= rank < bin_.before + bin_.size)


def _refine_bins(values_df: DataFrame, bins: set[_Bin]) -> list[_Bin]:
    value = col("value")
    bin_positions = [
        when(
            value.between(low, high),
            struct(
                lit(offset).cast("long").alias("before"),
                ((value - low) / (high - low)).alias("share"),
            ),
        )
        for low, high, offset, _ in sorted(bins)
    ]
    binned_df = (
        values_df.withColumn("place", coalesce(*bin_positions))
        .select("value", "place.*")
        .dropna()
    )
    return _histogram(binned_df, floor(col("share") * BINS_PER_REFINEMENT))


def _histogram(values_df: DataFrame, *bin_keys: Column) -> list[_Bin]:
    """Return bins in ascending order. The ``before`` column counts the values below each range being binned."""
    summary_df = values_df.groupBy("before", *bin_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    bins, cumulative_count = [], 0
    for low, high, offset, size in sorted(summary_df.select(*_Bin._fields).collect()):
        cumulative_count = max(cumulative_count, offset)
        bins.append(_Bin(low, high, cumulative_count, size))
        cumulative_count += size
    return bins


def rank_values(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each distinct non-null ``value`` per group with its ``count``, ``weight_before`` and ``group_weight``."""
    counts_df = (
        df.dropna(subset=[column])
        .groupBy(*group_by, col(column).alias("value"))
        .count()
    )
    return with_running_totals(counts_df, group_by, ["value"], col("count"))


def group_quantiles(
    ranked_df: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Aggregate ``rank_values`` output into each group's size (``employees``) and one column per named quantile."""

    def value_at(rank: Column) -> Column:
        return F.max(when(col("weight_before") <= rank, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("group_weight") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    quantile_exprs = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return ranked_df.groupBy(*group_by).agg(
        F.sum("count").alias("employees"), *quantile_exprs
    )
