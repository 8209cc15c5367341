"""Means and cross products of numeric columns: the sufficient statistics for linear models and factor analysis."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct

from paylens.models.blocks import to_matrix, tree_aggregate
from paylens.operators.features import Encoding

# A column whose range is below this fraction of its magnitude is treated as constant up to floating-point error.
NOISE_TOLERANCE = 1e-12


class SparseScatter:
    """A scatter matrix of one-hot features followed by numeric features, without a dense one-hot block.

    Only co-occurring pairs of one-hot features are stored, and mean centring is applied during multiplication.
    """

    def __init__(
        self,
        size: int,
        pairs: np.ndarray,
        counts: np.ndarray,
        cross_scatter: np.ndarray,
        numeric_scatter: np.ndarray,
    ):
        self._size = size
        self._counts = counts
        self._with_numbers = cross_scatter
        self._numbers = numeric_scatter
        self._first, self._second, self._together = np.hstack([pairs, pairs[[1, 0, 2]]])

    def diagonal(self) -> np.ndarray:
        return np.concatenate(
            [self._counts * (1 - self._counts / self._size), self._numbers.diagonal()]
        )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        one_hot, numeric = np.split(vector, [len(self._counts)])
        one_hot_result = (
            self._counts * (one_hot - self._counts @ one_hot / self._size)
            + self._with_numbers @ numeric
        )
        one_hot_result += np.bincount(
            self._first, self._together * one_hot[self._second], len(one_hot_result)
        )
        return np.concatenate(
            [one_hot_result, one_hot @ self._with_numbers + self._numbers @ numeric]
        )


class Moments(NamedTuple):
    """Column summary statistics. ``scatter`` holds mean-centred cross products to avoid catastrophic cancellation."""

    size: int
    mean: np.ndarray
    scatter: np.ndarray | SparseScatter
    minimum: np.ndarray
    maximum: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        return self.maximum - self.minimum > NOISE_TOLERANCE * np.abs(self.maximum)

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The reciprocal of each column's population standard deviation, or 0 for a constant column."""
        stddev = np.sqrt(np.diag(self.scatter) / self.size)
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=self.varies)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with zeros in the rows and columns of constant variables."""
        scales = self.inverse_deviation
        return np.clip(self.scatter / self.size * np.outer(scales, scales), -1, 1)


def _matrix_moments(values: np.ndarray) -> tuple:
    mean = values.mean(axis=0)
    centred = values - mean
    return (
        len(values),
        mean,
        centred.T @ centred,
        values.min(axis=0),
        values.max(axis=0),
    )


def _merge_moments(first: tuple, second: tuple) -> tuple:
    a, b = Moments(*first), Moments(*second)
    size, delta = a.size + b.size, b.mean - a.mean
    scatter = a.scatter + b.scatter + np.outer(delta, delta) * (a.size * b.size / size)
    mean = a.mean + delta * (b.size / size)
    return (
        size,
        mean,
        scatter,
        np.minimum(a.minimum, b.minimum),
        np.maximum(a.maximum, b.maximum),
    )


def pool_moments(group_moments: Iterable[Moments]) -> Moments | None:
    """Merge the moments of several groups of rows, or return None if there are no groups."""
    group_moments = list(group_moments)
    return Moments(*reduce(_merge_moments, group_moments)) if group_moments else None


def moments_by(
    df: DataFrame, point: Column, group_cols: Sequence[Column]
) -> list[dict[int, Moments]]:
    """Compute per-group moments separately for each low-cardinality integer grouping column, in a single pass."""
    num_group_cols = len(group_cols)

    def summarise(matrix: np.ndarray) -> dict:
        return {
            (col_idx, int(group_id)): _matrix_moments(
                matrix[matrix[:, col_idx] == group_id, num_group_cols:]
            )
            for col_idx in range(num_group_cols)
            for group_id in np.unique(matrix[:, col_idx])
        }

    def merge(first: dict, second: dict) -> dict:
        return (
            first
            | second
            | {
                key: _merge_moments(first[key], second[key])
                for key in first.keys() & second.keys()
            }
        )

    keyed_point = concat(
        array(*[group_col.cast("double") for group_col in group_cols]), point
    )
    summaries = sorted(
        (tree_aggregate(df, keyed_point, summarise, merge) or {}).items()
    )
    return [
        {
            group_id: Moments(*stats)
            for (col_idx, group_id), stats in summaries
            if col_idx == i
        }
        for i in range(num_group_cols)
    ]


def moments(df: DataFrame, point: Column) -> Moments | None:
    """Compute the moments of the array column ``point``, or return None if ``df`` is empty."""
    return moments_by(df, point, [lit(0)])[0].get(0)


def sparse_moments_by(
    df: DataFrame, point: Column, encoding: Encoding, group_col: Column
) -> dict[int, Moments]:
    """Compute per-group moments of an index-encoded array column as if it were one-hot encoded."""
    df = df.select(group_col.cast("int").alias("part"), point.alias("point"))
    (group_moments,) = moments_by(df, encoding.numbers("point"), [col("part")])
    if not group_moments or not encoding.level_slots:
        return group_moments

    # Subtract the pooled mean before summing to avoid catastrophic cancellation on large values with low variance.
    pooled_mean = pool_moments(group_moments.values()).mean
    offsets = [
        col("point")[encoding.level_columns + i] - value
        for i, value in enumerate(pooled_mean.tolist())
    ]
    pairs = combinations_with_replacement(encoding.levels("point"), 2)
    pairs_df = df.select(
        "*",
        inline(
            array(*[struct((a - 1).alias("a"), (b - 1).alias("b")) for a, b in pairs])
        ),
    )
    sums = array(*map(F.sum, offsets)).alias("sums")
    pair_stats = (
        pairs_df.filter("a >= 0 AND b >= 0")
        .groupBy("part", "a", "b")
        .agg(count("*"), sums)
        .toArrow()
    )
    group_ids, pairs = pair_stats["part"].to_numpy(), np.array(
        pair_stats.columns[1:4], np.int64
    )
    sums = (
        to_matrix(pair_stats["sums"])
        if len(pair_stats)
        else np.zeros((0, len(pooled_mean)))
    )

    def add_one_hot_moments(stats: Moments, in_group: np.ndarray) -> Moments:
        on_diagonal = in_group & (pairs[0] == pairs[1])
        counts = np.zeros(encoding.level_slots)
        cross_scatter = np.zeros((encoding.level_slots, len(pooled_mean)))
        counts[pairs[0, on_diagonal]], cross_scatter[pairs[0, on_diagonal]] = (
            pairs[2, on_diagonal],
            sums[on_diagonal],
        )
        cross_scatter -= np.outer(counts, stats.mean - pooled_mean)
        scatter = SparseScatter(
            stats.size,
            pairs[:, in_group & ~on_diagonal],
            counts,
            cross_scatter,
            stats.scatter,
        )
        minimum = np.append(counts == stats.size, stats.minimum)
        maximum = np.append(counts > 0, stats.maximum)
        return Moments(
            stats.size,
            np.append(counts / stats.size, stats.mean),
            scatter,
            minimum,
            maximum,
        )

    return {
        group_id: add_one_hot_moments(stats, group_ids == group_id)
        for group_id, stats in group_moments.items()
    }
