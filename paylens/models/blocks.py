"""Process a DataFrame as NumPy matrices, with each task reducing its rows to model-sized partial aggregates.

A single pass can serve many models (all folds, all cluster counts), which MLlib would fit one at a time.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, arrow_udf, spark_partition_id, xxhash64

from paylens.runtime import checkpoint, task_count

FAN_IN = 64
MIN_ROWS_PER_TASK = 500
MOST_ROWS_PER_TASK = 500_000


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive slices of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str, points: Column | str
) -> Column:
    """Apply ``func`` to an array column as an Arrow UDF. It must map a matrix to one value or array per row."""

    def apply(batch: pa.Array) -> pa.Array:
        values = func(to_matrix(batch))
        return (
            pa.array(values)
            if values.ndim == 1
            else to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
        )

    return arrow_udf(apply, return_type)(points)


def add(first: Any, second: Any) -> Any:
    """Add numbers, arrays, or identically nested lists of them element-wise."""
    if isinstance(first, list | tuple):
        return [add(left, right) for left, right in zip(first, second, strict=True)]
    return first + second


def _pickle_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"value": pa.array([pickle.dumps(value)], pa.binary())})


def _unpickle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(scalar.as_buffer())
        for batch in batches
        for scalar in batch["value"]
    )


def _reduce_values(values: Iterator[Any], merge: Callable) -> list[Any]:
    first = next(values, None)
    return [] if first is None else [reduce(merge, values, first)]


def _tree_reduce(partials: DataFrame, tasks: int, merge: Callable) -> Any:
    """Tree-reduce one pickled result per task, merging on executors until at most ``FAN_IN`` remain to collect."""
    while tasks > FAN_IN:
        tasks = math.ceil(tasks / FAN_IN)
        partials = (
            partials.withColumn("task", spark_partition_id())
            .repartition(tasks, "task")
            .mapInArrow(
                lambda batches: map(
                    _pickle_to_batch, _reduce_values(_unpickle_batches(batches), merge)
                ),
                "value binary",
            )
        )
    results = _reduce_values(
        (pickle.loads(row.value) for row in partials.collect()), merge
    )
    return results[0] if results else None


def tree_aggregate(
    rows: DataFrame,
    point: Column,
    agg_func: Callable[[np.ndarray], Any],
    merge: Callable = add,
) -> Any:
    """Apply ``agg_func`` to each batch of the array column ``point`` and merge in one pass. Return None if empty."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _pickle_to_batch,
            _reduce_values(
                (agg_func(to_matrix(batch["point"])) for batch in batches), merge
            ),
        )

    partials = checkpoint(
        rows.select(point.alias("point")).mapInArrow(
            aggregate_partition, "value binary"
        )
    )
    return _tree_reduce(partials, partials.rdd.getNumPartitions(), merge)


class Blocks:
    """Rows hash-partitioned evenly across tasks and cached as matrices for iterative model fitting.

    Use as a context manager to unpersist on exit. Blocks on a lost executor are recomputed from their lineage.
    ``pack`` optionally converts each matrix to the arrays that the iterations need, which are then cached instead.
    Set ``tasks`` explicitly if the fitted result depends on the partitioning.
    """

    def __init__(
        self,
        rows: DataFrame,
        point: Column,
        key: str = "employee",
        pack: Callable = np.asarray,
        tasks: int = 0,
    ):
        self.size = rows.count()
        self._tasks = tasks or task_count(
            rows.sparkSession, self.size, MIN_ROWS_PER_TASK, MOST_ROWS_PER_TASK
        )
        partitioned = rows.select(
            xxhash64(key).alias("draw"), point.alias("point")
        ).repartition(self._tasks, "draw")

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pickle_to_batch(pack(to_matrix(batch["point"]))) for batch in batches
            )

        self._blocks = (
            partitioned.sortWithinPartitions("draw")
            .mapInArrow(to_blocks, "value binary")
            .persist()
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def _map(self, func: Callable[[Iterator], Iterator]) -> DataFrame:
        return self._blocks.mapInArrow(
            lambda batches: map(_pickle_to_batch, func(_unpickle_batches(batches))),
            "value binary",
        )

    def sum(self, agg_func: Callable) -> Any:
        """Apply ``agg_func`` to each block and sum the results. Return None if there are no rows."""
        return _tree_reduce(
            self._map(lambda blocks: _reduce_values(map(agg_func, blocks), add)),
            self._tasks,
            add,
        )

    def sum_by_task(self, agg_func: Callable[[np.ndarray], Any]) -> Any:
        """As ``sum``, but ``summary`` sees a task's rows, about ``MOST_ROWS_PER_TASK`` at most, as one matrix."""

        def aggregate_partition(blocks: Iterator[np.ndarray]) -> list:
            matrices = list(blocks)
            return [agg_func(np.concatenate(matrices))] if matrices else []

        return _tree_reduce(self._map(aggregate_partition), self._tasks, add)

    def update(self, transform: Callable) -> None:
        """Replace each block with ``transform(block)`` and checkpoint to truncate the lineage."""
        updated = checkpoint(self._map(lambda blocks: map(transform, blocks))).persist()
        self._blocks.unpersist()
        self._blocks = updated


def distinct_sample(rows: DataFrame, point: Column, size: int) -> np.ndarray:
    """Sample up to ``size`` distinct points by taking the lowest hashes. Used only for model initialisation."""

    def take_bottom_k(*matrices: np.ndarray) -> np.ndarray:
        hashed = np.vstack(matrices)
        return hashed[np.unique(hashed[:, 0], return_index=True)[1][:size]]

    with_hash = array_prepend("point", xxhash64("point").cast("double"))
    sample = tree_aggregate(
        rows.select(point.alias("point")), with_hash, take_bottom_k, merge=take_bottom_k
    )
    return np.zeros((0, 0)) if sample is None else sample[:, 1:]
