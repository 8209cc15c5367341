"""Split Arrow batches into bounded slices, so worker memory scales with the longest text, not the batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size to ``BATCH_BYTES``, unless the session already configures it.

    Spark's default suits numeric rows. With text, every batch reaches the size limit, and each running task holds
    several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each ending once its cumulative size reaches ``limit`` or the input is exhausted."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(len(sizes), int(np.searchsorted(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate all string or binary values into a single bytes object."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(filled)], filled), pa.scalar(b"", filled.type)
    )[0].as_py()


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, with values delimited by the byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of ``limit`` bytes of ``column``, exceeding the limit by at most one row."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices_by_size(byte_lengths(batch[column]), limit)
    )


def map_text_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to text rows. Workers are reused, so each task releases unused Arrow memory when done."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its inputs, bounded by the first (text) column's size."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_slices_by_size(byte_lengths(columns[0]), limit)
        results = [
            func(*(column[rows] for column in columns)).cast(return_type)
            for rows in slices
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([pa.array([], return_type), *results])

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(return_type))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
