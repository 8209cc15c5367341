"""Pack examples into training sequences under multiple capacity constraints (vector bin packing).

Each example consumes tokens, one segment, and loss tokens (tokens that contribute to the loss). Sequences are filled
one at a time using the dot-product heuristic: among the examples that still fit, pick the one whose demand vector
best aligns with the remaining capacity, weighting scarce resources more heavily. Each partition is packed
independently, so no shuffle is needed.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from paylens.llm.batches import (
    to_binary_array,
    iter_slices_by_size,
    byte_lengths,
    concat_bytes,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from paylens.llm.tokens import ID_TYPE, SLICE_BYTES, broadcast_encoder

# A pool is a group of examples that are bin-packed together.
POOL_EXAMPLES = 4096
POOL_TOKENS = 2 << 20
SEQUENCE_BITS = 32


class SequenceLimits(NamedTuple):
    """Capacity limits for one sequence. If ``loss_tokens`` is None, all tokens may contribute to the loss."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int | None = None


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    token_ids: str = "token_ids",
    loss_mask: str | None = None,
    most_padding: int | None = None,
) -> DataFrame:
    """Assign every token of every example to exactly one sequence, and return one row per segment.

    ``token_ids`` is a binary column as produced by ``paylens.llm.tokens``. ``loss_mask`` has one byte per token,
    non-zero for loss tokens; a null mask includes all tokens in the loss. An example is split only if it exceeds a
    limit on its own, or to fill a sequence that would otherwise need more than ``most_padding`` padding tokens.

    Each segment has its example's id and ``example_tokens``, its ``start`` within the example, its ``length``,
    ``loss_tokens``, ``token_ids`` and ``loss_mask``, and its ``sequence_id`` and ``offset``. Segments are contiguous
    within a sequence, and rows without tokens produce none. Duplicate rows and null ids are packed normally, ties are
    broken by a hash of the id, and other columns are ignored. The result depends on partitioning but not on row order,
    so task retries produce the same segments.
    """
    input_df = examples.select(
        col(id_column).alias("id"),
        col(token_ids).alias("token_ids"),
        (col(loss_mask) if loss_mask else lit(None).cast("binary")).alias("loss_mask"),
    )
    return _pack_rows(input_df, iter, limits, most_padding).withColumnRenamed(
        "id", id_column
    )


def pack_texts(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    most_padding: int | None = None,
    loss_spans: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and pack as in ``pack_examples``. Null text yields only the EOS token.

    All tokens contribute to the loss unless ``loss_spans`` names a column of (start, length) spans, as produced by the
    chat formatter. In that case only tokens inside the spans do, and a row with null spans has no loss tokens.

    Tokenization and packing share a Python worker, so each task needs only one worker and token ids are transferred
    to the JVM only once.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, eos_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in split_batches(batches, "text", SLICE_BYTES):
            if loss_spans:
                ids, masks = encoder.encode_with_mask(batch["text"], batch["spans"])
            else:
                ids = encoder.encode(batch["text"])
                masks = pa.nulls(len(batch), pa.binary())
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "task": batch["task"],
                    "token_ids": ids,
                    "loss_mask": masks,
                }
            )

    span_columns = [col(loss_spans).alias("spans")] if loss_spans else []
    input_df = docs.select(
        col(id_column).alias("id"), make_valid_utf8(text).alias("text"), *span_columns
    )
    return _pack_rows(
        input_df, tokenize_batches, limits, most_padding
    ).withColumnRenamed("id", id_column)


def _pack_rows(
    df: DataFrame,
    to_examples: Callable,
    limits: SequenceLimits,
    most_padding: int | None,
) -> DataFrame:
    capacity = np.array(
        [
            *limits[:2],
            limits.tokens if limits.loss_tokens is None else limits.loss_tokens,
        ]
    )
    if capacity.min() < 1:
        raise ValueError("every limit must be at least 1")
    sorted_df = df.sortWithinPartitions(xxhash64("id"), *df.columns).withColumn(
        "task", spark_partition_id()
    )
    schema = f"""id {df.schema["id"].dataType.simpleString()}, start long, length long, example_tokens long,
        loss_tokens long, sequence_id long, offset long, token_ids binary, loss_mask binary"""
    return map_text_batches(
        sorted_df,
        lambda batches: _pack_partition(to_examples(batches), capacity, most_padding),
        schema,
    )


def assemble_sequences(
    segments: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble packed segments into one training-ready row per sequence.

    ``token_ids`` and ``loss_mask`` are padded to ``length``, and ``segment_lengths`` lets the trainer restrict
    attention to each segment. Each aggregation group holds at most one sequence.
    """
    mask = coalesce(
        "loss_mask", rpad(lit(b""), col("length").cast("int"), lit(b"\1"))
    ).alias("loss_mask")
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "token_ids", mask))
    )

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        joined = aggregate(
            col("parts")[field], lit(b""), lambda acc, segment: concat(acc, segment)
        )
        return rpad(
            joined,
            greatest(F.length(joined), lit(length * len(pad_bytes))),
            lit(pad_bytes),
        ).alias(field)

    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("parts"))
        .select(
            "sequence_id",
            concat_and_pad("token_ids", np.array([pad_id], ID_TYPE).tobytes()),
            concat_and_pad("loss_mask", b"\0"),
            col("parts")["length"].alias("segment_lengths"),
        )
    )


def place_examples(
    bounds: np.ndarray,
    loss_prefix_sum: np.ndarray,
    capacity: np.ndarray,
    most_padding: int | None,
) -> np.ndarray:
    """Bin-pack a pool of examples and return (start, end, sequence, offset) rows sorted by start.

    ``bounds`` holds the token offsets that delimit the examples. ``loss_prefix_sum[i]`` is the number of loss tokens
    before token i. ``capacity`` is (tokens, segments, loss tokens).
    """

    def find_max_end(start: int, remaining: np.ndarray) -> int:
        """Return the end offset of the longest segment from ``start`` that fits in the ``remaining`` capacity."""
        window = loss_prefix_sum[start : start + remaining[0] + 1]
        return start + int(window.searchsorted(window[0] + remaining[2], "right")) - 1

    def get_demand(start: int, end: int) -> tuple[int, int, int]:
        return end - start, 1, loss_prefix_sum[end] - loss_prefix_sum[start]

    placements, pending = [], []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        while start < end:
            segment_end = min(end, find_max_end(start, capacity))
            if segment_end - start == capacity[0]:
                placements.append((start, segment_end, len(placements), 0))
            else:
                pending.append((start, segment_end))
            start = segment_end

    demands = (
        np.array([get_demand(*segment) for segment in pending], float)
        .reshape(-1, 3)
        .T.copy()
    )
    scarcity = demands.sum(axis=1) / capacity
    weights = scarcity / capacity**2
    is_pending = np.ones(len(pending), bool)
    sequence_index, remaining, n_pending = len(placements), capacity, len(pending)
    while n_pending:
        scores = (weights * remaining) @ demands * is_pending
        feasible_scores = scores * (
            (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
        )
        best = feasible_scores.argmax()
        if (
            feasible_scores[best] == 0
            and most_padding is not None
            and remaining[0] > most_padding
        ):
            best = scores.argmax()
            start, segment_end = pending[best][0], find_max_end(
                pending[best][0], remaining
            )
        else:
            start, segment_end = pending[best] if feasible_scores[best] > 0 else (0, 0)

        if segment_end > start:
            placements.append(
                (start, segment_end, sequence_index, capacity[0] - remaining[0])
            )
            remaining = remaining - get_demand(start, segment_end)
            pending[best] = segment_end, pending[best][1]
            demands[:, best] = get_demand(*pending[best])
            if segment_end == pending[best][1]:
                is_pending[best], n_pending = False, n_pending - 1
        if segment_end == start or remaining[0] == 0 or remaining[1] == 0:
            sequence_index, remaining = sequence_index + 1, capacity
    return np.array(sorted(placements), np.int64).reshape(-1, 4)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], capacity: np.ndarray, most_padding: int | None
) -> Iterator[pa.RecordBatch]:
    n_sequences = 0
    for batch in batches:
        sizes = np.maximum(
            byte_lengths(batch["token_ids"]) // ID_TYPE.itemsize,
            POOL_TOKENS // POOL_EXAMPLES,
        )
        for pool_slice in iter_slices_by_size(sizes, POOL_TOKENS):
            pool = batch[pool_slice]
            bounds = lengths_to_offsets(
                byte_lengths(pool["token_ids"]) // ID_TYPE.itemsize
            )
            mask = _loss_flags(pool["loss_mask"], bounds)
            loss_prefix_sum = lengths_to_offsets(mask)
            starts, ends, sequence_indices, offsets = place_examples(
                bounds, loss_prefix_sum, capacity, most_padding
            ).T.copy()

            # Segments cover the pool's tokens contiguously and in order, so its buffers can be sliced directly.
            example_indices = np.searchsorted(bounds, starts, "right") - 1
            segment_bounds = np.append(starts, bounds[-1])
            has_loss_mask = pool["loss_mask"].null_count < len(pool)
            yield pa.record_batch(
                {
                    "id": pool["id"].take(example_indices),
                    "start": starts - bounds[example_indices],
                    "length": ends - starts,
                    "example_tokens": np.diff(bounds)[example_indices],
                    "loss_tokens": loss_prefix_sum[ends] - loss_prefix_sum[starts],
                    "sequence_id": (pool["task"][0].as_py() << SEQUENCE_BITS)
                    + n_sequences
                    + sequence_indices,
                    "offset": offsets,
                    "token_ids": to_binary_array(
                        concat_bytes(pool["token_ids"]),
                        segment_bounds * ID_TYPE.itemsize,
                    ).cast(pa.binary()),
                    "loss_mask": (
                        to_binary_array(mask, segment_bounds)
                        if has_loss_mask
                        else pa.nulls(len(starts))
                    ).cast(pa.binary()),
                }
            )
            n_sequences += int(sequence_indices.max(initial=-1)) + 1


def _loss_flags(masks: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a flag for each token in a pool: 1 if it contributes to the loss, otherwise 0."""
    has_mask = masks.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.diff(bounds)
    if (byte_lengths(masks) != lengths)[has_mask].any():
        raise ValueError("a loss mask must hold one byte for each token")
    flags = np.ones(bounds[-1], np.uint8)
    flags[concat_ranges(bounds[:-1][has_mask], lengths[has_mask])] = (
        np.frombuffer(concat_bytes(masks), np.uint8) != 0
    )
    return flags
