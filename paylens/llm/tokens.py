"""Text tokenization, with token ids stored as little-endian unsigned 32-bit integers in a binary column."""

import os
import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from paylens.llm.batches import (
    to_binary_array,
    iter_slices_by_size,
    byte_lengths,
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 4 << 20
CHUNKS_PER_CALL = 256
REMEMBERED_CHUNKS = 500_000

# Character classes. VISIBLE and all later classes are guaranteed not to be whitespace.
UNKNOWN, SPACE, LINE_FEED, VISIBLE, ALPHANUMERIC, PUNCTUATION = range(6)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None, end_id: int = 0
) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return a getter for the worker-local ``Encoder``, whose cache persists across tasks.

    ``tokenizer_file`` is a ``tokenizers`` library file and defaults to one in ``$TOKENIZER_DIR``. It is read on the
    driver and broadcast, so executors do not need a local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Cache the encoder in the worker's copy of the broadcast value, which lives as long as its tasks use it.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                Tokenizer.from_str(broadcast.value["definition"]), end_id
            )
        return broadcast.value["encoder"]

    return get_encoder


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> Column:
    """Tokenize each text in full, without adding special tokens, and append ``end_id``. Null is treated as empty."""
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_encoder()
        for texts in batches:
            yield from (
                encoder.encode(texts[row_slice])
                for row_slice in iter_slices_by_size(byte_lengths(texts), SLICE_BYTES)
            )

    return arrow_udf(encode, "binary")(make_valid_utf8(text))


class Encoder:
    """A caching tokenizer wrapper that produces identical ids but tokenizes each distinct word only once.

    Texts are split into chunks at positions where a byte-level pre-tokenizer always starts a new token, and each
    chunk's ids are stored in a bounded cache. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_chunk = _is_plain_byte_level_bpe(tokenizer)
        self._chunks = self._chunk_ids = pa.array([], pa.large_binary())
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(self._encode_unended(texts), self._end, b"")

    def encode_with_mask(
        self, texts: pa.Array, spans: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and a mask with one byte per token, set to 1 for tokens inside ``spans``.

        Each text's spans are ordered (start, length) pairs in code points. Texts are split at span boundaries, so no
        token partially overlaps a span. The mask is always 0 for the end token.
        """
        segments = []
        segment_counts = np.zeros(len(texts), np.int64)
        for i, (text, text_spans) in enumerate(
            zip(texts.fill_null("").to_pylist(), spans.to_pylist())
        ):
            split_points = [
                pos
                for span in text_spans or []
                for pos in (span["start"], span["start"] + span["length"])
            ]
            segments += [
                text[start:end]
                for start, end in pairwise([0, *split_points, len(text)])
            ]
            segment_counts[i] = len(split_points) + 1
        ids = self._encode_unended(pa.array(segments, pa.string()))
        lengths = byte_lengths(ids) // ID_TYPE.itemsize
        is_in_span = np.repeat(
            concat_ranges(np.zeros_like(segment_counts), segment_counts) % 2, lengths
        ).astype(np.uint8)
        offsets = lengths_to_offsets(lengths)[lengths_to_offsets(segment_counts)]
        ids_per_text = to_binary_array(
            concat_bytes(ids), offsets * ID_TYPE.itemsize
        ).cast(pa.binary())
        masks = to_binary_array(is_in_span, offsets).cast(pa.binary())
        return pc.binary_join_element_wise(
            ids_per_text, self._end, b""
        ), pc.binary_join_element_wise(masks, b"\0", b"")

    def _encode_unended(self, texts: pa.Array) -> pa.Array:
        if self._by_chunk:
            return self._encode_by_chunk(texts).cast(pa.binary())
        return pa.array(
            [self._ids(text or "").tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _encode_by_chunk(self, texts: pa.Array) -> pa.Array:
        if len(self._chunks) > REMEMBERED_CHUNKS:
            # Evict the newest entries, since the chunks seen first tend to be the most frequent.
            self._chunks, self._chunk_ids = (
                cache[: REMEMBERED_CHUNKS // 2]
                for cache in (self._chunks, self._chunk_ids)
            )
        data = concat_bytes(texts)
        text_offsets = lengths_to_offsets(byte_lengths(texts))
        num_cached = len(self._chunks)
        is_split_point = _find_safe_split_points(data, self._added)
        is_split_point[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split_point)

        encoded = pa.concat_arrays(
            [self._chunks, to_binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        new_ids = self._encode_chunks(encoded.dictionary[num_cached:])
        self._chunks, self._chunk_ids = encoded.dictionary, pa.concat_arrays(
            [self._chunk_ids, new_ids]
        )
        ids = self._chunk_ids.take(encoded.indices[num_cached:])
        return to_binary_array(
            concat_bytes(ids),
            lengths_to_offsets(byte_lengths(ids))[
                np.searchsorted(chunk_offsets, text_offsets)
            ],
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Tokenize each chunk, batching calls across safe split points and separating the results by byte offset."""
        data = concat_bytes(chunks)
        offsets = lengths_to_offsets(byte_lengths(chunks))
        is_safe = _find_safe_split_points(data, self._added)[offsets]
        batch_offsets = offsets[
            ~is_safe | (np.arange(len(offsets)) % CHUNKS_PER_CALL == 0)
        ].tolist()
        id_batches = [
            self._ids(data[start:end].decode())
            for start, end in pairwise(batch_offsets)
        ]
        ids = np.concatenate([np.zeros(0, ID_TYPE), *id_batches])
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose token strings have one character per byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or " " in token.content
            or not token.content.isascii()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_points(text: bytes, added_tokens: list[bytes]) -> np.ndarray:
    """Return a mask over byte offsets, including the end, marking where a split leaves the tokenization unchanged.

    A split is safe between a visible character and a space or line feed, between an alphanumeric character and ASCII
    punctuation, and after a single line feed between visible characters, but never inside one of the ``added_tokens``.
    """
    byte_to_class = np.full(256, UNKNOWN, np.uint8)
    byte_to_class[list(b" \n")] = SPACE, LINE_FEED
    byte_to_class[list((string.ascii_letters + string.digits).encode())] = ALPHANUMERIC
    byte_to_class[list(string.punctuation.encode())] = PUNCTUATION
    # These bytes never occur in UTF-8 whitespace, and 0xC3 starts only letters and the symbols U+00D7 and U+00F7.
    byte_to_class[0xB0:0xC0] = byte_to_class[0xC3:0xE0] = VISIBLE
    data = np.frombuffer(text, np.uint8)
    classes = np.frombuffer(
        bytearray(text).translate(byte_to_class.tobytes()), np.uint8
    )
    continuation_idx = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] < 0xE0)) + 1
    is_letter = (
        (data[continuation_idx - 1] == 0xC3)
        & (data[continuation_idx] != 0x97)
        & (data[continuation_idx] != 0xB7)
    )
    classes[continuation_idx] = np.where(is_letter, ALPHANUMERIC, VISIBLE)

    is_split_point = np.zeros(len(data) + 1, bool)
    is_visible = classes >= VISIBLE
    is_line_feed = classes == LINE_FEED
    is_split_point[1:-1] = is_visible[:-1] & ((classes[1:] == SPACE) | is_line_feed[1:])
    is_split_point[1:-1] |= (classes[:-1] == ALPHANUMERIC) & (
        classes[1:] == PUNCTUATION
    )
    is_split_point[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    for token in added_tokens:
        start = -1
        while (start := text.find(token, start + 1)) >= 0:
            is_split_point[start + 1 : start + len(token)] = False
    return is_split_point
