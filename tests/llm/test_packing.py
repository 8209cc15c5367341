"""Test token ids against the reference tokenizer, and packing for exact round trips and sequence limits."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paylens.llm import jobs
from paylens.llm.batches import lengths_to_offsets
from paylens.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_examples,
)
from paylens.llm.tokens import DEFAULT_TOKENIZER, Encoder, token_ids
from paylens.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load

EXAMPLE_SCHEMA = "doc_id long, token_ids binary, mask binary"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", " ", "\x85", "a", "é", "ü", "'s", "1", ".", "<|endoftext|>"]
)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder() -> Encoder:
    return Encoder(tokenizer(), end_id=0)


def plain_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join), min_size=1, max_size=4
    )
)
def test_cached_encoding_matches_tokenizer(texts):
    assert encoder().encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


def test_encoding_matches_tokenizer_for_character_class_combinations():
    fragments = [
        " ",
        "\n",
        "\t",
        "\xa0",
        "s",
        "à",
        "×",
        "я",
        "1",
        ".",
        "'",
        "<|endoftext",
        "|>",
    ]
    texts = list(map("".join, product(fragments, repeat=4)))
    assert Encoder(tokenizer(), end_id=0).encode(pa.array(texts)).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("paylens.llm.tokens.REMEMBERED_CHUNKS", 50)
    for text in (generate_text(600, seed) for seed in range(4)):
        assert encoder().encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_other_tokenizer_types_encode_full_texts(spark):
    name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[:9]
    actual = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(token_ids(spark, "text", get_tokenizer_path(name)))
        .collect()
    )
    assert [row[0] for row in actual] == [plain_ids(text, name) for text in texts]


def text_under(mask: bytes, ids: bytes) -> str:
    selected_ids = np.frombuffer(ids, "<u4")[np.frombuffer(mask, bool)]
    return tokenizer().decode(selected_ids.tolist(), skip_special_tokens=False)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.text(), st.lists(EDGE_CASE_FRAGMENTS).map("".join)), max_size=3
        ),
        min_size=1,
        max_size=3,
    )
)
def test_loss_mask_covers_exactly_the_span_tokens(rows):
    texts = ["".join(prompt + answer for prompt, answer in row) for row in rows]
    spans = []
    for row in rows:
        offsets = lengths_to_offsets(
            [len(text) for exchange in row for text in exchange]
        ).tolist()
        spans.append(
            [
                {"start": start, "length": end - start}
                for start, end in zip(offsets[1::2], offsets[2::2])
            ]
        )
    ids, masks = (
        column.to_pylist()
        for column in encoder().encode_with_mask(pa.array(texts), pa.array(spans))
    )
    assert list(map(text_under, masks, ids)) == [
        "".join(answer for _, answer in row) for row in rows
    ]
    assert [
        text_under(b"\1" * (len(mask) - 1) + b"\0", row_ids)
        for mask, row_ids in zip(masks, ids)
    ] == texts


def test_null_texts_and_spans_have_zero_loss_mask():
    ids, masks = encoder().encode_with_mask(pa.array([None, "a"]), pa.nulls(2))
    assert ids.to_pylist() == [
        plain_ids(None),
        plain_ids("a"),
    ] and masks.to_pylist() == [bytes(1), bytes(2)]


def validate_and_count_sequences(segments, limits: SequenceLimits) -> int:
    """Assert that each sequence is contiguous and within all limits, then return the sequence count."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        usage = (
            sum(segment.length for segment in sequence),
            len(sequence),
            sum(segment.loss_tokens for segment in sequence),
        )
        assert all(amount <= limit for amount, limit in zip(usage, limits))
    return len(sequences)


@pytest.mark.parametrize("most_padding", [None, 2])
def test_packing_respects_limits_and_preserves_tokens(spark, most_padding):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=30)
    rows = []
    for doc_id in range(600):
        size = rng.choice([1, 3, rng.randint(1, 64), rng.randint(1, 200)])
        prompt_length = rng.randint(0, size)
        rows.append(
            (
                doc_id,
                np.arange(size, dtype="<u4").tobytes(),
                bytes(prompt_length) + b"\1" * (size - prompt_length),
            )
        )
    examples = add_conflicting_columns(
        create_small_dataframe(spark, rows, EXAMPLE_SCHEMA), ["start", "task", "id"]
    ).repartition(2)
    packed_df = pack_examples(
        examples, limits, loss_mask="mask", most_padding=most_padding
    )
    segments = packed_df.orderBy("start").collect()
    validate_and_count_sequences(segments, limits)
    for doc_id, ids, mask in rows:
        matching = [segment for segment in segments if segment.doc_id == doc_id]
        assert (
            b"".join(segment.token_ids for segment in matching),
            b"".join(segment.loss_mask for segment in matching),
        ) == (ids, mask)
        assert len(matching) == 1 or most_padding or len(mask) > 64 or sum(mask) > 30

    for sequence in assemble_sequences(packed_df, 64, pad_id=9).collect():
        matching = sorted(
            (segment for segment in segments if segment.sequence_id == sequence[0]),
            key=lambda segment: segment.offset,
        )
        padding = 64 - sum(sequence.segment_lengths)
        assert (
            sequence.token_ids
            == b"".join(segment.token_ids for segment in matching)
            + b"\x09\0\0\0" * padding
        )
        assert sequence.loss_mask == b"".join(
            segment.loss_mask for segment in matching
        ) + bytes(padding)


def test_packs_examples_with_complementary_resource_usage_together():
    # Sorting by length alone would pair the long prompts and put each long answer in a separate sequence.
    long_prompt = [0] * 48 + [1] * 2
    long_answer = [0] * 2 + [1] * 46
    masks = [long_prompt] * 20 + [long_answer] * 20
    offsets = lengths_to_offsets([len(mask) for mask in masks])
    loss_prefix_sums = lengths_to_offsets(np.concatenate(masks))
    assert (
        len(
            set(
                place_examples(offsets, loss_prefix_sums, np.array([100, 8, 50]), None)[
                    :, 2
                ]
            )
        )
        == 20
    )


def test_packing_preserves_edge_case_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    segments = jobs.pack_documents(
        add_conflicting_columns(
            documents(spark, texts, doc_id=ids), ["token_ids", "length"]
        )
    ).collect()
    validate_and_count_sequences(segments, jobs.SEQUENCE_LIMITS)
    for doc_id, text in zip(ids, texts):
        doc_segments = sorted(
            (segment for segment in segments if segment.doc_id == doc_id),
            key=lambda segment: segment.start,
        )
        assert b"".join(segment.token_ids for segment in doc_segments) == plain_ids(
            text
        ) * ids.count(doc_id)


def test_empty_input_produces_no_segments(spark):
    assert jobs.pack_documents(documents(spark, [])).count() == 0
    no_tokens_df = create_small_dataframe(
        spark, [(1, None, None), (2, b"", b"")], EXAMPLE_SCHEMA
    )
    assert pack_examples(no_tokens_df, loss_mask="mask").count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        pack_examples(
            create_small_dataframe(spark, [], EXAMPLE_SCHEMA),
            SequenceLimits(segments=0),
        )


def test_packing_job_has_high_utilization_and_no_shuffle(spark, source, capsys):
    packed_df = jobs.packed_documents(spark, source)
    packed_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    segments = packed_df.collect()
    ids = load(source, "documents").set_index("doc_id").text.map(plain_ids)
    total_tokens = sum(map(len, ids)) // 4
    assert (
        sum(segment.length for segment in segments)
        == total_tokens
        > 0.99 * 1024 * validate_and_count_sequences(segments, jobs.SEQUENCE_LIMITS)
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][
                4 * segment.start : 4 * (segment.start + segment.length)
            ]
        )
        assert segment.doc_tokens == len(ids[segment.doc_id]) // 4


def test_conversation_loss_mask_covers_only_assistant_text(spark, small_source):
    sequences = jobs.packed_conversations(spark, small_source).collect()
    limits = jobs.CHAT_LIMITS
    for sequence in sequences:
        assert len(sequence.token_ids) // 4 == len(sequence.loss_mask) == limits.tokens
        assert (
            len(sequence.segment_lengths) <= limits.segments
            and sum(sequence.loss_mask) <= limits.loss_tokens
        )
    answers = load(small_source, "conversations").query("role == 'assistant'").text
    loss_text = "".join(
        text_under(sequence.loss_mask, sequence.token_ids) for sequence in sequences
    )
    assert Counter(loss_text) == Counter("".join(answers))
