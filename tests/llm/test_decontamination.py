"""Tests for suffix automaton decontamination against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from paylens.llm import jobs
from paylens.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from paylens.llm.suffix_automaton import SuffixAutomaton
from paylens.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    AT_PUNCTUATION,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.tables import load

ITEM_SCHEMA = "item_id long, text string"


def build_ngram_index(items, window_size: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, words in items:
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + window_size])].add(item_id)
    return ngram_index


def find_ngram_matches(ngram_index: dict[tuple, set], words) -> set[tuple]:
    return {
        (start, start + size, item_id)
        for size in {len(ngram) for ngram in ngram_index}
        for start in range(len(words) - size + 1)
        for item_id in ngram_index.get(tuple(words[start : start + size]), ())
    }


def compute_expected_contamination(
    ngram_index: dict[tuple, set], text: str | None
) -> tuple:
    words = split_words(text, AT_PUNCTUATION)
    matches = find_ngram_matches(ngram_index, words)
    n_hit = len(
        {position for start, end, _ in matches for position in range(start, end)}
    )
    item_ids = sorted({str(item_id) for *_, item_id in matches if item_id is not None})
    return len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(words)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngrams_and_longest_match(items, text, window_size):
    automaton = SuffixAutomaton.of([item.encode() for item in items], window_size)
    matches = list(automaton.matches(text.encode()))
    actual = {
        (start, end, item_id)
        for start, end, ngram_id, _ in matches
        for item_id in automaton.owners[ngram_id]
    }
    assert actual == find_ngram_matches(
        build_ngram_index(enumerate(items), window_size), text
    )
    for _, end, _, longest in matches:
        assert longest == max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in item for item in items)
        )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_contamination_matches_reference_regardless_of_shard_count(spark, shard_bytes):
    rng = random.Random(0)

    def generate_random_text(n_words: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(
            rng.choices(["Ab", "ab", "é", "c1", "d", "e"], k=n_words)
        )

    items = [
        (item_id, generate_random_text(rng.randint(4, 12))) for item_id in range(12)
    ]
    items += [items[0], (0, "again and"), (None, "one"), (20, None), (21, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng.randint(0, 150)) for _ in range(80)),
        items[3][1],
        items[3][1],
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), ["n_hit", "elsewhere", "text_key"]
    )
    options = {"limits": ContaminationThresholds(window=5), "shard_bytes": shard_bytes}
    actual = (
        find_contamination(
            docs_df, create_small_dataframe(spark, items, ITEM_SCHEMA), **options
        )
        .orderBy("doc_id")
        .collect()
    )
    ngram_index = build_ngram_index(
        [(item_id, split_words(text, AT_PUNCTUATION)) for item_id, text in items], 5
    )
    for row, text in zip(actual, texts, strict=True):
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == compute_expected_contamination(ngram_index, text)
        assert (
            not row.contaminated
            or len(split_words(row.clean_text, AT_PUNCTUATION))
            == row.n_words - row.n_hit
        )
        assert (
            row.n_hit or row.clean_text == text
        ) and row.elsewhere == row.text_key == "mine"


def test_duplicate_texts_do_not_skew_join_with_matches(spark, as_if_large):
    items = [(item_id, generate_text(13, item_id)) for item_id in range(2)]
    docs_df = documents(spark, [" ".join(text for _, text in items)] * 400)
    result_df = find_contamination(
        docs_df, create_small_dataframe(spark, items, ITEM_SCHEMA), shard_bytes=1
    )
    rows = result_df.select(spark_partition_id().alias("task"), "n_hit").collect()
    assert [row.n_hit for row in rows] == [26] * 400 and max(
        Counter(row.task for row in rows).values()
    ) < 100


def test_drops_contaminated_documents_and_removes_long_spans_from_others(spark):
    item = generate_text(13, 0, "bb")
    filler = generate_text(247, 1)
    benchmark_df = create_small_dataframe(
        spark, [(1, item), (2, "short item")], ITEM_SCHEMA
    )
    texts = [
        f"{filler} {item}",
        f"É, «  {item.replace(' ', '; ')}! {filler}",
        f"{filler} short item",
        filler,
        None,
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), ["contaminated", "row"])
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        f"É, «  ! {filler}",
        *texts[2:],
    ]


def test_automata_are_built_on_executors(spark, monkeypatch):
    original_build = SuffixAutomaton.of.__func__

    def build_on_executor_only(cls, sequences, window):
        if TaskContext.get() is None:
            raise RuntimeError("built outside a task")
        return original_build(cls, sequences, window)

    monkeypatch.setattr(SuffixAutomaton, "of", classmethod(build_on_executor_only))
    items = [(item_id, generate_text(13, item_id)) for item_id in range(4)]
    docs_df = documents(spark, [text for _, text in items])
    result_df = find_contamination(
        docs_df, create_small_dataframe(spark, items, ITEM_SCHEMA), shard_bytes=200
    ).orderBy("doc_id")
    assert [row.item_ids for row in result_df.collect()] == [["0"], ["1"], ["2"], ["3"]]


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, ["some text"]),
            create_small_dataframe(spark, [], ITEM_SCHEMA),
        )
        .first()
        .n_hit
        == 0
    )
    assert (
        find_contamination(
            documents(spark, []),
            create_small_dataframe(spark, [(1, "item")], ITEM_SCHEMA),
        ).count()
        == 0
    )


def test_job_matches_sliding_window_reference(spark, source):
    items = load(source, "benchmark").itertuples()
    ngram_index = build_ngram_index(
        [(item.item_id, split_words(item.text, AT_PUNCTUATION)) for item in items], 13
    )
    expected = []
    for doc in load(source, "documents").itertuples():
        n_words, n_hit, item_ids, contaminated = compute_expected_contamination(
            ngram_index, doc.text
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc.doc_id, n_words, n_hit, len(item_ids), digest, contaminated)
        )
    assert sorted(
        row[:6] for row in jobs.document_contamination(spark, source).collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
