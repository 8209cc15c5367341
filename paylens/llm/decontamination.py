"""Detect and remove benchmark contamination in training text.

The normalised benchmark items are indexed in a generalised suffix automaton. Each document's words are streamed through
it while tracking the longest match. When a match covers a full window (n-gram) of an item, its words count as hits.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from paylens.llm.batches import make_text_udf
from paylens.llm.columns import (
    join_by_text,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from paylens.llm.suffix_automaton import SuffixAutomaton
from paylens.llm.words import AT_PUNCTUATION, Words
from paylens.operators.upsert import union_all
from paylens.runtime import materialise_as_parquet
from paylens.sources.tables import create_small_dataframe

SHARD_BYTES = 2 << 20

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
MATCHES_TYPE = pa.struct(
    {
        "spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
        "longest_match": pa.int64(),
    }
)
CONTAMINATION_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        *MATCHES_TYPE,
        ("contaminated", pa.bool_()),
        ("clean_text", pa.string()),
    ]
)


class ContaminationThresholds(NamedTuple):
    """``window`` is the n-gram size in words; ``coverage`` is the fraction of matched words that flags a document."""

    window: int = 13
    coverage: float = 0.05


class _PickledPayload(NamedTuple):
    """Pickled bytes that deserialise to the original value on the worker, so the driver need not unpickle them."""

    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    limits: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing each row's overlap with the benchmark, replacing existing columns of the same names.

    * ``n_words`` counts all words and ``n_hit`` those inside any matched window. Words are split on ASCII characters
      other than letters and digits, and only A-Z is lower-cased. An item shorter than a window counts as one window.
    * ``spans`` holds the matched (start, end) word ranges, ``item_ids`` the matched item ids as sorted strings, and
      ``longest_match`` the length of the longest run of words shared with one of those items.
    * ``contaminated`` is true if there are matches and they reach the coverage threshold.
    * ``clean_text`` is the text without spans of at least one window, or without any spans if it is contaminated.

    Null and empty texts have no words, and null texts stay null. Items without words are ignored, duplicates count
    once, and items without an id still match but are not listed. An empty benchmark matches nothing.

    One task builds an automaton per ``shard_bytes`` of items, which needs about 70 times that memory in each worker.
    With one shard no text is shuffled. Each extra shard adds a scan, and its matches are joined to the documents.
    """
    first_shard, *other_shards = _broadcast_shards(
        benchmark_df, item_id, item_text, limits.window, shard_bytes
    )
    other_matches_col = unique_column_name(docs_df, "elsewhere")
    if other_shards:
        match_exprs = [
            make_text_udf(partial(_find_shard_matches, shard), MATCHES_TYPE)(
                text
            ).alias("matches")
            for shard in other_shards
        ]
        matches_df = (
            union_all(
                [
                    docs_df.select(row_key(text).alias("text_key"), expr)
                    for expr in match_exprs
                ]
            )
            .dropna()
            .distinct()
        )
        grouped_df = matches_df.groupBy("text_key").agg(
            collect_list("matches").alias(other_matches_col)
        )
        docs_df = join_by_text(
            docs_df, text, materialise_as_parquet(grouped_df, "matches")
        )
    else:
        docs_df = docs_df.withColumn(
            other_matches_col, lit(None).cast(from_arrow_type(pa.list_(MATCHES_TYPE)))
        )
    result_df = with_struct_fields(
        docs_df,
        make_text_udf(
            partial(_compute_contamination, first_shard, limits),
            CONTAMINATION_RESULT_TYPE,
        )(text, other_matches_col),
    )
    return result_df.withColumn("clean_text", coalesce("clean_text", text)).drop(
        other_matches_col
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop contaminated rows and remove long spans from the rest. ``options`` are passed to ``find_contamination``."""
    wrapped_df = docs_df.select(struct("*").alias("row"), col(text).alias("text"))
    clean_df = find_contamination(wrapped_df, benchmark_df, **options).where(
        ~col("contaminated")
    )
    return clean_df.select(
        col("row").withField(text, col("clean_text")).alias("row")
    ).select("row.*")


def _broadcast_shards(
    benchmark_df: DataFrame, item_id: str, item_text: str, window: int, shard_bytes: int
) -> Iterator[Broadcast]:
    """Build and materialise the automata on executors, then broadcast them one shard at a time. Yields at least one."""

    def build_shard(items: pa.Table) -> pa.Table:
        index_bytes = _build_shard_index(
            items["name"].to_pylist(), items["text"].combine_chunks(), window
        )
        return pa.table(
            {"shard": items["shard"][:1], "built": pa.array([index_bytes], pa.binary())}
        )

    sc = benchmark_df.sparkSession.sparkContext
    items_df = benchmark_df.select(
        col(item_id).cast("string").alias("name"), col(item_text).alias("text")
    )
    items_df = materialise_as_parquet(
        items_df.where(col("text") != "").distinct(), "items"
    )
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0]
    if not total_bytes:
        yield sc.broadcast(
            _PickledPayload(_build_shard_index([], pa.array([], pa.string()), window))
        )
        return
    n_shards = math.ceil(total_bytes / shard_bytes)
    shard_groups = (
        _assign_shards(items_df, n_shards, shard_bytes)
        .repartition(n_shards, "shard")
        .groupBy("shard")
    )
    automata_df = materialise_as_parquet(
        shard_groups.applyInArrow(build_shard, "shard long, built binary"), "automata"
    )
    for row in automata_df.select("shard").collect():
        yield sc.broadcast(
            _PickledPayload(automata_df.where(col("shard") == row.shard).first().built)
        )


def _assign_shards(items_df: DataFrame, n_buckets: int, shard_bytes: int) -> DataFrame:
    """Assign each item a ``shard``: its cumulative byte offset across hash buckets, divided by ``shard_bytes``."""
    sized_df = items_df.withColumns(
        {
            "bucket": pmod(xxhash64("name", "text"), n_buckets),
            "size": octet_length("text"),
        }
    )
    bucket_sizes = dict(sized_df.groupBy("bucket").sum("size").collect())
    offsets_df = create_small_dataframe(
        items_df.sparkSession,
        zip(bucket_sizes, accumulate([0, *bucket_sizes.values()])),
        "bucket long, start long",
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("bucket").orderBy("name", "text")
    ) - col("size")
    shard = floor((col("start") + offset_in_bucket) / shard_bytes).alias("shard")
    return sized_df.join(broadcast(offsets_df), "bucket").select("name", "text", shard)


def _build_shard_index(
    item_ids: list[str | None], texts: pa.Array, window: int
) -> bytes:
    """Build and pickle one shard's index: item ids, vocabulary, minimum window length and automaton."""
    words = Words.of(texts, AT_PUNCTUATION)
    codes, vocabulary = words.encoded()
    automaton = SuffixAutomaton.of(
        [codes[start:end].tolist() for start, end in pairwise(words.firsts)], window
    )
    min_window = int(words.counts[words.counts > 0].min(initial=window))
    return pickle.dumps((item_ids, vocabulary, min_window, tuple(automaton)))


def _search_shard(shard: Broadcast, words: Words) -> dict[int, dict]:
    """Return a ``MATCHES_TYPE`` record for each text with matches, keyed by the text's index in the batch."""
    item_ids, vocabulary, min_window, tables = shard.value
    automaton = SuffixAutomaton(*tables)
    codes, batch_vocabulary = words.encoded()
    tokens = pc.index_in(batch_vocabulary, vocabulary).fill_null(-1).to_numpy()[codes]

    # An out-of-vocabulary word resets the automaton, so runs shorter than the minimum window can be skipped.
    is_boundary = np.zeros(len(tokens) + 1, bool)
    is_boundary[:-1] |= tokens < 0
    is_boundary[1:] |= tokens < 0
    is_boundary[words.firsts] = True
    bounds = np.flatnonzero(is_boundary)
    runs = np.flatnonzero((np.diff(bounds) >= min_window) & (tokens[bounds[:-1]] >= 0))
    text_indices = np.searchsorted(words.firsts, bounds[runs], "right") - 1

    hits = defaultdict(list)
    for text_idx, run_start, run_end in zip(
        text_indices.tolist(), bounds[runs].tolist(), bounds[runs + 1].tolist()
    ):
        for start, end, window_id, match_length in automaton.matches(
            tokens[run_start:run_end].tolist()
        ):
            offset = run_start - int(words.firsts[text_idx])
            hits[text_idx].append(
                (start + offset, end + offset, window_id, match_length)
            )

    matches = {}
    for text_idx, text_hits in hits.items():
        starts, ends, window_ids, lengths = zip(*text_hits)
        matched_ids = {
            item_ids[item_idx]
            for window_id in set(window_ids)
            for item_idx in automaton.owners[window_id]
        }
        matches[text_idx] = _build_match_record(zip(starts, ends), matched_ids, lengths)
    return matches


def _build_match_record(
    spans: Iterable[tuple[int, int]], item_ids: set[str | None], lengths: Iterable[int]
) -> dict:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return {
        "spans": merged,
        "item_ids": sorted(item_ids - {None}),
        "longest_match": max(lengths, default=0),
    }


def _find_shard_matches(shard: Broadcast, texts: pa.Array) -> pa.Array:
    matches = _search_shard(shard, Words.of(texts, AT_PUNCTUATION))
    return pa.array(
        [matches.get(text_idx) for text_idx in range(len(texts))], MATCHES_TYPE
    )


def _compute_contamination(
    shard: Broadcast,
    limits: ContaminationThresholds,
    texts: pa.Array,
    elsewhere: pa.Array,
) -> pa.Array:
    """Merge matches from this shard and the others (``elsewhere``) into ``CONTAMINATION_RESULT_TYPE`` records.

    ``clean_text`` is null for texts without matches, to avoid sending them back to the JVM.
    """
    words = Words.of(texts, AT_PUNCTUATION)
    min_coverage = Fraction(str(limits.coverage))
    shard_matches = _search_shard(shard, words)
    no_match_defaults = {
        "n_hit": 0,
        **_build_match_record([], set(), []),
        "contaminated": False,
    }
    rows = []
    for text_idx, (n_words, match_records) in enumerate(
        zip(words.counts.tolist(), elsewhere.to_pylist())
    ):
        match_records = (match_records or []) + (
            [shard_matches[text_idx]] if text_idx in shard_matches else []
        )
        row = {"n_words": n_words, **no_match_defaults}
        if match_records:
            row |= _build_match_record(
                (
                    (span["start"], span["end"])
                    for record in match_records
                    for span in record["spans"]
                ),
                {item_id for record in match_records for item_id in record["item_ids"]},
                (record["longest_match"] for record in match_records),
            )
            row["n_hit"] = sum(span["end"] - span["start"] for span in row["spans"])
            row["contaminated"] = row["n_hit"] >= min_coverage * n_words
            min_span_length = 1 if row["contaminated"] else limits.window
            spans_to_remove = [
                span
                for span in row["spans"]
                if span["end"] - span["start"] >= min_span_length
            ]
            row["clean_text"] = _remove_spans(
                texts[text_idx].as_buffer().to_pybytes(),
                words,
                text_idx,
                spans_to_remove,
            )
        rows.append(row)
    return pa.array(rows, CONTAMINATION_RESULT_TYPE)


def _remove_spans(text: bytes, words: Words, text_idx: int, spans: list[dict]) -> str:
    """Remove each span from ``text``, from the start of its first word to the end of its last."""
    pieces, cursor = [], 0
    for span in spans:
        first_word = words.firsts[text_idx] + span["start"]
        last_word = words.firsts[text_idx] + span["end"] - 1
        pieces.append(text[cursor : words.origins[first_word]])
        cursor = (
            words.origins[last_word]
            + words.bounds[last_word + 1]
            - words.bounds[last_word]
            - 1
        )
    return b"".join([*pieces, text[cursor:]]).decode(errors="replace")
