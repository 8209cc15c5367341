"""Score whole documents with a gated recurrent unit (GRU) language model trained on the corpus.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. The network reads and
predicts symbols. The most frequent words each have a dedicated symbol. Other words share one symbol per suffix
bucket, and split its probability according to their counts in the full training corpus:

    P(word | history) = P(class | history) * P(symbol | class, history) * P(word | symbol)

The network has a fixed size. The word counts grow with the corpus and are kept in a DataFrame.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from paylens.llm.batches import (
    to_struct_array,
    iter_slices_by_size,
    byte_lengths,
    map_text_batches,
    lengths_to_offsets,
    make_text_udf,
    split_batches,
)
from paylens.llm.gru import END_SYMBOL, GRUNetwork
from paylens.llm.words import AT_WHITE_SPACE, Words
from paylens.models.blocks import to_list_array
from paylens.runtime import materialise_as_parquet

END_TOKEN = b""
SMOOTHING = 0.5
SUFFIX_BYTES = 3
MAX_COMMON_WORD_LENGTH = 64
STREAM_BYTES = 10 << 20
SPLITTING_BYTES = 5 << 20

# Cumulative fraction of documents processed after each round of an epoch. Task replicas are averaged after every
# round. Early rounds are short because parameter averaging works poorly once replicas have diverged.
ROUND_END_FRACTIONS = (0.02, 0.1, 0.4, 1.0)
INITIAL_SQUARED_GRADIENTS = 1.0
WEIGHTS_PER_ROW = 4096

PARTIAL_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_common": pa.int64(),
        "n_uncommon": pa.int64(),
        "common_log_counts": pa.float64(),
        "symbol_score": pa.float64(),
        "rare_words": pa.list_(pa.binary()),
    }
)


class ModelSettings(NamedTuple):
    """Model hyperparameters.

    The top ``own_symbols`` words each get a dedicated symbol. Counts for the top ``common_words`` are broadcast, and
    the rest are looked up with a join.
    """

    units: int = 16
    own_symbols: int = 3072
    endings: int = 1024
    classes: int = 48
    epochs: int = 1
    learning_rate: float = 0.15
    common_words: int = 1 << 17
    seed: int = 0


class Lexicon(NamedTuple):
    """Common ``words`` with their ``counts`` and ``symbols``, suffix bucket symbols, and smoothed counts per symbol."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    ending_symbols: np.ndarray
    masses: np.ndarray


class LanguageModel(NamedTuple):
    """A fitted model. ``word_counts`` has ``distinct`` (word, count) rows, whose counts sum to ``tokens``."""

    word_counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    network: GRUNetwork


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    settings: ModelSettings = ModelSettings(),
) -> LanguageModel:
    """Compute token counts and train the network on the full corpus.

    In each round, every task trains a replica on its partition, and the replicas are averaged, weighted by token
    count. Failed tasks are safe to retry. Null texts are treated as empty and duplicate rows count each time. Empty
    input yields an untrained model with an empty vocabulary.
    """
    texts = docs.select(col(text_column).alias("text"))
    partial_counts = map_text_batches(texts, _count_words, "word binary, count long")
    word_counts = materialise_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total_tokens, vocab_size = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    lexicon = _build_lexicon(word_counts, total_tokens, settings)

    network = GRUNetwork.untrained(
        lexicon.masses, settings.classes, settings.units, settings.seed
    )
    squared_grads = np.full_like(network.weights, INITIAL_SQUARED_GRADIENTS)
    for epoch in range(settings.epochs):
        split_key = pmod(xxhash64(lit(settings.seed + epoch), "text"), lit(1 << 30)) / (
            1 << 30
        )
        for low, high in pairwise((0, *ROUND_END_FRACTIONS)):
            _train_round(
                texts.filter((split_key >= low) & (split_key < high)),
                lexicon,
                network,
                squared_grads,
                settings.learning_rate,
            )
    return LanguageModel(word_counts, total_tokens, vocab_size, lexicon, network)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full text, including the end token. ``base_score`` is a unigram
    baseline using (c + 0.5) / (tokens + 0.5 * (distinct + 1)) per token. A null text is treated as empty and has one
    token. Rows with null or duplicate ids are scored independently, and other columns are ignored.

    Texts are not shuffled. Only rare words are joined to the word counts, so frequent words cannot become hot keys.
    """
    shared = _broadcast_model(docs, model.lexicon, model.network)
    scores = make_text_udf(
        partial(_compute_partial_scores, shared), PARTIAL_SCORES_TYPE, STREAM_BYTES
    )(text_column).alias("scores")
    with_row_ids = docs.select(col(id_column).alias("id"), scores).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = materialise_as_parquet(
        with_row_ids.select("row", "id", "scores.*"), "partial-scores"
    )

    rare_counts = partial_scores.select(
        "row", explode("rare_words").alias("word")
    ).join(model.word_counts, "word")
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("n_rare"),
        F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
    )
    n_known = col("n_common") + coalesce("n_rare", lit(0))
    n_unseen = col("n_uncommon") - coalesce("n_rare", lit(0))
    log_counts = col("common_log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_counts += n_unseen * math.log10(SMOOTHING)
    total_mass = model.tokens + SMOOTHING * (model.distinct + 1)
    return partial_scores.join(rare_totals, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (log_counts + col("symbol_score")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", STREAM_BYTES):
        codes, distinct_words = Words.of(batch["text"], AT_WHITE_SPACE).encoded()
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([distinct_words, pa.array([END_TOKEN])]),
                "count": np.append(np.bincount(codes), len(batch)),
            }
        )


def _hash_suffixes(words: pa.Array, num_buckets: int) -> np.ndarray:
    encoded = pc.binary_slice(
        words, -SUFFIX_BYTES, np.iinfo(np.int32).max
    ).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(suffix) for suffix in encoded.dictionary.to_pylist()], np.int64
    )
    return (hashes % num_buckets)[encoded.indices.to_numpy()]


def _build_lexicon(
    word_counts: DataFrame, total_tokens: int, settings: ModelSettings
) -> Lexicon:
    """Build the lexicon, collecting at most ``common_words`` short words and one row per suffix bucket."""
    words = word_counts.filter(length("word") > 0)
    # At most 64 * ``common_words`` words can meet this count threshold, which bounds the input to the top-k sort.
    is_candidate = (col("count") >= total_tokens / (64 * settings.common_words)) & (
        length("word") <= MAX_COMMON_WORD_LENGTH
    )
    top_words = (
        words.filter(is_candidate)
        .orderBy(desc("count"), "word")
        .limit(settings.common_words)
        .toArrow()
    )
    suffix_bucket = (
        crc32(substring("word", -SUFFIX_BYTES, SUFFIX_BYTES)) % settings.endings
    )
    suffix_totals = (
        words.groupBy(suffix_bucket).agg(F.sum("count"), count("*")).toArrow()
    )
    seen_buckets, token_counts, distinct_counts = (
        column.to_numpy() for column in suffix_totals.columns
    )

    # Reserve the mass of one unseen word per suffix bucket so that every word has a non-zero probability.
    suffix_masses = np.full(settings.endings, SMOOTHING)
    suffix_masses[seen_buckets] += token_counts + SMOOTHING * distinct_counts
    common_words = top_words["word"].combine_chunks().cast(pa.binary())
    counts = top_words["count"].to_numpy()
    word_buckets = _hash_suffixes(common_words, settings.endings)
    word_masses = counts[: settings.own_symbols] + SMOOTHING
    np.subtract.at(suffix_masses, word_buckets[: len(word_masses)], word_masses)

    masses = np.concatenate([word_masses, suffix_masses])
    order = np.argsort(-masses, kind="stable")
    word_symbols, suffix_symbols = np.split(
        END_SYMBOL + 1 + np.argsort(order), [len(word_masses)]
    )
    symbols = np.concatenate(
        [word_symbols, suffix_symbols[word_buckets[len(word_masses) :]]]
    )
    end_mass = total_tokens - token_counts.sum() + SMOOTHING
    return Lexicon(
        common_words,
        counts,
        symbols,
        suffix_symbols,
        np.append(end_mass, masses[order]),
    )


def _broadcast_model(
    docs: DataFrame, lexicon: Lexicon, network: GRUNetwork, *extra_arrays: np.ndarray
) -> Broadcast:
    payload = (
        tuple(lexicon),
        (network.class_bounds, network.units, network.weights),
        *extra_arrays,
    )
    return docs.sparkSession.sparkContext.broadcast(payload)


class _Tokens(NamedTuple):
    """A tokenized batch: each token's symbol, its index in the common words (-1 if absent), and the rare words."""

    stream: np.ndarray
    places: np.ndarray
    rare_words: pa.Array


def _tokenize(texts: pa.Array, lexicon: Lexicon) -> _Tokens:
    streams, common_indices, rare_words = [], [], []
    for text_slice in iter_slices_by_size(byte_lengths(texts), SPLITTING_BYTES):
        words = Words.of(texts[text_slice], AT_WHITE_SPACE)
        codes, distinct_words = words.encoded()
        lexicon_indices = (
            pc.index_in(distinct_words, lexicon.words).fill_null(-1).to_numpy()
        )
        symbols = lexicon.ending_symbols[
            _hash_suffixes(distinct_words, len(lexicon.ending_symbols))
        ].astype(np.int32)
        symbols[lexicon_indices >= 0] = lexicon.symbols[
            lexicon_indices[lexicon_indices >= 0]
        ]
        streams.append(np.insert(symbols[codes], words.firsts[1:], END_SYMBOL))
        common_indices.append(np.insert(lexicon_indices[codes], words.firsts[1:], -1))
        rare_words.append(distinct_words.take(codes[lexicon_indices[codes] < 0]))
    return _Tokens(
        np.concatenate(streams),
        np.concatenate(common_indices),
        pa.concat_arrays(rare_words),
    )


def _train_round(
    texts: DataFrame,
    lexicon: Lexicon,
    network: GRUNetwork,
    squared_grads: np.ndarray,
    rate: float,
) -> None:
    """Train one replica per task and update ``network`` and ``squared_grads`` in place with their weighted mean.

    The averaging is distributed across the cluster by parameter slice.
    """
    shared = _broadcast_model(texts, lexicon, network, squared_grads)
    replicas = map_text_batches(
        texts,
        partial(_train_replica, shared, rate),
        "slice long, tokens double, values array<float>",
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector("values"), col("tokens")), "float32"
    )
    slices = (
        replicas.groupBy("slice")
        .agg(weighted_mean.alias("values"))
        .toArrow()
        .sort_by("slice")
    )
    shared.unpersist()
    if len(slices):
        network.weights[:], squared_grads[:] = np.split(
            slices["values"].combine_chunks().flatten().to_numpy(), 2
        )


def _train_replica(
    shared: Broadcast, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon, (class_bounds, units, weights), squared_grads = shared.value
    state = np.concatenate([weights, squared_grads])
    tokens_seen = 0.0
    network = GRUNetwork(class_bounds, units, state[: len(weights)])
    for batch in split_batches(batches, "text", STREAM_BYTES):
        stream = _tokenize(batch["text"], Lexicon(*lexicon)).stream
        network.train(stream, state[len(weights) :], rate)
        tokens_seen += len(stream)
    if tokens_seen:
        lengths = np.diff(np.arange(0, len(state), WEIGHTS_PER_ROW), append=len(state))
        slices = to_list_array(state, lengths)
        yield pa.record_batch(
            {
                "slice": np.arange(len(slices)),
                "tokens": np.full(len(slices), tokens_seen),
                "values": slices,
            }
        )


def _compute_partial_scores(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Compute the score terms that do not depend on rare word counts.

    ``symbol_score`` is the sum of log10(P(symbol | history) / symbol mass) over a text's tokens.
    """
    lexicon = Lexicon(*shared.value[0])
    network = GRUNetwork(*shared.value[1])
    stream, common_indices, rare_words = _tokenize(texts, lexicon)
    n_tokens = np.diff(np.flatnonzero(stream == END_SYMBOL), prepend=-1)
    sum_per_text = partial(np.add.reduceat, indices=lengths_to_offsets(n_tokens)[:-1])
    n_common = sum_per_text(common_indices >= 0)
    log_ratios = sum_per_text(network.log_likelihoods(stream)) - sum_per_text(
        np.log(lexicon.masses)[stream]
    )
    log_counts = sum_per_text(
        np.append(np.log10(lexicon.counts + SMOOTHING), 0)[common_indices]
    )
    return to_struct_array(
        n_tokens=n_tokens,
        n_common=n_common + int(lexicon.masses[END_SYMBOL] > SMOOTHING),
        n_uncommon=n_tokens - 1 - n_common,
        common_log_counts=log_counts + np.log10(lexicon.masses[END_SYMBOL]),
        symbol_score=log_ratios / np.log(10),
        rare_words=to_list_array(rare_words, n_tokens - 1 - n_common),
    )
