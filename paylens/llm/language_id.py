"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams. A document is split into short spans, each
assumed to be monolingual, and expectation-maximisation (EM) estimates the language proportions. Languages are added
to a document's mixture one at a time, as long as each improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paylens.llm.batches import (
    SLICE_BYTES,
    to_struct_array,
    map_text_batches,
    lengths_to_offsets,
    make_text_udf,
    concat_ranges,
    split_batches,
)
from paylens.llm.columns import with_struct_fields
from paylens.llm.words import SPLIT_ON_NON_LETTERS, Words

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

NGRAM_ORDERS = (2, 4)
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Golden-ratio multiplier for Fibonacci hashing.
HASH_MULTIPLIER = 0x9E3779B1
MAX_MODEL_BYTES = 256 << 20

# Weight for interpolating each language with the mean distribution, so an n-gram unseen in training favours none.
SHARED_WEIGHT = 0.05
SPAN_BYTES = 32
# Each byte is part of several overlapping n-grams, so summing their log-likelihoods would overcount the evidence.
EVIDENCE_WEIGHT = 1 / sum(NGRAM_ORDERS)
LIKELIHOOD_TOLERANCE = 1e-3

PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


class LanguageProfiles(NamedTuple):
    """Fitted ``languages``, in descending order of training size, and ``log_likelihoods`` by bucket and language."""

    languages: list[str]
    log_likelihoods: np.ndarray


def fit_language_profiles(
    docs: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageProfiles:
    """Fit n-gram profiles on the full text of all labelled rows containing a letter. With none, the result is empty.

    Counts are pre-aggregated per task, so a dominant language does not skew the shuffle. Each language takes 0.5 MB
    regardless of corpus size. A label set exceeding ``MAX_MODEL_BYTES`` is assumed to be a mistake and rejected.
    """
    labelled = docs.select(
        col(label_column).cast("string").alias("lang"), col(text_column).alias("text")
    )
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    max_languages = MAX_MODEL_BYTES // (4 * NUM_BUCKETS)
    if docs.select(label_column).distinct().count() > max_languages:
        raise ValueError(
            f"column {label_column} holds more than {max_languages} different languages"
        )
    partial_counts = map_text_batches(
        labelled, _count_ngrams, "lang string, bucket int, count long"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    language_totals = ngram_counts.group_by("lang").aggregate([("count", "sum")])
    languages = language_totals.sort_by(
        [("count_sum", "descending"), ("lang", "ascending")]
    )["lang"]
    counts = np.zeros((NUM_BUCKETS, len(languages)), np.float32)
    counts[
        ngram_counts["bucket"].to_numpy(),
        pc.index_in(ngram_counts["lang"], languages).to_numpy(),
    ] = ngram_counts["count"].to_numpy()
    probs = counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    mean_probs = (probs.sum(axis=1, keepdims=True) + 1 / NUM_BUCKETS) / (
        len(languages) + 1
    )
    return LanguageProfiles(
        languages.to_pylist(),
        np.log((1 - SHARED_WEIGHT) * probs + SHARED_WEIGHT * mean_probs),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    penalty: float = 12.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and a ``mixture`` of (lang, share) sorted by descending share, without a shuffle.

    Each additional language must improve the log-likelihood by more than ``penalty`` plus half the log of the span
    count. ``score`` is the predicted language's share times its probability against the languages outside the
    mixture. It is low for an even mixture, a very short text or an unseen script. Ties go to the language with the
    most training text.

    Null texts, texts without a letter, and all texts when ``profiles`` is empty get ``und``, score 0 and an empty
    mixture. Duplicate rows are preserved, and existing columns with the three output names are overwritten.
    """
    languages = profiles.languages
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        profiles.log_likelihoods
    )

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        is_scorable = has_letter.fill_null(False).to_numpy(zero_copy_only=False) & bool(
            languages
        )
        shares = np.zeros((len(texts), len(languages)))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            span_loglik, span_counts = _span_log_likelihoods(
                Words.of(texts.filter(is_scorable), SPLIT_ON_NON_LETTERS),
                broadcast_profiles.value,
            )
            shares[is_scorable] = select_mixtures(span_loglik, span_counts, penalty)
            scores[is_scorable] = _confidence(
                _sum_per_text(span_loglik, span_counts), shares[is_scorable]
            )
        return _to_prediction_array(languages, shares, scores)

    slice_bytes = SLICE_BYTES * 16 // max(16, len(languages))
    return with_struct_fields(
        docs,
        make_text_udf(predict, PREDICTION_TYPE, slice_bytes)(
            text_column, col(text_column).rlike(LETTER_PATTERN)
        ),
    )


def _hash_ngrams(words: Words) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each byte. Texts are left-padded with spaces."""
    windows = np.ndarray(
        len(words.stream), "<u4", b"   " + words.stream, strides=1
    ).copy()
    starts = words.bounds[words.firsts]
    for offset in range(3):
        positions = starts[:-1][np.diff(starts) > offset] + offset
        padding_mask = (1 << 8 * (3 - offset)) - 1
        windows[positions] = windows[positions] & (0xFFFFFFFF - padding_mask) | (
            0x202020 & padding_mask
        )
    for order in NGRAM_ORDERS:
        yield (windows >> 8 * (4 - order)) * np.uint32(HASH_MULTIPLIER) >> (
            32 - BUCKET_BITS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))
    for batch in split_batches(batches, "text"):
        for language in batch["lang"].unique():
            words = Words.of(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                SPLIT_ON_NON_LETTERS,
            )
            for buckets in _hash_ngrams(words):
                counts[language.as_py()] += np.bincount(buckets, minlength=NUM_BUCKETS)
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "bucket": seen,
                "count": bucket_counts[seen],
            }
        )


def _span_log_likelihoods(
    words: Words, log_likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood of each span under each language, and the span count per text."""
    text_bounds = words.bounds[words.firsts]
    span_counts = -(-np.diff(text_bounds) // SPAN_BYTES)
    starts = np.repeat(text_bounds[:-1], span_counts) + SPAN_BYTES * concat_ranges(
        np.zeros_like(span_counts), span_counts
    )
    lengths = np.diff(starts, append=text_bounds[-1])
    span_loglik = np.zeros((len(starts), log_likelihoods.shape[1]), np.float32)
    for buckets in _hash_ngrams(words):
        for offset in range(SPAN_BYTES):
            terms = log_likelihoods.take(
                buckets.take(starts + offset, mode="clip"), axis=0
            )
            terms[lengths <= offset] = 0
            span_loglik += terms
    return (
        EVIDENCE_WEIGHT
        * (span_loglik - span_loglik.max(axis=1, keepdims=True)).astype(np.float64),
        span_counts,
    )


def _sum_per_text(values: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(span_counts)[:-1])


def select_mixtures(
    span_loglik: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate each text's language proportions by forward selection on the penalised likelihood.

    Each step tries the language with the highest upper bound on its gain, found by assigning it exactly the spans it
    fits better. Selection stops for a text once either that bound or the actual gain does not exceed the penalty.
    """
    shares = np.eye(span_loglik.shape[1])[
        _sum_per_text(span_loglik, span_counts).argmax(axis=1)
    ]
    mixture_loglik = (span_loglik * np.repeat(shares, span_counts, axis=0)).sum(axis=1)
    active = np.arange(len(span_counts))

    def filter_texts(
        mask: np.ndarray, *span_arrays: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return (
            active[mask],
            span_counts[mask],
            *(values[np.repeat(mask, span_counts)] for values in span_arrays),
        )

    while len(active):
        gain_bounds = _sum_per_text(
            np.maximum(span_loglik - mixture_loglik[:, None], 0), span_counts
        ) * (shares[active] == 0)
        can_improve = gain_bounds.max(axis=1) > penalty + np.log(span_counts) / 2
        active, span_counts, span_loglik, mixture_loglik = filter_texts(
            can_improve, span_loglik, mixture_loglik
        )
        language_mask = shares[active] > 0
        language_mask[
            np.arange(len(active)), gain_bounds[can_improve].argmax(axis=1)
        ] = True
        candidate_shares, candidate_loglik = estimate_proportions(
            span_loglik, span_counts, language_mask
        )
        improved = (
            _sum_per_text(candidate_loglik - mixture_loglik, span_counts)
            > penalty + np.log(span_counts) / 2
        )
        shares[active[improved]] = candidate_shares[improved]
        active, span_counts, span_loglik, mixture_loglik = filter_texts(
            improved, span_loglik, candidate_loglik
        )
    return shares


def estimate_proportions(
    span_loglik: np.ndarray, span_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in each text's ``language_mask``. Return proportions and per-span log-likelihoods.

    Convergence is checked per text, so a result does not depend on the other texts in the batch.
    """
    shares = language_mask / language_mask.sum(axis=1, keepdims=True)
    likelihoods = np.exp(span_loglik)
    starts = lengths_to_offsets(span_counts)[:-1]
    mixture_loglik = np.zeros(len(span_loglik))
    prev_loglik = np.full(len(span_counts), -np.inf)
    active = np.arange(len(span_counts))
    while len(active):
        sizes = span_counts[active]
        rows = concat_ranges(starts[active], sizes)
        joint = likelihoods[rows] * np.repeat(shares[active], sizes, axis=0)
        marginal = joint.sum(axis=1)
        mixture_loglik[rows] = np.log(marginal)
        shares[active] = (
            _sum_per_text(joint / marginal[:, None], sizes) / sizes[:, None]
        )
        text_loglik = _sum_per_text(mixture_loglik[rows], sizes)
        gain, prev_loglik[active] = text_loglik - prev_loglik[active], text_loglik
        active = active[gain > LIKELIHOOD_TOLERANCE]
    return shares, mixture_loglik


def _confidence(log_likelihoods: np.ndarray, shares: np.ndarray) -> np.ndarray:
    predicted_loglik = np.take_along_axis(
        log_likelihoods, shares.argmax(axis=1, keepdims=True), axis=1
    )
    excluded_ratios = np.exp(np.minimum(log_likelihoods - predicted_loglik, 0)) * (
        shares == 0
    )
    return np.minimum(shares.max(axis=1), 1) / (1 + excluded_ratios.sum(axis=1))


def _to_prediction_array(
    languages: list[str], shares: np.ndarray, scores: np.ndarray
) -> pa.Array:
    labels = pa.array([*languages, UNDETERMINED])
    text_indices, lang_indices = np.nonzero(shares)
    order = np.lexsort((-shares[text_indices, lang_indices], text_indices))
    offsets = lengths_to_offsets(np.count_nonzero(shares, axis=1))
    predicted_indices = np.where(
        np.diff(offsets),
        np.append(lang_indices[order], 0)[offsets[:-1]],
        len(languages),
    )
    components = to_struct_array(
        lang=labels.take(lang_indices[order]),
        share=shares[text_indices, lang_indices][order],
    )
    mixtures = pa.ListArray.from_arrays(offsets.astype(np.int32), components)
    return to_struct_array(
        lang_pred=labels.take(predicted_indices), score=scores, mixture=mixtures
    )
