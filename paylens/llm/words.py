"""Vectorised word splitting with ASCII-only lowercasing, storing words in arrays instead of Python strings."""

import re
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paylens.llm.batches import (
    to_binary_array,
    byte_lengths,
    concat_bytes,
    lengths_to_offsets,
)

SPACE = ord(" ")


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the given regex character class to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


AT_WHITE_SPACE = _build_translation_table(rb"[\x09-\x0D]")
AT_PUNCTUATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
SPLIT_ON_NON_LETTERS = _build_translation_table(rb"[\x00-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """The words of a batch of texts, stored in a single UTF-8 buffer (``stream``) with one space after each word.

    Word i is ``stream[bounds[i]:bounds[i + 1] - 1]``, and text t contains words ``firsts[t]`` up to ``firsts[t + 1]``.
    ``origins[i]`` is the byte offset of word i in its source text.
    """

    stream: bytes
    bounds: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Split ``texts`` into words using one of this module's translation tables. Null text is treated as empty."""
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data = np.frombuffer(
            concat_bytes(padded_texts).translate(translation_table), np.uint8
        )
        in_word = np.concatenate([[False], data != SPACE])
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[0::2], boundaries[1::2]
        text_starts = lengths_to_offsets(byte_lengths(padded_texts))
        first_word_idx = np.searchsorted(starts, text_starts)
        source_offsets = starts - np.repeat(text_starts[:-1], np.diff(first_word_idx))
        return cls(
            data[in_word[1:] | in_word[:-1]].tobytes(),
            lengths_to_offsets(ends - starts + 1),
            first_word_idx,
            source_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning an index per word and the dictionary of distinct words."""
        dict_array = to_binary_array(self.stream, self.bounds).dictionary_encode()
        return dict_array.indices.to_numpy(), pc.binary_slice(
            dict_array.dictionary, 0, -1
        ).cast(pa.binary())
