"""Test the vectorized word splitter and batch helpers against regular expressions and Python lists."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm import words
from paylens.llm.batches import iter_slices_by_size
from tests.llm import corpus


@pytest.mark.parametrize("rule", ["AT_WHITE_SPACE", "AT_PUNCTUATION"])
@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text("aB é\n.\x00"), max_size=6))
def test_word_splitting_matches_regex(rule, texts):
    actual = words.Words.of(
        pa.array(["not part of it", *texts], pa.string())[1:], getattr(words, rule)
    )
    codes, vocabulary = actual.encoded()
    for text, (start, end) in zip(texts, pairwise(actual.firsts), strict=True):
        doc_words = vocabulary.take(codes[start:end]).to_pylist()
        assert [word.decode() for word in doc_words] == corpus.split_words(
            text, getattr(corpus, rule)
        )
        assert all(
            text.encode().lower().startswith(word, offset)
            for word, offset in zip(doc_words, actual.origins[start:end])
        )


def test_slices_split_at_size_limit_and_cover_all_rows():
    slices = iter_slices_by_size(np.array([3, 3, 0, 20, 1, 5, 1]), 6)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 4),
        (4, 6),
        (6, 7),
    ]
