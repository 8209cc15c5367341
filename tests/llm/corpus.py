"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paylens.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
AT_WHITE_SPACE = r"[^\x20\x09-\x0D]+"
AT_PUNCTUATION = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SYLLABLES = {
    "aa": "ta ko mi ra ne su lo pa".split(),
    "bb": "sch ung ei ber tz öl ach wie".split(),
    "cc": "eau qué oi ç lle aux vré jè".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "ÉCOLE École école İI ß",
    "no break space\x85and\x1cseparators\x00nul",
    "\U0001f600 \U0001d400 漢字かな交じり文",
    "123 456 !!! ###",
    "line\n\nline\r\nline\n",
    "x" * 70_000,
    "again and " * 20_000,
)


def generate_text(n_words: int, seed: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0. ``columns`` overrides the default column values."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return create_small_dataframe(
        spark, zip(*(defaults | columns).values(), strict=True), DOCUMENT_SCHEMA
    )


def add_conflicting_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``rows`` with extra columns whose names collide with those an operator uses."""
    return rows.withColumns({name: lit("mine") for name in names})
