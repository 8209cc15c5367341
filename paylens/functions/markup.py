"""Extract titles, table rows and cell text from HTML columns."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

# Possessive quantifiers prevent recursion in the regex engine, so pages can be of any length.
_ATTRIBUTES_PATTERN = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
TAG_PATTERN = rf"</?[A-Za-z]{_ATTRIBUTES_PATTERN}"
NON_RENDERED_PATTERN = r"<(?is:!--.*?-->|script\b.*?</script\s*>|style\b.*?</style\s*>)"
FIRST_TITLE_PATTERN = rf"(?is)\A(?:[^<]++|{NON_RENDERED_PATTERN}|<(?!title[\s>]))*+<title{_ATTRIBUTES_PATTERN}(.*?)</title\s*>"
ROW_START_PATTERN = rf"<(?i:tr)(?=[\s>]){_ATTRIBUTES_PATTERN}"

# Each match is anchored to the end of the previous one and cannot cross the end of the row.
NEXT_CELL_PATTERN = rf"(?i)\G(?:[^<]++|<(?!/tr\s*>|td[\s>]))*+<td{_ATTRIBUTES_PATTERN}((?:[^<]++|<(?!/t[dr]\s*>|t[dh][\s>]))*+)"


def strip_non_rendered_markup(page: Column) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return regexp_replace(page, NON_RENDERED_PATTERN, "")


def extract_page_title(page: Column) -> Column:
    """Return the text of the first title element outside comments, scripts and styles, or null if there is none."""
    return get(regexp_extract_all(page, lit(FIRST_TITLE_PATTERN), 1), 0)


def split_at_rows(page: Column) -> Column:
    """Split the page on opening tr tags: element 0 precedes all rows, and element n starts with row n's content."""
    return split(page, ROW_START_PATTERN)


def has_heading(markup: Column, heading: str) -> Column:
    """Check whether the markup contains a div whose entire text is ``heading``."""
    inner_tags = rf"(?:(?!(?i:</?div[\s>])){TAG_PATTERN})*+"
    pattern = rf"(?i:<div)(?=[\s>]){_ATTRIBUTES_PATTERN}{inner_tags}{re.escape(heading)}{inner_tags}(?i:</div)\s*>"
    return markup.contains(heading) & markup.rlike(pattern)


def row_cells(piece: Column) -> Column:
    """Extract the inner HTML of each td in the row at the start of ``piece``."""
    return regexp_extract_all(piece, lit(NEXT_CELL_PATTERN), 1)


def _decode(texts: pa.Array) -> pa.Array:
    dict_encoded = texts.dictionary_encode()
    unescaped = [
        html.unescape(text).strip() for text in dict_encoded.dictionary.to_pylist()
    ]
    return pa.array(unescaped, pa.string()).take(dict_encoded.indices)


def cell_text(markup: Column) -> Column:
    """Extract a cell's visible text by stripping tags, decoding HTML entities and trimming whitespace.

    Spark has no HTML entity decoder, so that step runs in a Python UDF, once per distinct value in each batch.
    """
    return arrow_udf(_decode, "string")(regexp_replace(markup, TAG_PATTERN, ""))


def pounds(text: Column) -> Column:
    """Parse an amount like '1,200.00 £' as 1200.0; return null if there is no pound sign or valid number."""
    first_word = regexp_extract(text, r"(?U)\A\S*", 0)
    digits = translate(first_word, ",£", "")
    return when(
        text.contains("£") & digits.rlike(r"\A[+-]?[0-9.]+\z"),
        digits.try_cast("double"),
    )
