"""Detect license statements in full documents using prioritized signature rules.

A single Aho-Corasick pass finds the keywords in a text, and only the signatures with a matching keyword run their
regular expressions. Overlapping detections are then resolved, so "CC BY-NC-SA" is not also reported as "CC BY", and
"not licensed under the GPL" produces no label.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    concat,
    lit,
    size,
    sort_array,
)

from paylens.llm.batches import to_struct_array, make_text_udf
from paylens.llm.columns import with_struct_fields
from paylens.llm.license_signatures import SIGNATURES, Signature
from paylens.llm.words import AT_PUNCTUATION, Words

WORD_GAP_PATTERN = r" (?:[^ ]++ ){0,8}?"

DETECTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "confidence": pa.float64(),
            "is_base": pa.bool_(),
            "is_suppressed": pa.bool_(),
        }
    )
)


class Match(NamedTuple):
    """A match of the signature at index ``rule`` over the word range ``[start, end)``."""

    start: int
    end: int
    priority: int
    rule: int


def scan_licenses(
    docs: DataFrame, text: str = "text", signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document's full text and add license detection columns, without a shuffle.

    * ``n_words``: the word count, using non-alphanumeric ASCII characters as delimiters.
    * ``detections``: all matches ordered by start position, each with its word range and suppression flag.
    * ``n_base``, ``first_word``, ``last_word``: the count and first and last start positions of base signature matches.
    * ``base_labels``: the sorted labels of base signature matches.
    * ``labels``: the sorted union of ``base_labels`` and the labels of all unsuppressed matches.
    * ``score``: the highest confidence among unsuppressed matches, or 0 if there are none.

    Existing columns with these names are overwritten. Null or empty text yields no words, no labels and null positions.
    Duplicate rows are preserved.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, AT_PUNCTUATION)
        scanner = LicenseScanner(signatures)
        spans = pairwise(words.bounds[words.firsts].tolist())
        detections = [
            scanner.detections(" " + words.stream[start:end].decode(errors="replace"))
            for start, end in spans
        ]
        return to_struct_array(
            n_words=words.counts, detections=pa.array(detections, DETECTIONS_TYPE)
        )

    def extract_labels(detections: Column) -> Column:
        return sort_array(array_distinct(array_compact(detections["label"])))

    scanned = with_struct_fields(
        docs,
        make_text_udf(
            scan_batch,
            pa.struct({"n_words": pa.int64(), "detections": DETECTIONS_TYPE}),
        )(text),
    )
    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    unsuppressed = F.filter("detections", lambda detection: ~detection["is_suppressed"])
    return scanned.withColumns(
        {
            "n_base": size(base_detections).cast("long"),
            "first_word": array_min(base_detections["start"]),
            "last_word": array_max(base_detections["start"]),
            "base_labels": extract_labels(base_detections),
            "labels": extract_labels(concat(base_detections, unsuppressed)),
            "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
        }
    )


def compile_signature(signature: Signature) -> re.Pattern:
    """Compile the signature's pattern for text in which every word has a space on both sides."""
    return re.compile(
        f" (?:{signature.pattern.replace(' ... ', WORD_GAP_PATTERN)})(?= )", re.ASCII
    )


def resolve_overlaps(matches: Sequence[Match]) -> set[Match]:
    """Resolve overlapping matches and return the unsuppressed ones.

    A match contained in a longer match is suppressed. Remaining overlaps are resolved by highest priority, then
    lowest rule index, then earliest start.
    """
    outermost = []
    for match in sorted(matches, key=lambda match: (match.start, -match.end)):
        if (
            not outermost
            or match.end > outermost[-1].end
            or match[:2] == outermost[-1][:2]
        ):
            outermost.append(match)
    unsuppressed, covered_positions = set(), set()
    for match in sorted(
        outermost, key=lambda match: (-match.priority, match.rule, match.start)
    ):
        if covered_positions.isdisjoint(range(match.start, match.end)):
            unsuppressed.add(match)
            covered_positions.update(range(match.start, match.end))
    return unsuppressed


class LicenseScanner:
    """Signature matcher with a keyword prefilter. Text must be normalized, with a space on both sides of each word."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._keywords = ahocorasick.Automaton()
        rules_by_keyword = defaultdict(list)
        for rule_index, signature in enumerate(signatures):
            rules_by_keyword[f" {signature.keyword}"].append(rule_index)
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, rule_indices)
        self._keywords.make_automaton()

    def matches(self, text: str) -> Iterator[Match]:
        for rule_index in {
            rule_index
            for _, rule_indices in self._keywords.iter(text)
            for rule_index in rule_indices
        }:
            start = char_offset = 0
            for match in compile_signature(self._signatures[rule_index]).finditer(text):
                start = start + text.count(" ", char_offset, match.start())
                char_offset = match.start()
                yield Match(
                    start,
                    start + match[0].count(" "),
                    self._signatures[rule_index].priority,
                    rule_index,
                )

    def detections(self, text: str) -> list[tuple]:
        matches = sorted(self.matches(text))
        unsuppressed = resolve_overlaps(matches)
        return [
            (
                signature.label,
                match.start,
                match.end,
                signature.confidence,
                signature.is_base,
                match not in unsuppressed,
            )
            for match, signature in (
                (match, self._signatures[match.rule]) for match in matches
            )
        ]
