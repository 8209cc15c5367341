"""Tests for licence detection on synthetic notices, and for the keyword prefilter against a scan with every rule."""

import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from paylens.llm import jobs
from paylens.llm.license_signatures import SIGNATURES
from paylens.llm.licenses import (
    Match,
    LicenseScanner,
    compile_signature,
    scan_licenses,
    resolve_overlaps,
)
from tests.llm.corpus import (
    AT_PUNCTUATION,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.tables import load

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

NOTICES = {
    "Released UNDER the\nMIT-License.": "mit",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": "agpl-3",
    "under the GNU General Public License": "gpl",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "Dual: Apache License, Version 2.0 or the 3-clause BSD licence. Tous droits réservés.": (
        "all-rights-reserved,apache-2,bsd-3-clause"
    ),
    "This is not licensed under the GPLv3": "",
    "It is not in the public domain.": "",
    "Please cc by email, and submit licenses to the Apache helicopter museum": "",
    "thunder the mit licenses, acc by nc": "",
}


def compute_expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text, AT_PUNCTUATION)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches] or [None]
    return (
        len(words),
        len(matches),
        starts[0],
        starts[-1],
        ",".join(sorted({label for _, label in matches})),
    )


def test_assigns_most_specific_label_to_notices(spark):
    actual = scan_licenses(documents(spark, list(NOTICES))).orderBy("doc_id").collect()
    assert {row.text: ",".join(row.labels) for row in actual} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in actual)
    assert [
        match.label for match in actual[8].detections if not match.is_suppressed
    ] == ["cc-by-nc-sa"]


def test_signatures_are_unique_and_exceed_minimum_count():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250


@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 100))
def test_prefilter_has_no_false_negatives(first):
    scanner = LicenseScanner(SIGNATURES)

    @settings(
        deadline=None,
        database=None,
        max_examples=15,
        derandomize=True,
        phases=[Phase.generate],
    )
    @given(st.data())
    def check_rule(rule_index, data):
        pattern = (
            SIGNATURES[rule_index]
            .pattern.replace(" ... ", " some more words ")
            .replace(r"\S", "x")
        )
        text = f" before {data.draw(st.from_regex(pattern, fullmatch=True))} after "
        expected = {
            index
            for index, signature in enumerate(SIGNATURES)
            if compile_signature(signature).search(text)
        }
        assert (
            {match.rule for match in scanner.matches(text)} == expected >= {rule_index}
        )

    for rule_index in range(len(SIGNATURES))[first : first + 100]:
        check_rule(rule_index)


def test_resolves_overlaps_by_containment_then_priority():
    inner = Match(2, 4, priority=9, rule=0)
    outer = Match(1, 5, priority=1, rule=5)
    higher_priority = Match(4, 8, 2, 3)
    later_rule = Match(4, 8, 2, 4)
    disjoint = Match(8, 9, 1, 7)
    assert resolve_overlaps([inner, outer]) == {outer}
    assert resolve_overlaps([disjoint, later_rule, higher_priority, outer]) == {
        higher_priority,
        disjoint,
    }


def test_base_phrase_positions_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [*PHRASES, "CC-BY-NC", "cc", "sa", "é", "not licensed", ".0", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice(" -").join(rng.choices(fragments, k=12)) for _ in range(100)),
    ]
    texts += [generate_text(50_000, 0) + " cc by nc" * 20_000] * 2
    docs_df = add_conflicting_columns(
        documents(spark, texts), ["score", "labels", "fields"]
    )
    for row in scan_licenses(docs_df).collect():
        actual = (
            row.n_words,
            row.n_base,
            row.first_word,
            row.last_word,
            ",".join(row.base_labels),
        )
        assert actual == compute_expected_base_metrics(row.text)
        assert set(row.base_labels) <= set(row.labels) and row.fields == "mine"
    assert scan_licenses(documents(spark, [])).count() == 0


def test_job_scans_all_documents(spark, small_source):
    expected = [
        (doc.doc_id, *compute_expected_base_metrics(doc.text))
        for doc in load(small_source, "documents").itertuples()
    ]
    assert sorted(
        row[:6] for row in jobs.document_licenses(spark, small_source).collect()
    ) == sorted(expected)
