"""Tests for language mixture estimates against a grid search, and for predictions on held-out texts."""

import numpy as np
import pytest

from paylens.llm import jobs
from paylens.llm.language_id import (
    estimate_proportions,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load


@pytest.fixture(scope="module")
def profiles(spark):
    languages = ["aa"] * 30 + ["bb"] * 6 + ["cc"] * 2
    texts = [
        generate_text(300, seed, language) for seed, language in enumerate(languages)
    ]
    docs_df = documents(
        spark, [*texts, None, "123", "unlabelled"], lang=[*languages, "x", "y", None]
    )
    return fit_language_profiles(docs_df)


def test_estimated_proportions_maximize_likelihood():
    log_probs = np.log(np.random.default_rng(0).dirichlet([0.3, 0.6, 0.5], 500))
    spans = np.array([300, 200])
    proportions, log_likelihoods = estimate_proportions(
        log_probs, spans, np.array([[True, True, False], [False, True, True]])
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.exp(log_probs[:300, :2]) @ [grid, 1 - grid]).sum(
        axis=0
    )
    best_proportion = grid[grid_log_likelihoods.argmax()]
    assert proportions[0].tolist() == pytest.approx(
        [best_proportion, 1 - best_proportion, 0], abs=0.01
    )
    assert (
        log_likelihoods[:300].sum()
        == pytest.approx(grid_log_likelihoods.max(), abs=0.01)
        and proportions[1, 0] == 0
    )


def test_recovers_proportions_for_mixed_and_monolingual_texts(spark, profiles):
    word_counts = [
        {"aa": 200},
        {"cc": 8},
        {"bb": 150, "aa": 50},
        {"cc": 200, "bb": 120, "aa": 60},
    ]
    word_counts += [{"aa": 30_000, "cc": 40}]
    doc_segments = [
        {
            language: generate_text(size, 777, language)
            for language, size in counts.items()
        }
        for counts in word_counts
    ]
    docs_df = documents(
        spark, [" ".join(segments.values()) for segments in doc_segments]
    )
    for row, segments in zip(
        identify_languages(docs_df, profiles).orderBy("doc_id").collect(), doc_segments
    ):
        assert [component.lang for component in row.mixture] == list(
            segments
        ) and row.lang_pred == next(iter(segments))
        expected_shares = [
            len(text.encode()) / len(row.text.encode()) for text in segments.values()
        ]
        assert [component.share for component in row.mixture] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert row.score == pytest.approx(expected_shares[0], abs=0.03)


def test_single_foreign_word_does_not_add_language_to_mixture(spark, profiles):
    docs_df = documents(
        spark,
        [
            f"{generate_text(100, 1)} {generate_text(1, 1, 'bb')} {generate_text(100, 2)}"
        ],
    )
    assert identify_languages(docs_df, profiles).first().mixture == [("aa", 1.0)]


def test_edge_case_predictions_are_valid_and_independent_of_row_position(
    spark, profiles
):
    assert profiles.languages == list(SYLLABLES)
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), ["score", "fields"]
    ).coalesce(1)
    actual = [
        row[-3:] + (row.score,)
        for row in identify_languages(docs_df, profiles).collect()
    ]
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    for text, (extra, language, mixture, score) in zip(EDGE_CASE_TEXTS, actual):
        has_letter = any(char.isalpha() for char in text or "")
        assert (language != "und", bool(mixture), 0 < score <= 1, extra) == (
            has_letter,
            has_letter,
            has_letter,
            "mine",
        )
    assert actual[6][-1] < 0.5


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert identify_languages(documents(spark, ["some text"]), empty_profiles).first()[
        -3:
    ] == ("und", 0.0, [])
    assert identify_languages(documents(spark, []), empty_profiles).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, source):
    predictions = (
        jobs.document_languages(spark, source)
        .toPandas()
        .merge(load(source, "documents"), how="right")
    )
    assert predictions.held_out.mean() == pytest.approx(0.2, abs=0.05)
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
