"""Test the pipeline end to end on a corpus with injected defects, and each stage on edge-case rows."""

import pytest

import corpus_pipeline
from paylens.runtime import materialise_as_parquet
from paylens.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import plain_ids
from tests.test_execution import inject_first_attempt_failure

ITEM = generate_text(20, 500)
NOTICE = generate_text(6, 501)
INTERNAL_COLUMN_NAMES = [
    "doc",
    "rest",
    "row",
    "score",
    "lang_pred",
    "n_removed",
    "fingerprint",
    "row_key",
    "contaminated",
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(spark, folder):
    languages = [*SYLLABLES] * 10
    clean_texts = [
        generate_text(900, seed, language) for seed, language in enumerate(languages)
    ]
    texts = [
        f"{NOTICE}\n{text}" if index < 12 else text
        for index, text in enumerate(clean_texts)
    ]
    texts += [
        "12345",
        "漢字かな交じり文",
        NOTICE,
        clean_texts[0],
        clean_texts[3] + " more",
        f"{generate_text(50, 600)} {ITEM}",
    ]
    texts += [f"{generate_text(900, 601)} {ITEM}."]
    labels = [*languages, *[None] * 7]
    sites = [f"site {index}" for index in range(len(texts))]
    documents(spark, texts, lang=labels, source=sites).write.parquet(
        f"{folder}/documents.parquet"
    )

    segments = corpus_pipeline.run(spark, folder).toPandas().sort_values("start")
    expected = dict(enumerate(clean_texts)) | {36: f"{generate_text(900, 601)} ."}
    actual = segments.groupby("doc_id").token_ids.agg(b"".join).to_dict()
    assert actual == {doc_id: plain_ids(text) for doc_id, text in expected.items()}


@pytest.mark.parametrize("edited", [False, True])
def test_deduplication_across_sources_keeps_one_intact_article(spark, folder, edited):
    article = "\n".join(generate_text(400, seed) for seed in range(5))
    texts = [
        article,
        *(
            f"{article} {generate_text(1, seed)}" if edited else article
            for seed in range(19)
        ),
    ]
    sites = [f"site {index}" for index in range(20)]
    documents(spark, texts, source=sites).write.parquet(f"{folder}/documents.parquet")

    segments = corpus_pipeline.run(spark, folder).toPandas().sort_values("start")
    assert segments.groupby("doc_id").token_ids.agg(b"".join).to_dict() == {
        0: plain_ids(article)
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_task_retries_and_empty_input(
    spark, folder, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50, 1),
        generate_text(50, 1),
        generate_text(50, 2),
    ]
    columns = {
        "doc_id": [*range(len(EDGE_CASE_TEXTS)), 90, 90, None],
        "source": [None] * len(texts),
    }
    docs = add_conflicting_columns(
        documents(spark, texts, **columns), INTERNAL_COLUMN_NAMES
    )
    result = materialise_as_parquet(
        stage(spark, inject_first_attempt_failure(docs), folder), name
    )
    assert {90, None} <= {row.doc_id for row in result.collect()}
    if name != "packing":
        assert result.dtypes == docs.dtypes and result.exceptAll(docs).count() == 0
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    docs = documents(spark, ["some text", "123", None], lang=[None] * 3)
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    ] == [0]
