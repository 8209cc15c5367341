"""Tests for boilerplate removal, using examples and exact distinct site counts."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, format_string, hll_sketch_estimate, lit

from paylens.llm import jobs, jobs_sql
from paylens.llm.line_dedup import (
    hash_lines,
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
    find_frequent_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.tables import assert_same_rows


@pytest.mark.parametrize("large", [False, True])
def test_removes_lines_by_distinct_site_count_not_frequency(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    cases = [
        (
            "a",
            "We use cookies\nfirst article\n\nYes.\nWe use cookies",
            "first article\n\nYes.",
            2,
        ),
        (
            "b",
            "  We use cookies\r\nother text\nYes.\non two sites only",
            "other text\nYes.\non two sites only",
            1,
        ),
        (None, "We use cookies", "", 1),
        (None, "on two sites only\n\nYes.", "on two sites only\n\nYes.", 0),
        *[("c", "one site's own motto\nYes.", "one site's own motto\nYes.", 0)] * 40,
        *(("d", text, text, 0) for text in EDGE_CASE_TEXTS),
    ]
    sites, texts, *expected = zip(*cases)
    docs_df = add_conflicting_columns(
        documents(spark, texts, source=sites),
        ["line", "unwanted", "text_key", "n_removed"],
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines"]
    actual = cleaned_df.orderBy("doc_id").collect()
    assert [(row.text, row.n_removed) for row in actual] == list(zip(*expected))
    assert [row.n_lines for row in actual] == [
        0 if text is None else text.count("\n") + 1 for text in texts
    ]
    assert {row.unwanted for row in actual} == {"mine"}


@pytest.mark.parametrize("large", [False, True])
def test_short_lines_use_higher_site_threshold(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # Synthetic pages: "Share" appears on 15 sites, "Yes." on 14 and a blank line on all 20.
    expected = [f"article number {i}\n" + "\nYes." * (i < 14) for i in range(20)]
    texts = [text + "\n Share" * (i < 15) for i, text in enumerate(expected)]
    cleaned_df = remove_boilerplate(
        documents(spark, texts, source=[f"site {i}" for i in range(20)])
    )
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_articles_lose_only_lines_shared_with_other_texts(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    expected = ["a much copied article\nEnd."] * 20 + [
        f"article number {i}" for i in range(9)
    ]
    texts = [f"{text}\nWe use cookies" for text in expected]
    sites = [f"site {i}" for i in range(29)]
    cleaned_df = remove_boilerplate(documents(spark, texts, source=sites))
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == expected


def test_avoids_document_shuffle_when_many_contain_boilerplate(spark, monkeypatch):
    monkeypatch.setattr("paylens.operators.lookup.BROADCAST_BYTES", 1000)
    text_col = format_string("article number %d\nWe use cookies", "id")
    cleaned_df = remove_boilerplate(
        spark.range(5000).withColumns({"source": col("id") % 50, "text": text_col})
    )
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert (
        cleaned_df.filter(
            col("text") == format_string("article number %d", "id")
        ).count()
        == 5000
    )


def test_texts_without_boilerplate_are_unchanged(spark):
    actual = (
        remove_boilerplate(documents(spark, EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_removed) for row in actual] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [5, *range(290, 311), 3000]
    docs_df = spark.range(3000).select(
        col("id").alias("source"), explode(lit(site_counts)).alias("spread")
    )
    text_col = format_string("seen on %d sites", "spread")
    lines_df = hash_lines(
        docs_df.filter("source < spread").withColumn("text", text_col)
    )
    actual = find_frequent_lines(
        lines_df.union(lines_df), min_sites=300, sketch_bits=6
    ).collect()
    assert sorted(row.sites for row in actual if row.is_exact) == list(range(300, 311))
    assert [row.sites for row in actual if not row.is_exact] == [
        pytest.approx(3000, rel=0.4)
    ]


def test_merges_sketches_from_separate_crawls(spark):
    crawl_dfs = [
        documents(spark, ["the same line"] * 4, source=list(sites))
        for sites in ("abcd", "cdef")
    ]
    merged_df = merge_sketches(
        build_site_sketches(hash_lines(crawl_df)) for crawl_df in crawl_dfs
    )
    assert merged_df.select(hll_sketch_estimate("sketch")).collect() == [(6,)]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(jobs_sql.DOCUMENTS_WITHOUT_BOILERPLATE))
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(jobs.documents_without_boilerplate(spark, source), expected)
