"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from paylens.llm import bk_trees, jobs
from paylens.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from paylens.models.components import find_component_roots
from paylens.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    AT_WHITE_SPACE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.tables import load


def plain_fingerprint(text: str | None) -> int:
    words = split_words(text, AT_WHITE_SPACE)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(fingerprints: list[int]) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 4
    labels = np.arange(len(values))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_clustered_fingerprints(
    size: int, n_clusters: int, n_bit_flips: int
) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = np.bitwise_or.reduce(
        np.left_shift(1, rng.integers(0, 64, (size, n_bit_flips))), axis=1
    )
    return rng.permutation(
        np.unique(rng.choice(rng.integers(-(2**63), 2**63, n_clusters), size) ^ noise)
    )


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bk_tree_radius_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr("paylens.llm.bk_trees.VISITS_AT_ONCE", 1000)
    nodes = generate_clustered_fingerprints(500, 4, 3)
    sizes = np.array([1, 200, len(nodes) - 201])
    node_tree_ids = np.repeat(range(3), sizes)
    query_tree_ids = np.arange(len(nodes)) % 3
    batches = bk_trees.search(
        nodes, bk_trees.grow(nodes, sizes), sizes, nodes, query_tree_ids, radius
    )
    expected = (bk_trees.hamming_distance(nodes[:, None], nodes) <= radius) & (
        query_tree_ids[:, None] == node_tree_ids
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(expected))
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**9, 10**12])
def test_near_duplicates_share_a_bucket_at_every_corpus_size(count):
    masks = np.array(build_bucket_masks(count, 4))
    differences = np.bitwise_or.reduce(
        np.left_shift(1, np.random.default_rng(0).integers(0, 64, (5000, 4))), axis=1
    )
    assert (differences[:, None] & masks == 0).any(axis=1).all() and len(masks) <= 70


@pytest.mark.parametrize("large", [False, True])
def test_skewed_buckets_preserve_connected_components(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    fingerprints = np.sort(generate_clustered_fingerprints(900, 2, 4))
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )
    edges = np.searchsorted(
        fingerprints,
        find_near_duplicate_edges(fingerprints_df, 4, shard_size=40)
        .toPandas()
        .to_numpy(),
    )
    expected = compute_expected_components(fingerprints.view(np.uint64))
    assert (
        find_component_roots(len(fingerprints), *edges.T).tolist() == expected
        and len(set(expected)) >= 2
    )


def test_grouping_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(900, 1),
        generate_text(900, 1).upper() + " more",
        generate_text(900, 2),
    ]
    docs = add_conflicting_columns(documents(spark, texts), ["fingerprint", "id"])
    actual = find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    fingerprints = list(map(plain_fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert [row.component_id for row in actual] == compute_expected_components(
        fingerprints
    )
    assert actual[-2].component_id == actual[-3].doc_id


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(900, seed) for seed in range(3))
    texts = [text_a, text_a + " more", text_a, text_b, text_b, text_c, text_c, None, ""]
    ids = [None, 5, 9, 3, 3, None, None, 8, 7]
    docs = add_conflicting_columns(
        documents(spark, texts, doc_id=ids), ["row_key", "rank", "root"]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row.doc_id, row.text, row.row_key)
        for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (None, text_c, "mine"),
        (3, text_b, "mine"),
        (5, text_a + " more", "mine"),
        (7, "", "mine"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_near_duplicate_job_matches_brute_force(spark, small_source):
    docs = load(small_source, "documents").sort_values("doc_id")
    fingerprints = list(map(plain_fingerprint, docs.text))
    actual = jobs.document_near_duplicates(spark, small_source)
    expected = zip(
        docs.doc_id,
        (f"{value:016x}" for value in fingerprints),
        docs.doc_id.to_numpy()[compute_expected_components(fingerprints)],
    )
    assert sorted(actual.collect()) == list(expected)
