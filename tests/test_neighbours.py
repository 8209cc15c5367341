"""Test the nearest-neighbour join against a brute-force search."""

import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from paylens.models.blocks import to_list_array
from paylens.models.cells import Metric
from paylens.models.neighbours import (
    NeighbourIndex,
    SearchConfig,
    _search_cell,
    limit_duplicate_points,
)
from paylens.models.role_neighbours import (
    find_candidates,
    build_role_index,
    find_neighbours_by_role,
)
from paylens.models.voting import classify
from paylens.plans import neighbours
from paylens.plans.studies import NUMERIC_FEATURES_1_5
from tests.tables import load


def table(points: np.ndarray, **columns) -> pd.DataFrame:
    ids = np.random.default_rng(0).permutation(len(points)) + 2**60
    return pd.DataFrame({"id": ids, "point": list(points.astype(float)), **columns})


def search_neighbour_ids(
    spark, points: pd.DataFrame, queries: pd.DataFrame, config: SearchConfig
) -> dict[int, list[int]]:
    result_df = NeighbourIndex.build(spark.createDataFrame(points), config).nearest(
        spark.createDataFrame(queries)
    )
    return {
        row.id: [neighbour.id for neighbour in row.neighbours]
        for row in result_df.collect()
    }


def get_exact_neighbour_ids(distances: np.ndarray, ids: pd.Series, k: int) -> list[int]:
    return [
        point_id
        for distance, point_id in sorted(zip(distances.round(6), ids))[:k]
        if distance < np.inf
    ]


@pytest.mark.parametrize("power", [1, 2])
def test_search_handles_ties_duplicates_and_distant_queries(spark, as_if_large, power):
    rng = np.random.default_rng(1)
    point_coords = np.vstack([rng.integers(0, 9, (600, 3)), np.full((300, 3), 4)])
    query_coords = np.vstack(
        [
            rng.integers(-2, 11, (200, 3)),
            np.full((150, 3), 4),
            rng.normal(1e4, 1, (80, 3)),
        ]
    )
    points = table(point_coords)
    queries = table(query_coords)
    expected = {
        query_id: get_exact_neighbour_ids(
            np.linalg.norm(point_coords - point, power, axis=1), points.id, 7
        )
        for query_id, point in zip(queries.id, query_coords)
    }
    assert (
        search_neighbour_ids(spark, points, queries, SearchConfig(7, Metric(power)))
        == expected
    )


def test_search_excludes_points_with_same_tag(spark, as_if_large):
    coords = np.random.default_rng(2).random((500, 2))
    tags = (coords[:, 0] * 3).astype(int)
    points = table(coords, tag=tags)
    expected = {
        query_id: get_exact_neighbour_ids(
            np.where(tags == tag, np.inf, np.linalg.norm(coords - point, axis=1)),
            points.id,
            3,
        )
        for query_id, point, tag in zip(points.id, coords, tags)
    }
    assert search_neighbour_ids(spark, points, points, SearchConfig(3)) == expected


def measure_search_peak_memory_mb(
    k: int, query_coords: np.ndarray, point_coords: np.ndarray
) -> float:
    """Return the peak memory, in MiB, allocated while searching one cell."""

    def to_arrow_table(coords: np.ndarray, tag: int) -> pa.Table:
        constants = {"tag": tag, "reach": np.inf, "label": "x"}
        columns = {
            "id": np.arange(len(coords)),
            "point": to_list_array(coords.ravel(), np.full(*coords.shape)),
        }
        return pa.table(
            columns
            | {name: np.full(len(coords), value) for name, value in constants.items()}
        )

    queries = to_arrow_table(query_coords, 0)
    points = to_arrow_table(point_coords, 1)
    tracemalloc.start()
    try:
        _search_cell(SearchConfig(k), queries, points)
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_memory_is_bounded_for_many_queries_on_one_leaf():
    rng = np.random.default_rng(4)
    assert (
        measure_search_peak_memory_mb(3, rng.random((16_000, 2)), rng.random((96, 2)))
        < 20
    )


def test_coordinates_are_not_copied_for_every_neighbour():
    rng = np.random.default_rng(5)
    assert (
        measure_search_peak_memory_mb(
            24, rng.random((10_000, 18)), rng.random((30, 18))
        )
        < 30
    )


def test_memory_per_additional_query_is_close_to_result_size():
    rng = np.random.default_rng(6)
    small_peak_mb, large_peak_mb = (
        measure_search_peak_memory_mb(10, rng.random((size, 9)), rng.random((50, 9)))
        for size in (5_000, 15_000)
    )
    assert (large_peak_mb - small_peak_mb) * 2**20 / 10_000 < 10 * 80


def test_category_code_distances_match_one_hot_encoding(spark, as_if_large):
    encoded = np.random.default_rng(3).integers(0, [8, 4, 30], (700, 3))
    one_hot = np.hstack(
        [encoded[:, :1], np.eye(4)[encoded[:, 1], 1:], np.eye(30)[encoded[:, 2], 1:]]
    )
    points = table(encoded)
    expected = {
        query_id: get_exact_neighbour_ids(
            np.linalg.norm(one_hot - point, axis=1), points.id, 10
        )
        for query_id, point in zip(points.id, one_hot)
    }
    df = spark.createDataFrame(points.assign(label="x"))
    actual = find_neighbours_by_role(df, df, columns=2, k=10).collect()
    assert {
        row.id: [neighbour.id for neighbour in row.neighbours] for row in actual
    } == expected


def test_candidates_per_role_query_stay_bounded_as_team_count_grows(spark, capsys):
    def count_candidates_per_query(scale_factor: int) -> float:
        point_expr = f"array(pmod(hash(id), 40), pmod(hash(id, 1), 4), pmod(hash(id, 2), {20 * scale_factor}))"
        df = spark.range(600 * scale_factor).selectExpr(
            "id", f"cast({point_expr} AS array<double>) AS point", "'x' AS label"
        )
        build_role_index(df, [col("point")[1]], 5).explain()
        return find_candidates(df, df, columns=2, k=5).count() / df.count()

    assert (
        count_candidates_per_query(16)
        <= 1.1 * count_candidates_per_query(1)
        <= 1.1 * 9 * 5
    )
    # All rows may share one key combination, so the group limit must apply before the shuffle.
    assert re.search(r"WindowGroupLimit .*Partial", capsys.readouterr().out)


def test_duplicate_points_are_limited_before_shuffle(spark, capsys):
    limit_duplicate_points(
        spark.range(9).selectExpr("id", "array(id / 5) AS point", "id % 2 AS tag"), 3
    ).explain()
    assert re.search(r"WindowGroupLimit .*Partial", capsys.readouterr().out)


def test_classify_handles_ties_and_fewer_than_k_neighbours(spark):
    train_df = spark.createDataFrame(
        table(np.array([[1], [2], [3]]), label=["b", "a", "b"])
    )
    queries_df = spark.createDataFrame(table(np.array([[0]])))
    votes_df = classify(train_df, queries_df, [1, 2, 3, 9]).select(
        "k", "predicted", "vote_share"
    )
    assert sorted(votes_df.collect()) == [
        (1, "b", 1.0),
        (2, "a", 0.5),
        (3, "b", 2 / 3),
        (9, "b", 2 / 3),
    ]


def test_empty_training_set_produces_no_predictions(spark, small_source, tmp_path):
    staff = load(small_source, "staff_1_5")
    staff[staff.employee % 5 == 0].to_parquet(
        tmp_path / "staff_1_5.parquet", index=False
    )
    assert neighbours.knn_pay_label(spark, tmp_path).count() == 0


def test_approximate_neighbours_have_high_recall(spark, any_source, as_if_large):
    staff = (
        load(any_source, "staff_1_5")
        .set_index("employee")[list(NUMERIC_FEATURES_1_5)]
        .dropna()
    )
    points = staff.to_numpy()
    kth_distances = pd.Series(
        [
            np.partition(np.linalg.norm(points - point, axis=1), 10)[10]
            for point in points
        ],
        staff.index,
    )
    actual = neighbours.approx_nearest_neighbours(spark, any_source).toPandas()
    offsets = (
        staff.loc[actual.employee].to_numpy() - staff.loc[actual.neighbour].to_numpy()
    )
    np.testing.assert_allclose(actual.distance, np.linalg.norm(offsets, axis=1))
    assert actual.groupby("employee").neighbour.nunique().to_dict() == dict.fromkeys(
        staff.index, 10
    )
    assert (actual.employee != actual.neighbour).all()
    assert (
        np.mean(
            actual.distance.to_numpy()
            <= kth_distances[actual.employee].to_numpy() + 1e-6
        )
        > 0.95
    )
    sorted_neighbours = actual.round(6).sort_values(
        ["employee", "distance", "neighbour"]
    )
    assert sorted_neighbours.neighbour_no.tolist() == list(range(1, 11)) * len(staff)
