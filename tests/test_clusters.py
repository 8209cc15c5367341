"""Test the clustering jobs against brute-force, in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest

from paylens.models.cells import METRICS
from paylens.models.components import connected_components
from paylens.models.mixture import classify_with_mixtures
from paylens.models.single_linkage import split_at_largest_gap
from paylens.plans import clusters
from paylens.plans.studies import NUMERIC_FEATURES_1_5
from paylens.runtime import checkpoint
from tests.tables import load, read_metrics


def figures(folder: str, standardised: bool = False) -> np.ndarray:
    df = (
        load(folder, "staff_1_5")
        .sort_values("employee")[list(NUMERIC_FEATURES_1_5)]
        .dropna()
    )
    return ((df - df.mean()) / df.std() if standardised else df).to_numpy()


def compute_exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        intra = distance_sums[label] / max(sizes[label] - 1, 1)
        inter = np.delete(distance_sums / sizes, label).min()
        scores.append((inter - intra) / max(intra, inter) if sizes[label] > 1 else 0)
    return np.array(scores)


def compute_exact_top_split(
    points: np.ndarray, norm_order: int
) -> tuple[np.ndarray, float]:
    """Return the labels and gap of the top single-linkage split.

    Uses Prim's algorithm, which visits the points of each cluster below the largest gap consecutively.
    """
    tree_distances = np.full(len(points), np.inf)
    order = [0]
    edge_lengths = [0.0]
    while len(order) < len(points):
        tree_distances = np.minimum(
            tree_distances,
            np.linalg.norm(points - points[order[-1]], norm_order, axis=1),
        )
        tree_distances[order[-1]] = np.nan
        order.append(np.nanargmin(tree_distances))
        edge_lengths.append(tree_distances[order[-1]])
    labels = np.cumsum(np.round(edge_lengths, 9) == round(max(edge_lengths), 9))[
        np.argsort(order)
    ]
    return (labels != labels[np.bincount(labels)[labels].argmax()]).astype(int), max(
        edge_lengths
    )


def create_points_dataframe(spark, points: np.ndarray):
    return spark.createDataFrame(
        pd.DataFrame({"id": range(len(points)), "point": list(points.astype(float))})
    )


def test_kmeans_elbow_converges_with_exact_counts_and_sse(spark, any_source):
    points = figures(any_source)
    actual = (
        clusters.kmeans_elbow(spark, any_source).toPandas().sort_values("cluster_no")
    )
    total_sse = actual.groupby("k").total_sse.max()
    assert total_sse.index.tolist() == list(range(1, 20))
    assert all(total_sse[2 * k] < total_sse[k] for k in range(1, 10))
    np.testing.assert_allclose(actual[actual.k == 1].centre.item(), points.mean(axis=0))
    for k, clustering in actual.groupby("k"):
        centres = np.stack(clustering.centre)
        squared_distances = np.sum((points[:, None] - centres) ** 2, axis=2)
        nearest = squared_distances.argmin(axis=1)
        assert (np.diff(centres[:, 1]) >= 0).all()
        assert clustering.employees.tolist() == np.bincount(nearest).tolist()
        np.testing.assert_allclose(
            clustering.sse,
            np.bincount(nearest, squared_distances.min(axis=1)),
            atol=1e-6,
        )
        next_sse = sum(
            points[nearest == label].var(axis=0).sum() * np.sum(nearest == label)
            for label in range(k)
        )
        assert next_sse > 0.99 * total_sse[k]


def test_two_cluster_sse_is_no_worse_than_split_at_mean_pay(
    spark, any_source, tmp_path
):
    points = pd.DataFrame(figures(any_source, standardised=True))
    actual = (
        clusters.kmeans_two_clusters(spark, any_source, tmp_path)
        .toPandas()
        .sort_values("employee")
    )
    centres = points.groupby(actual.cluster_no.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centres, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(points)), actual.cluster_no]
    )
    assert (
        centres[0, 1]
        < centres[1, 1]
        == pytest.approx(read_metrics(tmp_path, "centres")["1"]["annual_salary"])
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster_no) > 0.995
    baseline_residuals = points - points.groupby(points[1] > 0).transform("mean")
    assert np.sum(actual.distance**2) <= np.sum(baseline_residuals.to_numpy() ** 2)


def test_silhouettes_are_close_to_exact(spark, any_source):
    actual = (
        clusters.cluster_silhouette(spark, any_source)
        .toPandas()
        .sort_values("employee")
    )
    expected = compute_exact_silhouettes(
        figures(any_source), actual.cluster_no.to_numpy()
    )
    np.testing.assert_allclose(actual.silhouette, expected, atol=0.01)
    np.testing.assert_allclose(actual.mean_silhouette, expected.mean(), atol=0.002)


def test_single_linkage_split_is_exact(spark, any_source):
    actual = (
        clusters.single_linkage_split(spark, any_source)
        .toPandas()
        .sort_values("employee")
    )
    for name, metric in METRICS.items():
        expected_labels, expected_gap = compute_exact_top_split(
            figures(any_source, standardised=True), metric.power
        )
        assert (
            actual[actual.metric == name].cluster_no.tolist()
            == expected_labels.tolist()
        )
        np.testing.assert_allclose(actual[actual.metric == name].gap, expected_gap)


def make_blobs() -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = np.repeat(
        rng.uniform(0, 100, (9, 3)), [150, 120, 90, 40, 30, 20, 12, 2, 1], axis=0
    )
    return centres + rng.random(centres.shape)


@pytest.mark.parametrize(
    "points",
    [
        make_blobs(),
        np.indices((7, 7)).reshape(2, -1).T[[*range(49), 30]],
        np.array([[0], [1], [3], [4], [6], [7], [7]]),
    ],
    ids=["far blobs", "grid of ties", "tied gaps"],
)
def test_top_split_handles_distant_blobs_and_ties(spark, as_if_large, points):
    actual = (
        split_at_largest_gap(
            create_points_dataframe(spark, points), METRICS["euclidean"]
        )
        .toPandas()
        .sort_values("id")
    )
    expected_labels, expected_gap = compute_exact_top_split(points, 2)
    assert actual.cluster_no.tolist() == expected_labels.tolist()
    np.testing.assert_allclose(actual.gap, expected_gap)


def test_points_are_never_auto_broadcast(spark, monkeypatch, capsys):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(
        "paylens.models.single_linkage.checkpoint", explain_and_checkpoint
    )
    split_at_largest_gap(
        create_points_dataframe(spark, np.array([[0], [1], [5]])), METRICS["euclidean"]
    )
    plans = capsys.readouterr().out
    assert "SortMergeJoin [id#" in plans and "BroadcastHashJoin [id#" not in plans


def test_one_distinct_point_is_not_split(spark):
    actual = split_at_largest_gap(
        create_points_dataframe(spark, np.ones((5, 2))), METRICS["manhattan"]
    )
    assert actual.select("cluster_no", "gap").collect() == [(0, 0.0)] * 5


def test_connected_components_of_long_chains_across_blocks(spark, as_if_large):
    edges = spark.range(997).selectExpr("id AS source", "id + 3 AS target")
    actual = connected_components(edges).toPandas()
    assert sorted(actual.node) == list(range(1000))
    assert actual.root.nunique() == 3 and (actual.root % 3 == actual.node % 3).all()


def test_connected_components_of_star_graph_and_disjoint_pairs(spark, as_if_large):
    star_edges = spark.range(1, 600).selectExpr("0L AS source", "id AS target")
    pair_edges = spark.range(1000, 1600, 2).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    actual = connected_components(
        star_edges.union(pair_edges).union(pair_edges)
    ).toPandas()
    components = sorted(
        sorted(component.node) for _, component in actual.groupby("root")
    )
    assert components == [
        list(range(600)),
        *([node, node + 1] for node in range(1000, 1600, 2)),
    ]


def test_bisecting_cut_metrics_match_written_clusters(spark, any_source, tmp_path):
    points = figures(any_source, True)
    actual = clusters.bisecting_tree_cuts(spark, any_source, tmp_path, 5).toPandas()
    labels = (
        pd.read_parquet(tmp_path / "two_groups")
        .sort_values("employee")
        .cluster_no.to_numpy()
    )
    two_clusters = actual[actual.k == 2].sort_values("cluster_no")
    assert actual.groupby("k").employees.agg(["size", "sum"]).values.tolist() == [
        [k, len(points)] for k in range(2, 6)
    ]
    assert two_clusters.employees.tolist() == np.bincount(labels).tolist()
    expected_sse = [
        points[labels == label].var(axis=0).sum() * np.sum(labels == label)
        for label in (0, 1)
    ]
    np.testing.assert_allclose(two_clusters.sse, expected_sse, atol=1e-6)
    assert actual.groupby("k").total_sse.max().is_monotonic_decreasing
    assert set(actual[actual.is_best].silhouette) == {actual.silhouette.max()}


def test_mixture_discriminant_beats_majority_class_baseline(
    spark, any_source, tmp_path
):
    actual = clusters.mixture_discriminant(spark, any_source, tmp_path).toPandas()
    assert (actual.employee % 5 == 0).all()
    assert (
        actual.pay_label == actual.predicted_label
    ).mean() > actual.pay_label.value_counts(normalize=True).max()
    assert (
        actual.posterior.between(1 / 13, 1).all()
        and actual.components.between(1, 5).all()
    )
    assert pd.read_parquet(tmp_path / "confusion").employees.sum() == len(actual)


def test_mixtures_recover_component_counts_from_synthetic_data(spark):
    x = np.repeat([-20, 0, 20, 10], 600) + np.random.default_rng(0).normal(size=2400)
    pdf = pd.DataFrame(
        {
            "employee": range(2400),
            "x": x,
            "flat": 1.0,
            "label": ["three"] * 1800 + ["one"] * 600,
        }
    )
    df = spark.createDataFrame(pdf)
    actual = classify_with_mixtures(df, df, ["x", "flat"]).toPandas()
    assert (actual.predicted == actual.label).all()
    assert actual.groupby("label").components.max().to_dict() == {"one": 1, "three": 3}
