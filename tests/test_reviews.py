"""Test jobs that use the scored table against in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest

from paylens.plans import equity_sql, loading_sql, reviews
from paylens.plans.studies import NUMERIC_FEATURES_1_5
from tests.tables import load, read_metrics, run_sql


def load_scored_table(source_dir: str) -> pd.DataFrame:
    scored = run_sql(source_dir, equity_sql.PEER_LABELS_1_5).to_pandas()
    numeric_features = load(source_dir, "staff_1_5")[
        ["employee", *NUMERIC_FEATURES_1_5]
    ].drop(columns="annual_salary")
    return scored.merge(numeric_features).set_index("employee").sort_index()


def test_classifier_trains_on_labels_recomputed_after_load(spark, any_source, tmp_path):
    loaded = run_sql(any_source, loading_sql.LOADED_1_5).to_pandas()
    loaded.to_parquet(tmp_path / "staff_1_5.parquet")
    scored = load_scored_table(tmp_path)
    points = scored[
        [*NUMERIC_FEATURES_1_5, *scored.filter(like="norm_salary"), "quasi_predicted"]
    ].dropna()
    train = points[points.index % 4 != 0]
    train_labels = scored.pay_label[train.index].to_numpy()
    train_points = train.to_numpy()
    distances = (
        np.linalg.norm(train_points - point, axis=1).round(6) for point in points.values
    )
    neighbour_labels = [
        train_labels[query_distances.argsort(kind="stable")[:3]]
        for query_distances in distances
    ]
    expected = pd.Series(
        [max(sorted(votes), key=list(votes).count) for votes in neighbour_labels],
        points.index,
    )

    actual = reviews.load_score_classify_1_5(
        spark, any_source, tmp_path / "out"
    ).toPandas()
    actual = actual.set_index("employee").sort_index()
    assert list(actual) == [
        "load_action",
        "gender",
        "quasi_predicted",
        "pay_label",
        "is_test",
        "predicted_label",
    ]
    assert actual.pay_label.equals(
        scored.pay_label
    ) and actual.predicted_label.dropna().equals(expected)
    assert actual.load_action.equals(
        loaded.set_index("employee").load_action[actual.index]
    )
    assert actual.is_test.dropna().tolist() == (points.index % 4 == 0).tolist()
    accuracy = (
        (expected == scored.pay_label[points.index])
        .groupby(points.index % 4 == 0)
        .mean()
    )
    assert read_metrics(tmp_path / "out", "accuracy") == pytest.approx(
        {"train": accuracy[False], "test": accuracy[True]}
    )
    assert pd.read_parquet(tmp_path / "out" / "confusion").employees.sum() == len(
        points
    ) - len(train)


def test_scored_table_is_clustered_and_projected_with_pca(spark, any_source, tmp_path):
    features = (
        load_scored_table(any_source).drop(columns=["gender", "pay_label"]).dropna()
    )
    points = ((features - features.mean()) / features.std()).fillna(0)
    actual = (
        reviews.score_and_cluster_1_5(spark, any_source, tmp_path)
        .toPandas()
        .set_index("employee")
        .sort_index()
    )
    assert points.shape == (len(actual), 21)
    for name, component in zip(
        ["pc_1", "pc_2"], np.linalg.svd(points, full_matrices=False).Vh
    ):
        np.testing.assert_allclose(
            actual[name],
            points @ component * np.sign(component[np.abs(component).argmax()]),
            atol=1e-7,
        )

    centres = points.groupby(actual.cluster_no).mean()
    offsets = points - centres.values[actual.cluster_no]
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(offsets, axis=1), atol=1e-7
    )
    assert centres.quasi_predicted[0] < centres.quasi_predicted[1]
    baseline_offsets = points - points.groupby(points.quasi_predicted > 0).transform(
        "mean"
    )
    assert np.square(actual.distance).sum() <= np.square(baseline_offsets.values).sum()
    assert read_metrics(tmp_path, "centres")["1"] == pytest.approx(
        centres.loc[1].to_dict()
    )
