"""Test the random forest jobs against simple baselines on held-out rows."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from paylens.plans import forests
from paylens.plans.studies import NUMERIC_FEATURES_1_5
from tests.tables import load, r_squared, read_metrics


def assert_statuses_match(scored: pd.DataFrame) -> None:
    shortfall = scored.predicted - scored.actual
    margin = 0.1 * scored.actual
    assert (
        scored.status
        == np.select(
            [shortfall > margin, shortfall < -margin], ["under", "over"], "fair"
        )
    ).all()


def assert_against_group_means(
    train: pd.DataFrame, test: pd.DataFrame, group_col: str
) -> None:
    baseline = (
        test[group_col]
        .map(train.groupby(group_col).actual.mean())
        .fillna(train.actual.mean())
    )
    assert (
        r_squared(test.actual, test.predicted)
        >= r_squared(test.actual, baseline) - 0.05
    )
    assert test.predicted.between(train.actual.min(), train.actual.max()).all()


def test_forest_pay_status_predictions_and_reports(spark, source, tmp_path):
    scored = forests.forest_pay_status(spark, source, tmp_path).toPandas()
    scored = scored.merge(load(source, "staff_1_4").drop(columns="gender"))
    assert_statuses_match(scored)
    assert_against_group_means(
        scored[~scored.is_test], scored[scored.is_test], "category"
    )
    assert scored.is_test.mean() == pytest.approx(0.25, abs=0.03)
    assert (
        scored.groupby(["age", "category", "team", "division"], dropna=False)
        .predicted.nunique()
        .max()
        == 1
    )

    by_gender = pd.read_parquet(tmp_path / "by_gender").set_index("gender_group")
    means = scored.groupby("gender").predicted.mean()
    assert by_gender.predicted_ratio["Female"] == pytest.approx(
        means["Female"] / means["Male"]
    )
    assert by_gender.under_count["All"] == (scored.status == "under").sum()
    assert read_metrics(tmp_path, "r2")["all"] == pytest.approx(
        r_squared(scored.actual, scored.predicted)
    )
    assert (
        list(read_metrics(tmp_path, "importances"))
        == read_metrics(tmp_path, "selection")["selected"]
    )


def test_benchmark_is_trained_on_men_only(spark, source):
    scored = forests.male_benchmark_pay_status(spark, source).toPandas()
    scored = scored.merge(load(source, "staff_extra").drop(columns="gender"))
    men = scored[scored.gender == "Male"]
    assert_statuses_match(scored)
    assert_against_group_means(men[men.is_train], men[~men.is_train], "main_band_range")
    assert (
        scored.is_train.sum()
        == men.is_train.sum()
        == pytest.approx(0.75 * len(men), rel=0.06)
    )


def test_salary_range_forest_beats_majority_class_baseline(spark, source, tmp_path):
    scored = forests.salary_range_forest(spark, source, tmp_path).toPandas()
    is_correct = scored.actual_range == scored.predicted_range
    assert (scored.employee % 2 == 0).all()
    assert is_correct.mean() > scored.actual_range.value_counts(normalize=True).max()
    report = pd.read_parquet(tmp_path / "class_report").set_index("label")
    recall = is_correct.groupby(scored.actual_range).mean()
    np.testing.assert_allclose(report.recall_score[recall.index], recall)


def test_label_trees_are_at_least_as_accurate_as_best_salary_threshold(
    spark, any_source
):
    staff = load(any_source, "staff_1_5").dropna(
        subset=[*NUMERIC_FEATURES_1_5, "pay_label"]
    )
    staff = staff[staff.gender.isin(["Female", "Male"])]
    left_counts = pd.crosstab(staff.annual_salary, staff.pay_label).cumsum()
    baseline_accuracy = (
        left_counts.max(axis=1) + (left_counts.iloc[-1] - left_counts).max(axis=1)
    ).max() / len(staff)
    ranking = forests.pay_label_trees(spark, any_source).toPandas()
    assert len(ranking) == 20 and set(ranking.row_count) == {len(staff)}
    assert (ranking.accuracy >= baseline_accuracy).all() and (
        ranking.importance >= 0
    ).all()
    np.testing.assert_allclose(ranking.groupby("model").importance.sum(), 1)


@pytest.fixture(scope="module")
def mixed_rows() -> pd.DataFrame:
    """Return rows with one five-level categorical and two numeric features. A third share the same feature vector."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, [5, 12, 12], (900, 3)).astype(float)
    features[::3] = features[0]
    target = (
        9 * (features[:, 0] == 2)
        + features[:, 1] * np.sin(features[:, 2])
        + rng.normal(size=900)
    )
    labels = (target // 4).astype(str)
    return pd.DataFrame(
        {
            "employee": range(900),
            "features": list(features),
            "target": target,
            "label": labels,
        }
    )
