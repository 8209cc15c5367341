"""Test the PCA and factor analysis jobs against in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest

from paylens.models import factors as models
from paylens.plans import factors
from paylens.plans.preparation_sql import FEATURE_MATRIX_1_4, PACKAGE_RANGES
from paylens.plans.studies import (
    NUMERIC_FEATURES_1_5,
    INDEPENDENT_FEATURES_1_5,
    PEER_COLUMNS_1_5,
)
from tests.tables import load, read_metrics, run_sql


def figures(folder: str) -> pd.DataFrame:
    return (
        load(folder, "staff_1_5")
        .set_index("employee")
        .sort_index()[list(NUMERIC_FEATURES_1_5)]
        .dropna()
    )


def load_scored_staff(folder: str) -> pd.DataFrame:
    staff = load(folder, "staff_1_5").dropna(
        subset=[*INDEPENDENT_FEATURES_1_5, *PEER_COLUMNS_1_5]
    )
    means = {
        f"norm_salary_{name}": staff.groupby(name).annual_salary.transform("mean")
        for name in PEER_COLUMNS_1_5
    }
    return staff[list(INDEPENDENT_FEATURES_1_5)].assign(**means)


def compute_pca_scores(
    df: pd.DataFrame, train: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    _, singular_vals, axes = np.linalg.svd(
        (train - train.mean()) / train.std(ddof=0), full_matrices=False
    )
    axes *= np.where(axes.max(axis=1) > -axes.min(axis=1), 1, -1)[:, None]
    return (
        (df - train.mean()) / train.std(ddof=0)
    ).to_numpy() @ axes.T, singular_vals**2 / np.sum(singular_vals**2)


def test_two_component_pca_matches_reference(spark, any_source):
    actual = (
        factors.pca_two_components(spark, any_source).toPandas().sort_values("employee")
    )
    expected, _ = compute_pca_scores(figures(any_source), figures(any_source))
    np.testing.assert_allclose(actual[["pc_1", "pc_2"]], expected[:, :2], atol=1e-9)


def test_retained_components_are_fitted_on_training_rows(spark, any_source):
    df = figures(any_source)
    expected, variance_ratios = compute_pca_scores(df, df[df.index % 7 != 0])
    num_components = np.flatnonzero(variance_ratios.cumsum() >= 0.95)[0] + 1
    actual = factors.pca_retain_variance(spark, any_source).toPandas()
    scores = actual.pivot(index="employee", columns="component", values="score")
    np.testing.assert_allclose(scores, expected[:, :num_components], atol=1e-9)
    np.testing.assert_allclose(
        actual.variance_share, variance_ratios[actual.component - 1]
    )


def test_range_map_projects_the_unstandardised_features(spark, any_source):
    matrix, ranges = (
        run_sql(any_source, sql).to_pandas()
        for sql in (FEATURE_MATRIX_1_4, PACKAGE_RANGES)
    )
    expected = matrix.merge(ranges).sort_values("employee")
    centred = np.stack(expected.features) - expected.features.mean()
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    actual = factors.pay_range_map(spark, any_source).toPandas().sort_values("employee")
    np.testing.assert_allclose(
        actual[["pc_1", "pc_2"]].abs(), np.abs(centred @ axes.T), atol=1e-9
    )
    assert actual.broad_range.tolist() == expected.broad_range.tolist()


def test_pca_contributions_match_reference(spark, any_source, tmp_path):
    correlation = load_scored_staff(any_source).corr()
    eigenvectors, eigenvalues, _ = np.linalg.svd(correlation)
    actual = factors.pca_contributions(spark, any_source, tmp_path).toPandas()
    contributions = actual.pivot(
        index="variable", columns="dimension", values="contribution_pct"
    ).loc[correlation.index]
    np.testing.assert_allclose(contributions, 100 * eigenvectors[:, :5] ** 2, atol=1e-7)
    np.testing.assert_allclose(
        actual.cumulative_pct, 100 * eigenvalues.cumsum()[actual.dimension - 1] / 15
    )
    np.testing.assert_allclose(
        read_metrics(tmp_path, "scree")["eigenvalues"], eigenvalues, atol=1e-9
    )


def test_kmo_matches_reference_from_regression_residuals(spark, any_source):
    df = load_scored_staff(any_source)
    df = (df - df.mean()) / df.std()

    def partial_corr(col_a: str, col_b: str) -> float:
        controls = df.drop(columns=[col_a, col_b]).to_numpy()
        pair = df[[col_a, col_b]].to_numpy()
        return np.corrcoef((pair - controls @ np.linalg.lstsq(controls, pair)[0]).T)[
            0, 1
        ]

    corr_sum_sq = (df.corr() ** 2).sum() - 1
    partial_sum_sq = pd.Series(
        {
            name: sum(partial_corr(name, other) ** 2 for other in df if other != name)
            for name in df
        }
    )
    actual = (
        factors.sampling_adequacy(spark, any_source).toPandas().set_index("variable")
    )
    np.testing.assert_allclose(
        actual.kmo[corr_sum_sq.index], corr_sum_sq / (corr_sum_sq + partial_sum_sq)
    )
    assert actual.kmo["(overall)"] == pytest.approx(
        corr_sum_sq.sum() / (corr_sum_sq + partial_sum_sq).sum()
    )
    assert set(actual.row_count) == {len(df)}


def test_kmo_excludes_constant_columns_and_is_undefined_for_singular_matrix(
    spark, small_source, tmp_path
):
    staff = load(small_source, "staff_1_5")
    staff.assign(location="Here", total_bonus=staff.bonus_non_voucher).to_parquet(
        tmp_path / "staff_1_5.parquet"
    )
    actual = factors.sampling_adequacy(spark, tmp_path).toPandas()
    assert len(actual) == 15 and "norm_salary_location" not in set(actual.variable)
    assert actual.kmo.isna().all()


@pytest.mark.parametrize("rows", [4, 60])
def test_random_eigenvalues_match_simulated_datasets(spark, rows):
    datasets = np.random.default_rng(0).standard_normal((5000, 6, rows))
    simulated = np.array(
        [np.linalg.eigvalsh(np.corrcoef(dataset))[::-1] for dataset in datasets]
    )
    actual = (
        models.simulate_random_eigenvalues(spark, rows, 6, 5000)
        .toPandas()
        .sort_values("component")
    )
    np.testing.assert_allclose(
        actual.random_mean, simulated.mean(axis=0), atol=0.06 / rows**0.5
    )
    np.testing.assert_allclose(
        actual.random_p95, np.quantile(simulated, 0.95, axis=0), atol=0.15 / rows**0.5
    )


def test_parallel_analysis_retains_only_leading_components(spark, any_source):
    actual = (
        factors.parallel_analysis(spark, any_source).toPandas().sort_values("component")
    )
    np.testing.assert_allclose(
        actual.eigenvalue,
        np.linalg.eigvalsh(load_scored_staff(any_source).corr())[::-1],
        atol=1e-9,
    )
    assert actual.keep_by_mean.equals((actual.eigenvalue > actual.random_mean).cummin())
    assert 0 < actual.keep_by_p95.sum() <= actual.keep_by_mean.sum() < 15


def test_synthetic_factors_are_recovered():
    true_loadings = np.random.default_rng(0).uniform(-0.5, 0.5, (12, 3))
    correlation = true_loadings @ true_loadings.T
    np.fill_diagonal(correlation, 1)
    loadings = models.factor_loadings(correlation, 3)
    np.testing.assert_allclose(
        loadings @ loadings.T, true_loadings @ true_loadings.T, atol=1e-4
    )


def test_loadings_are_unrotated_and_fit_as_well_as_gradient_descent(
    spark, any_source, tmp_path
):
    correlation = load_scored_staff(any_source).corr()
    actual = factors.factor_loadings(spark, any_source, tmp_path).toPandas()
    loadings = (
        actual.pivot(index="variable", columns="factor", values="loading")
        .loc[correlation.index]
        .to_numpy()
    )
    gram_matrix = loadings.T @ loadings
    np.testing.assert_allclose(
        gram_matrix, np.diag(np.sort(np.diag(gram_matrix))[::-1]), atol=1e-9
    )
    assert (loadings.sum(axis=0) >= 0).all()
    assert read_metrics(tmp_path, "ranges")["communality"] == [
        actual.communality.min(),
        actual.communality.max(),
    ]

    matrix, trials = correlation.to_numpy(), np.random.default_rng(0).normal(
        0, 0.3, (40, 15, 5)
    )
    for _ in range(10_000):
        trials += 0.05 * ((matrix - trials @ trials.mT) * (1 - np.eye(15))) @ trials
    min_loss = min(models.squared_residuals(matrix, trial) for trial in trials)
    assert models.squared_residuals(matrix, loadings) <= min_loss + 0.001
