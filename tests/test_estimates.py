"""Test sketches, density estimates, sampling, folds and scaling against exact values."""

import numpy as np
import pandas as pd
import pytest

from paylens.plans import distributions, preparation, quality
from tests.tables import assert_same_rows, load, write_rows


def test_densities_are_close_to_exact_kde(spark, any_source):
    staff = load(any_source, "staff_a").dropna(subset="salary_per_month_35ft")
    staff = pd.concat(
        [staff[staff.gender.isin(["Female", "Male"])], staff.assign(gender="All")]
    )
    grid = np.linspace(0, staff.salary_per_month_35ft.max(), 200)
    groups = {
        (feature, *key): pay.to_numpy()
        for feature in distributions.DENSITY_FEATURES
        for key, pay in staff.groupby([feature, "gender"]).salary_per_month_35ft
        if pay.nunique() > 1
    }
    actual = (
        distributions.pay_density(spark, any_source).toPandas().sort_values("grid_no")
    )
    curves = dict(list(actual.groupby(["feature", "level", "gender"])))
    assert curves.keys() == groups.keys()
    for key, pay in groups.items():
        bandwidth = pay.std(ddof=1) * len(pay) ** -0.2
        expected = (
            np.exp(-(((grid[:, None] - pay) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curves[key].salary, grid)
        np.testing.assert_allclose(
            curves[key][["employees", "bandwidth"]], [[len(pay), bandwidth]] * 200
        )
        np.testing.assert_allclose(
            curves[key].density, expected, atol=0.003 * expected.max()
        )


def test_approx_quantiles_are_within_rank_error(spark, any_source):
    staff = (
        load(any_source, "staff_a")
        .dropna(subset="salary_per_month_35ft")
        .assign(all="all")
    )
    groups = {
        (feature, level): pay
        for feature in ("all", "division", "team", "gender")
        for level, pay in staff.groupby(feature).salary_per_month_35ft
    }
    actual = distributions.approx_pay_quantiles(spark, any_source).collect()
    assert len(actual) == 5 * len(groups)
    for row in actual:
        pay = groups[row.feature, row.level]
        assert row.employees == len(pay)
        assert (pay < row.salary).sum() <= (row.pct / 100 + 0.001) * len(pay) + 1
        assert (pay <= row.salary).sum() >= (row.pct / 100 - 0.001) * len(pay) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, any_source):
    strings_df = load(any_source, "payroll_a").select_dtypes("object")
    actual = (
        quality.approx_distinct_levels(spark, any_source)
        .toPandas()
        .set_index("column_name")
    )
    assert actual.filled_count.to_dict() == strings_df.count().to_dict()
    np.testing.assert_allclose(
        actual.levels[strings_df.columns], strings_df.nunique(), rtol=0.05
    )


def test_sample_is_uniform_and_preserves_rows(spark, source, small_source):
    staff = load(source, "staff_a")
    sample = preparation.sample_employees(spark, source).toPandas()
    assert len(sample.merge(staff)) == sample.employee.nunique() == 400
    assert (sample.employee < staff.employee.median()).mean() == pytest.approx(
        0.5, abs=0.1
    )
    assert (sample.gender == "Female").mean() == pytest.approx(
        (staff.gender == "Female").mean(), abs=0.1
    )
    assert preparation.sample_employees(
        spark, small_source, size=10_000
    ).count() == len(load(small_source, "staff_a"))


def test_holdout_sets_and_folds_have_expected_sizes(spark, any_source):
    actual = preparation.split_and_folds(spark, any_source).toPandas()
    assert len(actual) == len(load(any_source, "staff_1_5"))
    for name, fraction in preparation.TEST_FRACTIONS.items():
        assert (
            abs(actual[name].sum() - fraction * len(actual))
            <= 2 * len(actual) ** 0.5 + 1
        )
    fold_sizes = pd.crosstab(actual.pay_label.fillna("none"), actual.fold)
    assert list(fold_sizes) == [1, 2, 3, 4, 5]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1


@pytest.mark.parametrize(
    "job, table",
    [
        (preparation.sample_employees, "staff_a"),
        (preparation.split_and_folds, "staff_1_5"),
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, source, tmp_path, as_if_large, job, table
):
    spark.read.parquet(f"{source}/{table}.parquet").repartition(7).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    assert_same_rows(job(spark, tmp_path), job(spark, source))
    with pytest.raises(AssertionError):
        assert_same_rows(job(spark, source, seed=1), job(spark, source))


def test_new_rows_are_scaled_with_saved_statistics(spark, small_source, tmp_path):
    preparation.scale_numeric_columns(spark, small_source, tmp_path / "first")
    new_source = write_rows(tmp_path / "new", small_source, "staff_1_5", [{"age": 90}])
    scaled = preparation.scale_numeric_columns(
        spark, new_source, statistics_from=tmp_path / "first"
    )
    actual = scaled.where("column_name = 'age'").first()
    ages = load(small_source, "staff_1_5").age
    assert actual.min_max == pytest.approx(
        (90 - ages.min()) / (ages.max() - ages.min())
    )
    assert actual.z_sample == pytest.approx((90 - ages.mean()) / ages.std())
