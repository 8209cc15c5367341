"""Jobs for correlation analysis, PCA and factor analysis of employee features."""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from paylens.functions.bands import broad_range
from paylens.functions.numbers import to_feature_array
from paylens.models import factors
from paylens.models.moments import moments
from paylens.operators.sampling import in_modulo_test_set
from paylens.plans.studies import (
    NUMERIC_FEATURES_1_5,
    SCORED_FEATURES_1_5,
    STUDY_1_4,
    read_complete_staff_1_5,
    prepare_feature_matrix,
    read_scored_staff_1_5,
)
from paylens.settings import Study
from paylens.sources.outputs import Outputs
from paylens.sources.tables import create_small_dataframe


class Correlations(NamedTuple):
    variables: Sequence[str]
    matrix: np.ndarray
    rows: int


def compute_scored_correlations(spark: SparkSession, source: str) -> Correlations:
    """Correlate the independent features and peer means over complete rows, excluding constant columns."""
    stats = moments(
        read_scored_staff_1_5(spark, source), to_feature_array(SCORED_FEATURES_1_5)
    )
    if not stats:
        return Correlations([], np.zeros((0, 0)), 0)
    non_constant_indices = np.flatnonzero(stats.varies)
    variables = [SCORED_FEATURES_1_5[index] for index in non_constant_indices]
    return Correlations(
        variables,
        stats.correlation[np.ix_(non_constant_indices, non_constant_indices)],
        stats.size,
    )


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise Pearson correlations between client 1.5's numeric features over complete rows."""
    columns = sorted(NUMERIC_FEATURES_1_5)
    stats = moments(read_complete_staff_1_5(spark, source), to_feature_array(columns))
    rows = []
    for i, j in combinations(range(len(columns)), 2):
        is_defined = stats and stats.varies[i] and stats.varies[j]
        correlation = stats.correlation[i, j] if is_defined else None
        rows.append((columns[i], columns[j], stats.size if stats else 0, correlation))
    return create_small_dataframe(
        spark,
        rows,
        "column_1 string, column_2 string, row_count bigint, correlation double",
    )


def components(
    train_df: DataFrame, feature_columns: Sequence[str], of_sample: bool = False
) -> list[tuple[Column, float]]:
    """Fit PCA and return each component's score expression and explained variance ratio.

    Features are standardised by the population standard deviation, or the sample one if ``of_sample`` is set.
    """
    stats = moments(train_df, to_feature_array(feature_columns))
    if not stats:
        return [(lit(None).cast("double"), 0.0)] * len(feature_columns)
    eigenvalues, axes = factors.principal_axes(stats.correlation)
    variance_ratios = eigenvalues / (eigenvalues.sum() or 1)
    axes = axes * math.sqrt(1 - of_sample / stats.size)
    return [
        (factors.project_onto_axis(feature_columns, stats, axis), float(ratio))
        for axis, ratio in zip(axes, variance_ratios)
    ]


def pca_two_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's scores on the first two principal components and their pay label, for plotting."""
    staff_df = read_complete_staff_1_5(spark, source)
    (pc_1, _), (pc_2, _), *_ = components(staff_df, NUMERIC_FEATURES_1_5)
    return staff_df.select(
        "employee", pc_1.alias("pc_1"), pc_2.alias("pc_2"), "pay_label"
    )


def pca_retain_variance(
    spark: SparkSession, source: str, variance: float = 0.95
) -> DataFrame:
    """Fit PCA on the training set and score all rows on the fewest components that explain the target ``variance``."""
    staff_df = read_complete_staff_1_5(spark, source)
    is_test = in_modulo_test_set("employee", 7)
    fitted_components = components(staff_df.filter(~is_test), NUMERIC_FEATURES_1_5)
    num_components = 1 + np.searchsorted(
        np.cumsum([ratio for _, ratio in fitted_components]), variance
    )
    scores = [
        struct(
            lit(component_no).alias("component"),
            score.alias("score"),
            lit(ratio).alias("variance_share"),
        )
        for component_no, (score, ratio) in enumerate(
            fitted_components[:num_components], start=1
        )
    ]
    unpivoted_df = staff_df.select("employee", inline(array(*scores))).filter(
        col("variance_share") > 0
    )
    return unpivoted_df.select(
        "employee", "component", is_test.alias("is_test"), "score", "variance_share"
    )


def pay_range_map(
    spark: SparkSession, source: str, study: Study = STUDY_1_4
) -> DataFrame:
    """Project employees onto the first two principal components of a study's features and add their broad pay range.

    Pay ranges that are well separated in this projection can be explained by the features.
    """
    features_df = prepare_feature_matrix(
        spark, source, replace(study, target=replace(study.target, scaled=False))
    ).dense_rows
    scores = []
    if stats := moments(features_df, col("features")):
        _, axes = factors.principal_axes(stats.scatter)
        scores = [
            factors.dot(col("features"), axis) - float(axis @ stats.mean)
            for axis in axes[:2]
        ]
    pc_1, pc_2, *_ = [*scores, lit(0.0), lit(0.0)]
    pay_range = broad_range(col("target")).alias("broad_range")
    return features_df.select(
        "employee", pc_1.alias("pc_1"), pc_2.alias("pc_2"), pay_range
    )


def pca_contributions(
    spark: SparkSession, source: str, output: str | None = None, dimensions: int = 5
) -> DataFrame:
    """Compute each variable's contribution to the leading principal components, and write all eigenvalues."""
    correlations = compute_scored_correlations(spark, source)
    eigenvalues, axes = factors.principal_axes(correlations.matrix)
    Outputs(spark, output, "pca_contributions").figures(
        "scree", {"eigenvalues": eigenvalues.tolist()}
    )
    variance_pct = 100 * eigenvalues / max(len(eigenvalues), 1)
    rows = [
        (
            index + 1,
            variable,
            eigenvalues[index],
            variance_pct[index],
            variance_pct[: index + 1].sum(),
            100 * weight**2,
        )
        for index, axis in enumerate(axes[:dimensions])
        for variable, weight in zip(correlations.variables, axis)
    ]
    schema = (
        "dimension int, variable string, eigenvalue double, variance_pct double, cumulative_pct double, "
        "contribution_pct double"
    )
    return create_small_dataframe(spark, rows, schema)


def sampling_adequacy(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Kaiser-Meyer-Olkin measure per variable and overall to assess suitability for factor analysis."""
    correlations = compute_scored_correlations(spark, source)
    kmo_scores = zip(
        [*correlations.variables, "(overall)"],
        factors.sampling_adequacy(correlations.matrix),
    )
    rows = [(variable, kmo, correlations.rows) for variable, kmo in kmo_scores]
    return create_small_dataframe(
        spark, rows, "variable string, kmo double, row_count bigint"
    )


def parallel_analysis(
    spark: SparkSession, source: str, replicates: int = 5000, seed: int = 0
) -> DataFrame:
    """Flag the leading components to retain: those with larger eigenvalues than random data of the same shape."""
    correlations = compute_scored_correlations(spark, source)
    rows = []
    if correlations.variables:
        simulated_df = factors.simulate_random_eigenvalues(
            spark, correlations.rows, len(correlations.variables), replicates, seed
        )
        component_numbers, random_means, random_p95 = zip(
            *sorted(simulated_df.collect())
        )
        eigenvalues, _ = factors.principal_axes(correlations.matrix)
        retention_masks = [
            np.logical_and.accumulate(eigenvalues > thresholds)
            for thresholds in (random_means, random_p95)
        ]
        rows = zip(
            component_numbers, eigenvalues, random_means, random_p95, *retention_masks
        )
    schema = (
        "component int, eigenvalue double, random_mean double, random_p95 double, "
        "keep_by_mean boolean, keep_by_p95 boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def factor_loadings(
    spark: SparkSession, source: str, output: str | None = None, factor_count: int = 5
) -> DataFrame:
    """Compute unrotated factor loadings and communalities for the scored table, and write their ranges.

    Also report variables with communality above 1 (Heywood cases), which suggest too many factors were extracted.
    """
    correlations = compute_scored_correlations(spark, source)
    rows = []
    if correlations.variables:
        loadings = factors.factor_loadings(correlations.matrix, factor_count)
        communalities = np.sum(loadings**2, axis=1)
        Outputs(spark, output, "factor_loadings").figures(
            "ranges",
            {
                "loading": [loadings.min(), loadings.max()],
                "communality": [communalities.min(), communalities.max()],
                "above_one": [
                    name
                    for name, value in zip(correlations.variables, communalities)
                    if value > 1
                ],
            },
        )
        rows = [
            (variable, factor_no, loading, communality)
            for variable, variable_loadings, communality in zip(
                correlations.variables, loadings, communalities
            )
            for factor_no, loading in enumerate(variable_loadings, start=1)
        ]
    return create_small_dataframe(
        spark, rows, "variable string, factor int, loading double, communality double"
    )
