"""Principal components and factor analysis of a correlation matrix."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    percentile_approx,
    posexplode,
    zip_with,
)

from paylens.functions.numbers import row_sum
from paylens.models.blocks import apply_matrix_udf
from paylens.models.moments import Moments
from paylens.settings import warn_unconverged

SINGULARITY_THRESHOLD = 1e-10
FACTOR_STARTS = 24
FACTOR_TRIAL_STEPS = 250
FACTOR_FINAL_STEPS = 5000
FACTOR_TOLERANCE = 1e-7


def principal_axes(correlation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[::-1]]
    )
    return np.maximum(eigenvalues[::-1], 0), axes


def project_onto_axis(
    columns: Sequence[str], train_moments: Moments, axis: np.ndarray
) -> Column:
    """Standardise ``columns`` using ``train_moments`` and return each row's score on ``axis``."""
    weights = axis * train_moments.inverse_deviation
    terms = zip(columns, train_moments.mean.tolist(), weights.tolist())
    return row_sum((col(name) - mean) * weight for name, mean, weight in terms)


def dot(point: Column, axis: np.ndarray) -> Column:
    """Return the dot product of an array column and an axis."""
    products = zip_with(point, lit(axis), lambda value, weight: value * weight)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def sampling_adequacy(correlation: np.ndarray) -> list[float | None]:
    """Return the Kaiser-Meyer-Olkin measure per variable, then overall. All values are None for a singular matrix."""
    num_vars = len(correlation)
    if num_vars < 2 or np.linalg.eigvalsh(correlation)[0] < SINGULARITY_THRESHOLD:
        return [None] * (num_vars + 1)
    precision = np.linalg.inv(correlation)
    partial_corr = precision / np.sqrt(np.outer(np.diag(precision), np.diag(precision)))
    corr_sq, partial_sq = (
        np.sum((matrix * (1 - np.eye(num_vars))) ** 2, axis=1)
        for matrix in (correlation, partial_corr)
    )
    return [
        float(r / (r + p)) if r + p else None
        for r, p in zip([*corr_sq, corr_sq.sum()], [*partial_sq, partial_sq.sum()])
    ]


def _iterate_principal_axis_factoring(
    correlation: np.ndarray, communalities: np.ndarray, num_factors: int, max_iter: int
) -> np.ndarray:
    """Alternately update loadings and communalities, starting from each row of ``communalities``.

    The residuals decrease monotonically.
    """
    identity = np.eye(len(correlation))
    for _ in range(max_iter):
        eigenvalues, eigenvectors = np.linalg.eigh(
            correlation * (1 - identity) + communalities[:, None] * identity
        )
        loadings = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))[:, None])[
            :, :, ::-1
        ][:, :, :num_factors]
        previous = communalities
        communalities = np.sum(loadings**2, axis=2)
        if np.abs(communalities - previous).max() < FACTOR_TOLERANCE:
            break
    return loadings


def squared_residuals(correlation: np.ndarray, loadings: np.ndarray) -> float:
    """Return the sum of squared residual correlations above the diagonal."""
    return float(np.sum(np.triu(correlation - loadings @ loadings.T, 1) ** 2))


def factor_loadings(
    correlation: np.ndarray, num_factors: int, seed: int = 0
) -> np.ndarray:
    """Fit unrotated minimum-residual loadings, one row per variable, using multiple starts to avoid local minima."""
    num_vars = len(correlation)
    starts = np.vstack(
        [
            np.ones(num_vars),
            np.random.default_rng(seed).random((FACTOR_STARTS - 1, num_vars)),
        ]
    )
    trials = _iterate_principal_axis_factoring(
        correlation, starts, num_factors, FACTOR_TRIAL_STEPS
    )
    best = min(trials, key=lambda trial: squared_residuals(correlation, trial))
    (loadings,) = _iterate_principal_axis_factoring(
        correlation, np.sum(best**2, axis=1)[None], num_factors, FACTOR_FINAL_STEPS
    )
    (next_loadings,) = _iterate_principal_axis_factoring(
        correlation, np.sum(loadings**2, axis=1)[None], num_factors, 1
    )
    if np.abs(np.sum(next_loadings**2 - loadings**2, axis=1)).max() >= FACTOR_TOLERANCE:
        warn_unconverged("the factor analysis", FACTOR_FINAL_STEPS)
    loadings = loadings * np.where(loadings.sum(axis=0) < 0, -1, 1)
    return np.pad(loadings, [(0, 0), (0, num_factors - loadings.shape[1])])


def simulate_random_eigenvalues(
    spark: SparkSession, num_rows: int, num_vars: int, replicates: int, seed: int = 0
) -> DataFrame:
    """Return the ``random_mean`` and ``random_p95`` of each ``component``'s eigenvalue on uncorrelated random data.

    The cross products of such data follow a Wishart distribution, so they are sampled directly (Bartlett
    decomposition) and the cost of a replicate is independent of the row count.
    """
    degrees_of_freedom = np.maximum(num_rows - 1 - np.arange(num_vars), 0)

    def sample_eigenvalues(replicate: int) -> np.ndarray:
        rng = np.random.default_rng([seed, replicate])
        cholesky = np.tril(rng.standard_normal((num_vars, num_vars)), -1) * (
            degrees_of_freedom > 0
        )
        cholesky += np.diag(np.sqrt(2 * rng.standard_gamma(degrees_of_freedom / 2)))
        cholesky /= np.linalg.norm(cholesky, axis=1, keepdims=True)
        return np.linalg.eigvalsh(cholesky @ cholesky.T)[::-1]

    eigenvalues = apply_matrix_udf(
        lambda ids: np.array([sample_eigenvalues(int(n)) for n in ids[:, 0]]),
        "array<double>",
        array("id"),
    )
    return (
        spark.range(replicates)
        .select(posexplode(eigenvalues).alias("rank", "value"))
        .groupBy((col("rank") + 1).alias("component"))
        .agg(
            avg("value").alias("random_mean"),
            percentile_approx("value", 0.95).alias("random_p95"),
        )
    )
