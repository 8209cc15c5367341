"""Mixture discriminant analysis: one Gaussian mixture per class, with the number of components chosen by BIC.

Expectation-maximisation (EM) runs for all classes and component counts in shared passes over the data.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, array_prepend, col, get, lit

from paylens.functions.pay import recode
from paylens.models.blocks import Blocks, apply_matrix_udf
from paylens.models.classification import MOST_CLASSES, class_names
from paylens.models.kmeans import initialise_centres
from paylens.operators.sampling import draw
from paylens.operators.scaling import standardised_point
from paylens.settings import warn_unconverged

MAX_COMPONENTS = 5
INIT_SAMPLE_SIZE = 1000
INIT_STEPS = 25
MAX_ITERATIONS = 50

# EM stops when an iteration improves the per-row log-likelihood by less than this.
TOLERANCE = 2e-3

# Added to the standardised variances to keep covariances non-singular when a variable is constant in a component.
VARIANCE_FLOOR = 1e-3


class Mixture(NamedTuple):
    """A Gaussian mixture. ``sizes`` holds each component's row count, so densities are weighted by class size."""

    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def log_parts(self, points: np.ndarray) -> np.ndarray:
        """Return log(size * density) for each point and component."""
        cholesky = np.linalg.cholesky(self.covariances)
        whitened = (points - self.means[:, None]) @ np.linalg.inv(cholesky).mT
        log_normalisers = np.log(
            np.diagonal(cholesky, axis1=1, axis2=2) * math.sqrt(2 * math.pi)
        ).sum(axis=1)
        return np.log(self.sizes) - log_normalisers - np.sum(whitened**2, axis=2).T / 2

    def bic(self, log_likelihood: float) -> float:
        num_components, num_dims = self.means.shape
        num_params = num_components * (1 + num_dims + num_dims * (num_dims + 1) / 2) - 1
        return num_params * math.log(self.sizes.sum()) - 2 * log_likelihood


def _expectation(mixture: Mixture, points: np.ndarray) -> list:
    log_joint = mixture.log_parts(points) - math.log(mixture.sizes.sum())
    log_likelihoods = np.logaddexp.reduce(log_joint, axis=1)
    posteriors = np.exp(log_joint - log_likelihoods[:, None]).T
    return [
        log_likelihoods.sum(),
        posteriors.sum(axis=1),
        posteriors @ points,
        (posteriors[:, None] * points.T) @ points,
    ]


def _maximisation(
    sizes: np.ndarray, sums: np.ndarray, cross_products: np.ndarray
) -> Mixture:
    sizes = np.maximum(sizes, 1e-9)
    means = sums / sizes[:, None]
    covariances = (
        cross_products / sizes[:, None, None] - means[:, :, None] * means[:, None]
    )
    return Mixture(sizes, means, covariances + VARIANCE_FLOOR * np.eye(means.shape[1]))


def _start(sample: np.ndarray, num_components: int, seed: int) -> Mixture:
    means = initialise_centres(sample, num_components, seed)
    mixture = Mixture(
        np.ones(len(means)), means, np.array([np.eye(sample.shape[1])] * len(means))
    )
    for _ in range(INIT_STEPS):
        mixture = _maximisation(*_expectation(mixture, sample)[1:])
    return mixture


def _block_expectations(
    mixtures: Mapping[tuple[int, int], Mixture], block: np.ndarray
) -> list:
    return [
        _expectation(mixture, block[block[:, 0] == label, 1:])
        for (label, _), mixture in mixtures.items()
    ]


def _fit_classes(train_df: DataFrame, num_classes: int, seed: int) -> list[Mixture]:
    """Fit the lowest-BIC mixture for each class. The ``point`` column holds the class index, then the features."""
    class_index = col("point")[0]
    fractions = {
        label: INIT_SAMPLE_SIZE / size
        for label, size in train_df.groupBy(class_index).count().collect()
    }
    sample = train_df.filter(
        draw("employee", seed) < recode(class_index, fractions)
    ).collect()
    sample = np.array(sorted(row.point for row in sample))
    active = {
        (label, num_components): _start(
            sample[sample[:, 0] == label, 1:], num_components, seed
        )
        for label in range(num_classes)
        for num_components in range(1, MAX_COMPONENTS + 1)
    }
    fitted = {}
    log_likelihoods = dict.fromkeys(active, -math.inf)
    with Blocks(train_df, col("point")) as blocks:
        for _ in range(MAX_ITERATIONS):
            for key, (log_likelihood, *sums) in zip(
                list(active), blocks.sum(partial(_block_expectations, active))
            ):
                active[key] = fitted[key] = _maximisation(*sums)
                if (
                    log_likelihood - log_likelihoods[key]
                    < TOLERANCE * fitted[key].sizes.sum()
                ):
                    del active[key]
                log_likelihoods[key] = log_likelihood
            if not active:
                break
        else:
            warn_unconverged("a Gaussian mixture", MAX_ITERATIONS)
    keys_by_bic = sorted(fitted, key=lambda key: fitted[key].bic(log_likelihoods[key]))
    return [
        next(fitted[key] for key in keys_by_bic if key[0] == label)
        for label in range(num_classes)
    ]


def _predict_classes(mixtures: Sequence[Mixture], points: np.ndarray) -> np.ndarray:
    scores = np.column_stack(
        [np.logaddexp.reduce(mixture.log_parts(points), axis=1) for mixture in mixtures]
    )
    posteriors = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return np.column_stack([scores.argmax(axis=1), posteriors])


def classify_with_mixtures(
    train_df: DataFrame,
    df: DataFrame,
    feature_cols: Sequence[str],
    seed: int = 0,
    max_classes: int = MOST_CLASSES,
) -> DataFrame:
    """Train on ``label`` in ``train_df`` and add ``predicted``, ``posterior`` and ``components`` columns to ``df``."""
    labels = class_names(train_df, max_classes)
    classes = lit(labels).cast("array<string>")
    point = standardised_point(train_df, feature_cols)
    mixtures, prediction = [], lit(None).cast("array<double>")
    if labels:
        labelled_point = array_prepend(
            point, (array_position(classes, col("label")) - 1).cast("double")
        )
        mixtures = _fit_classes(
            train_df.select("employee", labelled_point.alias("point")),
            len(labels),
            seed,
        )
        prediction = apply_matrix_udf(
            partial(_predict_classes, mixtures), "array<double>", point
        )
    class_index = get("verdict", 0).cast("int")
    return df.withColumn("verdict", prediction).select(
        *df.columns,
        get(classes, class_index).alias("predicted"),
        get("verdict", 1).alias("posterior"),
        get(
            lit([len(mixture.sizes) for mixture in mixtures]).cast("array<int>"),
            class_index,
        ).alias("components"),
    )
