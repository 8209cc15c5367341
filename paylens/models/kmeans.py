"""K-means that fits multiple cluster counts or initialisations in shared passes over the data."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from paylens.models.blocks import Blocks
from paylens.settings import warn_unconverged

INIT_SAMPLE_SIZE = 2048
INIT_TRIALS = 3
INIT_STEPS = 12
MAX_ITERATIONS = 100


class Clustering(NamedTuple):
    """Cluster centres with the count, sum of squared errors (SSE) and mean of the rows assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray
    means: np.ndarray

    @property
    def possible_gain(self) -> float:
        """The reduction in total SSE from moving every centre to its cluster mean."""
        return float(self.sizes @ np.sum((self.means - self.centres) ** 2, axis=1))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute all squared point-to-centre distances with one matrix product.

    Both inputs are shifted by the mean of the centres for numerical stability.
    """
    origin = centres.mean(axis=0)
    points = points - origin
    centres = centres - origin
    sq_distances = points @ (-2 * centres.T)
    sq_distances += np.sum(points**2, axis=1)[:, None]
    sq_distances += np.sum(centres**2, axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def nearest_centre(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return squared_distances(points, centres).argmin(axis=1)


def compute_cluster_sums(
    centres: np.ndarray, assignments: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return each cluster's point count, SSE and sum of offsets from its centre."""
    offsets = points - centres[assignments]
    terms = [np.ones(len(points)), np.sum(offsets**2, axis=1), *offsets.T]
    return np.column_stack(
        [np.bincount(assignments, term, len(centres)) for term in terms]
    )


def clustering_from_sums(centres: np.ndarray, sums: np.ndarray) -> Clustering:
    return Clustering(
        centres,
        sums[:, 0],
        sums[:, 1],
        centres + sums[:, 2:] / np.maximum(sums[:, :1], 1),
    )


def _assignment_sums(
    models: Sequence[np.ndarray], points: np.ndarray
) -> list[np.ndarray]:
    views = [(centres, points[:, : centres.shape[1]]) for centres in models]
    return [
        compute_cluster_sums(centres, nearest_centre(centres, features), features)
        for centres, features in views
    ]


def kmeans_plus_plus(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` distinct sample points, weighted by squared distance to the nearest one already selected."""
    centres = [sample[rng.integers(len(sample))]]
    sq_distances = np.sum((sample - centres[0]) ** 2, axis=1)
    while len(centres) < k and sq_distances.any():
        centres.append(
            sample[rng.choice(len(sample), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.sum((sample - centres[-1]) ** 2, axis=1)
        )
    return np.array(centres)


def initialise_centres(sample: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Return the best centres from a few short k-means runs on the sample, which saves most full passes."""
    rng, trials = np.random.default_rng([seed, k]), []
    for _ in range(INIT_TRIALS):
        centres = kmeans_plus_plus(sample, k, rng)
        for _ in range(INIT_STEPS):
            clustering = clustering_from_sums(
                centres, *_assignment_sums([centres], sample)
            )
            centres = clustering.means
        trials.append(clustering)
    return min(trials, key=lambda trial: trial.errors.sum()).means


def fit_kmeans(
    blocks: Blocks,
    initial_centres: Sequence[np.ndarray],
    order_axis: int,
    tolerance: float,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialisation until the relative SSE improvement is within ``tolerance``.

    Clusters are numbered in ascending order of their centres on ``order_axis``. An initialisation with fewer
    dimensions than the points uses only their leading dimensions.
    """
    active, results = dict(enumerate(initial_centres)), {}
    for iteration in range(MAX_ITERATIONS):
        if not active:
            break
        active = {
            run_id: centres[centres[:, order_axis].argsort(kind="stable")]
            for run_id, centres in active.items()
        }
        sums = blocks.sum(partial(_assignment_sums, list(active.values())))
        latest = {
            run_id: clustering_from_sums(centres, run_sums)
            for (run_id, centres), run_sums in zip(active.items(), sums)
        }
        results |= latest
        active = {
            run_id: clustering.means
            for run_id, clustering in latest.items()
            if iteration == 0
            or clustering.possible_gain > tolerance * clustering.errors.sum()
        }
    if active:
        warn_unconverged("k-means", MAX_ITERATIONS)
    return list(results.values())


def fit_two_clusters(
    blocks: Blocks, sample: np.ndarray, axis: int, seed: int = 0
) -> Clustering:
    """Fit two clusters in ascending order on ``axis``. The fit is never worse than splitting at that axis's mean."""
    mean = blocks.sum(lambda points: points.sum(axis=0)) / blocks.size
    offset = np.eye(len(mean))[axis] * sample[:, axis].std()
    initial_centres = [
        initialise_centres(sample, 2, seed),
        np.array([mean - offset, mean + offset]),
    ]
    return min(
        fit_kmeans(blocks, initial_centres, axis, tolerance=1e-6),
        key=lambda clustering: clustering.errors.sum(),
    )
