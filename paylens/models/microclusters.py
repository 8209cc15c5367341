"""Approximate silhouette scores without computing all pairwise distances.

Exact scores need the distance between every pair of rows. Instead, rows are aggregated into a few hundred compact
micro-clusters, whose size, mean and variance approximate their members. The results are exact when there are no
more distinct points than micro-clusters.
"""

from typing import NamedTuple, Self

import numpy as np

from paylens.models.blocks import Blocks
from paylens.models.kmeans import (
    clustering_from_sums,
    nearest_centre,
    kmeans_plus_plus,
    squared_distances,
    compute_cluster_sums,
)

NUM_SEEDS = 512


def _assign_slots(
    seeds: np.ndarray, centres: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return nearest_centre(seeds, points) * len(centres) + nearest_centre(
        centres, points
    )


class MicroClusters(NamedTuple):
    """Statistics of rows grouped by (nearest seed, nearest centre). ``slots`` holds the ids of non-empty groups."""

    centres: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(
        cls, blocks: Blocks, sample: np.ndarray, centres: np.ndarray, seed: int = 0
    ) -> Self:
        """Aggregate all rows in one pass. Each micro-cluster lies within a single k-means cluster of ``centres``."""
        seeds = kmeans_plus_plus(sample, NUM_SEEDS, np.random.default_rng(seed))
        slot_seeds = np.repeat(seeds, len(centres), axis=0)
        sums = blocks.sum(
            lambda points: compute_cluster_sums(
                slot_seeds, _assign_slots(seeds, centres, points), points
            )
        )
        slots = np.flatnonzero(sums[:, 0])
        clustering = clustering_from_sums(slot_seeds[slots], sums[slots])
        variances = clustering.errors / clustering.sizes - np.sum(
            (clustering.means - clustering.centres) ** 2, axis=1
        )
        return cls(
            centres, slots, clustering.sizes, clustering.means, np.maximum(variances, 0)
        )

    def silhouettes(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's Euclidean silhouette score for the clusters defined by ``centres``.

        The mean distance to a micro-cluster's members is approximated by the root mean square distance.
        """
        distance_sums = (
            np.sqrt(squared_distances(points, self.means) + self.variances) * self.sizes
        )
        membership = np.eye(len(self.centres))[self.slots % len(self.centres)]
        row_idx = np.arange(len(points))
        assignments = nearest_centre(self.centres, points)
        sizes = self.sizes @ membership
        totals = distance_sums @ membership
        intra_distance = totals[row_idx, assignments] / np.maximum(
            sizes[assignments] - 1, 1
        )
        mean_distances = np.divide(
            totals, sizes, out=np.full_like(totals, np.inf), where=sizes > 0
        )
        mean_distances[row_idx, assignments] = np.inf
        inter_distance = mean_distances.min(axis=1)
        denominator = np.maximum(intra_distance, inter_distance)
        is_defined = (
            (sizes[assignments] > 1) & (denominator > 0) & np.isfinite(denominator)
        )
        return np.divide(
            inter_distance - intra_distance,
            denominator,
            out=np.zeros(len(points)),
            where=is_defined,
        )
