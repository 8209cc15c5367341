"""Shapley values for a neural network's input features, estimated by permutation sampling."""

import numpy as np
from pyspark.sql import Column

from paylens.models.blocks import apply_matrix_udf
from paylens.models.network import Network

NUM_PERMUTATIONS = 256
ROWS_PER_BATCH = 512
VALUES_PER_BATCH = 131_072


def shapley_values(
    network: Network,
    background: np.ndarray,
    weights: np.ndarray,
    features: Column,
    seed: int = 0,
):
    """Return an array column of per-feature Shapley values, using background points as baselines for absent features.

    Each permutation replaces a baseline's values with the row's, one feature at a time, and attributes each change in
    output to that feature. Antithetic (reversed) pairs cancel most of the sampling error, and baselines with higher
    weights get more permutations. A row's values sum exactly to its output minus the mean background output.
    """
    pair_counts = np.maximum(np.rint(weights * NUM_PERMUTATIONS / 2), 1).astype(int)
    forward_perms = (
        np.random.default_rng(seed)
        .random((pair_counts.sum(), background.shape[1]))
        .argsort(axis=1)
    )
    permutations = [
        np.vstack([perms, perms[:, ::-1]])
        for perms in np.split(forward_perms, np.cumsum(pair_counts)[:-1])
    ]

    def explain(rows: np.ndarray) -> np.ndarray:
        baselines = zip(background, weights, permutations)
        return sum(
            weight * mean_marginal_contributions(network, baseline, perms, rows)
            for baseline, weight, perms in baselines
        )

    return apply_matrix_udf(explain, "array<double>", features)


def mean_marginal_contributions(
    network: Network, baseline: np.ndarray, permutations: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the marginal contribution per row and feature relative to ``baseline``, averaged over ``permutations``.

    A hidden unit that is active for every mix of baseline and row values is linear, so it contributes equally in all
    permutations. A unit that is never active contributes nothing. Only the remaining units are evaluated at each step.
    """
    hidden_weights, hidden_bias, output_weights, _ = network.layers
    positions = permutations.argsort(axis=1).T[..., None]
    steps = np.arange(len(baseline) + 1)
    # Per feature and permutation step: whether the feature is in the coalition, and the step's weight in its contribution.
    coalition_mask = (positions < steps).reshape(len(baseline), -1).astype(float)
    step_weights = (
        (steps == positions + 1).astype(float) - (steps == positions)
    ).reshape(len(baseline), -1) / len(permutations)
    base_preactivation = baseline @ hidden_weights + hidden_bias
    batch_size = max(1, VALUES_PER_BATCH // coalition_mask.shape[1])

    def compute_contributions(deltas: np.ndarray) -> np.ndarray:
        midpoint = base_preactivation + deltas @ (hidden_weights / 2)
        radius = np.abs(deltas) @ np.abs(hidden_weights / 2)
        contributions = deltas * (
            (midpoint >= radius) @ (hidden_weights * output_weights).T
        )
        nonlinear_idx = np.flatnonzero(np.abs(midpoint) < radius)
        for start in range(0, len(nonlinear_idx), batch_size):
            row_idx, unit_idx = np.divmod(
                nonlinear_idx[start : start + batch_size], len(output_weights)
            )
            # Values are relative to each unit's baseline pre-activation, which cancels out in the differences.
            values = (deltas[row_idx] * hidden_weights.T[unit_idx]) @ coalition_mask
            changes = (
                np.maximum(values, -base_preactivation[unit_idx, None], out=values)
                @ step_weights.T
                * output_weights[unit_idx, None]
            )
            row_starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
            contributions[row_idx[row_starts]] += np.add.reduceat(changes, row_starts)
        return np.where(deltas == 0, 0.0, contributions)

    return np.vstack(
        [
            compute_contributions(batch - baseline)
            for batch in np.split(
                rows, range(ROWS_PER_BATCH, len(rows), ROWS_PER_BATCH)
            )
        ]
    )
