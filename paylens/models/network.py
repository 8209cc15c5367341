"""Regression networks with one hidden layer, trained with local Adam updates and parameter averaging.

Each replica trains for one epoch on its own random shard of the rows, then the replicas are averaged, weighted by row
count. Sharding depends only on the employees and the settings, so a seed gives the same network on any cluster.
Multiple networks, such as cross-validation folds, share each pass over the data and are updated together.

A hidden unit that no row activates (a dead ReLU) gets no gradient, so once its momentum decays it never changes
again. Most units die during long training runs, and later epochs skip them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat

from paylens.models.blocks import Blocks
from paylens.settings import require

HIDDEN_UNITS = 144
INITIAL_WEIGHT_STDDEV = 0.05
ADAM_BETAS = (0.9, 0.999)
SCORING_BATCH_SIZE = 8192
GATHER_CHUNK_SIZE = 4096
UNITS_PER_VECTOR = 16
# Upper bound on how far the epsilon terms in Adam's moments move an otherwise static weight in one epoch.
DRIFT = 1e-9


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Attributes:
        batch_rows: The mini-batch size for each Adam step of a replica.
        learning_rate: Adam's step size.
        copies: The number of replicas that are averaged after each epoch.
        most_rows_per_copy: The row limit per replica. Larger tables get more replicas, so each shard fits in a task.
    """

    batch_rows: int = 16
    learning_rate: float = 0.004
    copies: int = 8
    most_rows_per_copy: int = 500_000
    seed: int = 0

    def __post_init__(self):
        require(
            min(self.batch_rows, self.copies, self.most_rows_per_copy) >= 1,
            "batches and copies need some rows",
        )


class Network(NamedTuple):
    """A flat weight vector, with layers exposed as views. A weight matrix stacks networks of the same shape."""

    weights: np.ndarray
    units: int = HIDDEN_UNITS

    @property
    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The hidden weights and biases, then the output weights and bias."""
        unit_params = self.weights[..., :-1].reshape(
            *self.weights.shape[:-1], -1, self.units
        )
        return (
            unit_params[..., :-2, :],
            unit_params[..., -2, :],
            unit_params[..., -1, :],
            self.weights[..., -1:],
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        return (
            np.maximum(inputs @ hidden_weights + hidden_bias, 0) @ output_weights
            + output_bias
        )


class TrainingSpec(NamedTuple):
    """One network's training data: indices into ``features`` (``slots``) and the validation fold (``held_out``)."""

    slots: Sequence[int]
    held_out: int = -1


class TrainingResult(NamedTuple):
    """A network with its (training, validation) MSE: per epoch with early stopping, otherwise for the last only."""

    network: Network
    losses: list[tuple[float | None, float | None]]


class _TrainingState(NamedTuple):
    """The weights, Adam's moment estimates and step count, and a mask that is 0 for permanently dead hidden units."""

    weights: np.ndarray
    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: float
    alive: np.ndarray


def train_networks(
    rows: DataFrame,
    fold: Column,
    specs: Sequence[TrainingSpec],
    epochs: int,
    patience: int | None = None,
    training: Training = Training(),
) -> list[TrainingResult]:
    """Train one network per spec to predict ``target`` from ``features``.

    With ``patience``, a network stops early after that many consecutive epochs without a new best validation loss.
    Each pass evaluates the weights from the previous epoch and trains the next epoch.
    """
    states = {
        i: _initial_state(len(spec.slots), training.seed)
        for i, spec in enumerate(specs)
    }
    results = [TrainingResult(Network(state.weights), []) for state in states.values()]
    row_vector = concat(array(col("target"), fold), "features").cast("array<float>")
    num_replicas = max(
        training.copies, math.ceil(rows.count() / training.most_rows_per_copy)
    )
    with Blocks(rows, row_vector, tasks=num_replicas) as blocks:
        epoch = 0
        while states and blocks.size:
            is_last = epoch == epochs
            is_scored = is_last or bool(patience and epoch)
            work = [(specs[i], state) for i, state in states.items()]
            totals = blocks.sum_by_task(
                partial(
                    _run_local_epoch,
                    work,
                    training,
                    is_scored,
                    None if is_last else epoch,
                )
            )
            for (i, state), (sizes, errors, weighted_state) in zip(
                list(states.items()), totals
            ):
                if is_scored:
                    losses = tuple(
                        total / size if size else None
                        for total, size in zip(errors, sizes)
                    )
                    results[i] = TrainingResult(
                        Network(state.weights), [*results[i].losses, losses]
                    )
                if is_last or _should_stop_early(results[i].losses, patience):
                    del states[i]
                elif sizes[0]:
                    states[i] = _TrainingState(
                        *[field / sizes[0] for field in weighted_state]
                    )
            epoch += 1
    return results


def _initial_state(inputs: int, seed: int) -> _TrainingState:
    weights = np.random.default_rng(seed).normal(
        0, INITIAL_WEIGHT_STDDEV, (inputs + 2) * HIDDEN_UNITS + 1
    )
    _, hidden_bias, _, output_bias = Network(weights).layers
    hidden_bias[:] = output_bias[:] = 0
    return _TrainingState(
        weights,
        np.zeros_like(weights),
        np.zeros_like(weights),
        0.0,
        np.ones(HIDDEN_UNITS),
    )


def _should_stop_early(losses: Sequence[tuple], patience: int | None) -> bool:
    val_losses = [loss or 0.0 for _, loss in losses]
    return (
        bool(patience and losses)
        and len(val_losses) - 1 - int(np.argmin(val_losses)) >= patience
    )


def _run_local_epoch(
    work: Sequence[tuple[TrainingSpec, _TrainingState]],
    training: Training,
    is_scored: bool,
    epoch: int | None,
    rows: np.ndarray,
) -> list:
    """On one replica's shard, evaluate each network if ``is_scored`` and train it unless ``epoch`` is None."""
    results = []
    new_states = (
        [[]] * len(work)
        if epoch is None
        else _run_adam_epoch(work, rows, training, epoch)
    )
    for (spec, state), new_state in zip(work, new_states):
        val_mask = rows[:, 1] == spec.held_out
        masks = (~val_mask, val_mask)
        sizes = [int(mask.sum()) for mask in masks]
        errors = [
            _sum_squared_errors(state.weights, spec, rows, np.flatnonzero(mask))
            for mask in masks
            if is_scored
        ]
        results.append(
            [
                sizes,
                errors,
                [np.asarray(field, float) * sizes[0] for field in new_state],
            ]
        )
    return results


def _get_batch(
    spec: TrainingSpec, rows: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs and targets for the row indices in ``places``."""
    batch = rows.take(places, axis=0)
    return batch.take(np.add(spec.slots, 2, dtype=np.intp), axis=-1), batch[..., 0]


def _iter_batches(
    spec: TrainingSpec, rows: np.ndarray, places: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _get_batch(spec, rows, places[i : i + SCORING_BATCH_SIZE])
        for i in range(0, len(places), SCORING_BATCH_SIZE)
    )


def _sum_squared_errors(
    weights: np.ndarray, spec: TrainingSpec, rows: np.ndarray, places: np.ndarray
) -> float:
    network = Network(weights.astype(np.float32))
    batches = _iter_batches(spec, rows, places)
    return sum(
        float(np.sum((network.predict(inputs) - targets) ** 2, dtype=float))
        for inputs, targets in batches
    )


class _NetworkTrainer:
    """The state of one network during a replica's epoch. ``values`` holds its weights and both Adam moments."""

    def __init__(
        self,
        spec: TrainingSpec,
        state: _TrainingState,
        rows: np.ndarray,
        training: Training,
        epoch: int,
    ):
        self.course = spec
        self.alive = state.alive > 0
        self.steps = float(state.steps)
        self.values = np.array(state[:3], np.float32)
        self._start = state.weights.astype(np.float32)
        self._places = np.flatnonzero(rows[:, 1] != spec.held_out).astype(np.int32)
        np.random.default_rng([training.seed, epoch]).shuffle(self._places)
        # Row indices of the remaining batches, as one matrix for each of the (at most two) batch sizes.
        size, remainder = divmod(
            len(self._places), math.ceil(len(self._places) / training.batch_rows) or 1
        )
        batch_groups = zip(
            np.split(self._places, [remainder * (size + 1)]), (size + 1, size)
        )
        self.runs = [
            indices.reshape(-1, batch_size)
            for indices, batch_size in batch_groups
            if len(indices)
        ]

    def next_batches(self, count: int) -> np.ndarray:
        batches, remaining = np.split(self.runs[0], [count])
        self.runs[:1], self.steps = (
            [remaining] if len(remaining) else []
        ), self.steps + count
        return batches

    def final_state(self, rows: np.ndarray) -> _TrainingState:
        alive = (
            (np.abs(self.values[0] - self._start) > DRIFT)[:-1]
            .reshape(-1, HIDDEN_UNITS)
            .any(axis=0)
        )
        if len(unchanged := np.flatnonzero(self.alive & ~alive)):
            hidden_weights, hidden_bias, _, _ = Network(self.values[0]).layers
            for inputs, _ in _iter_batches(self.course, rows, np.sort(self._places)):
                alive[unchanged] |= (
                    inputs @ hidden_weights[:, unchanged] + hidden_bias[unchanged] > 0
                ).any(axis=0)
        return _TrainingState(*self.values, self.steps, alive)


def _run_adam_epoch(
    work: Sequence[tuple[TrainingSpec, _TrainingState]],
    rows: np.ndarray,
    training: Training,
    epoch: int,
) -> list[_TrainingState]:
    """Train each network for one epoch. Networks whose next batches have the same size are updated together."""
    trainers = [
        _NetworkTrainer(spec, state, rows, training, epoch) for spec, state in work
    ]
    while pending := [trainer for trainer in trainers if trainer.runs]:
        batch_size = max(trainer.runs[0].shape[1] for trainer in pending)
        group = [
            trainer for trainer in pending if trainer.runs[0].shape[1] == batch_size
        ]
        num_steps = min(
            math.ceil(GATHER_CHUNK_SIZE / batch_size),
            *(len(trainer.runs[0]) for trainer in group),
        )
        _run_adam_steps(group, rows, training, num_steps, batch_size)
    return [trainer.final_state(rows) for trainer in trainers]


def _run_adam_steps(
    trainers: Sequence[_NetworkTrainer],
    rows: np.ndarray,
    training: Training,
    count: int,
    size: int,
) -> None:
    """Run ``count`` Adam steps on the networks' stacked live units. Inputs are zero-padded to a common width."""
    width = max(len(trainer.course.slots) for trainer in trainers)
    num_units = UNITS_PER_VECTOR * math.ceil(
        max(1, *(trainer.alive.sum() for trainer in trainers)) / UNITS_PER_VECTOR
    )
    unit_indices = np.array(
        [np.argsort(~trainer.alive, kind="stable")[:num_units] for trainer in trainers]
    )
    values = np.zeros((3, len(trainers), (width + 2) * num_units + 1), np.float32)
    inputs = np.zeros((count, len(trainers), size, width), np.float32)
    targets = np.zeros((count, len(trainers), size), "f4")
    steps = np.add.outer(
        np.arange(1, count + 1), [[trainer.steps] for trainer in trainers]
    )
    index_maps = []
    for i, trainer in enumerate(trainers):
        num_inputs = len(trainer.course.slots)
        stack_idx = np.append(
            np.add.outer(
                np.r_[:num_inputs, width, width + 1] * num_units, np.arange(num_units)
            ),
            -1,
        )
        trainer_idx = np.append(
            np.add.outer(np.arange(num_inputs + 2) * HIDDEN_UNITS, unit_indices[i]), -1
        )
        values[:, i, stack_idx] = trainer.values[:, trainer_idx]
        inputs[:, i, :, :num_inputs], targets[:, i] = _get_batch(
            trainer.course, rows, trainer.next_batches(count)
        )
        index_maps.append((stack_idx, trainer_idx))

    beta1, beta2 = ADAM_BETAS
    step_sizes = training.learning_rate * (1 - beta2**steps) ** 0.5 / (1 - beta1**steps)
    (weights, first_moment, second_moment), moments = values, values[1:]
    deltas, ema_rates, moment_eps = np.empty((3, *moments.shape), np.float32)
    # The epsilon terms keep the moments of dead units from decaying into slow subnormal numbers.
    ema_rates.T[:], moment_eps.T[:] = (1 - beta1, 1 - beta2), (1e-20, 1e-30)
    (gradient, gradient_sq), (update, denom), eps = (
        deltas,
        np.empty_like(moments),
        np.full_like(weights, 1e-7),
    )
    network = Network(weights, num_units)
    workspace = _GradientWorkspace(network, size, unit_indices, gradient)
    for batch_inputs, batch_targets, step_size in zip(
        inputs, targets, step_sizes.astype(np.float32)
    ):
        np.square(
            loss_gradient(network, batch_inputs, batch_targets, workspace), gradient_sq
        )
        deltas -= moments
        deltas *= ema_rates
        deltas += moment_eps
        moments += deltas
        np.sqrt(second_moment, denom)
        denom += eps
        update[...] = step_size
        update *= first_moment
        update /= denom
        weights -= update
    for i, (stack_idx, trainer_idx) in enumerate(index_maps):
        trainers[i].values[:, trainer_idx] = values[:, i, stack_idx]


class _GradientWorkspace:
    """Preallocated buffers and views for a gradient over ``size`` rows and the hidden units indexed by ``kept``.

    Batches are so small that creating these, or broadcasting in a sum or product, takes longer than the arithmetic.
    """

    def __init__(
        self, network: Network, size: int, kept: np.ndarray, gradient: np.ndarray
    ):
        self.hidden, hidden_bias, self.output, self.output_bias = network.layers
        self.hidden_bias, self.output_row = (
            hidden_bias[..., None, :],
            self.output[..., None, :],
        )
        *stack_dims, width, num_units = self.hidden.shape
        zeros = partial(np.zeros, dtype=gradient.dtype)

        self.signals = zeros((2, *stack_dims, size, num_units))
        self.slopes = zeros((*stack_dims, size))
        (self.firing, self.units), self.zero = self.signals, zeros(
            (*stack_dims, size, num_units)
        )
        self.fires = np.zeros(self.units.shape, bool)
        self.weighted = zeros((*stack_dims, size, width))
        self.down, self.across, self.by_input = (
            self.slopes[..., None],
            self.slopes[..., None, :],
            self.weighted.mT,
        )

        self.all_units = zeros((*stack_dims, size, HIDDEN_UNITS))
        self.all_outputs = zeros((*stack_dims, HIDDEN_UNITS, 1))
        self.flat_units, self.flat_outputs = (
            self.all_units.ravel(),
            self.all_outputs.ravel(),
        )
        row_offsets = np.arange(0, self.all_units.size, HIDDEN_UNITS).reshape(
            *stack_dims, size, 1
        )
        self.unit_places, self.kept_units = (
            row_offsets + kept[..., None, :]
        ).ravel(), self.units.ravel()
        self.output_places = (
            np.arange(0, self.all_outputs.size, HIDDEN_UNITS).reshape(*stack_dims, 1)
            + kept
        )

        self.gradient = gradient
        self.factors = np.ones_like(gradient)
        unit_grads, factors = (
            arr[..., :-1].reshape(*stack_dims, -1, num_units)
            for arr in (gradient, self.factors)
        )
        self.of_hidden = unit_grads[..., :-2, :]
        self.of_signals = np.moveaxis(unit_grads[..., -2:, None, :], -3, 0)
        self.of_output_bias = gradient[..., -1]
        self.hidden_factors = factors[..., :-1, :]


def loss_gradient(
    network: Network,
    inputs: np.ndarray,
    targets: np.ndarray,
    workspace: _GradientWorkspace | None = None,
) -> np.ndarray:
    """Return the MSE gradient in the same layout as the weights. Each stacked network has its own batch."""
    ws = workspace or _GradientWorkspace(
        network,
        targets.shape[-1],
        np.arange(network.units),
        np.empty_like(network.weights),
    )
    activations = ws.units
    relu_mask = ws.firing
    output_grad = ws.slopes
    weighted_inputs = ws.weighted
    activations[...] = ws.hidden_bias
    activations += np.matmul(inputs, ws.hidden, relu_mask)
    relu_mask[...] = np.greater(activations, ws.zero, ws.fires)
    activations *= relu_mask

    # Scatter the selected units into the full-width layer so that rounding is the same whichever units are skipped.
    # This keeps each network independent of those it is stacked with.
    ws.flat_units[ws.unit_places], ws.flat_outputs[ws.output_places] = (
        ws.kept_units,
        ws.output,
    )
    np.matmul(ws.all_units, ws.all_outputs, ws.down)
    output_grad += ws.output_bias
    output_grad -= targets
    output_grad *= 2 / targets.shape[-1]

    weighted_inputs[...] = ws.down
    weighted_inputs *= inputs
    np.matmul(ws.by_input, relu_mask, ws.of_hidden)
    np.matmul(ws.across, ws.signals, ws.of_signals)
    np.add.reduce(output_grad, -1, None, ws.of_output_bias)
    ws.hidden_factors[...] = ws.output_row
    return np.multiply(ws.gradient, ws.factors, ws.gradient)
