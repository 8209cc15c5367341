"""A GRU language model over symbol streams, with a class-factored softmax and truncated backpropagation through time.

A stream is a concatenation of texts, each terminated by ``END_SYMBOL``. It is split into lanes (the batch dimension),
processed one window at a time. A lane's hidden state carries across windows and is reset only at the start of a text.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np

END_SYMBOL = 0
LANES = 512
WINDOW = 16


class _ForwardCache(NamedTuple):
    """Activations of one window, cached for the backward pass. Arrays are indexed by step, (gate,) lane and unit."""

    embedded: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


class GRUNetwork:
    """A GRU whose parameters are views of one flat ``weights`` vector. Class c starts at symbol ``class_bounds[c]``."""

    def __init__(
        self, class_bounds: np.ndarray, units: int, weights: np.ndarray | None = None
    ):
        n_symbols = class_bounds[-1]
        n_classes = len(class_bounds) - 1
        shapes = [
            (n_symbols, units),
            (3, units, units),
            (3, units, units),
            (3, 1, units),
        ]
        shapes += [
            (n_classes, units),
            (n_classes, 1),
            (n_symbols, units),
            (n_symbols, 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.class_bounds = class_bounds
        self.units = units
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_bounds)
        )
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        views = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends[:-1]), shapes)
        ]
        self.embedding, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.to_class, self.class_bias, self.to_symbol, self.symbol_bias = views[4:]

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, n_classes: int, units: int, seed: int
    ) -> Self:
        """Initialise a network that predicts symbols in proportion to ``frequencies``, expected in descending order.

        Classes are balanced by the sum of square-root frequencies, which keeps both softmax levels small.
        """
        prefix_sums = np.cumsum(np.sqrt(frequencies)) - np.sqrt(frequencies)
        class_starts = np.unique(
            np.floor(prefix_sums / np.sqrt(frequencies).sum() * n_classes),
            return_index=True,
        )[1]
        network = cls(np.append(class_starts, len(frequencies)), units)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.1, network.embedding.shape)
        for weights in (network.from_input, network.from_state):
            weights[:] = rng.normal(0, units**-0.5, weights.shape)
        # Spread the update gate biases so the units' initial memory timescales range from 1 to about 20 steps.
        network.gate_bias[0] = np.linspace(0, 3, units)
        network.class_bias[:, 0] = np.log(np.add.reduceat(frequencies, class_starts))
        network.symbol_bias[:, 0] = np.log(frequencies)
        return network

    def log_likelihoods(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each symbol, given the preceding symbols of the same text."""
        text_starts = np.append(0, np.flatnonzero(stream == END_SYMBOL) + 1)
        lane_bounds = np.unique(
            text_starts[
                np.searchsorted(text_starts, np.linspace(0, len(stream), LANES + 1))
            ]
        )
        log_probs = np.zeros(len(stream))
        state = np.zeros((LANES, self.units), self.weights.dtype)
        for indices, valid in _iter_windows(
            lane_bounds, lambda n_lanes: LANES * WINDOW // n_lanes
        ):
            states = self._forward(
                stream[indices - 1], state[: indices.shape[1]]
            ).states
            log_probs[indices[valid]], state = (
                self._predict(states[valid], stream[indices[valid]]),
                states[-1],
            )
        return log_probs

    def train(
        self, stream: np.ndarray, grad_sq_sum: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one in-place AdaGrad update per window. ``grad_sq_sum`` accumulates all past squared gradients."""
        gradient = GRUNetwork(
            self.class_bounds, self.units, np.zeros_like(self.weights)
        )
        lane_bounds = np.linspace(
            0, len(stream), min(LANES, 1 + len(stream) // WINDOW**2) + 1
        ).astype(int)
        state = np.zeros((LANES, self.units), self.weights.dtype)
        for indices, valid in _iter_windows(lane_bounds, lambda n_lanes: WINDOW):
            state = self.backpropagate(
                stream[indices - 1],
                stream[indices],
                valid,
                state[: indices.shape[1]],
                gradient,
            )
            grad_sq_sum += np.square(gradient.weights)
            self.weights -= learning_rate * gradient.weights / np.sqrt(grad_sq_sum)

    def backpropagate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        valid: np.ndarray,
        state: np.ndarray,
        gradient: Self,
    ) -> np.ndarray:
        """Write the gradient of one window's summed loss to ``gradient`` and return the final hidden state."""
        gradient.weights[:] = 0
        cache = self._forward(inputs, state)
        d_states = np.zeros_like(cache.states)
        d_outputs = cache.states[valid]
        self._predict(d_outputs, targets[valid], gradient)
        d_states[valid] = d_outputs

        d_gates = np.empty_like(cache.gates)
        d_candidates = np.empty_like(cache.states)
        d_carry = 0
        from_state_t = self.from_state.transpose(0, 2, 1).copy()
        for step in reversed(range(len(inputs))):
            (update_gate, reset_gate, candidate), d_state = (
                cache.gates[step],
                d_states[step] + d_carry,
            )
            d_candidate_out = d_state * (1 - update_gate)
            np.multiply(
                d_candidate_out, 1 - candidate * candidate, out=d_candidates[step]
            )
            np.multiply(
                d_candidate_out * update_gate,
                cache.previous[step] - candidate,
                out=d_gates[step, 0],
            )
            np.multiply(d_candidates[step], reset_gate, out=d_gates[step, 2])
            np.multiply(
                d_gates[step, 2] * cache.recalled[step],
                1 - reset_gate,
                out=d_gates[step, 1],
            )
            d_carry = d_state * update_gate + (d_gates[step] @ from_state_t).sum(axis=0)
            d_carry[inputs[step] == END_SYMBOL] = 0

        embedded = cache.embedded.reshape(-1, self.units)
        prev_states = cache.previous.reshape(-1, self.units)
        d_embedded = np.zeros_like(embedded)
        ones = np.ones(len(embedded), embedded.dtype)
        for gate in range(3):
            d_state_proj = d_gates[:, gate].reshape(-1, self.units)
            d_input_proj = (
                d_state_proj if gate < 2 else d_candidates.reshape(-1, self.units)
            )
            gradient.from_state[gate], gradient.from_input[gate] = (
                prev_states.T @ d_state_proj,
                embedded.T @ d_input_proj,
            )
            gradient.gate_bias[gate] = ones @ d_input_proj
            d_embedded += d_input_proj @ self.from_input[gate].T
        flat_indices = inputs.reshape(-1, 1) * self.units + np.arange(self.units)
        np.add.at(gradient.embedding.ravel(), flat_indices.ravel(), d_embedded.ravel())
        return cache.states[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        embedded = self.embedding.take(inputs, axis=0)
        gates = embedded[:, None] @ self.from_input
        gates += self.gate_bias
        prev_states, candidate_state_proj, states = (
            np.empty_like(embedded) for _ in range(3)
        )
        is_text_start = inputs == END_SYMBOL
        for step, has_text_start in enumerate(is_text_start.any(axis=1).tolist()):
            prev_states[step] = state
            state = prev_states[step]
            sigmoid_gates = gates[step, :2]
            candidate = gates[step, 2]
            if has_text_start:
                state[is_text_start[step]] = 0
            state_proj = state @ self.from_state
            # Compute the sigmoid via tanh to avoid overflow.
            sigmoid_gates += state_proj[:2]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate_state_proj[step] = state_proj[2]
            candidate += sigmoid_gates[1] * state_proj[2]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, sigmoid_gates[0] * (state - candidate), out=states[step]
            )
        return _ForwardCache(embedded, prev_states, gates, candidate_state_proj, states)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Self | None = None
    ) -> np.ndarray:
        """Return log P(class) + log P(symbol | class). Given ``gradient``, overwrite ``states`` with their gradient."""
        order = np.argsort(self.class_of[targets], kind="stable")
        sorted_states = states.take(order, axis=0)
        targets = targets[order]
        classes = self.class_of[targets]
        log_probs, d_logits = _softmax(
            self.to_class, self.class_bias, sorted_states, classes, gradient is not None
        )
        if gradient is not None:
            gradient.to_class[:], gradient.class_bias[:, 0] = (
                d_logits @ sorted_states,
                d_logits.sum(axis=1),
            )
            d_states = d_logits.T @ self.to_class

        row_bounds = np.searchsorted(classes, np.arange(len(self.class_bounds)))
        for class_id in np.flatnonzero(
            (np.diff(row_bounds) > 0) & (np.diff(self.class_bounds) > 1)
        ).tolist():
            rows = slice(*row_bounds[class_id : class_id + 2])
            symbols = slice(*self.class_bounds[class_id : class_id + 2])
            weights = self.to_symbol[symbols]
            bias = self.symbol_bias[symbols]
            local_targets = targets[rows] - symbols.start
            symbol_log_probs, d_logits = _softmax(
                weights, bias, sorted_states[rows], local_targets, gradient is not None
            )
            log_probs[rows] += symbol_log_probs
            if gradient is not None:
                gradient.to_symbol[symbols] = d_logits @ sorted_states[rows]
                gradient.symbol_bias[symbols, 0] = d_logits.sum(axis=1)
                d_states[rows] += d_logits.T @ weights
        if gradient is not None:
            states[order] = d_states
        log_probs[order] = log_probs.copy()
        return log_probs


def _softmax(
    weights: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    compute_grad: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's log-probability and, if ``compute_grad``, the logit gradients (one column per state)."""
    logits = weights @ states.T
    target_indices = (targets, np.arange(len(states)))
    logits += bias
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits /= sum_exp
        logits[target_indices] -= 1
    return target_logits - np.log(sum_exp), logits


def _iter_windows(
    lane_bounds: np.ndarray, get_window_size: Callable[[int], int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's stream indices, shaped (step, lane), and a mask of those within their lane's bounds.

    Lanes are sorted longest first, so the active lanes are always the leading columns.
    """
    order = np.argsort(-np.diff(lane_bounds), kind="stable")
    starts = lane_bounds[:-1][order]
    ends = lane_bounds[1:][order]
    offset = 0
    while n_lanes := np.count_nonzero(ends - starts > offset):
        n_steps = min(get_window_size(n_lanes), ends[0] - starts[0] - offset)
        indices = starts[:n_lanes] + offset + np.arange(n_steps)[:, None]
        yield np.minimum(indices, ends[:n_lanes] - 1), indices < ends[:n_lanes]
        offset += n_steps
