"""Forward and backward passes of a stacked LSTM with a linear output layer, for one batch of windows.

Windows have shape (time step, feature, batch). Each layer is a weight matrix with one block of rows per gate
(input, forget, cell, output) and one column for each input, each hidden unit and the bias. The optimizer
state is a tuple of the flattened weights, Adam's first and second moment estimates and the update count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8


class _LayerCache(NamedTuple):
    """A layer's inputs and activations at each time step, cached for backpropagation.

    ``seen`` stacks the input, previous hidden state and bias term, and ``squashed`` is the tanh of the cell state.
    ``seen`` and ``cells`` have one extra entry for the final state.
    """

    seen: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function. Overflow for very negative values is ignored because it correctly yields 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def init_optimizer_state(n_inputs: int, units: int, n_layers: int, seed: int) -> tuple:
    """Return an initial optimizer state with small random weights."""
    n_params = sum(_layer_param_counts(n_inputs, units, n_layers)) + units + 1
    return (
        np.random.default_rng(seed).uniform(-1, 1, n_params) / np.sqrt(units),
        np.zeros(n_params),
        np.zeros(n_params),
        0.0,
    )


def unpack(
    weights: np.ndarray, n_inputs: int, units: int, n_layers: int
) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Split the flattened ``weights`` into layer matrices, output weights and the intercept."""
    *layers, output = np.split(
        weights, np.cumsum(_layer_param_counts(n_inputs, units, n_layers))
    )
    return [layer.reshape(4 * units, -1) for layer in layers], output[:-1], output[-1]


def forward(
    layers: Sequence[np.ndarray],
    coef: np.ndarray,
    intercept: float,
    windows: np.ndarray,
) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    activations = windows
    for layer in layers:
        activations = _layer_forward(layer, activations).hidden
    return coef @ activations[-1] + intercept


def loss_and_gradient(
    layers: Sequence[np.ndarray],
    coef: np.ndarray,
    intercept: float,
    windows: np.ndarray,
    labels: np.ndarray,
    fraud_weight: float,
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy, with fraud rows weighted by ``fraud_weight``, and its flattened gradient."""
    activations, caches = windows, []
    for layer in layers:
        caches.append(_layer_forward(layer, activations))
        activations = caches[-1].hidden
    logits = coef @ activations[-1] + intercept
    sample_weights = np.where(labels == 1, fraud_weight, 1.0) / len(labels)
    loss = float(sample_weights @ (np.logaddexp(0, logits) - logits * labels))

    d_logits = (sample_weights * (sigmoid(logits) - labels)).astype(windows.dtype)
    d_activations = {len(activations) - 1: np.outer(coef, d_logits)}
    gradient = [activations[-1] @ d_logits, d_logits.sum()]
    for depth in reversed(range(len(layers))):
        d_layer, d_activations = _layer_backward(
            layers[depth], caches[depth], d_activations, is_lowest=not depth
        )
        gradient.insert(0, d_layer.ravel())
    return loss, np.hstack(gradient)


def adam_step(state: tuple, gradient: np.ndarray, learning_rate: float) -> tuple:
    """Apply one Adam update and return the new optimizer state."""
    weights, first_moment, second_moment, n_updates = state
    first_moment = BETA_1 * first_moment + (1 - BETA_1) * gradient
    second_moment = BETA_2 * second_moment + (1 - BETA_2) * gradient**2
    n_updates += 1
    direction = (
        first_moment
        / (1 - BETA_1**n_updates)
        / (np.sqrt(second_moment / (1 - BETA_2**n_updates)) + EPSILON)
    )
    return weights - learning_rate * direction, first_moment, second_moment, n_updates


def _layer_param_counts(n_inputs: int, units: int, n_layers: int) -> list[int]:
    return [
        4 * units * (input_size + units + 1)
        for input_size in [n_inputs] + [units] * (n_layers - 1)
    ]


def _layer_forward(layer: np.ndarray, inputs: np.ndarray) -> _LayerCache:
    """Run one layer's forward pass. All four gates share one tanh call, since sigmoid(x) = (1 + tanh(x / 2)) / 2."""
    (n_steps, input_size, batch_size), units = inputs.shape, len(layer) // 4
    scaled_weights = (
        layer * np.repeat(np.array([0.5, 0.5, 1, 0.5], layer.dtype), units)[:, None]
    )
    gate_inputs = np.empty(
        (n_steps + 1, input_size + units + 1, batch_size), layer.dtype
    )
    gates = np.empty((n_steps, 4, units, batch_size), layer.dtype)
    cells, tanh_cells = np.empty((2, n_steps + 1, units, batch_size), layer.dtype)
    (
        gate_inputs[:-1, :input_size],
        gate_inputs[0, input_size:],
        gate_inputs[:, -1],
        cells[0],
    ) = (inputs, 0, 1, 0)
    hidden = gate_inputs[1:, input_size:-1]
    for step, step_gates in enumerate(gates):
        np.matmul(
            scaled_weights,
            gate_inputs[step],
            out=step_gates.reshape(len(layer), batch_size),
        )
        np.tanh(step_gates, out=step_gates)
        for sigmoid_gates in (step_gates[:2], step_gates[3]):
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
        input_gate, forget_gate, candidate, output_gate = step_gates
        cell = np.multiply(forget_gate, cells[step], out=cells[step + 1])
        cell += input_gate * candidate
        np.multiply(output_gate, np.tanh(cell, out=tanh_cells[step]), out=hidden[step])
    return _LayerCache(gate_inputs, gates, cells, tanh_cells, hidden)


def _layer_backward(
    layer: np.ndarray,
    cache: _LayerCache,
    d_outputs: dict[int, np.ndarray],
    is_lowest: bool,
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Backpropagate per-step hidden state gradients to the layer's weights and, unless ``is_lowest``, to its inputs."""
    units = len(layer) // 4
    transposed_weights = np.ascontiguousarray(
        layer[:, -units - 1 if is_lowest else 0 : -1].T
    )
    d_layer, d_inputs = np.zeros_like(layer), {}
    d_hidden, d_cell = np.zeros_like(cache.cells[:2])
    d_preactivations = np.empty((len(layer), d_cell.shape[1]), layer.dtype)
    d_input_gate, d_forget_gate, d_candidate, d_output_gate = d_gates = (
        d_preactivations.reshape(cache.gates.shape[1:])
    )
    for step in reversed(range(len(cache.gates))):
        input_gate, forget_gate, candidate, output_gate = cache.gates[step]
        if step in d_outputs:
            d_hidden += d_outputs[step]
        np.subtract(1, cache.gates[step], out=d_gates)
        d_hidden *= output_gate
        d_cell += d_hidden
        d_hidden *= cache.squashed[step]
        d_output_gate *= d_hidden
        d_hidden *= cache.squashed[step]
        d_cell -= d_hidden

        d_cell_gated = d_cell * input_gate
        d_cell_update = d_cell_gated * candidate
        d_input_gate *= d_cell_update
        d_candidate *= np.add(d_cell_gated, d_cell_update, out=d_cell_update)
        d_cell *= forget_gate
        d_forget_gate *= d_cell
        d_forget_gate *= cache.cells[step]

        d_layer += d_preactivations @ cache.seen[step].T
        d_stacked_inputs = transposed_weights @ d_preactivations
        d_inputs[step], d_hidden = d_stacked_inputs[:-units], d_stacked_inputs[-units:]
    return d_layer, d_inputs
