"""A small NumPy bidirectional LSTM for binary sequence labelling.

Variable-length sequences are concatenated into a matrix with one row per item. Each timestep
advances all sequences that are still active, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from keystow.llm.batches import register_pickle_by_value

register_pickle_by_value(__name__)

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def init_weights(
    num_features: int, embedding: int, hidden: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, with the forget gate biases set to 1."""
    shapes = {"embed": (num_features, embedding), "output": (embedding + 2 * hidden, 1)}
    shapes |= {direction: (embedding + hidden, 4 * hidden) for direction in _DIRECTIONS}
    weights = {}
    for name, shape in shapes.items():
        weights[name] = rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        weights[f"{name}_bias"] = np.zeros(shape[1], np.float32)
    for direction in _DIRECTIONS:
        weights[f"{direction}_bias"][hidden : 2 * hidden] = 1
    return weights


def compute_logits(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the positive-class logit for each item."""
    return _dense(weights, "output", _encode(weights, features, lengths))[:, 0]


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    caches: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
    encoded = _encode(weights, features, lengths, caches)
    grads: Weights = {}

    def set_layer_grads(name: str, inputs: np.ndarray, d_outputs: np.ndarray) -> None:
        grads[name], grads[f"{name}_bias"] = inputs.T @ d_outputs, d_outputs.sum(axis=0)

    d_logits = (_sigmoid(_dense(weights, "output", encoded)) - labels[:, None]) / len(
        features
    )
    set_layer_grads("output", encoded, d_logits)
    embed_dim = weights["embed"].shape[1]
    d_embedded, d_states = np.hsplit(d_logits @ weights["output"].T, [embed_dim])
    for direction, d_outputs in zip(_DIRECTIONS, np.hsplit(d_states, 2)):
        inputs, d_gates = _backprop_direction(
            caches[direction], d_outputs, weights[direction][embed_dim:]
        )
        set_layer_grads(direction, inputs, d_gates)
        d_embedded += d_gates @ weights[direction][:embed_dim].T
    set_layer_grads("embed", features, d_embedded * (encoded[:, :embed_dim] > 0))
    return grads


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 32,
    learning_rate: float = 0.01,
) -> Weights:
    """Train on (features, labels) sequences with Adam and linear learning rate decay to zero."""
    weights = init_weights(examples[0][0].shape[1], embedding=48, hidden=24, rng=rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        features, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size))
        )
        lengths = np.array([len(sequence) for sequence in labels])
        grads = compute_gradients(
            weights, np.concatenate(features), lengths, np.concatenate(labels)
        )
        step_size = (
            learning_rate
            * (1 - step / (num_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _dense(weights: Weights, name: str, inputs: np.ndarray) -> np.ndarray:
    return inputs @ weights[name] + weights[f"{name}_bias"]


def _timestep_indices(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield row indices per timestep, longest sequence first so batch positions stay stable."""
    order = np.argsort(-lengths, kind="stable")
    end_offsets = np.cumsum(lengths)[order]
    lengths = lengths[order]
    start_rows, stride = (
        (end_offsets - lengths, 1) if direction == "forward" else (end_offsets - 1, -1)
    )
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield start_rows[:num_active] + stride * step


def _encode(
    weights: Weights,
    features: np.ndarray,
    lengths: np.ndarray,
    caches: dict[str, list] | None = None,
) -> np.ndarray:
    """Concatenate each item's embedding with its forward and backward hidden states.

    If ``caches`` is given, each timestep's activations are saved in it for backpropagation.
    """
    embedded = np.maximum(_dense(weights, "embed", features), 0)
    outputs = [embedded]
    for direction in _DIRECTIONS:
        hidden_dim = weights[direction].shape[1] // 4
        outputs.append(np.empty((len(features), hidden_dim), embedded.dtype))
        state = cell = np.zeros((len(lengths), hidden_dim), embedded.dtype)
        for rows in _timestep_indices(lengths, direction):
            inputs = np.hstack([embedded[rows], state[: len(rows)]])
            prev_cell = cell[: len(rows)]
            preactivations = (
                _dense(weights, direction, inputs)
                .reshape(len(rows), 4, hidden_dim)
                .swapaxes(0, 1)
            )
            (in_gate, forget_gate, out_gate), candidate = _sigmoid(
                preactivations[:3]
            ), np.tanh(preactivations[3])
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            outputs[-1][rows] = state = out_gate * tanh_cell
            if caches:
                caches[direction].append(
                    (
                        rows,
                        inputs,
                        prev_cell,
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        tanh_cell,
                    )
                )
    return np.hstack(outputs)


def _backprop_direction(
    cache: list, d_outputs: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's gate inputs and gate pre-activation gradients for one direction."""
    gate_inputs = np.empty((len(d_outputs), cache[0][1].shape[1]), d_outputs.dtype)
    d_gates = np.empty((len(d_outputs), recurrent_weights.shape[1]), d_outputs.dtype)
    d_state_next, d_cell_next = np.zeros((2, *cache[0][2].shape), d_outputs.dtype)
    for (
        rows,
        inputs,
        prev_cell,
        in_gate,
        forget_gate,
        out_gate,
        candidate,
        tanh_cell,
    ) in reversed(cache):
        d_state = d_outputs[rows] + d_state_next[: len(rows)]
        d_cell = d_state * out_gate * (1 - tanh_cell**2) + d_cell_next[: len(rows)]
        d_step_gates = np.hstack(
            [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
        )
        gate_inputs[rows], d_gates[rows] = inputs, d_step_gates
        d_state_next[: len(rows)], d_cell_next[: len(rows)] = (
            d_step_gates @ recurrent_weights.T,
            d_cell * forget_gate,
        )
    return gate_inputs, d_gates
