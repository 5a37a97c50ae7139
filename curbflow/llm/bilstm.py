"""A bidirectional LSTM for binary sequence labelling that outputs one logit per item."""

from collections.abc import Sequence

import numpy as np

from curbflow.llm.adam import Adam, Weights, sigmoid
from curbflow.llm.batches import lengths_to_offsets

EMBEDDED, HIDDEN = 32, 24
_SEQUENCES_PER_STEP = 24
_LEARNING_RATE = 0.01
_DECAY = 0.002


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], epochs: int, seed: int
) -> Weights:
    """Train the model on ``(features, labels)`` pairs, one per sequence."""
    rng = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].shape[1], rng)
    optimiser = Adam(weights)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for start in range(0, len(order), _SEQUENCES_PER_STEP):
        features, labels = zip(
            *(examples[index] for index in order[start : start + _SEQUENCES_PER_STEP])
        )
        lengths = np.array(list(map(len, labels)))
        grads = compute_gradients(
            weights,
            np.vstack(features, dtype=np.float32),
            np.concatenate(labels),
            lengths,
        )
        lr_scale = 1 - start / len(order)
        optimiser.step(grads, _LEARNING_RATE * lr_scale)
        # Weight decay shrinks uninformative features, so unseen class names and words don't affect predictions.
        weights["embedding"] *= 1 - _DECAY * lr_scale
    return weights


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. Axes of length 2 index the direction. Gate order is input, forget, output, candidate."""
    weights = {
        "embedding": rng.normal(0, 0.02, (num_features, EMBEDDED)),
        "inputs": rng.normal(0, EMBEDDED**-0.5, (4, 2, EMBEDDED, HIDDEN)),
        "recurrent": rng.normal(0, 0.5 * HIDDEN**-0.5, (4, 2, HIDDEN, HIDDEN)),
        "gate_bias": np.array([0, 1, 0, 0]).reshape(4, 1, 1, 1)
        * np.ones((4, 2, 1, HIDDEN)),
        "output": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN)),
        "bias": np.zeros(1),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.tanh(features @ weights["embedding"])


def compute_logits(
    weights: Weights, embeddings: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one logit per item from the concatenated embeddings of sequences with the given ``lengths``."""
    return _forward(weights, embeddings, _build_sequence_indices(lengths))[0]


def compute_gradients(
    weights: Weights, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> Weights:
    """Compute the gradients of the summed cross-entropy loss using full backpropagation through time."""
    embeddings = embed(weights, features)
    indices = _build_sequence_indices(lengths)
    logits, gates, cells, states = _forward(weights, embeddings, indices)
    d_logits = sigmoid(logits) - labels.astype(logits.dtype)
    d_outputs = np.zeros_like(states[1:])
    d_outputs[indices] = d_logits[:, None] * weights["output"][:, None]

    d_gates = np.empty_like(gates)
    d_state = 0
    d_cell = 0
    recurrent_transposed = weights["recurrent"].swapaxes(2, 3).copy()
    for step in reversed(range(len(gates))):
        (input_gate, forget_gate, output_gate, candidate), tanh_cell = gates[
            step
        ], np.tanh(cells[step + 1])
        d_state = d_state + d_outputs[step]
        d_cell = d_cell + d_state * output_gate * (1 - tanh_cell * tanh_cell)
        d_gates[step] = (
            d_cell * candidate,
            d_cell * cells[step],
            d_state * tanh_cell,
            d_cell * input_gate,
        )
        d_gates[step, :3] *= gates[step, :3] * (1 - gates[step, :3])
        d_gates[step, 3] *= 1 - candidate * candidate
        d_state = (d_gates[step] @ recurrent_transposed).sum(axis=0)
        d_cell = d_cell * forget_gate

    d_item_gates = np.stack([d_gates[:, gate][indices] for gate in range(4)])
    d_embeddings = (d_item_gates @ weights["inputs"].swapaxes(2, 3)).sum(axis=(0, 1))
    return {
        "embedding": features.T @ (d_embeddings * (1 - embeddings * embeddings)),
        "inputs": embeddings.T @ d_item_gates,
        "recurrent": states[:-1][indices].swapaxes(1, 2) @ d_item_gates,
        "gate_bias": d_item_gates.sum(axis=2, keepdims=True),
        "output": d_logits @ states[1:][indices],
        "bias": d_logits.sum(keepdims=True),
    }


def _build_sequence_indices(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's (time step, direction, sequence) indices. Both directions are padded at the end."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(sequence_ids)) - lengths_to_offsets(lengths)[sequence_ids]
    return (
        np.stack([positions, lengths[sequence_ids] - 1 - positions]),
        np.arange(2)[:, None],
        sequence_ids,
    )


def _forward(weights: Weights, embeddings: np.ndarray, indices: tuple) -> tuple:
    num_steps = indices[0].max() + 1
    num_sequences = indices[2].max() + 1
    gates = np.zeros((num_steps, 4, 2, num_sequences, HIDDEN), embeddings.dtype)
    for gate, input_projection in enumerate(
        embeddings @ weights["inputs"] + weights["gate_bias"]
    ):
        gates[:, gate][indices] = input_projection
    cells, states = np.zeros(
        (2, num_steps + 1, 2, num_sequences, HIDDEN), embeddings.dtype
    )
    for step, step_gates in enumerate(gates):
        step_gates += states[step] @ weights["recurrent"]
        step_gates[:3], step_gates[3] = sigmoid(step_gates[:3]), np.tanh(step_gates[3])
        input_gate, forget_gate, output_gate, candidate = step_gates
        cells[step + 1] = forget_gate * cells[step] + input_gate * candidate
        states[step + 1] = output_gate * np.tanh(cells[step + 1])
    logits = (
        np.einsum("dih,dh->i", states[1:][indices], weights["output"]) + weights["bias"]
    )
    return logits, gates, cells, states
