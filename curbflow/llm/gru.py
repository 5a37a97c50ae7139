"""A GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001) that runs within a single task.

Inputs and targets are symbols. The first ``WORD_SYMBOLS`` represent one token each and form classes of ``CLASS_SIZE``,
so a prediction costs one softmax over the classes and one within a class. Each remaining symbol is its own class and
represents many rare words. ``END_SYMBOL`` marks the end of a document and resets the hidden state when read.
"""

from collections.abc import Sequence

import numpy as np

from curbflow.llm.adam import Adam, Weights
from curbflow.llm.batches import lengths_to_offsets

END_SYMBOL = 0
CLASS_SIZE = 32
WORD_CLASSES = 32
WORD_SYMBOLS = WORD_CLASSES * CLASS_SIZE

BPTT_WINDOW = 16
_MAX_BATCH_SIZE = 256
_STEPS_PER_REPLICA = 250
_SCORING_BATCH_SIZE = 4096
# Hidden states lie in [-1, 1], so bounding the weights' absolute sum prevents exp overflow without shifting logits.
_MAX_LOGIT = 60.0


def init_weights(symbol_counts: np.ndarray, hidden_size: int, seed: int) -> Weights:
    """Initialise the weights so that the model predicts the unigram distribution of ``symbol_counts``."""
    if hidden_size % 2:
        raise ValueError("The number of hidden units must be even.")
    rng = np.random.default_rng(seed)
    word_counts = symbol_counts[:WORD_SYMBOLS].reshape(WORD_CLASSES, CLASS_SIZE) + 1e-3
    class_counts = np.concatenate(
        [word_counts.sum(axis=1), symbol_counts[WORD_SYMBOLS:]]
    )
    input_weights = rng.normal(0, 0.3, (3, len(symbol_counts), hidden_size))
    # Bias the update gate so that initial memory timescales range from one token to a few dozen.
    input_weights[0] -= np.linspace(-0.5, 2, hidden_size)
    weights = {
        "inputs": input_weights,
        "recurrent": rng.normal(
            0, 0.3 / hidden_size**0.5, (3, hidden_size, hidden_size)
        ),
        "class_output": np.zeros((1, hidden_size, len(class_counts))),
        "class_bias": np.log(class_counts / class_counts.sum())[None],
        "word_output": np.zeros((WORD_CLASSES, hidden_size, CLASS_SIZE)),
        "word_bias": np.log(word_counts / word_counts.sum(axis=1, keepdims=True)),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def train(
    initial_weights: Weights, symbols: np.ndarray, learning_rate: float
) -> Weights:
    """Train for one epoch on concatenated documents, truncating backpropagation to ``BPTT_WINDOW`` symbols.

    The stream is split into a batch of parallel sequences, each carrying its hidden state across windows.
    """
    weights = {name: array.copy() for name, array in initial_weights.items()}
    batch_size = int(
        np.clip(len(symbols) // (BPTT_WINDOW * _STEPS_PER_REPLICA), 1, _MAX_BATCH_SIZE)
    )
    seq_len = -(-len(symbols) // batch_size)
    inputs, targets = (
        np.resize(stream, (batch_size, seq_len)).T.copy()
        for stream in (np.roll(symbols, 1), symbols)
    )
    state = _zero_state(weights, batch_size)
    optimiser = Adam(weights)
    max_weight = _MAX_LOGIT / state.shape[1]
    for start in range(0, seq_len, BPTT_WINDOW):
        window = slice(start, start + BPTT_WINDOW)
        state, grads = compute_gradients(
            weights, state, inputs[window], targets[window]
        )
        optimiser.step(
            grads,
            learning_rate
            * min(1.0, 2 * (1 - start / seq_len))
            * (batch_size / _MAX_BATCH_SIZE) ** 0.25,
        )
        for name in ("class_output", "word_output"):
            np.clip(weights[name], -max_weight, max_weight, out=weights[name])
    return weights


def compute_log_likelihoods(
    weights: Weights, documents: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each document's natural log-likelihood, carrying the hidden state through the whole document."""
    lengths = np.array([len(document) for document in documents])
    stream = np.concatenate(documents)
    starts = lengths_to_offsets(lengths)[:-1]
    totals = np.zeros(len(documents))
    longest_first = np.argsort(-lengths, kind="stable")
    for batch in np.split(
        longest_first, range(_MAX_BATCH_SIZE, len(documents), _MAX_BATCH_SIZE)
    ):
        state = _zero_state(weights, len(batch))
        offset = 0
        while len(batch := batch[lengths[batch] > offset]):
            steps = np.arange(
                offset,
                min(offset + _SCORING_BATCH_SIZE // len(batch), lengths[batch[0]]),
            )[:, None]
            inputs, targets = (
                stream.take(starts[batch] + steps - lag, mode="wrap") for lag in (1, 0)
            )
            states = _forward(weights, state[: len(batch)], inputs, None)[0]
            log_probs = _predict(weights, states, targets, None).reshape(targets.shape)
            totals[batch] += np.where(steps < lengths[batch], log_probs, 0).sum(
                axis=0, dtype=float
            )
            state, offset = states[-1], offset + len(steps)
    return totals


def compute_gradients(
    weights: Weights, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> tuple:
    """Return the final hidden state and negative log-likelihood gradients for a (time, batch) window of symbols."""
    restart_mask = inputs == END_SYMBOL
    states, prev_states, gates, hidden_proj = _forward(
        weights, state, inputs, restart_mask
    )
    grads: Weights = {}
    d_outputs = _predict(weights, states, targets, grads).reshape(states.shape)

    # Local derivatives, later scaled by the state gradient: update gate, reset gate, hidden projection and candidate.
    update, reset, candidate = gates
    carry_gate = 1 - update
    d_gates = np.empty((4, *states.shape), states.dtype)
    np.multiply(candidate, candidate, out=d_gates[3])
    np.subtract(1, d_gates[3], out=d_gates[3])
    d_gates[3] *= update
    np.multiply(d_gates[3], reset, out=d_gates[2])
    np.subtract(1, reset, out=d_gates[1])
    d_gates[1] *= hidden_proj
    d_gates[1] *= d_gates[2]
    np.subtract(states, prev_states, out=d_gates[0])
    d_gates[0] *= carry_gate
    d_gates[:2] *= 2
    recurrent_transposed = weights["recurrent"].transpose(0, 2, 1).copy()
    d_prev_state = 0
    for step in reversed(range(len(inputs))):
        d_state = d_outputs[step] + d_prev_state
        d_gates[:, step] *= d_state
        d_prev_state = d_state * carry_gate[step]
        for gate_contribution in d_gates[:3, step] @ recurrent_transposed:
            d_prev_state += gate_contribution
        d_prev_state[restart_mask[step]] = 0

    hidden_size = state.shape[1]
    d_gates = d_gates.reshape(4, -1, hidden_size)
    grads["recurrent"] = prev_states.reshape(-1, hidden_size).T @ d_gates[:3]
    # View float pairs as complex numbers to scatter-add two hidden units at a time into each symbol's row.
    grads["inputs"], complex_dtype = np.zeros_like(weights["inputs"]), np.result_type(
        d_gates, 1j
    )
    flat_indices = (
        inputs.reshape(-1, 1).astype(np.intp) * (hidden_size // 2)
        + np.arange(hidden_size // 2)
    ).ravel()
    for d_input_weights, gate in zip(grads["inputs"], (0, 1, 3)):
        np.add.at(
            d_input_weights.ravel().view(complex_dtype),
            flat_indices,
            d_gates[gate].ravel().view(complex_dtype),
        )
    return states[-1], grads


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (batch_size, weights["recurrent"].shape[1]), weights["recurrent"].dtype
    )


def _forward(
    weights: Weights,
    state: np.ndarray,
    inputs: np.ndarray,
    restart_mask: np.ndarray | None,
) -> tuple:
    """Return each step's hidden state and the activations for backpropagation. Gates use (1 + tanh(x)) / 2.

    If ``restart_mask`` is None, each sequence holds one document and only the returned hidden states are valid.
    """
    gates = weights["inputs"].take(inputs, axis=1)
    recurrent = weights["recurrent"]
    states, prev_states, hidden_proj = np.empty_like(gates)
    step_gates = np.empty_like(gates[:, 0], order="C")
    half = np.array(0.5, gates.dtype)
    sigmoid_gates, (update, reset, candidate) = step_gates[:2], step_gates
    for step in range(len(inputs)):
        if restart_mask is not None:
            prev_states[step] = state
            state = prev_states[step]
            state[restart_mask[step]] = 0
        np.matmul(state, recurrent, out=step_gates)
        if restart_mask is not None:
            hidden_proj[step] = candidate
        sigmoid_gates += gates[:2, step]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= half
        sigmoid_gates += half
        candidate *= reset
        candidate += gates[2, step]
        np.tanh(candidate, out=candidate)
        if restart_mask is not None:
            gates[:, step] = step_gates
        candidate -= state
        candidate *= update
        state = np.add(state, candidate, out=states[step])
    return states, prev_states, gates, hidden_proj


def _predict(
    weights: Weights, states: np.ndarray, targets: np.ndarray, grads: Weights | None
) -> np.ndarray:
    """Return each target's log probability. If ``grads`` is given, fill it and return the state gradients instead."""
    states = states.reshape(targets.size, -1)
    targets = targets.ravel().astype(np.intp)
    classes = np.where(
        targets < WORD_SYMBOLS,
        targets // CLASS_SIZE,
        targets - WORD_SYMBOLS + WORD_CLASSES,
    )
    result = _softmax(weights, "class", states, np.zeros_like(classes), classes, grads)
    word_rows = np.argsort(classes.astype(np.uint8), kind="stable")[
        : np.count_nonzero(targets < WORD_SYMBOLS)
    ]
    word_result = _softmax(
        weights,
        "word",
        states.take(word_rows, 0),
        classes[word_rows],
        targets[word_rows] % CLASS_SIZE,
        grads,
    )
    result[word_rows] = word_result + result.take(word_rows, 0)
    return result


def _softmax(
    weights: Weights,
    layer: str,
    states: np.ndarray,
    head_ids: np.ndarray,
    targets: np.ndarray,
    grads: Weights | None,
) -> np.ndarray:
    """Compute one softmax factor of :func:`_predict`. Rows must be sorted by their output head, ``head_ids``."""
    output_weights = weights[f"{layer}_output"]
    priors = np.exp(weights[f"{layer}_bias"])
    scores = np.empty((len(states), output_weights.shape[2]), states.dtype)
    bounds = np.searchsorted(head_ids, np.arange(len(output_weights) + 1)).tolist()
    head_slices = list(map(slice, bounds, bounds[1:]))
    for rows, head_weights in zip(head_slices, output_weights):
        states[rows].dot(head_weights, scores[rows])
    scores = (
        _approx_exp(scores)
        if grads is not None and scores.dtype == np.float32
        else np.exp(scores, out=scores)
    )
    blocks = [scores[rows] for rows in head_slices]
    totals = np.concatenate(list(map(np.ndarray.dot, blocks, priors)))
    target_indices = np.arange(0, scores.size, scores.shape[1]) + targets
    target_priors = priors.take(head_ids * scores.shape[1] + targets)
    if grads is None:
        return np.log(
            scores.take(target_indices).astype(float) * target_priors / totals
        )

    # The logit gradient is softmax minus one-hot. Apply its scale factors to the smaller side of each matrix product.
    scores.ravel()[target_indices] -= totals / target_priors
    inv_totals = 1 / totals[:, None]
    with_bias = np.hstack([states * inv_totals, inv_totals])
    d_heads = (
        np.array(
            [with_bias[rows].T.dot(block) for rows, block in zip(head_slices, blocks)]
        )
        * priors[:, None]
    )
    grads[f"{layer}_output"], grads[f"{layer}_bias"] = d_heads[:, :-1], d_heads[:, -1]
    output_transposed = (output_weights * priors[:, None]).transpose(0, 2, 1)
    return (
        np.concatenate(list(map(np.ndarray.dot, blocks, output_transposed)))
        * inv_totals
    )


def _approx_exp(values: np.ndarray) -> np.ndarray:
    """Approximate exp to within 3% by writing the value into a float's exponent bits (Schraudolph, 1999).

    This is several times faster and accurate enough for gradients. Scoring uses the exact function.
    """
    values *= np.float32(2**23 / np.log(2))
    values += np.float32(2**23 * (127 - 0.0437))
    return values.astype(np.int32).view(np.float32)
