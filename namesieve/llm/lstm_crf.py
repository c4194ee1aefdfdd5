"""A small bidirectional LSTM with a linear-chain CRF layer (Lample et al., 2016), in NumPy.

Windows of symbols are labelled with BIO tags: 0 is outside any span, `2k + 1` begins a span of
entity type `k`, and `2k + 2` continues it. Windows are batched along the last axis, and both
directions share one matrix multiplication, so each time step is a few large vectorized operations.
"""

import numpy as np

Weights = dict[str, np.ndarray]

VOCAB_SIZE = 128
_INVALID_TRANSITION_SCORE = -1e4


def init_weights(
    n_entity_types: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, with positive biases for the forget gates and the outside tag."""
    n_tags = 2 * n_entity_types + 1
    weights = {
        "embedding": rng.normal(0, 0.5, (embedding_dim, VOCAB_SIZE)),
        "gates": rng.normal(
            0, 0.15, (2, 4 * hidden_size, hidden_size + embedding_dim + 1)
        ),
        "output": rng.normal(0, 0.15, (2, n_tags, hidden_size)),
        "bias": np.zeros((n_tags, 1)),
        "transitions": np.zeros((n_tags, n_tags)),
    }
    weights["gates"][:, hidden_size : 2 * hidden_size, -1] = 0.75
    weights["bias"][0] = 2
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(
    weights: Weights,
    symbols: np.ndarray,
    tags: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
    batch_size: int = 48,
    learning_rate: float = 0.04,
) -> Weights:
    """Train the weights in place using Adam, with gradient clipping and learning rate decay."""
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        batch_idx = rng.integers(symbols.shape[1], size=batch_size)
        _, grads = loss_and_gradients(
            weights, symbols[:, batch_idx], tags[:, batch_idx]
        )
        clip_divisor = max(
            1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads.values())))
        )
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = (
            learning_rate * min(1, 2 - 2 * step / (n_steps + 1)) * bias_correction
        )
        for name, grad in grads.items():
            first_moment[name] += 0.1 * (grad / clip_divisor - first_moment[name])
            second_moment[name] += 0.01 * (
                (grad / clip_divisor) ** 2 - second_moment[name]
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def viterbi_table(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Compute the best path score for each (step, tag, window), relative to the all-outside path."""
    table = _forward(weights, symbols)
    transitions = _constrained_transitions(weights)
    table -= table[:, :1].copy()
    relative_transitions = (transitions - transitions[0, 0])[..., None]
    for step in range(1, len(table)):
        table[step] += (table[step - 1][:, None] + relative_transitions).max(axis=0)
    return table


def decode_best_paths(
    weights: Weights, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack a `viterbi_table` to get each window's best tags and per-step score increments."""
    transitions = _constrained_transitions(weights)
    tags = np.empty(table[:, 0].shape, np.int64)
    tags[-1] = table[-1].argmax(axis=0)
    for step in reversed(range(len(table) - 1)):
        tags[step] = (table[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    path_scores = np.take_along_axis(table, tags[:, None], axis=1)[:, 0]
    return tags, np.diff(path_scores, axis=0, prepend=0)


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of the tags and its gradients by backpropagation."""
    cache = []
    emissions = _forward(weights, symbols, cache)
    inputs, cells, all_gates, all_cell_tanh, outputs = map(
        np.stack, zip(*cache, strict=True)
    )
    loss, d_emissions, d_transitions = _crf_loss(
        emissions, _constrained_transitions(weights), tags
    )

    hidden_size = weights["output"].shape[2]
    d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_outputs = weights["output"].mT @ d_scores
    recurrent_weights = np.ascontiguousarray(weights["gates"][:, :, :hidden_size].mT)
    d_gates = np.empty_like(all_gates)
    d_cell = d_hidden_next = 0
    for step in reversed(range(len(symbols))):
        gates = all_gates[step]
        prev_cell = cells[step]
        cell_tanh = all_cell_tanh[step]
        in_gate, forget_gate, out_gate, candidate = _split_gates(gates, hidden_size)
        d_in_gate, d_forget_gate, d_out_gate, d_candidate = _split_gates(
            d_gates[step], hidden_size
        )
        d_hidden = d_outputs[step] + d_hidden_next
        d_cell = d_cell + d_hidden * out_gate * (1 - cell_tanh**2)
        d_in_gate[:], d_forget_gate[:], d_out_gate[:] = (
            d_cell * candidate,
            d_cell * prev_cell,
            d_hidden * cell_tanh,
        )
        d_candidate[:] = d_cell * in_gate * (1 - candidate**2)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        d_gates[step, :, : 3 * hidden_size] *= 2 * sigmoid_gates * (1 - sigmoid_gates)
        d_cell = d_cell * forget_gate
        d_hidden_next = recurrent_weights @ d_gates[step]

    d_inputs = weights["gates"][:, :, hidden_size:-1].mT @ d_gates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    d_embedding_rows = [
        np.bincount(symbols.ravel(), row.ravel(), VOCAB_SIZE) for row in d_embedded
    ]
    return loss, {
        "embedding": np.stack(d_embedding_rows),
        "gates": (d_gates @ inputs.mT).sum(axis=0),
        "output": (d_scores @ outputs.mT).sum(axis=0),
        "bias": d_emissions.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def _forward(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute the emission score for each (step, tag, window).

    Only one step's activations are held at a time, unless `cache` is given to record them.
    """
    hidden_size = weights["output"].shape[2]
    gate_weights = weights["gates"]
    batch_size = symbols.shape[1]
    # Indexed by direction first, but stored feature-major so that each gate is contiguous.
    inputs, gates, cell, cell_tanh = (
        np.zeros((n_features, 2, batch_size), gate_weights.dtype).swapaxes(0, 1)
        for n_features in (
            gate_weights.shape[2],
            4 * hidden_size,
            hidden_size,
            hidden_size,
        )
    )
    # Each step's input is the previous hidden state, the symbol embedding and a 1 for the bias.
    hidden, step_embeddings, inputs[:, -1] = (
        inputs[:, :hidden_size],
        inputs[:, hidden_size:-1],
        1,
    )
    (in_gate, forget_gate, out_gate, candidate), sigmoid_gates = (
        _split_gates(gates, hidden_size),
        gates[:, : 3 * hidden_size],
    )
    embedded = weights["embedding"].take(symbols, axis=1)
    emissions = np.tile(weights["bias"], (len(symbols), 1, batch_size))
    for step in range(len(symbols)):
        step_embeddings[0], step_embeddings[1] = embedded[:, step], embedded[:, ~step]
        prev_state = (inputs.copy(), cell.copy()) if cache is not None else ()
        # A single tanh call covers all four gates, since (1 + tanh(x)) / 2 = sigmoid(2x).
        np.tanh(np.matmul(gate_weights, inputs, out=gates), out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        cell *= forget_gate
        cell += in_gate * candidate
        np.multiply(out_gate, np.tanh(cell, out=cell_tanh), out=hidden)
        forward_scores, backward_scores = weights["output"] @ hidden
        emissions[step] += forward_scores
        emissions[~step] += backward_scores
        if prev_state:
            cache.append((*prev_state, gates.copy(), cell_tanh.copy(), hidden.copy()))
    return emissions


def _split_gates(gates: np.ndarray, hidden_size: int) -> list[np.ndarray]:
    return [gates[:, i * hidden_size : (i + 1) * hidden_size] for i in range(4)]


def _constrained_transitions(weights: Weights) -> np.ndarray:
    """Return transition scores with BIO constraints: I-k may only follow B-k or I-k."""
    from_tag, to_tag = np.indices(weights["transitions"].shape)
    is_continuation = (to_tag > 0) & (to_tag % 2 == 0)
    allowed = ~is_continuation | (from_tag == to_tag) | (from_tag == to_tag - 1)
    return np.where(allowed, weights["transitions"], _INVALID_TRANSITION_SCORE)


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients using the scaled forward-backward algorithm."""
    exp_emissions = np.exp(emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for step in range(len(exp_emissions)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_emissions /= scales
    for step in reversed(range(1, len(exp_emissions))):
        backward[step - 1] = exp_transitions @ (exp_emissions[step] * backward[step])

    gold_mask = tags[:, None] == np.arange(len(exp_transitions))[:, None]
    gold_counts = np.bincount(
        (tags[:-1] * len(exp_transitions) + tags[1:]).ravel(),
        minlength=exp_transitions.size,
    )
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - emissions[gold_mask].sum()
        - transitions.ravel() @ gold_counts
    )
    d_emissions = (forward * backward - gold_mask).astype(emissions.dtype)
    return (
        float(loss),
        d_emissions,
        expected_counts - gold_counts.reshape(exp_transitions.shape),
    )
