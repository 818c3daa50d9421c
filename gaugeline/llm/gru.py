"""A bidirectional GRU (Cho et al. 2014) with attention pooling, implemented in NumPy.

Inputs have shape (step, sequence, feature). Hidden states are stored as (unit, sequence) so that
every elementwise operation runs over long contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = slice(None), slice(None, None, -1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_features: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Gates have no bias, so one input feature should be constant."""
    shapes = {
        "input": (2, 3 * n_units, n_features),
        "recurrent": (2, 3 * n_units, n_units),
        "attention": (2 * n_units,),
        "output": (2 * n_units,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights["bias"] = np.zeros(1)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per sequence, ignoring steps where ``mask`` is false."""
    return _attention_pool(
        weights, _compute_hidden_states(weights, inputs, mask, (None, None)), mask
    )[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the weights and the inputs."""
    caches = [], []
    states = _compute_hidden_states(weights, inputs, mask, caches)
    logits, attention, step_logits = _attention_pool(weights, states, mask)
    d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(states.dtype)
    d_step_logits = attention * d_logits
    d_energies = d_step_logits * (step_logits - (logits - weights["bias"]))
    grads = {
        "input": np.zeros_like(weights["input"]),
        "recurrent": np.zeros_like(weights["recurrent"]),
        "attention": np.einsum("tus,ts->u", states, d_energies),
        "output": np.einsum("tus,ts->u", states, d_step_logits),
        "bias": d_logits.sum(keepdims=True),
    }
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_energies[:, None]
    )
    d_inputs = np.zeros_like(inputs)
    for direction, (order, d_hidden) in enumerate(
        zip(_DIRECTIONS, np.split(d_states, 2, axis=1))
    ):
        d_gates, grads["recurrent"][direction] = _backprop_through_time(
            weights["recurrent"][direction], caches[direction], d_hidden[order]
        )
        grads["input"][direction] = (d_gates[order] @ inputs).sum(axis=0)
        d_inputs += d_gates[order].transpose(0, 2, 1) @ weights["input"][direction]
    return grads, d_inputs


def _compute_hidden_states(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    caches: tuple[list | None, ...],
) -> np.ndarray:
    """Return all hidden states of both directions, saving activations to ``caches`` if given."""
    n_steps, n_sequences, _ = inputs.shape
    n = weights["recurrent"].shape[-1]
    states = np.empty((n_steps, 2, n, n_sequences), inputs.dtype)
    float_mask = mask.astype(inputs.dtype)
    for direction, (order, cache) in enumerate(zip(_DIRECTIONS, caches)):
        state = np.zeros((n, n_sequences), inputs.dtype)
        for step in range(n_steps)[order]:
            input_proj = weights["input"][direction] @ inputs[step].T
            hidden_proj = weights["recurrent"][direction] @ state
            gates = sigmoid(input_proj[: 2 * n] + hidden_proj[: 2 * n])
            update = gates[:n] * float_mask[step]
            reset = gates[n:]
            candidate = np.tanh(input_proj[2 * n :] + reset * hidden_proj[2 * n :])
            if cache is not None:
                cache.append((state, update, reset, candidate, hidden_proj[2 * n :]))
            states[step, direction] = state = state + update * (candidate - state)
    return states.reshape(n_steps, 2 * n, n_sequences)


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled logits, the attention weights and the per-step logits."""
    energies = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(energies - energies.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    return (
        (attention * step_logits).sum(axis=0) + weights["bias"],
        attention,
        step_logits,
    )


def _backprop_through_time(
    recurrent_weights: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the input projections and recurrent weights for one direction."""
    n_steps, n, n_sequences = d_states.shape
    d_gates = np.empty((n_steps, 3 * n, n_sequences), d_states.dtype)
    d_recurrent = np.zeros_like(recurrent_weights)
    d_state = 0
    for step in reversed(range(n_steps)):
        prev_state, update, reset, candidate, candidate_hidden_proj = cache[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
        d_gates[step] = np.concatenate([d_update, d_reset, d_candidate])
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        d_recurrent += d_hidden_proj @ prev_state.T
        d_state = d_state * (1 - update) + recurrent_weights.T @ d_hidden_proj
    return d_gates, d_recurrent


class Adam:
    """Adam optimizer (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, lr: float) -> None:
        """Apply one update with gradients ``grads`` and learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.01 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
