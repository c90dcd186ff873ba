"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

Inputs have shape (steps, features, windows). Both directions run as one batch, stacked on a leading axis of size 2.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 1, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 1, 3 * hidden_size, 1), np.float32),
        "keys": sample_normal(hidden_size, 2 * hidden_size),
        "query": sample_normal(hidden_size),
        "output": sample_normal(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def run(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Run the forward pass and return one logit per window, along with a backward function.

    The backward function maps the gradient of the logits to the gradients of the weights and inputs.
    ``mask`` has shape (steps, windows) and is False for padding, which does not affect the result.
    """
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["query"].size
    bidir_inputs = np.stack((inputs, inputs[::-1]))
    input_proj = weights["input"] @ bidir_inputs
    input_proj += weights["bias"]
    # Saturate the update gate at padded steps so the hidden state passes through unchanged.
    input_proj[:, :, hidden_size : 2 * hidden_size] += (
        np.float32(50) * ~np.stack((mask, mask[::-1]))[:, :, None]
    )
    states = np.zeros((2, n_steps + 1, hidden_size, n_windows), inputs.dtype)

    def compute_gates(step: int) -> tuple[np.ndarray, ...]:
        hidden_proj = weights["recurrent"] @ states[:, step]
        gates = sigmoid(
            input_proj[:, step, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent = hidden_proj[:, 2 * hidden_size :]
        return (
            reset,
            update,
            recurrent,
            np.tanh(input_proj[:, step, 2 * hidden_size :] + reset * recurrent),
        )

    for step in range(n_steps):
        _, update, _, candidate = compute_gates(step)
        states[:, step + 1] = candidate + update * (states[:, step] - candidate)

    outputs = np.concatenate((states[0, 1:], states[1, :0:-1]), axis=1)
    keys = np.tanh(weights["keys"] @ outputs)
    scores = np.where(mask, weights["query"] @ keys, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - keys**2)
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["keys"].T @ d_keys
        )
        d_states = np.stack((d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]))
        d_input_proj = np.empty_like(input_proj)
        d_hidden_proj = np.empty_like(input_proj)
        d_prev_state = 0
        for step in reversed(range(n_steps)):
            reset, update, recurrent, candidate = compute_gates(step)
            d_state = d_states[:, step] + d_prev_state
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_update = d_state * (states[:, step] - candidate) * update * (1 - update)
            d_input_proj[:, step] = np.concatenate(
                (d_reset, d_update, d_candidate), axis=1
            )
            d_hidden_proj[:, step] = np.concatenate(
                (d_reset, d_update, d_candidate * reset), axis=1
            )
            d_prev_state = (
                d_state * update
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[:, step]
            )
        gradients = {
            "input": (d_input_proj @ bidir_inputs.swapaxes(2, 3)).sum(
                axis=1, keepdims=True
            ),
            "recurrent": (d_hidden_proj @ states[:, :-1].swapaxes(2, 3)).sum(axis=1),
            "bias": d_input_proj.sum(axis=(1, 3), keepdims=True),
            "keys": (d_keys @ outputs.swapaxes(1, 2)).sum(axis=0),
            "query": np.einsum("sfw,sw->f", keys, d_scores),
            "output": np.einsum("sfw,sw->f", outputs, d_step_logits),
            "offset": d_logits.sum(keepdims=True),
        }
        d_bidir_inputs = weights["input"].swapaxes(2, 3) @ d_input_proj
        return gradients, d_bidir_inputs[0] + d_bidir_inputs[1, ::-1]

    return pooled + weights["offset"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
