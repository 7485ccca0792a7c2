"""A gated recurrent unit (GRU) model of symbol sequences in NumPy (Cho et al., 2014).

The output is a hierarchical softmax: one over classes, and one over the members of the target's
class (Goodman, 2001). Texts are terminated by ``END``, concatenated, and split into parallel
streams that are batched one window at a time. The hidden state carries over between windows and is
reset only after an ``END``, while backpropagation through time (BPTT) stops at a window's start.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pagehop.llm.adam import Adam, Weights
from pagehop.llm.arrays import lengths_to_offsets, sigmoid

N_CLASSES, CLASS_SIZE = 24, 24
N_SYMBOLS = N_CLASSES * CLASS_SIZE
END = 0

EMBEDDING, HIDDEN = 16, 16

# Truncated BPTT length, and the maximum number of parallel streams in a batch.
WINDOW, MAX_LANES = 16, 512


class _StepCache(NamedTuple):
    """One time step's activations, cached for the backward pass, with one column per stream."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(symbol_counts: np.ndarray, seed: int) -> Weights:
    """Initialise small random weights, with output biases set to match the symbol frequencies."""
    rng = np.random.default_rng(seed)
    smoothed_counts = (symbol_counts + 1e-3).reshape(N_CLASSES, CLASS_SIZE, 1)
    weights = {
        "embedding": rng.normal(0, 0.3, (N_SYMBOLS, EMBEDDING)),
        "input": rng.normal(0, EMBEDDING**-0.5, (3 * HIDDEN, EMBEDDING)),
        "recurrent": rng.normal(0, 0.5 * HIDDEN**-0.5, (3 * HIDDEN, HIDDEN)),
        # Initial update gates range from half open to nearly closed, for short- and long-term memory.
        "gate_bias": np.concatenate([np.linspace(1, -4, HIDDEN), np.zeros(2 * HIDDEN)])[
            :, None
        ],
        "class": rng.normal(0, 0.05, (N_CLASSES, HIDDEN)),
        "class_bias": np.log(smoothed_counts.sum(axis=1) / smoothed_counts.sum()),
        "member": rng.normal(0, 0.05, (N_CLASSES, CLASS_SIZE, HIDDEN)),
        "member_bias": np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        ),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def log_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return each symbol's natural log probability, given the preceding symbols in its text."""
    text_starts = np.flatnonzero(np.roll(symbols, 1) == END)
    stream_ids = text_starts * MAX_LANES // len(symbols)
    stream_starts = text_starts[np.flatnonzero(np.diff(stream_ids, prepend=-1))]
    result = np.empty(len(symbols), weights["class"].dtype)
    state = np.zeros((HIDDEN, len(stream_starts)), result.dtype)
    for positions, mask in _iter_bptt_windows(
        stream_starts, len(symbols), WINDOW * MAX_LANES
    ):
        states, _ = _forward(
            weights, symbols[positions - 1], state[:, : positions.shape[1]]
        )
        state = states[-1].T
        target_positions = positions[mask]
        output = _HierarchicalSoftmax(weights, states[mask], symbols[target_positions])
        result[target_positions[output.order]] = output.log_probabilities
    return result


def train(
    weights: Weights,
    optimiser: Adam,
    symbols: np.ndarray,
    n_streams: int,
    learning_rate: float,
) -> None:
    """Train for one epoch over equal-length streams, updating the weights after each window."""
    n_streams = max(1, min(n_streams, len(symbols) // (4 * WINDOW)))
    state = np.zeros((HIDDEN, n_streams), np.float32)
    for positions, mask in _iter_bptt_windows(
        np.arange(n_streams) * len(symbols) // n_streams, len(symbols)
    ):
        inputs = symbols[positions - 1]
        state = state[:, : positions.shape[1]]
        grads, state = gradients(weights, inputs, symbols[positions], mask, state)
        optimiser.step(grads, learning_rate * mask.sum() / (WINDOW * n_streams))


def gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
    state: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Return the mean-loss gradients and final state for a window of shape (steps, streams)."""
    states, caches = _forward(weights, inputs, state)
    output_grads, grad_valid_states = _HierarchicalSoftmax(
        weights, states[mask], targets[mask]
    ).backward()
    grad_states = np.zeros_like(states)
    grad_states[mask] = grad_valid_states
    return output_grads | _backward(weights, inputs, caches, grad_states), states[-1].T


def _iter_bptt_windows(
    starts: np.ndarray, total: int, min_symbols: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's positions, shaped (steps, streams), and a mask that excludes padding.

    Streams are sorted longest first, so finished streams can be dropped from the end of the batch.
    """
    lengths = np.diff(starts, append=total)
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    lengths = lengths[order]
    window_start = 0
    while n_active := np.count_nonzero(lengths > window_start):
        window_end = min(
            lengths[0], window_start + max(WINDOW, min_symbols // n_active)
        )
        steps = np.arange(window_start, window_end)[:, None]
        window_start = window_end
        yield np.minimum(starts[:n_active] + steps, total - 1), steps < lengths[
            :n_active
        ]


def _forward(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, list[_StepCache]]:
    states = np.empty((*inputs.shape, HIDDEN), state.dtype)
    caches = []
    embedded = weights["embedding"].take(inputs, axis=0)
    for step, state_mask in enumerate((inputs != END).astype(state.dtype)):
        prev_state = state * state_mask
        input_proj = weights["input"] @ embedded[step].T + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ prev_state
        gates = sigmoid(input_proj[:-HIDDEN] + hidden_proj[:-HIDDEN])
        candidate = np.tanh(
            input_proj[-HIDDEN:] + gates[HIDDEN:] * hidden_proj[-HIDDEN:]
        )
        state = prev_state + gates[:HIDDEN] * (candidate - prev_state)
        states[step] = state.T
        caches.append(_StepCache(prev_state, gates, hidden_proj[-HIDDEN:], candidate))
    return states, caches


def _backward(
    weights: Weights,
    inputs: np.ndarray,
    caches: list[_StepCache],
    grad_states: np.ndarray,
) -> Weights:
    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    embedded = weights["embedding"].take(inputs, axis=0)
    grad_embedded = np.empty((EMBEDDING, *inputs.shape), grad_states.dtype)
    state_mask = (inputs != END).astype(grad_states.dtype)
    grad_carry = 0
    for step, (prev_state, gates, hidden_proj, candidate) in reversed(
        list(enumerate(caches))
    ):
        grad_state = np.ascontiguousarray(grad_states[step].T) + grad_carry
        grad_candidate = grad_state * gates[:HIDDEN]
        grad_pre_tanh = grad_candidate * (1 - candidate * candidate)
        grad_proj = np.vstack(
            [
                grad_state * (candidate - prev_state),
                grad_pre_tanh * hidden_proj,
                grad_pre_tanh,
            ]
        )
        grad_proj[:-HIDDEN] *= gates * (1 - gates)
        grads["input"] += grad_proj @ embedded[step]
        grads["gate_bias"] += grad_proj.sum(axis=1, keepdims=True)
        grad_embedded[:, step] = weights["input"].T @ grad_proj
        grad_proj[-HIDDEN:] *= gates[HIDDEN:]
        grads["recurrent"] += grad_proj @ prev_state.T
        grad_carry = (
            grad_state - grad_candidate + weights["recurrent"].T @ grad_proj
        ) * state_mask[step]
    symbols = inputs.ravel().astype(np.intp)
    embedding_grads = [
        np.bincount(symbols, values.ravel(), N_SYMBOLS) for values in grad_embedded
    ]
    return grads | {
        "embedding": np.column_stack(embedding_grads).astype(grad_states.dtype)
    }


class _HierarchicalSoftmax:
    """Class and member softmaxes for a batch of states and targets, sorted by class via ``order``."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        self.order = np.argsort(targets, kind="stable")
        self._weights, self._states = weights, states.take(self.order, axis=0)
        classes, members = np.divmod(targets[self.order].astype(np.intp), CLASS_SIZE)
        offsets = lengths_to_offsets(np.bincount(classes, minlength=N_CLASSES))
        self._parts = [slice(start, end) for start, end in pairwise(offsets)]

        class_logits = weights["class"] @ self._states.T + weights["class_bias"]
        by_class = zip(
            weights["member"], weights["member_bias"], self._parts, strict=True
        )
        member_logits = np.hstack(
            [weight @ self._states[part].T + bias for weight, bias, part in by_class]
        )
        self._softmaxes = _Softmax(class_logits, classes), _Softmax(
            member_logits, members
        )
        self.log_probabilities = sum(
            softmax.log_probabilities for softmax in self._softmaxes
        )

    def backward(self) -> tuple[Weights, np.ndarray]:
        """Return the mean-loss gradients for the output weights and the states (in input order)."""
        grad_class, grad_member = (softmax.errors() for softmax in self._softmaxes)
        grads = {
            "class": grad_class @ self._states,
            "class_bias": grad_class.sum(axis=1, keepdims=True),
            "member": np.stack(
                [grad_member[:, part] @ self._states[part] for part in self._parts]
            ),
            "member_bias": np.stack(
                [grad_member[:, p].sum(1, keepdims=True) for p in self._parts]
            ),
        }
        grad_sorted = grad_class.T @ self._weights["class"]
        for weight, part in zip(self._weights["member"], self._parts, strict=True):
            grad_sorted[part] += grad_member[:, part].T @ weight
        grad_states = np.empty_like(grad_sorted)
        grad_states[self.order] = grad_sorted
        return grads, grad_states


class _Softmax:
    """Column-wise softmax. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._hits = targets, np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits[self._hits]
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        """Return the gradient of the mean loss with respect to the logits."""
        scale = 1 / len(self._totals)
        grad_logits = self._odds * (scale / self._totals)
        grad_logits[self._hits] -= scale
        return grad_logits
