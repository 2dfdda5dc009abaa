"""A GRU language model (Cho et al., 2014) that predicts the next symbol from a vocabulary of size `SYMBOLS`.

The output is a class-based hierarchical softmax (Goodman, 2001): one softmax predicts the class and a second the symbol
within it, so a step computes 64 logits instead of 1,024. Texts are packed end to end into the rows of a batch, which is
processed one window at a time. The hidden state carries across windows and is reset only at the end of a text.
Gradients are truncated at window boundaries.
"""

import heapq
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from loamlake.llm.arrays import row_sums
from loamlake.llm.learning import Adam, Weights, sigmoid

CLASSES, CLASS_SIZE = 32, 32
SYMBOLS = CLASSES * CLASS_SIZE
END = 0

_BPTT_STEPS = 16
_MAX_LANES = 256
# Short inputs use a smaller batch size so that they still yield this many updates.
_MIN_UPDATES = 100
_SCORED_PER_WINDOW = 4096
# The hidden state lies in [-1, 1], so clipping the output weights bounds the logits and prevents overflow in exp.
_MAX_LOGIT = 40.0


def init_weights(frequencies: np.ndarray, width: int, seed: int) -> Weights:
    """Initialise a network with hidden size `width` that predicts the unigram distribution given by `frequencies`."""
    rng = np.random.default_rng(seed)
    frequencies = np.maximum(frequencies, 1e-6).reshape(CLASSES, CLASS_SIZE)
    class_frequencies = frequencies.sum(axis=1)
    weights = {
        "embedding": 0.3 * rng.normal(size=(SYMBOLS, width)),
        # The first axis indexes the reset gate, the update gate and the candidate state.
        "input": rng.normal(size=(3, width, width)) / width**0.5,
        "recurrent": 0.5 * rng.normal(size=(3, width, width)) / width**0.5,
        "gate_bias": np.stack(
            [np.zeros(width), np.linspace(-2, 3, width), np.zeros(width)]
        )[:, None],
        "class_output": np.zeros((width, CLASSES)),
        "class_bias": np.log(class_frequencies / class_frequencies.sum()),
        "symbol_output": np.zeros((CLASSES, width, CLASS_SIZE)),
        "symbol_bias": np.log(frequencies / class_frequencies[:, None]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def train(
    weights: Weights, optimiser: Adam, symbols: np.ndarray, learning_rate: float
) -> None:
    """Update the weights in place with one pass of truncated BPTT over concatenated, `END`-terminated texts."""
    batch_size = int(
        np.clip(len(symbols) // (_BPTT_STEPS * _MIN_UPDATES), 8, _MAX_LANES)
    )
    steps = -(-len(symbols) // batch_size)
    stream = np.pad(
        symbols, (1, steps * batch_size - len(symbols)), constant_values=END
    )
    inputs = stream[:-1].reshape(batch_size, steps).T
    targets = stream[1:].reshape(batch_size, steps).T
    mask = (np.arange(steps * batch_size) < len(symbols)).reshape(batch_size, steps).T
    state = _zero_state(weights, batch_size)
    # Small batches give noisy gradients, so scale down the learning rate.
    learning_rate *= (batch_size / _MAX_LANES) ** 0.25
    for start in range(0, steps, _BPTT_STEPS):
        window = slice(start, start + _BPTT_STEPS)
        _, gradients, state = compute_loss_and_gradients(
            weights, state, inputs[window], targets[window], mask[window]
        )
        optimiser.step(gradients, learning_rate)
        for name in ("class_output", "symbol_output"):
            np.clip(
                weights[name],
                -_MAX_LOGIT / state.shape[1],
                _MAX_LOGIT / state.shape[1],
                out=weights[name],
            )


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the total log-likelihood (natural log) of each text in a ragged array."""
    lengths = np.diff(offsets)
    batch_size = int(np.clip(len(symbols) // lengths.max(), 1, _MAX_LANES))
    rows, start_steps = _pack_sequences(lengths, batch_size)
    flat_idx = (
        np.repeat((start_steps - offsets[:-1]) * batch_size + rows, lengths)
        + np.arange(len(symbols)) * batch_size
    )
    packed = np.full(
        ((start_steps + lengths).max() + 1, batch_size), END, symbols.dtype
    )
    inputs, targets = packed[:-1], packed[1:]
    targets.ravel()[flat_idx] = symbols
    log_probs = np.empty(targets.shape, np.float32)
    state = _zero_state(weights, batch_size)
    steps = _SCORED_PER_WINDOW // batch_size
    for start in range(0, len(targets), steps):
        window = slice(start, start + steps)
        states, _ = _forward(weights, state, inputs[window])
        log_probs[window] = (
            _HierarchicalSoftmax(weights, states, targets[window])
            .logs()
            .reshape(-1, batch_size)
        )
        state = states[-1]
    return row_sums(log_probs.ravel()[flat_idx], offsets)


def compute_loss_and_gradients(
    weights: Weights,
    state: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
) -> tuple[float, Weights, np.ndarray]:
    """Return one window's mean cross-entropy, gradients and final hidden state. `mask` is False for padding."""
    states, caches = _forward(weights, state, inputs)
    softmax = _HierarchicalSoftmax(weights, states, targets)
    loss_weights = (mask / mask.sum()).astype(states.dtype).ravel()
    gradients, d_states = softmax.gradients(loss_weights)

    d_input_proj, d_hidden_proj = np.empty((2, 3, *states.shape), states.dtype)
    recurrent_transposed = np.ascontiguousarray(weights["recurrent"].transpose(0, 2, 1))
    d_state = np.zeros_like(state)
    for t, cache in reversed(list(enumerate(caches))):
        d_state += d_states[t]
        d_candidate = d_state * (1 - cache.update)
        d_input_proj[2, t] = d_preactivation = d_candidate * (
            1 - cache.candidate * cache.candidate
        )
        d_hidden_proj[2, t] = d_candidate_proj = d_preactivation * cache.reset
        d_hidden_proj[1, t] = (
            d_candidate * cache.update * (cache.before - cache.candidate)
        )
        d_hidden_proj[0, t] = d_candidate_proj * cache.echo * (1 - cache.reset)
        d_state = d_state * cache.update + (
            d_hidden_proj[:, t] @ recurrent_transposed
        ).sum(axis=0)
        d_state[inputs[t] == END] = 0
    d_input_proj[:2] = d_hidden_proj[:2]

    width, inputs = state.shape[1], inputs.ravel().astype(np.intp)
    d_input_proj = d_input_proj.reshape(3, -1, width)
    d_hidden_proj = d_hidden_proj.reshape(3, -1, width)
    d_embedded = (weights["input"] @ d_input_proj.transpose(0, 2, 1)).sum(axis=0)
    gradients["embedding"] = np.stack(
        [np.bincount(inputs, row, SYMBOLS) for row in d_embedded], 1, dtype=states.dtype
    )
    gradients["input"] = weights["embedding"].take(inputs, axis=0).T @ d_input_proj
    gradients["recurrent"] = (
        np.concatenate([cache.before for cache in caches]).T @ d_hidden_proj
    )
    gradients["gate_bias"] = np.ones((1, len(inputs)), states.dtype) @ d_input_proj
    return -float(softmax.logs() @ loss_weights), gradients, states[-1]


class _StepCache(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    echo: np.ndarray
    candidate: np.ndarray


def _forward(
    weights: Weights, state: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, list[_StepCache]]:
    """Return the hidden state after each step of a window, and the activations cached for backpropagation."""
    input_proj_table = weights["embedding"] @ weights["input"] + weights["gate_bias"]
    states = np.empty((len(inputs), *state.shape), state.dtype)
    caches = []
    for t, (symbols, any_ended) in enumerate(
        zip(inputs, (inputs == END).any(axis=1), strict=True)
    ):
        if any_ended:
            state = state * (symbols != END)[:, None]
        input_proj = input_proj_table.take(symbols, axis=1)
        hidden_proj = state @ weights["recurrent"]
        reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        caches.append(_StepCache(state, reset, update, hidden_proj[2], candidate))
        states[t] = state = candidate + update * (state - candidate)
    return states, caches


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for one window. Targets are sorted by class so each class needs one matmul."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights, self._shape = weights, states.shape
        self._order = np.argsort(targets.ravel(), kind="stable")
        self._states = states.reshape(targets.size, -1).take(self._order, axis=0)
        classes, within_class_idx = np.divmod(targets.ravel()[self._order], CLASS_SIZE)
        bounds = pairwise(np.searchsorted(classes, np.arange(CLASSES + 1)).tolist())
        self._runs = {
            class_id: slice(start, stop)
            for class_id, (start, stop) in enumerate(bounds)
            if start < stop
        }
        symbol_logits = weights["symbol_bias"].take(classes, axis=0)
        for class_id, rows in self._runs.items():
            symbol_logits[rows] += (
                self._states[rows] @ weights["symbol_output"][class_id]
            )
        self._of_class = _Softmax(
            self._states @ weights["class_output"] + weights["class_bias"], classes
        )
        self._of_symbol = _Softmax(symbol_logits, within_class_idx)

    def logs(self) -> np.ndarray:
        """Return the log probability of each target."""
        return self._unsorted(self._of_class.logs() + self._of_symbol.logs())

    def gradients(self, loss_weights: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the weighted loss with respect to the output layers and the hidden states."""
        weights = self._weights
        loss_weights = loss_weights[self._order]
        d_class_logits = self._of_class.gradient(loss_weights)
        d_symbol_logits = self._of_symbol.gradient(loss_weights)
        ones = np.ones_like(loss_weights)
        gradients = {
            name: np.zeros_like(weights[name])
            for name in ("symbol_output", "symbol_bias")
        }
        gradients |= {
            "class_output": self._states.T @ d_class_logits,
            "class_bias": ones @ d_class_logits,
        }
        d_states = d_class_logits @ weights["class_output"].T
        for class_id, rows in self._runs.items():
            gradients["symbol_output"][class_id] = (
                self._states[rows].T @ d_symbol_logits[rows]
            )
            gradients["symbol_bias"][class_id] = ones[rows] @ d_symbol_logits[rows]
            d_states[rows] += (
                d_symbol_logits[rows] @ weights["symbol_output"][class_id].T
            )
        return gradients, self._unsorted(d_states).reshape(self._shape)

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return values.take(inverse_order, axis=0)


class _Softmax:
    def __init__(self, logits: np.ndarray, chosen: np.ndarray) -> None:
        self._cells = np.arange(len(logits)) * logits.shape[1] + chosen
        self._chosen_logits = logits.take(self._cells)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)

    def logs(self) -> np.ndarray:
        return self._chosen_logits - np.log(self._totals)

    def gradient(self, loss_weights: np.ndarray) -> np.ndarray:
        gradient = self._odds * (loss_weights / self._totals)[:, None]
        gradient.ravel()[self._cells] -= loss_weights
        return gradient


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (batch_size, weights["recurrent"].shape[1]), weights["recurrent"].dtype
    )


def _pack_sequences(lengths: np.ndarray, batch_size: int) -> np.ndarray:
    """Return each text's batch row and start step, greedily assigning texts to the shortest row, longest first."""
    heap = [(0, row) for row in range(batch_size)]
    assignments = np.empty((len(lengths), 2), np.int64)
    for text_idx in np.argsort(-lengths, kind="stable").tolist():
        end, row = heap[0]
        assignments[text_idx] = row, end
        heapq.heapreplace(heap, (end + int(lengths[text_idx]), row))
    return assignments.T
