"""A gated recurrent unit (GRU) network that predicts the next symbol with a class-factored softmax.

Symbols are indexed by descending frequency and binned into classes. The network predicts the class
and then the symbol within it, so prediction cost is about the square root of the vocabulary size.
Arrays have one column per sequence.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gaugebook.llm.arrays import sizes_to_offsets, run_bounds, run_slices

# Training uses the largest batch size that still gives this many updates per chunk.
_MIN_UPDATES = 64
_MAX_LANES = 512
_SCORED_AT_ONCE = 1 << 14


class _Weights(NamedTuple):
    """Views into the flat parameter vector. Both output layers store bias in the last column."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class _StepCache(NamedTuple):
    """The hidden state after one time step and the activations cached for backpropagation."""

    state: np.ndarray
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class Network:
    """GRU architecture for a vocabulary with the given ``frequencies``, in descending order."""

    def __init__(self, frequencies: np.ndarray, hidden_size: int):
        self._frequencies = frequencies
        self._hidden = hidden_size
        self._start = vocab_size = len(frequencies)
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs)
            / sqrt_freqs.sum()
            * np.sqrt(vocab_size)
        ).astype(int)
        self._class_bounds = run_bounds(bins)
        self._class_of = np.unique(bins, return_inverse=True)[1].astype(np.int16)
        self._shapes = [
            (3 * hidden_size, vocab_size + 1),
            (3 * hidden_size, hidden_size),
            (len(self._class_bounds) - 1, hidden_size + 1),
            (vocab_size, hidden_size + 1),
        ]

    def initial_parameters(self, seed: int = 0) -> np.ndarray:
        """Initialize the parameters so that training starts from the unigram distribution."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        weights = self._weights(parameters)
        weights.inputs[:] = rng.normal(0, 0.1, weights.inputs.shape)
        # Decreasing update-gate biases give the hidden units progressively longer time scales.
        weights.inputs[: self._hidden] += np.linspace(1, -3, self._hidden)[:, None]
        weights.recurrent[:] = rng.normal(
            0, 0.3 / self._hidden**0.5, weights.recurrent.shape
        )
        weights.classes[:, -1] = np.log(np.bincount(self._class_of, self._frequencies))
        weights.symbols[:, -1] = np.log(self._frequencies)
        return parameters

    def train(
        self,
        state: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        window: int,
        rate: float,
    ) -> None:
        """Run one pass of truncated backpropagation through time over documents at ``offsets``.

        ``state`` stacks the parameters and AdaGrad's squared-gradient sums and is updated in place.
        """
        parameters, grad_sq_sum = state
        batch_size = int(
            np.clip(len(symbols) // (window * _MIN_UPDATES), 1, _MAX_LANES)
        )
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs = np.resize(self._inputs(symbols, offsets), shape).T.copy()
        targets = np.resize(symbols, shape).T.copy()
        hidden = np.zeros((self._hidden, batch_size), parameters.dtype)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradient, hidden = self.gradient(
                parameters, inputs[steps], targets[steps], hidden
            )
            grad_sq_sum += gradient**2
            parameters -= rate * gradient / np.sqrt(grad_sq_sum + 1)

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        hidden: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient and final hidden state for one window."""
        gradient = np.zeros_like(parameters)
        weights = self._weights(parameters)
        grads = self._weights(gradient)
        carry_mask = inputs != self._start
        steps = []
        for symbols, step_mask in zip(inputs, carry_mask):
            steps.append(self._step(weights, symbols, hidden * step_mask))
            hidden = steps[-1].state
        states = np.concatenate([step.state for step in steps], axis=1)
        d_output = self._output_slopes(weights, states, targets.ravel(), grads)
        d_output = d_output.reshape(self._hidden, *inputs.shape)

        d_gates = np.empty((3 * self._hidden, *inputs.shape), parameters.dtype)
        d_next = 0
        for t, step in reversed(list(enumerate(steps))):
            d_hidden = d_output[:, t] + d_next
            d_gated = d_hidden * step.update
            d_candidate = d_gated * (1 - step.proposal**2)
            d_update = d_gated * (step.proposal - step.previous) * (1 - step.update)
            d_candidate_proj = d_candidate * step.reset
            d_reset = d_candidate_proj * step.recalled * (1 - step.reset)
            np.concatenate([d_update, d_reset, d_candidate], out=d_gates[:, t])
            d_recurrent = np.concatenate([d_update, d_reset, d_candidate_proj])
            grads.recurrent[:] += d_recurrent @ step.previous.T
            d_next = (
                d_hidden - d_gated + weights.recurrent.T @ d_recurrent
            ) * carry_mask[t]
        symbols = inputs.ravel().astype(np.intp)
        for grad_row, d_gate_row in zip(grads.inputs, d_gates):
            np.add.at(grad_row, symbols, d_gate_row.ravel())
        return gradient, hidden

    def log_likelihoods(
        self, parameters: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each document.

        All documents run as one batch, which shrinks as they end. Hidden states are scored one
        window at a time and then discarded, except the last, which carries over to the next window.
        """
        weights = self._weights(parameters)
        inputs = self._inputs(symbols, offsets)
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        hidden = np.zeros((self._hidden, len(lengths)), parameters.dtype)
        log_probs = np.zeros(len(symbols), parameters.dtype)
        for window in run_slices(sizes_to_offsets(batch_sizes)[:-1] // _SCORED_AT_ONCE):
            states, positions = [], []
            for t, batch_size in enumerate(batch_sizes[window].tolist(), window.start):
                positions.append(starts[:batch_size] + t)
                hidden = self._step(
                    weights, inputs[positions[-1]], hidden[:, :batch_size]
                ).state
                states.append(hidden)
            idx = np.concatenate(positions)
            log_probs[idx] = self._output(
                weights, np.concatenate(states, axis=1), symbols[idx]
            )
        return np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)

    def _weights(self, parameters: np.ndarray) -> _Weights:
        bounds = pairwise(
            sizes_to_offsets([rows * columns for rows, columns in self._shapes])
        )
        return _Weights(
            *(parameters[a:b].reshape(s) for (a, b), s in zip(bounds, self._shapes))
        )

    def _inputs(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = self._start
        return inputs

    def _step(
        self, weights: _Weights, symbols: np.ndarray, prev_hidden: np.ndarray
    ) -> _StepCache:
        size = self._hidden
        input_proj = weights.inputs.take(symbols, axis=1)
        hidden_proj = weights.recurrent @ prev_hidden
        gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:-size] + hidden_proj[:-size]))
        update = gates[:size]
        reset = gates[size:]
        candidate_proj = hidden_proj[-size:]
        candidate = np.tanh(input_proj[-size:] + reset * candidate_proj)
        hidden = prev_hidden + update * (candidate - prev_hidden)
        return _StepCache(hidden, prev_hidden, update, reset, candidate_proj, candidate)

    def _softmaxes(
        self, targets: np.ndarray
    ) -> list[tuple[str, slice, slice, np.ndarray]]:
        """Return ``(layer, rows, columns, labels)`` per softmax, given targets sorted by class."""
        classes = self._class_of[targets]
        softmaxes = [("classes", slice(None), slice(None), classes)]
        for columns in run_slices(classes):
            rows = slice(*self._class_bounds[classes[columns.start] :][:2])
            softmaxes.append(("symbols", rows, columns, targets[columns] - rows.start))
        return softmaxes

    def _by_class(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self._class_of[targets], kind="stable")
        return order, np.vstack(
            [states.take(order, axis=1), np.ones(len(order), states.dtype)]
        )

    def _output(
        self, weights: _Weights, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability: ``log P(class) + log P(symbol | class)``."""
        order, features = self._by_class(states, targets)
        log_probs = np.zeros(len(targets), states.dtype)
        for layer, rows, columns, labels in self._softmaxes(targets[order]):
            logits = getattr(weights, layer)[rows] @ features[:, columns]
            logits -= logits.max(axis=0)
            target_logits = logits[labels, np.arange(len(labels))]
            log_probs[order[columns]] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def _output_slopes(
        self,
        weights: _Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: _Weights,
    ) -> np.ndarray:
        """Write the output-layer gradients to ``grads`` and return the hidden-state gradients."""
        order, features = self._by_class(states, targets)
        d_features = np.zeros_like(features)
        for layer, rows, columns, labels in self._softmaxes(targets[order]):
            d_logits = getattr(weights, layer)[rows] @ features[:, columns]
            d_logits -= d_logits.max(axis=0)
            d_logits *= 1 / np.exp(d_logits, out=d_logits).sum(axis=0)
            d_logits[labels, np.arange(len(labels))] -= 1
            getattr(grads, layer)[rows] = d_logits @ features[:, columns].T
            d_features[:, columns] += getattr(weights, layer)[rows].T @ d_logits
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return d_features[:-1].take(inverse_order, axis=1)
