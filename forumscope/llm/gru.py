"""A gated recurrent unit (GRU) network over symbols (Cho et al., 2014), implemented in NumPy.

The output is factored as P(class) x P(symbol | class), so a step costs two small softmaxes instead
of one over all symbols (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Sequences are
processed in batches; arrays have the feature axis first and the batch axis last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from forumscope.llm.adam import Adam
from forumscope.llm.batches import group_offsets

# End-of-document marker. As an input, it resets the hidden state and starts the next document.
END_SYMBOL = 0

_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 48
_TOKENS_PER_SCORING_WINDOW = 8_192
_INITIAL_UPDATE_GATE_BIAS = 1.5
# Prevents Adam from taking full-size steps on the noisy gradients of rare symbols.
_GRADIENT_FLOOR = 1e-5


@dataclass(frozen=True)
class NetworkShape:
    hidden: int = 16
    n_classes: int = 48
    class_size: int = 48

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.class_size

    @property
    def matrices(self) -> tuple[tuple[int, ...], ...]:
        """Embedding, input, recurrent, class and member shapes. An extra last column is a bias."""
        return (
            (self.hidden, self.n_symbols),
            (3 * self.hidden, self.hidden + 1),
            (3 * self.hidden, self.hidden),
            (self.n_classes, self.hidden + 1),
            (self.n_classes, self.class_size, self.hidden + 1),
        )


class _StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def _append_bias_row(features: np.ndarray) -> np.ndarray:
    return np.concatenate([features, np.ones_like(features[:1])])


def _softmax(
    logits: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log probability of each column's target.

    Overwrites ``logits``. If ``compute_gradient`` is set, it holds the loss gradient on return.
    """
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_gradient:
        logits *= 1 / exp_sums
        logits[target_indices] -= 1
    return target_logits - np.log(exp_sums)


class GruNetwork:
    """A GRU whose weights are views of one flat vector, to be sent, updated and averaged together."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray) -> None:
        self.shape, self.parameters = shape, parameters
        parts = np.split(
            parameters, np.cumsum([math.prod(dims) for dims in shape.matrices])[:-1]
        )
        self.embedding, self.input, self.recurrent, self.classes, self.members = (
            part.reshape(dims) for part, dims in zip(parts, shape.matrices)
        )

    @classmethod
    def from_frequencies(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
    ) -> GruNetwork:
        """Initialize a network to predict the unigram ``frequencies``, which must be positive."""
        network = cls(shape, np.zeros(sum(map(math.prod, shape.matrices)), np.float32))
        rng = np.random.default_rng(seed)
        for matrix in (network.embedding, network.input[:, :-1], network.recurrent):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(shape.hidden), matrix.shape)
        network.input[shape.hidden : 2 * shape.hidden, -1] = _INITIAL_UPDATE_GATE_BIAS
        by_class = frequencies.reshape(shape.n_classes, shape.class_size)
        network.classes[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.members[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def _advance(self, inputs: np.ndarray, state: np.ndarray) -> Iterator[_StepCache]:
        n_hidden = self.shape.hidden
        for symbols in inputs:
            prev_state = state * (symbols != END_SYMBOL)
            embedded = _append_bias_row(self.embedding.take(symbols, axis=1))
            input_proj = self.input @ embedded
            hidden_proj = self.recurrent @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * n_hidden] + hidden_proj[: 2 * n_hidden])
            )
            candidate = np.tanh(
                input_proj[2 * n_hidden :]
                + gates[:n_hidden] * hidden_proj[2 * n_hidden :]
            )
            state = candidate + gates[n_hidden:] * (prev_state - candidate)
            yield _StepCache(
                embedded,
                prev_state,
                gates,
                hidden_proj[2 * n_hidden :],
                candidate,
                state,
            )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: GruNetwork | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each target.

        If ``gradient`` is given, write the output layer's gradients to it and overwrite ``states``
        with the gradient of the loss with respect to them.
        """
        classes, members = np.divmod(targets, self.shape.class_size)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        bounds = pairwise(group_offsets(np.bincount(classes)).tolist())
        groups = [
            (i, slice(start, stop))
            for i, (start, stop) in enumerate(bounds)
            if start < stop
        ]
        features = _append_bias_row(states.take(order, axis=1))
        class_logits = self.classes @ features
        member_logits = np.empty((self.shape.class_size, len(targets)), states.dtype)
        for i, group in groups:
            np.matmul(self.members[i], features[:, group], out=member_logits[:, group])
        log_probabilities = _softmax(class_logits, classes[order], gradient is not None)
        log_probabilities += _softmax(
            member_logits, members[order], gradient is not None
        )
        if gradient is not None:
            gradient.classes[:] = class_logits @ features.T
            d_features = self.classes.T @ class_logits
            for i, group in groups:
                gradient.members[i] = member_logits[:, group] @ features[:, group].T
                d_features[:, group] += self.members[i].T @ member_logits[:, group]
            states[:] = d_features[:-1].take(inverse_order, axis=1)
        return log_probabilities[inverse_order]

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, gradient and final hidden state for one (time, batch) window."""
        n_hidden = self.shape.hidden
        steps = list(self._advance(inputs, state))
        gradient = GruNetwork(self.shape, np.zeros_like(self.parameters))
        d_outputs = np.hstack([step.state for step in steps])
        loss = -self._predict(d_outputs, targets.ravel(), gradient).mean()
        d_next, d_embedded = 0, []
        for symbols, step, d_output in reversed(
            [*zip(inputs, steps, np.hsplit(d_outputs, len(steps)))]
        ):
            d_state = d_output + d_next
            reset_gate = step.gates[:n_hidden]
            update_gate = step.gates[n_hidden:]
            d_candidate = (
                d_state * (1 - update_gate) * (1 - step.proposal * step.proposal)
            )
            d_proj = np.concatenate(
                [
                    d_candidate * step.recalled,
                    d_state * (step.before - step.proposal),
                    d_candidate,
                ]
            )
            d_proj[: 2 * n_hidden] *= step.gates * (1 - step.gates)
            gradient.input += d_proj @ step.embedded.T
            d_embedded.append(self.input[:, :-1].T @ d_proj)
            d_proj[2 * n_hidden :] *= reset_gate
            gradient.recurrent += d_proj @ step.before.T
            d_next = (d_state * update_gate + self.recurrent.T @ d_proj) * (
                symbols != END_SYMBOL
            )
        for row, token_gradients in zip(
            gradient.embedding, np.hstack(d_embedded[::-1])
        ):
            row[:] = np.bincount(inputs.ravel(), token_gradients, len(row))
        return loss, gradient.parameters / targets.size, steps[-1].state

    def train(self, symbols: np.ndarray, rate: float, bptt_steps: int) -> None:
        """Train for one epoch on concatenated documents with truncated backpropagation through time.

        The hidden state carries over between windows; gradients do not.
        """
        batch_size = int(
            np.clip(len(symbols) // (bptt_steps * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        # The last sequence in the batch is padded by wrapping around to the first document.
        batch_shape = batch_size, math.ceil(len(symbols) / batch_size)
        inputs, targets = (
            np.resize(row, batch_shape).T.copy()
            for row in (np.roll(symbols, 1), symbols)
        )
        optimizer = Adam(self.parameters, _GRADIENT_FLOOR)
        state = np.zeros((self.shape.hidden, batch_size), self.parameters.dtype)
        for start in range(0, len(targets), bptt_steps):
            span = slice(start, start + bptt_steps)
            _, gradient, state = self.backpropagate(inputs[span], targets[span], state)
            optimizer.step(gradient, rate)

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each concatenated document, given their ``lengths``.

        Each document is one sequence in the batch, and its hidden state carries across windows.
        """
        active_docs = np.argsort(-lengths)
        starts = group_offsets(lengths)
        totals = np.zeros(len(lengths))
        state = np.zeros((self.shape.hidden, len(active_docs)), self.parameters.dtype)
        offset = 0
        while len(active_docs := active_docs[lengths[active_docs] > offset]):
            # End the window by the median document length, so at most half of it is padding.
            n_steps = 1 + _TOKENS_PER_SCORING_WINDOW // len(active_docs)
            stop = min(offset + n_steps, lengths[active_docs[len(active_docs) // 2]])
            time_steps = np.arange(offset, stop)[:, None]
            positions = starts[active_docs] + np.minimum(
                time_steps, lengths[active_docs] - 1
            )
            steps = self._advance(symbols[positions - 1], state[:, : len(active_docs)])
            states = [step.state for step in steps]
            scores = self._predict(
                np.hstack(states), symbols[positions].ravel()
            ).reshape(positions.shape)
            totals[active_docs] += scores.sum(
                axis=0, dtype=np.float64, where=time_steps < lengths[active_docs]
            )
            state, offset = states[-1], stop
        return totals / math.log(10)
