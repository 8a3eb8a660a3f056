"""The arithmetic of a gated recurrent language model, for tasks to run on their share of a corpus.

The output softmax is factored: id ``i`` is member ``i % side`` of class ``i // side``, and its probability is that
of its class times its own within the class. That takes 2 * side logits per token instead of side * side.
Inside the recurrence, arrays have a row per unit and a column per text, so that each gate is contiguous.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import prod
from typing import NamedTuple, Self

import numpy as np

from prepcast.llm.ragged import RaggedArray, lengths_to_offsets, slices_by_size

# Ends every text, and is the input from which the first token of the next is predicted, with a cleared state.
END = 0

_MASKED_LOGIT = -1e4
_TINY = np.finfo(np.float32).tiny
_SCORED_AT_ONCE = 2**14
_MAX_LANES, _MIN_UPDATES = 512, 200
_MOMENTUM = 0.9
_VARIANCE_MOMENTUM = 0.99
_MAX_NORM = 1.0
_DAMPING = 1e-4


class StepCache(NamedTuple):
    """What the backward pass needs of one time step."""

    embedded: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


def _softmax(weights: np.ndarray, states: np.ndarray) -> np.ndarray:
    logits = weights @ states.T
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


class GruNetwork:
    """Named views of one flat vector of ``weights``, which is what gets updated, sent and averaged."""

    def __init__(self, side: int, hidden: int, weights: np.ndarray | None = None):
        gates = (3 * hidden, hidden)
        output = (side, hidden + 1)
        shapes = [
            (side * side, hidden),
            gates,
            gates,
            (3 * hidden, 1),
            output,
            (side, *output),
        ]
        offsets = lengths_to_offsets([prod(shape) for shape in shapes])
        self.side, self.hidden = side, hidden
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_member,
        ) = (
            self.weights[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), shapes)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, side: int, hidden: int, seed: int) -> Self:
        """A random network whose output is, to begin with, the frequencies of the ids."""
        network = cls(side, hidden)
        random = np.random.default_rng(seed)
        for matrix in (network.embeddings, network.from_input, network.from_state):
            matrix[:] = random.normal(0, hidden**-0.5, matrix.shape)
        # Update gates from open to nearly shut give the units memories from one word to about a hundred.
        network.bias[:hidden, 0] = np.linspace(-1, 4.5, hidden)
        by_class = counts.reshape(side, side)
        for layer, found in (
            (network.to_class, by_class.sum(axis=1)),
            (network.to_member, by_class),
        ):
            layer[..., -1] = np.log(
                found, where=found > 0, out=np.full(found.shape, _MASKED_LOGIT)
            )
        return network

    def _step(self, inputs: np.ndarray, before: np.ndarray) -> StepCache:
        size = self.hidden
        embedded = self.embeddings.take(inputs, axis=0)
        driven = self.from_input @ embedded.T
        recalled = self.from_state @ before
        driven += self.bias
        gates = 0.5 + 0.5 * np.tanh(0.5 * (driven[: 2 * size] + recalled[: 2 * size]))
        update = gates[:size]
        reset = gates[size:]
        recalled = recalled[2 * size :]
        proposal = np.tanh(driven[2 * size :] + reset * recalled)
        return StepCache(
            embedded,
            before,
            update,
            reset,
            recalled,
            proposal,
            proposal + update * (before - proposal),
        )

    def _with_ones(self, states: list[np.ndarray]) -> np.ndarray:
        """The states as rows, each followed by a 1 for the bias of the output layers."""
        rows = np.ones(
            (sum(state.shape[1] for state in states), self.hidden + 1),
            self.weights.dtype,
        )
        np.concatenate([state.T for state in states], out=rows[:, :-1])
        return rows

    def _factors(
        self, targets: np.ndarray
    ) -> Iterator[tuple[int | None, slice, np.ndarray]]:
        """For sorted targets, each softmax to evaluate: its class, or None for that of classes; rows; right answers."""
        classes, members = np.divmod(targets, self.side)
        yield None, slice(None), classes
        for number, (start, end) in enumerate(
            pairwise(np.searchsorted(classes, np.arange(self.side + 1)).tolist())
        ):
            if start < end:
                yield number, slice(start, end), members[start:end]

    def _layer(self, number: int | None) -> np.ndarray:
        return self.to_class if number is None else self.to_member[number]

    def _log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        order = np.argsort(targets)
        logs = np.zeros(len(targets))
        states = states.take(order, axis=0)
        for number, rows, answers in self._factors(targets[order]):
            found = _softmax(self._layer(number), states[rows])[
                answers, np.arange(len(answers))
            ]
            logs[order[rows]] += np.log(np.maximum(found, _TINY))
        return logs

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """The natural log of the probability of each whole text, given as ids that close with ``END``.

        All texts advance together, longest first, in windows of bounded size. Each keeps its state to its end.
        """
        order = np.argsort(-texts.lengths, kind="stable")
        starts = texts.offsets[order]
        totals = np.zeros(len(texts))
        running = np.searchsorted(
            -texts.lengths[order], -np.arange(texts.lengths.max(initial=0))
        )
        inputs = np.full(len(texts), END)
        state = np.zeros((self.hidden, len(texts)), self.weights.dtype)
        for window in slices_by_size(running, _SCORED_AT_ONCE):
            states, targets = [], []
            for time, width in enumerate(running[window].tolist(), window.start):
                state = self._step(inputs[:width], state[:, :width]).after
                inputs = texts.values[starts[:width] + time]
                states.append(state)
                targets.append(inputs)
            logs = self._log_probabilities(
                self._with_ones(states), np.concatenate(targets)
            )
            totals += np.bincount(
                np.concatenate([order[: len(found)] for found in targets]),
                logs,
                len(texts),
            )
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the mean loss through one window of time steps by lanes. Also returns the state after it."""
        steps = []
        slopes = GruNetwork(self.side, self.hidden, np.zeros_like(self.weights))
        goes_on = (inputs != END).astype(self.weights.dtype)
        for ids, keep in zip(inputs, goes_on):
            steps.append(self._step(ids, state * keep))
            state = steps[-1].after

        order = np.argsort(targets.ravel())
        states = self._with_ones([step.after for step in steps]).take(order, axis=0)
        pulls = np.zeros_like(states)
        for number, rows, answers in self._factors(targets.ravel()[order]):
            errors = _softmax(self._layer(number), states[rows])
            errors[answers, np.arange(len(answers))] -= 1
            slopes._layer(number)[:] = errors @ states[rows]
            pulls[rows] += errors.T @ self._layer(number)
        states[order] = pulls
        from_output = states[:, :-1].reshape(*inputs.shape, self.hidden)

        carried = np.zeros_like(state)
        to_embeddings = np.empty((*inputs.shape, self.hidden), state.dtype)
        for time, step in reversed(list(enumerate(steps))):
            pull = carried + from_output[time].T
            let_in = pull * (1 - step.update)
            proposal = let_in * (1 - step.proposal**2)
            recalled = proposal * step.reset
            update = let_in * step.update * (step.before - step.proposal)
            gates = np.concatenate(
                [update, recalled * step.recalled * (1 - step.reset), proposal]
            )
            slopes.from_input += gates @ step.embedded
            slopes.bias += gates.sum(axis=1, keepdims=True)
            np.matmul(gates.T, self.from_input, out=to_embeddings[time])
            gates[2 * self.hidden :] = recalled
            slopes.from_state += gates @ step.before.T
            carried = (pull * step.update + self.from_state.T @ gates) * goes_on[time]
        cells = (inputs[..., None] * self.hidden + np.arange(self.hidden)).ravel()
        np.add.at(slopes.embeddings.reshape(-1), cells, to_embeddings.ravel())
        return slopes.weights / inputs.size, state


class GruTrainer:
    """Truncated backpropagation with Adam. The weights of its network change in place."""

    def __init__(self, network: GruNetwork, window: int, learning_rate: float):
        self._network = network
        self._window = window
        self._rate = learning_rate
        self._mean = np.zeros_like(network.weights)
        self._variance = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, ids: np.ndarray) -> None:
        """One pass over texts that are laid end to end and cut into equal lanes; the last lane wraps around.

        A lane carries its state from window to window, while the gradient stops at the window's edge.
        """
        lanes = int(np.clip(len(ids) // (self._window * _MIN_UPDATES), 1, _MAX_LANES))
        inputs, targets = (
            np.resize(row, (lanes, -(-len(ids) // lanes))).T.copy()
            for row in (np.roll(ids, 1), ids)
        )
        state = np.zeros((self._network.hidden, lanes), np.float32)
        # Few lanes give noisy gradients, and steps that shrink towards the end let the weights settle.
        rate = self._rate * (lanes / _MAX_LANES) ** 0.25
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            slope, state = self._network.gradient(
                inputs[window], targets[window], state
            )
            self._descend(slope, rate * min(1, 2 * (1 - start / len(inputs))))

    def _descend(self, slope: np.ndarray, rate: float) -> None:
        slope *= _MAX_NORM / max(float(np.linalg.norm(slope)), _MAX_NORM)
        self._updates += 1
        self._mean += (1 - _MOMENTUM) * (slope - self._mean)
        self._variance += (1 - _VARIANCE_MOMENTUM) * (slope**2 - self._variance)
        rate *= (1 - _VARIANCE_MOMENTUM**self._updates) ** 0.5 / (
            1 - _MOMENTUM**self._updates
        )
        self._network.weights -= (
            rate * self._mean / (np.sqrt(self._variance) + _DAMPING)
        )
