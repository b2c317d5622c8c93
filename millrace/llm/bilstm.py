"""A small bidirectional LSTM in numpy, which gives each item of a sequence one of two labels.

An item comes as two bags of hashed features, which are embedded and joined. Sequences of any
lengths run side by side without padding: the longest come first, and each step takes those that
have not ended.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_FEATURE_SLOTS = 1 << 15

_DIRECTION_INDICES = np.arange(2)[:, None]


class FeatureBags(NamedTuple):
    """The feature slots of one item after the other, and how many each has, which is never 0."""

    slots: np.ndarray
    sizes: np.ndarray


class SequenceFeatures(NamedTuple):
    """A sequence. An item's ``marks`` are summed as vectors, and its ``words`` averaged."""

    marks: FeatureBags
    words: FeatureBags


class _StepCache(NamedTuple):
    at: tuple[np.ndarray, np.ndarray]
    state: np.ndarray
    cell: np.ndarray
    gates: np.ndarray
    exposed: np.ndarray


class _ForwardPass(NamedTuple):
    items: SequenceFeatures
    inputs: np.ndarray
    steps: list[_StepCache]
    states: np.ndarray
    logits: np.ndarray


class BiLstm:
    """The weights, and the passes over them. A feature never seen in training has no effect."""

    def __init__(
        self, marks: int = 24, words: int = 8, hidden: int = 16, seed: int = 0
    ) -> None:
        normal = np.random.default_rng(seed).normal
        weights = {
            "marks": np.zeros((NUM_FEATURE_SLOTS, marks)),
            "words": np.zeros((NUM_FEATURE_SLOTS, words)),
            "input": normal(0, (marks + words) ** -0.5, (2, marks + words, 4 * hidden)),
            "recurrent": normal(0, 0.5 * hidden**-0.5, (2, hidden, 4 * hidden)),
            "bias": np.zeros((2, 1, 4 * hidden)),
            "output": normal(0, hidden**-0.5, (2, hidden, 1)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, sequences: Sequence[SequenceFeatures]) -> np.ndarray:
        """The probability of label 1 for all items, one sequence after the other."""
        return _sigmoid(self._forward(sequences, keep_steps=False).logits)

    def fit(
        self,
        examples: Sequence[tuple[SequenceFeatures, Sequence[int]]],
        updates: int,
        batch_size: int = 24,
        rate: float = 0.02,
        seed: int = 0,
    ) -> None:
        """Train with Adam on sequences whose items are labelled 0, 1 or, if unknown, negative."""
        generator = np.random.default_rng(seed)
        moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in self.weights.items()
        }
        for update in range(1, updates + 1):
            chosen = generator.integers(len(examples), size=batch_size)
            sequences, labels = zip(*(examples[index] for index in chosen))
            correction = (1 - 0.99**update) ** 0.5 / (1 - 0.9**update)
            size = rate * correction * (1 - (update - 1) / updates)
            for name, (rows, gradient) in self.gradients(
                sequences, np.concatenate(labels)
            ).items():
                mean, square = moments[name]
                mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
                square[rows] = 0.99 * square[rows] + 0.01 * gradient**2
                # The large floor keeps a rare word, with its tiny gradient, from a full step.
                self.weights[name][rows] -= (
                    size * mean[rows] / (np.sqrt(square[rows]) + 1e-5)
                )

    def gradients(
        self, sequences: Sequence[SequenceFeatures], labels: np.ndarray
    ) -> dict[str, tuple]:
        """For each weight the rows that the mean cross-entropy depends on, and its gradient."""
        run = self._forward(sequences, keep_steps=True)
        weights = self.weights
        known = labels >= 0
        errors = (_sigmoid(run.logits) - labels) * known / max(known.sum(), 1)
        errors = errors.astype(run.logits.dtype)[:, None]
        d_drive, d_recurrent = self._backward(
            run.steps, errors * _batch_transpose(weights["output"])
        )
        d_inputs = (d_drive @ _batch_transpose(weights["input"])).sum(axis=0)
        d_marks, d_words = np.split(d_inputs, [weights["marks"].shape[1]], axis=1)
        return {
            "marks": _accumulate_embedding_gradients(d_marks, run.items.marks),
            "words": _accumulate_embedding_gradients(
                d_words / run.items.words.sizes[:, None], run.items.words
            ),
            "input": (..., run.inputs.T @ d_drive),
            "recurrent": (..., d_recurrent),
            "bias": (..., d_drive.sum(axis=1, keepdims=True)),
            "output": (..., _batch_transpose(run.states) @ errors),
        }

    def _forward(
        self, sequences: Sequence[SequenceFeatures], keep_steps: bool
    ) -> _ForwardPass:
        weights = self.weights
        items = SequenceFeatures(
            *(FeatureBags(*map(np.concatenate, zip(*bags))) for bags in zip(*sequences))
        )
        marks = _sum_embeddings(weights["marks"], items.marks)
        words = _sum_embeddings(weights["words"], items.words)
        inputs = np.hstack(
            [marks, words / items.words.sizes[:, None].astype(words.dtype)]
        )
        drive = inputs @ weights["input"] + weights["bias"]

        lengths = np.array([len(sequence.marks.sizes) for sequence in sequences])
        order = np.argsort(-lengths, kind="stable")
        places = np.stack([lengths.cumsum() - lengths, lengths.cumsum() - 1])[:, order]
        hidden = weights["recurrent"].shape[1]
        state = cell = np.zeros((2, len(lengths), hidden), drive.dtype)
        states = np.zeros((2, len(inputs), hidden), drive.dtype)
        steps = []
        for active in np.searchsorted(-lengths[order], -np.arange(lengths.max())):
            at = _DIRECTION_INDICES, places[:, :active]
            state, cell = state[:, :active], cell[:, :active]
            gates = _sigmoid(drive[at] + state @ weights["recurrent"])
            admit, keep, show, proposal = _split_gates(gates)
            new_cell = keep * cell + admit * (2 * proposal - 1)
            exposed = np.tanh(new_cell)
            if keep_steps:
                steps.append(_StepCache(at, state, cell, gates, exposed))
            state = show * exposed
            cell = new_cell
            places = places + [[1], [-1]]
            states[at] = state
        return _ForwardPass(
            items,
            inputs,
            steps,
            states,
            (states @ weights["output"]).sum(axis=0).ravel(),
        )

    def _backward(
        self, steps: list[_StepCache], d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Back-propagate through time, to the gates' drive and the recurrent weights."""
        recurrent = self.weights["recurrent"]
        d_drive = np.zeros((2, d_states.shape[1], recurrent.shape[2]), d_states.dtype)
        d_recurrent = np.zeros_like(recurrent)
        from_state, from_cell = np.zeros((2, *steps[0].state.shape), d_states.dtype)
        for step in reversed(steps):
            active = step.state.shape[1]
            admit, keep, show, proposal = _split_gates(step.gates)
            d_state = d_states[step.at] + from_state[:, :active]
            d_cell = d_state * show * (1 - step.exposed**2) + from_cell[:, :active]
            d_gates = [
                d_cell * (2 * proposal - 1),
                d_cell * step.cell,
                d_state * step.exposed,
                d_cell * 2 * admit,
            ]
            d_drive[step.at] = d_sum = (
                np.concatenate(d_gates, 2) * step.gates * (1 - step.gates)
            )
            d_recurrent += _batch_transpose(step.state) @ d_sum
            from_state[:, :active] = d_sum @ _batch_transpose(recurrent)
            from_cell[:, :active] = d_cell * keep
        return d_drive, d_recurrent


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(*gates.shape[:2], 4, -1).transpose(2, 0, 1, 3)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)


def _sum_embeddings(vectors: np.ndarray, bags: FeatureBags) -> np.ndarray:
    return np.add.reduceat(
        vectors.take(bags.slots, axis=0), bags.sizes.cumsum() - bags.sizes
    )


def _accumulate_embedding_gradients(
    gradient: np.ndarray, bags: FeatureBags
) -> tuple[np.ndarray, np.ndarray]:
    """The slots in use, and for each the summed gradient of the items that have it."""
    used = np.flatnonzero(np.bincount(bags.slots))
    sums = [
        np.bincount(bags.slots, np.repeat(column, bags.sizes))[used]
        for column in gradient.T
    ]
    return used, np.column_stack(sums)
