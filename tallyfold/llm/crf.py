"""A linear-chain conditional random field, vectorized over batches of sequences."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyfold.llm.arrays import lengths_to_offsets, concat_ranges

_EPOCHS = 80
_LEARNING_RATE = 0.7
_L2 = 0.05


class PackedSequences:
    """Sequences of word type ids, packed in time-major order with the longest sequence first.

    The tokens of each time step are contiguous, and a sequence keeps the same index in every step.
    A pass over all sequences therefore takes one array operation per step, without padding.
    """

    def __init__(self, type_ids: np.ndarray, lengths: np.ndarray) -> None:
        offsets = lengths_to_offsets(lengths[lengths > 0])
        starts = offsets[:-1][np.argsort(-np.diff(offsets))]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        self.steps = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))
        self.tokens = starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        self.tokens += np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        # Type id -1 marks a sequence boundary.
        prev_ids = np.roll(type_ids, 1)
        next_ids = np.roll(type_ids, -1)
        prev_ids[offsets[:-1]] = next_ids[offsets[1:] - 1] = -1
        self.windows = [ids[self.tokens] for ids in (prev_ids, type_ids, next_ids)]


@dataclass
class Crf:
    """Feature weights for a token and its two neighbours, plus label transition weights."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        type_features: Sequence[Sequence[str]],
        batch: PackedSequences,
        labels: np.ndarray,
        num_classes: int,
    ) -> "Crf":
        """Maximise the regularised likelihood with AdaGrad, given each word type's features."""
        names = sorted(
            {name for features in type_features for name in features} | {"edge"}
        )
        model = cls(
            {name: feature_id for feature_id, name in enumerate(names)},
            np.zeros((len(batch.windows), len(names), num_classes)),
            np.zeros((num_classes, num_classes)),
        )
        type_ids, features = model._active(type_features)
        one_hot = np.eye(num_classes)[:, labels[batch.tokens]]
        observed_transitions = sum(
            one_hot[:, prev_start : prev_start + stop - start]
            @ one_hot[:, start:stop].T
            for (prev_start, _), (start, stop) in pairwise(batch.steps)
        )
        accumulators = [
            np.full_like(model.weights, 1e-8),
            np.full_like(model.transitions, 1e-8),
        ]
        for _ in range(_EPOCHS):
            marginals, expected_transitions = model._expectations(
                model._scores(type_ids, features, batch), batch
            )
            grad = np.zeros_like(model.weights)
            for window, window_grad in zip(batch.windows, grad):
                bins = window % (len(type_features) + 1)
                errors = [
                    np.bincount(bins, row, len(type_features) + 1)
                    for row in marginals - one_hot
                ]
                np.add.at(window_grad, features, np.transpose(errors)[type_ids])
            grads = (grad, expected_transitions - observed_transitions)
            for param, grad, accumulator in zip(
                (model.weights, model.transitions), grads, accumulators
            ):
                grad = grad + _L2 * param
                accumulator += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    def viterbi(
        self, type_features: Sequence[Sequence[str]], batch: PackedSequences
    ) -> np.ndarray:
        """Return each token's label on the most probable path through its sequence."""
        scores = self._scores(*self._active(type_features), batch)
        transitions = self.transitions.astype(np.float32)
        for (prev_start, _), (start, stop) in pairwise(batch.steps):
            candidates = (
                scores[:, None, prev_start : prev_start + stop - start]
                + transitions[:, :, None]
            )
            scores[:, start:stop] += candidates.max(axis=0)

        labels = np.empty(len(batch.tokens), np.int64)
        next_labels = np.empty(0, np.int64)
        for start, stop in reversed(batch.steps):
            scores[:, start : start + len(next_labels)] += transitions[:, next_labels]
            next_labels = labels[batch.tokens[start:stop]] = scores[
                :, start:stop
            ].argmax(axis=0)
        return labels

    def _active(self, type_features: Sequence[Sequence[str]]) -> np.ndarray:
        """Return aligned type and feature ids for known features; the last type is the boundary."""
        pairs = [
            (type_id, self.features[name])
            for type_id, names in enumerate([*type_features, ["edge"]])
            for name in names
            if name in self.features
        ]
        return np.transpose(pairs)

    def _scores(
        self, type_ids: np.ndarray, features: np.ndarray, batch: PackedSequences
    ) -> np.ndarray:
        """Compute emission scores with shape (num_labels, num_tokens)."""
        scores = np.zeros((len(self.transitions), len(batch.tokens)), np.float32)
        for window, weights in zip(batch.windows, self.weights):
            for label, row in enumerate(scores):
                row += np.bincount(type_ids, weights[features, label]).astype(
                    np.float32
                )[window]
        return scores

    def _expectations(
        self, scores: np.ndarray, batch: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute token marginals and expected transition counts using forward-backward."""
        potentials = np.exp(self.transitions)
        beliefs = np.exp(scores.astype(np.float64) - scores.max(axis=0))
        for (prev_start, _), (start, stop) in pairwise(batch.steps):
            beliefs[:, start:stop] *= (
                potentials.T @ beliefs[:, prev_start : prev_start + stop - start]
            )
            beliefs[:, start:stop] /= beliefs[:, start:stop].sum(axis=0)
        beliefs /= beliefs.sum(axis=0)

        expected_transitions = np.zeros_like(potentials)
        for (prev_start, _), (start, stop) in reversed(list(pairwise(batch.steps))):
            forward = beliefs[:, prev_start : prev_start + stop - start]
            posterior_ratio = beliefs[:, start:stop] / (potentials.T @ forward)
            expected_transitions += potentials * (forward @ posterior_ratio.T)
            forward *= potentials @ posterior_ratio
        return beliefs, expected_transitions
