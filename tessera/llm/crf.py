"""A linear-chain conditional random field in numpy: trained on few sequences, decoded by Viterbi in batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BATCH = 1 << 16  # sequence elements decoded together, padding included


@dataclass
class Crf:
    """Weights of a field over ``labels``: one row per known feature, plus label pairs, starts and ends.

    An element is a list of feature names; unknown ones are ignored.
    """

    labels: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray
    ends: np.ndarray  # first row: starts

    def _scores(self, sequence: Sequence[Sequence[str]]) -> np.ndarray:
        rows = np.zeros((len(sequence), len(self.labels)))
        for row, names in zip(rows, sequence):
            known = [self.features[n] for n in names if n in self.features]
            row += self.weights[known].sum(axis=0)
        return rows

    def decode(self, sequences: Sequence[Sequence[Sequence[str]]]) -> list[list[str]]:
        """The best label sequence of each sequence. Sequences of similar length go through numpy together."""
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        result: list[list[str]] = [[] for _ in sequences]
        while order:
            longest = max(1, len(sequences[order[-1]]))
            batch, order = order[-max(1, BATCH // longest) :], order[: -max(1, BATCH // longest)]
            lengths = np.array([len(sequences[i]) for i in batch])
            scores = np.zeros((len(batch), longest, len(self.labels)))
            for row, i in zip(scores, batch):
                row[: len(sequences[i])] = self._scores(sequences[i])
            for i, path, length in zip(batch, self._viterbi(scores, lengths), lengths):
                result[i] = [self.labels[k] for k in path[:length]]
        return result

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        count, longest, size = scores.shape
        best = self.ends[0] + scores[:, 0]
        back = np.zeros((count, longest, size), np.int32)
        back[:] = np.arange(size)  # beyond a sequence's end its labels stay as they are
        for step in range(1, longest):
            on = np.flatnonzero(lengths > step)
            paths = best[on, :, None] + self.pairs
            back[on, step] = paths.argmax(axis=1)
            best[on] = paths.max(axis=1) + scores[on, step]
        path = np.zeros((count, longest), np.int64)
        path[:, -1] = (best + self.ends[1]).argmax(axis=1)
        for step in range(longest - 1, 0, -1):
            path[:, step - 1] = back[np.arange(count), step, path[:, step]]
        return path


def train(
    sequences: Sequence[Sequence[Sequence[str]]],
    tags: Sequence[Sequence[str]],
    labels: tuple[str, ...],
    rounds: int = 300,
    penalty: float = 0.02,
) -> Crf:
    """Fit the field to labelled sequences, none of them empty, by gradient ascent on the penalised likelihood."""
    names = {n: i for i, n in enumerate(sorted({n for s in sequences for e in s for n in e}))}
    count, longest, size = len(sequences), max(map(len, sequences)), len(labels)
    seen = np.zeros((count, longest, len(names)))
    truth = np.zeros((count, longest, size))
    for i, (sequence, tagged) in enumerate(zip(sequences, tags)):
        for j, (element, tag) in enumerate(zip(sequence, tagged)):
            seen[i, j, [names[n] for n in element]] = 1
            truth[i, j, labels.index(tag)] = 1
    real = truth.any(axis=2)
    last = real.sum(axis=1) - 1
    every = np.arange(count)
    true_pairs = np.einsum("ija,ijb->ab", truth[:, :-1], truth[:, 1:])
    true_ends = np.stack((truth[:, 0].sum(axis=0), truth[every, last].sum(axis=0)))
    values = [np.zeros((len(names), size)), np.zeros((size, size)), np.zeros((2, size))]
    squares = [np.zeros_like(v) for v in values]
    for _ in range(rounds):
        weights, pairs, ends = values
        scores = seen @ weights
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + ends[0]
        for j in range(1, longest):
            forward[:, j] = scores[:, j] + _log_sum(forward[:, j - 1, :, None] + pairs, 1)
        backward[every, last] = ends[1]
        for j in range(longest - 2, -1, -1):
            inner = _log_sum(pairs + (scores[:, j + 1] + backward[:, j + 1])[:, None, :], 2)
            backward[:, j] = np.where((j < last)[:, None], inner, backward[:, j])
        total = _log_sum(forward[every, last] + ends[1], 1)
        odds = np.exp(forward + backward - total[:, None, None]) * real[:, :, None]
        joint = forward[:, :-1, :, None] + pairs + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        joint = np.exp(np.where(real[:, 1:, None, None], joint, -np.inf)).sum(axis=(0, 1))
        expected_ends = np.stack((odds[:, 0].sum(axis=0), odds[every, last].sum(axis=0)))
        slopes = [np.einsum("ijf,ijl->fl", seen, truth - odds), true_pairs - joint, true_ends - expected_ends]
        for value, slope, square in zip(values, slopes, squares):
            slope -= penalty * value
            square += slope**2
            value += 0.5 * slope / np.sqrt(square + 1e-8)
    return Crf(labels, names, *values)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)
