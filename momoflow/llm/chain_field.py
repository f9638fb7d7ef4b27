"""A linear-chain conditional random field with two labels, over many sequences at once."""

from __future__ import annotations

import numpy as np


def _by_length(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First items of the sequences, longest first, and how many have an item t."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    longest = length[order[0]] if len(order) else 0
    return first[:-1][order], np.searchsorted(-length[order], -np.arange(longest), "left")


def good_marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all sequences at once.

    `scores` has a row (bad, good) per item and `moves[a, b]` scores label b after
    a. Returns each item's label probabilities and the expected count of each move.
    Step t touches only the sequences with an item t.
    """
    start, active = _by_length(first)
    potential, step = np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0)), np.exp(np.clip(moves, -30, 30))
    forward, backward = np.zeros_like(potential), np.ones_like(potential)
    for t, n in enumerate(active):
        at = start[:n] + t
        value = potential[at] if t == 0 else (forward[at - 1] @ step) * potential[at]
        forward[at] = value / value.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = start[: active[t]] + t
        ahead = potential[at] * backward[at]
        both = forward[at - 1][:, :, None] * step[None] * ahead[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        value = ahead @ step.T
        backward[at - 1] = value / value.sum(1, keepdims=True)
    found = forward * backward
    return found / found.sum(1, keepdims=True), expected


def best_labels(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely labels of each whole sequence (true for good)."""
    start, active = _by_length(first)
    best, came = scores.astype(float).copy(), np.zeros(scores.shape, np.int8)
    for t in range(1, len(active)):
        at = start[: active[t]] + t
        ways = best[at - 1][:, :, None] + moves[None]
        came[at] = ways.argmax(1)
        best[at] += ways.max(1)
    labels = np.zeros(len(scores), np.int8)
    labels[first[1:][np.diff(first) > 0] - 1] = best[first[1:][np.diff(first) > 0] - 1].argmax(1)
    for t in range(len(active) - 1, 0, -1):
        at = start[: active[t]] + t
        labels[at - 1] = came[at, labels[at]]
    return labels == 1


def fit_field(x: np.ndarray, label: np.ndarray, first: np.ndarray, steps: int = 150, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient steps with momentum and per-weight scaling.

    `x` has a row of features per item, `label` its label, and `first` each
    sequence's first row with the total at the end. Returns the features' weights for
    "good" and the 2 by 2 scores of one label following another.
    """
    spread = np.where(x.std(0) > 1e-6, x.std(0), 1.0)
    x = x / spread
    observed = np.zeros((2, 2))
    inner = np.ones(len(x), bool)
    inner[first[:-1]] = False
    np.add.at(observed, (label[np.flatnonzero(inner) - 1], label[inner]), 1)
    theta = np.zeros(x.shape[1] + 4)
    speed, scale = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, steps + 1):
        marginal, expected = good_marginals(np.column_stack([np.zeros(len(x)), x @ theta[:-4]]), theta[-4:].reshape(2, 2), first)
        slope = np.append(x.T @ (label - marginal[:, 1]), observed - expected) / len(x) - ridge * theta
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta += 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(scale / (1 - 0.99**k)) + 1e-8)
    return theta[:-4] / spread, theta[-4:].reshape(2, 2)
