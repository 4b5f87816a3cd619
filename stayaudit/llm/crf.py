"""A linear-chain conditional random field with two tags, for long batches of sequences.

Tag 1 marks tokens of interest. A token's evidence is the sum of its features'
weights; transitions have weights of their own. Messages pass as log odds, a
step of all sequences at a time.
"""

from __future__ import annotations

import numpy as np


def _step(odds: np.ndarray, to1: tuple[float, float], to0: tuple[float, float]) -> np.ndarray:
    """Log odds of a neighbour's tag, from this tag's and the weights from tags 0 and 1."""
    return np.logaddexp(to1[0], to1[1] + odds) - np.logaddexp(to0[0], to0[1] + odds)


def messages(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each token and all before it say of its tag, and what all after it say, as log odds.

    Sequences lie end to end in ``evidence``; the sum of both results gives
    the tokens' marginals. ``moves`` holds the weights of the transitions 0-1,
    1-0 and 1-1; 0-0 is zero.
    """
    up, down, stay = moves.tolist()
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    counts = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(int(lengths.max(initial=0))), side="right")
    ahead, back = evidence.astype(float), np.zeros(len(evidence))
    for t in range(1, len(counts)):
        at = starts[: counts[t]] + t
        ahead[at] += _step(ahead[at - 1], (up, stay), (0.0, down))
    for t in range(len(counts) - 2, -1, -1):
        at = starts[: counts[t + 1]] + t
        back[at] = _step(evidence[at + 1] + back[at + 1], (down, stay), (0.0, up))
    return ahead, back


def likely(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, size: int, rounds: int = 60, decay: float = 1e-5, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features and of the moves, by gradient ascent on the tags' likelihood.

    ``features`` has a row of feature numbers for each token. The gradient is
    the count of what the tags show less what the field expects; a step's size
    adapts to each weight.
    """
    weights, moves = np.zeros(size), np.zeros(3)
    total, total_moves = np.full(size, 1e-8), np.full(3, 1e-8)
    inside = np.ones(len(tags), bool)
    inside[np.cumsum(lengths) - 1] = False
    first = np.flatnonzero(inside)
    seen = np.array([np.sum((tags[first] == a) & (tags[first + 1] == b)) for a, b in ((0, 1), (1, 0), (1, 1))], float)
    flat = features.ravel()
    for _ in range(rounds):
        evidence = weights[features].sum(axis=1)
        ahead, back = messages(evidence, lengths, moves)
        slope = np.bincount(flat, np.repeat(tags - likely(ahead + back), features.shape[1]), size) - decay * len(tags) * weights
        slope_moves = seen - _expected_moves(ahead[first], (evidence + back)[first + 1], moves)
        total += slope**2
        total_moves += slope_moves**2
        weights += rate * slope / np.sqrt(total)
        moves += rate * slope_moves / np.sqrt(total_moves)
    return weights, moves


def _expected_moves(left: np.ndarray, right: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of the moves 0-1, 1-0 and 1-1 between neighbours of given log odds."""
    up, down, stay = moves.tolist()
    scores = np.stack([np.zeros(len(left)), up + right, down + left, stay + left + right])
    scores = np.exp(scores - scores.max(axis=0))
    return (scores / scores.sum(axis=0)).sum(axis=1)[1:]
