"""A linear-chain conditional random field with two labels, 0 and 1."""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class LinearChain:
    """Scores a label sequence by each item's features and by neighbouring labels."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        """``weights``: features x labels; ``moves``: label x next label."""
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, items: list[np.ndarray], labels: list[np.ndarray], steps: int = 400, rate: float = 0.1, penalty: float = 1e-4) -> LinearChain:
        """Maximise the likelihood of ``labels`` given the features of ``items`` (one array a sequence)."""
        longest, width = max(map(len, items)), items[0].shape[1]
        x = np.concatenate(items)
        y = np.zeros((len(items), longest, 2))
        for s, marks in enumerate(labels):
            y[s, np.arange(len(marks)), marks] = 1
        there = y.sum(axis=2) > 0
        seen_moves = np.einsum("sti,stj->ij", y[:, :-1], y[:, 1:])
        total = there.sum()
        params = np.zeros(2 * width + 4)
        first, second = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            weights, moves = params[: 2 * width].reshape(width, 2), params[2 * width :].reshape(2, 2)
            score = np.zeros_like(y)
            score[there] = x @ weights
            ahead, back = np.empty_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                new = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t]
                ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                new = _log_sum(moves + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(there[:, t + 1, None], new, 0)
            norm = _log_sum(ahead[:, -1], 1)[:, None, None]
            each = np.exp(ahead + back - norm) * there[..., None]
            pairs = np.exp(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - norm[..., None]) * there[:, 1:, None, None]
            slope = np.concatenate([(x.T @ (y - each)[there]).ravel(), (seen_moves - pairs.sum(axis=(0, 1))).ravel()]) / total - penalty * params
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            params = params + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return cls(params[: 2 * width].reshape(width, 2), params[2 * width :].reshape(2, 2))

    def decode(self, items: np.ndarray) -> np.ndarray:
        """The most probable labels of one sequence (Viterbi)."""
        if not len(items):
            return np.empty(0, int)
        (m00, m01), (m10, m11) = self.moves.tolist()
        scores = (items @ self.weights).tolist()
        a, b = scores[0]
        steps = []
        for s0, s1 in scores[1:]:
            from0, from1 = a + m00 < b + m10, a + m01 < b + m11
            steps.append((from0, from1))
            a, b = (b + m10 if from0 else a + m00) + s0, (b + m11 if from1 else a + m01) + s1
        out = [int(b > a)]
        for step in reversed(steps):
            out.append(int(step[out[-1]]))
        return np.array(out[::-1])
