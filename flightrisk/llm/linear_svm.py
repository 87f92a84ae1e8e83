"""Linear hinge-loss classifiers, fitted by dual coordinate descent on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Rows:
    """Sparse rows end to end: row ``i`` has ``columns`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, columns: list[np.ndarray], values: list[np.ndarray]) -> Rows:
        starts = np.concatenate([[0], np.cumsum([len(c) for c in columns], dtype=np.int64)])
        if not columns:
            return cls(starts, np.empty(0, np.int64), np.empty(0))
        return cls(starts, np.concatenate(columns).astype(np.int64), np.concatenate(values).astype(float))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Rows:
        spans = [slice(self.starts[i], self.starts[i + 1]) for i in rows]
        return Rows.of([self.columns[s] for s in spans], [self.values[s] for s in spans])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.columns] * self.values)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def fit_hinge(
    rows: Rows, positive: np.ndarray, width: int, cost: float = 1.0, passes: int = 20, seed: int = 1
) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge-loss classifier.

    Each step solves the dual problem for one row exactly and moves the
    weights along that row, so a pass costs as much as reading the rows once.
    Both classes carry the same total ``cost``, whatever their sizes.
    """
    signs = np.where(positive, 1.0, -1.0)
    share = np.where(positive, positive.mean() or 1, 1 - positive.mean() or 1) if len(rows) else signs
    upper = cost / (2 * share)
    squares = Rows(rows.starts, rows.columns, rows.values**2).dot(np.ones(width)) + 1
    weights, bias, alpha = np.zeros(width), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in random.permutation(len(rows)):
            span = slice(rows.starts[i], rows.starts[i + 1])
            columns, values = rows.columns[span], rows.values[span]
            slope = signs[i] * (weights[columns] @ values + bias) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), upper[i])
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[columns] += step * values
                bias += step
                largest = max(largest, abs(step) * squares[i])
                alpha[i] = new
        if largest < 1e-3:
            break
    return weights, bias


def fit_odds(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn a margin into log odds, by Newton's method on smoothed labels."""
    n_positive, n = int(positive.sum()), len(positive)
    target = np.where(positive, (n_positive + 1) / (n_positive + 2), 1 / (n - n_positive + 2))
    slope, offset = 1.0, 0.0
    for _ in range(steps if n else 0):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        error, weight = chance - target, chance * (1 - chance) + 1e-6
        gradient = np.array([error @ margins + 1e-3 * (slope - 1), error.sum()])
        mixed = weight @ margins
        hessian = np.array([[weight @ margins**2 + 1e-3, mixed], [mixed, weight.sum() + 1e-9]])
        change = np.linalg.solve(hessian, gradient)
        change *= min(1.0, 2 / max(np.abs(change).max(), 1e-12))
        slope, offset = slope - change[0], offset - change[1]
        if np.abs(change).max() < 1e-6:
            break
    return max(slope, 1e-3), offset


def sampled(key: Column, share: Column) -> Column:
    """Whether a row is in a sample of that share; the same rows each time, found without a shuffle."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
