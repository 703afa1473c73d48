"""Calibrated boosted trees for two classes, trained on a bounded table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sparkrisk.operators.local_trees import LocalBoost, fit_local_boost


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step function of ``scores`` closest to ``labels``,
    by pooling neighbours that are out of order. Rows of equal score are one point."""
    points, place = np.unique(scores, return_inverse=True)
    weight = np.bincount(place).astype(float)
    mean = np.bincount(place, labels) / weight
    pools: list[list[float]] = []  # first point, mean, weight
    for x, y, w in zip(points, mean, weight, strict=True):
        pools.append([x, y, w])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            _, y1, w1 = pools.pop()
            pools[-1][1] = (pools[-1][1] * pools[-1][2] + y1 * w1) / (pools[-1][2] + w1)
            pools[-1][2] += w1
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


@dataclass
class CalibratedTrees:
    """Trees and the map from their scores to observed shares."""

    trees: LocalBoost | None
    points: np.ndarray
    shares: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        if self.trees is None:
            return np.full(len(x), self.shares[0])
        raw = self.trees.predict(x)[:, 1]
        # Between the first scores of two pools the share grows evenly, so that ranks are kept.
        return np.interp(raw, self.points, self.shares)


def fit_calibrated(x: np.ndarray, y: np.ndarray, folds: int = 5, seed: int = 42, **settings) -> CalibratedTrees:
    """Trees on all rows, calibrated by scores that each row got from trees grown
    without its fold. With fewer than ``folds`` rows of a class, the share of class 1
    is predicted for everything."""
    if min(np.bincount(y, minlength=2)) < folds:
        return CalibratedTrees(None, np.zeros(1), np.array([y.mean() if len(y) else 0.0]))
    fold = np.random.default_rng(seed).permutation(len(y)) % folds
    raw = np.empty(len(y))
    for k in range(folds):
        raw[fold == k] = fit_local_boost(x[fold != k], y[fold != k], 2, **settings).predict(x[fold == k])[:, 1]
    return CalibratedTrees(fit_local_boost(x, y, 2, **settings), *isotonic(raw, y))
