"""Rules over numeric statistics, learned from a bounded table of examples.

Shallow decision trees, each grown on a random part of the examples, propose
rules: every path from the root is a conjunction of thresholds. A logistic
regression with an absolute-value penalty then keeps the few rules that matter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Holds where every condition (statistic, is above, threshold) holds."""

    conditions: tuple[tuple[int, bool, float], ...]

    def column(self, statistics: str) -> Column:
        value = lambda k: F.col(f"`{statistics}`")[k]
        return reduce(and_, [value(k) > t if above else value(k) <= t for k, above, t in self.conditions])

    def holds(self, x: np.ndarray) -> np.ndarray:
        return reduce(and_, [x[:, k] > t if above else x[:, k] <= t for k, above, t in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    """A logistic model over rules: its score is a column expression."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self, statistics: str) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator, path: tuple = (), least: int = 5) -> list[Rule]:
    """The paths of one tree, inner nodes included."""
    if not depth or len(y) < 2 * least or y.min() == y.max():
        return []
    best = (0.0, 0, 0.0)
    for k in rng.choice(x.shape[1], max(1, x.shape[1] // 2), replace=False):
        for cut in np.unique(np.quantile(x[:, k], np.linspace(0.02, 0.98, 25))):
            left = x[:, k] <= cut
            n = int(left.sum())
            if least <= n <= len(y) - least:
                # How much the split lowers the variance of the label.
                gain = n * (len(y) - n) / len(y) * (y[left].mean() - y[~left].mean()) ** 2
                best = max(best, (float(gain), int(k), float(cut)))
    if best[0] <= 1e-9:
        return []
    _, k, cut = best
    found = []
    for above in (False, True):
        side = x[:, k] > cut if above else x[:, k] <= cut
        conditions = (*path, (k, above, cut))
        found += [Rule(tuple(sorted(conditions))), *tree_rules(x[side], y[side], depth - 1, rng, conditions, least)]
    return found


def lasso_weights(held: np.ndarray, y: np.ndarray, penalty: float, passes: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty, by
    accelerated proximal gradient steps."""
    x = np.hstack([held, np.ones((len(held), 1), held.dtype)])
    guess = np.ones(x.shape[1])
    for _ in range(20):  # the largest eigenvalue bounds the step
        guess = x.T @ (x @ guess)
        guess /= np.linalg.norm(guess)
    step = 4 * len(y) / np.linalg.norm(x @ guess) ** 2 * 0.95
    w = ahead = np.zeros(x.shape[1])
    for k in range(passes):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y)
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return float(w[-1]), w[:-1]


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 3, penalty: float = 0.0005, seed: int = 7) -> RuleModel:
    """Learns from examples ``x`` and their labels ``y``, 0 or 1.

    With labels of one kind only, or none, the model is a constant: the smoothed
    share of label 1.
    """
    ones = y.sum()
    if not 0 < ones < len(y):
        return RuleModel(float(np.log((ones + 1) / (len(y) - ones + 1))))
    rng, rules = np.random.default_rng(seed), set()
    for _ in range(trees):
        part = rng.choice(len(y), min(len(y), max(500, len(y) // 3)), replace=False)
        rules |= set(tree_rules(x[part], y[part], depth, rng))
    ordered = sorted(rules, key=lambda r: r.conditions)
    held = np.array([r.holds(x) for r in ordered], np.float32).reshape(len(ordered), len(y)).T
    intercept, weights = lasso_weights(held, y, penalty)
    return RuleModel(intercept, tuple((r, float(w)) for r, w in zip(ordered, weights, strict=True) if w))
