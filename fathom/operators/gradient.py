"""Full-batch gradient descent for linear models (hinge, logistic or squared loss).

The rule, from w = 0 and for t = 1..T, with m = w.x, s = 2y - 1 and eta = step / sqrt(t):

* gradient g = mean over rows of  -s x [s m < 1]  (hinge),  (sigmoid(m) - y) x  (logistic),
  or  (m - y) x  (squared);
* L2:  w <- w (1 - eta reg) - eta g;   L1:  v = w - eta g,  w <- sign(v) max(0, |v| - eta reg).

Hinge and logistic losses need a pass per iteration: each task folds its cached Arrow
batches into a d-vector gradient sum with NumPy (the weights travel in the task closure), and
the partial sums are combined in two levels, so only d numbers per combiner reach the driver. The squared loss has sufficient statistics: its gradient is
(X'X w - X'y) / n, so one distributed pass computes X'X and X'y and the iterations run on
the d x d matrix. An optional intercept is an unpenalised constant feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.operators.linear_model import LinearModel
from fathom.operators.moments import feature_moments, fold_rows

LOSSES = ("hinge", "logistic", "squared")
PENALTIES = ("l1", "l2", "none")


def _update(w: np.ndarray, g: np.ndarray, eta: float, penalty: str, reg: float, free: np.ndarray) -> np.ndarray:
    if penalty == "l2":
        shrink = np.where(free, 1.0, 1.0 - eta * reg)
        return w * shrink - eta * g
    v = w - eta * g
    if penalty == "l1":
        soft = np.sign(v) * np.maximum(0.0, np.abs(v) - eta * reg)
        return np.where(free, v, soft)
    return v


@dataclass
class GradientDescent:
    loss: str
    penalty: str = "l2"
    reg: float = 0.01
    step: float = 1.0
    iterations: int = 100
    intercept: bool = False

    def __post_init__(self) -> None:
        if self.loss not in LOSSES or self.penalty not in PENALTIES:
            raise ValueError(f"unknown loss/penalty {self.loss}/{self.penalty}")

    def fit(self, train: DataFrame, d: int, features: str = "features", label: str = "label") -> LinearModel:
        p = d + (1 if self.intercept else 0)
        free = np.zeros(p, dtype=bool)
        if self.intercept:
            free[d] = True
        if self.loss == "squared":
            w = self._fit_squared(train, d, features, label, p, free)
        else:
            w = self._fit_by_passes(train, d, features, label, p, free)
        return LinearModel(
            weights=w[:d], intercept=float(w[d]) if self.intercept else 0.0, has_intercept=self.intercept
        )

    def _design(self, train: DataFrame, d: int, features: str) -> Column:
        x = F.col(features)
        if self.intercept:
            return F.concat(x, F.array(F.lit(1.0)))
        return x

    def _fit_squared(self, train, d, features, label, p, free) -> np.ndarray:
        design = train.select(self._design(train, d, features).alias("x"), F.col(label).alias("y"))
        mom = feature_moments(design, p, "x", "y")
        w = np.zeros(p)
        if mom.n == 0:
            return w
        for t in range(1, self.iterations + 1):
            g = (mom.xtx @ w - mom.xty) / mom.n
            w = _update(w, g, self.step / np.sqrt(t), self.penalty, self.reg, free)
        return w

    def _fit_by_passes(self, train, d, features, label, p, free) -> np.ndarray:
        cached = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
        cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            w = np.zeros(p)
            for t in range(1, self.iterations + 1):
                total = fold_rows(cached, _gradient_fold(self.loss, w, d, self.intercept), p + 1)
                n = total[p]
                if n == 0:
                    return w
                w = _update(w, total[:p] / n, self.step / np.sqrt(t), self.penalty, self.reg, free)
            return w
        finally:
            cached.unpersist()


def fit_together(estimators: list["GradientDescent"], train: DataFrame, d: int, features: str = "features",
                 label: str = "label") -> list[LinearModel]:
    """Fit several hinge/logistic presets with one pass per iteration over the same rows.

    Each pass folds every model's gradient at once, so k models cost the passes of one.
    """
    if not estimators:
        return []
    if any(e.loss == "squared" or e.intercept for e in estimators) or len({e.iterations for e in estimators}) > 1:
        return [e.fit(train, d, features, label) for e in estimators]
    cached = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
    free = np.zeros(d, dtype=bool)
    weights = [np.zeros(d) for _ in estimators]
    try:
        for t in range(1, estimators[0].iterations + 1):
            folds = [_gradient_fold(e.loss, w, d, False) for e, w in zip(estimators, weights)]

            def fold_all(columns, folds=folds):
                return np.concatenate([f(columns) for f in folds])

            total = fold_rows(cached, fold_all, len(estimators) * (d + 1))
            for i, e in enumerate(estimators):
                part = total[i * (d + 1) : (i + 1) * (d + 1)]
                if part[d] == 0:
                    continue
                weights[i] = _update(weights[i], part[:d] / part[d], e.step / np.sqrt(t), e.penalty, e.reg, free)
        return [LinearModel(weights=w) for w in weights]
    finally:
        cached.unpersist()


def _gradient_fold(loss: str, w: np.ndarray, d: int, intercept: bool):
    """Per Arrow batch: the summed loss gradient at ``w`` and the row count."""

    def fold_batch(columns) -> np.ndarray:
        x, y = columns["x"], columns["y"]
        if intercept:
            x = np.hstack([x, np.ones((len(x), 1))])
        m = x @ w
        if loss == "hinge":
            s = 2.0 * y - 1.0
            coef = np.where(s * m < 1.0, -s, 0.0)
        else:
            coef = 1.0 / (1.0 + np.exp(-m)) - y
        return np.append(coef @ x, len(x))

    return fold_batch
