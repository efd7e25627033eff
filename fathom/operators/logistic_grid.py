"""Many ridge logistic models fitted together, as a grid search over folds needs them.

Every pass over the rows folds the loss, gradient and Hessian of all unfinished models,
so a grid of g points and f folds costs the passes of its slowest model (about ten) instead of
the passes of g * f separate fits. The objective is that of ``pyspark.ml``'s
``LogisticRegression`` with its default scaling:

    mean log-loss + reg / 2 * sum over features of (deviation * weight)^2

with sample deviations of the model's own training rows and an unpenalised intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fathom.operators.linear import converged_or_warn
from fathom.operators.linear_model import LinearModel
from fathom.operators.moments import fold_rows


@dataclass(frozen=True)
class LogisticTask:
    """One model: its feature column, its penalty, and the fold that it doesn't learn from."""

    features: str
    reg: float
    without: int | None = None


class _Newton:
    """Newton steps for one model; a step that raises the loss is halved."""

    def __init__(self, size: int):
        self.theta = np.zeros(size)
        self.loss = np.inf
        self.step = np.zeros(size)
        self.done = False

    @property
    def point(self) -> np.ndarray:
        return self.theta - self.step

    def feed(self, loss: float, gradient: np.ndarray, hessian: np.ndarray, tol: float) -> None:
        if loss > self.loss + 1e-12 * abs(self.loss):
            self.step = self.step / 2
            return
        self.theta, self.loss = self.point, loss
        self.step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        self.done = float(gradient @ self.step) <= tol


def _training_rows(columns: dict[str, np.ndarray], task: LogisticTask) -> np.ndarray:
    return np.ones(len(columns["y"]), bool) if task.without is None else columns["fold"] != task.without


def _scales(rows: DataFrame, tasks: list[LogisticTask], widths: dict[str, int]):
    """Row count, means and deviations of each distinct training set, from two passes."""
    sets = sorted({(t.features, t.without) for t in tasks}, key=repr)
    ends = np.cumsum([widths[name] + 1 for name, _ in sets])

    def sums(centres, power):
        def fold_batch(columns):
            parts = []
            for (name, without), centre in zip(sets, centres):
                x = columns[name][_training_rows(columns, LogisticTask(name, 0.0, without))]
                parts.append(np.append(((x - centre) ** power).sum(axis=0), len(x)))
            return np.concatenate(parts)

        return np.split(fold_rows(rows, fold_batch, int(ends[-1])), ends[:-1])

    first = sums([0.0] * len(sets), 1)
    means = [part[:-1] / max(part[-1], 1.0) for part in first]
    squares = sums(means, 2)
    return {
        key: (part[-1], mean, np.sqrt(part[:-1] / max(part[-1] - 1.0, 1.0)))
        for key, mean, part in zip(sets, means, squares)
    }


def fit_logistic_together(rows: DataFrame, tasks: list[LogisticTask], widths: dict[str, int],
                          tol: float = 1e-16, max_passes: int = 100) -> list[LinearModel]:
    """One model for each task. ``rows`` has label ``y`` (0 or 1), ``fold`` and the feature columns
    (array<double>), whose lengths ``widths`` gives. Persist them: each pass reads them. A task without
    training rows gets zeros."""
    if not tasks:
        return []
    scales = _scales(rows, tasks, widths)
    solvers = [_Newton(widths[t.features] + 1) for t in tasks]
    for _ in range(max_passes):
        active = [i for i, solver in enumerate(solvers) if not solver.done]
        if not active:
            break
        jobs = [(tasks[i], solvers[i].point, scales[tasks[i].features, tasks[i].without]) for i in active]
        sizes = [1 + len(point) + len(point) ** 2 for _, point, _ in jobs]
        total = fold_rows(rows, _derivatives(jobs), sum(sizes))
        for i, (task, point, (n, _, _)), part in zip(active, jobs, np.split(total, np.cumsum(sizes)[:-1])):
            p = len(point)
            part = part / max(n, 1.0)
            ridge = np.append(np.full(p - 1, task.reg), 0.0)
            loss = part[0] + float(ridge @ point**2) / 2
            solvers[i].feed(loss, part[1 : 1 + p] + ridge * point, part[1 + p :].reshape(p, p) + np.diag(ridge), tol)
    return [_raw_model(solver, *scales[t.features, t.without][1:]) for t, solver in zip(tasks, solvers)]


def _derivatives(jobs):
    """Per Arrow batch: summed log-loss, gradient and Hessian of every job at its current point."""

    def fold_batch(columns: dict[str, np.ndarray]) -> np.ndarray:
        out = []
        for task, point, (_, mean, deviation) in jobs:
            keep = _training_rows(columns, task)
            y = columns["y"][keep]
            z = np.hstack([_standardised(columns[task.features][keep], mean, deviation), np.ones((len(y), 1))])
            margin = z @ point
            chance = 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))
            loss = (np.logaddexp(0.0, margin) - y * margin).sum()
            out += [[loss], (chance - y) @ z, ((z.T * (chance * (1.0 - chance))) @ z).ravel()]
        return np.concatenate(out)

    return fold_batch


def _standardised(x: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    varies = deviation > 0
    return np.where(varies, (x - mean) / np.where(varies, deviation, 1.0), 0.0)


def _raw_model(solver: _Newton, mean: np.ndarray, deviation: np.ndarray) -> LinearModel:
    weights = np.where(deviation > 0, solver.theta[:-1] / np.where(deviation > 0, deviation, 1.0), 0.0)
    return LinearModel(weights=weights, intercept=float(solver.theta[-1] - weights @ mean), has_intercept=True,
                       info={"converged": converged_or_warn(solver.done, "logistic regression")})
