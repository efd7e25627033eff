"""Linear models solved to the optimum.

* Least squares, ridge and lasso with an unpenalised intercept read the data once: one
  distributed pass gives the centred Gram matrix X'X and X'y, and the d x d problem is solved
  on the driver (a linear solve for L2, cyclic coordinate descent for L1). This is the
  normal-equation strategy of Spark's own weighted least squares, extended to L1.
* Logistic regression uses ``pyspark.ml.classification.LogisticRegression`` (L-BFGS / OWL-QN,
  one distributed gradient pass per iteration), with the penalty converted to its scaling.
* The L2 hinge loss is not differentiable; it is solved by damped Newton steps on a smoothed
  hinge whose smoothing width shrinks towards zero. Each pass folds the loss, gradient and
  (d+1) x (d+1) Hessian of every task's rows with NumPy, for a few steps of different damping.
  The rows are kept as blocks of bytes, so that a pass hands NumPy whole matrices.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.linear_model import LinearModel
from fathom.operators.moments import as_arrays, feature_moments, fold_rows


class NotConverged(UserWarning):
    """A fit stopped at its limit of steps; ``info["converged"]`` of the model is False as well."""


def converged_or_warn(done: bool, what: str) -> bool:
    """``done`` as it is, after a warning if the fit stopped early."""
    if not done:
        warnings.warn(f"{what} stopped at its limit of steps before it converged", NotConverged, stacklevel=3)
    return bool(done)


def least_squares(train: DataFrame, d: int, l2: float = 0.0, mean_loss: bool = False,
                  features: str = "features", label: str = "label") -> LinearModel:
    """Minimise sum r^2 + l2 |w|^2 (or, with ``mean_loss``, mean r^2 / 2 + l2 / 2 |w|^2)."""
    mom = feature_moments(train, d, features, label)
    a = mom.centred_xtx()
    c = mom.centred_xty()
    if mean_loss:
        a, c = a / mom.n, c / mom.n
    w = np.linalg.solve(a + l2 * np.eye(d), c) if l2 > 0 else np.linalg.lstsq(a, c, rcond=None)[0]
    b = mom.mean_y - mom.mean_x @ w
    return LinearModel(weights=w, intercept=float(b), has_intercept=True, info={"n": mom.n})


def lasso(train: DataFrame, d: int, alpha: float, features: str = "features", label: str = "label",
          tol: float = 1e-13, max_sweeps: int = 100_000) -> LinearModel:
    """Minimise (1 / 2n) sum r^2 + alpha |w|_1 with an unpenalised intercept."""
    mom = feature_moments(train, d, features, label)
    q = mom.centred_xtx() / mom.n
    r = mom.centred_xty() / mom.n
    w = np.zeros(d)
    done = False
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(d):
            if q[j, j] <= 0:
                continue
            rho = r[j] - q[j] @ w + q[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / q[j, j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        done = biggest <= tol * max(1.0, np.abs(w).max())
        if done:
            break
    b = mom.mean_y - mom.mean_x @ w
    info = {"n": mom.n, "converged": converged_or_warn(done, "lasso")}
    return LinearModel(weights=w, intercept=float(b), has_intercept=True, info=info)


def logistic(train: DataFrame, d: int, reg: float, l1: bool, intercept: bool,
             features: str = "features", label: str = "label", max_iter: int = 1000,
             tol: float = 1e-12) -> LinearModel:
    """Minimise mean log-loss + reg |w|_1 (``l1``) or reg / 2 |w|^2, intercept unpenalised."""
    vec = train.select(array_to_vector(F.col(features)).alias("v"), F.col(label).cast("double").alias("y"))
    est = LogisticRegression(
        featuresCol="v", labelCol="y", regParam=reg, elasticNetParam=1.0 if l1 else 0.0,
        fitIntercept=intercept, standardization=False, maxIter=max_iter, tol=tol,
    )
    model = est.fit(vec)
    return LinearModel(
        weights=np.array(model.coefficients.toArray()), intercept=float(model.intercept), has_intercept=intercept,
        info={
            "iterations": model.summary.totalIterations,
            "converged": converged_or_warn(model.summary.totalIterations < max_iter, "logistic regression"),
        },
    )


@dataclass
class HingeTask:
    """One L2 hinge fit inside a shared pass.

    ``positive`` and ``group`` select the task's rows and labels from the pass columns: a row
    counts when ``group`` is None or its ``g`` value differs from ``group`` (leave-one-group-out
    training), and its sign is +1 when ``y == positive``. ``shift`` and ``factor`` scale the raw
    features of the pass for this task.
    """

    positive: float = 1.0
    group: int | None = None
    shift: np.ndarray | None = None
    factor: np.ndarray | None = None


#: Dampings tried in each pass, as multiples of the last one that lowered the loss.
DAMPINGS = (0.1, 1.0, 10.0)


class _Damped:
    """Levenberg-Marquardt steps on a smoothed hinge, driven one pass at a time.

    A pass costs a read of the rows, whereas one more point costs little within it. So each pass
    tries steps of several dampings, and the best one counts. Only the last width is solved
    exactly; at earlier ones a gain far below both the width's own error and the loss ends the search.
    """

    def __init__(self, d: int, deltas, steps: int):
        self.theta = np.zeros(d + 1)
        self.deltas = list(deltas)
        self.level = 0
        self.steps = steps
        self.taken = 0
        self.fgh = None
        self.points = [self.theta]
        self.dampings = [0.0]
        self.converged = True

    @property
    def done(self) -> bool:
        return self.level >= len(self.deltas)

    @property
    def delta(self) -> float:
        return self.deltas[self.level]

    def _next_level(self) -> None:
        self.level += 1
        self.fgh = None
        self.taken = 0
        self.points = [self.theta]

    def _propose(self, mu: float) -> None:
        _, g, h = self.fgh
        values, vectors = np.linalg.eigh(h)
        slopes = vectors.T @ g
        self.dampings = [mu * factor for factor in DAMPINGS]
        steps = [vectors @ (slopes / (np.maximum(values, 0.0) + m)) for m in self.dampings]
        last = self.level == len(self.deltas) - 1
        small = float(g @ steps[0]) < (1e-20 if last else 1e-5 * min(self.delta, self.fgh[0]))
        if small or self.taken >= self.steps:
            self.converged = small or not last
            self._next_level()
            return
        self.points = [self.theta - step for step in steps]
        self.taken += 1

    def feed(self, found: list[tuple[float, np.ndarray, np.ndarray]]) -> None:
        """Loss, gradient and Hessian at each of ``points``."""
        best = min(range(len(found)), key=lambda i: found[i][0])
        if self.fgh is None:
            self.fgh = found[best]
            self._propose(1e-3 * (np.trace(self.fgh[2]) / len(self.theta) + 1e-12))
        elif found[best][0] < self.fgh[0]:
            self.theta, self.fgh = self.points[best], found[best]
            self._propose(max(self.dampings[best], 1e-15))
        elif self.dampings[-1] > 1e12:
            self._next_level()  # no step lowers the loss any more
        else:
            self._propose(self.dampings[-1] * 10 / DAMPINGS[0])


#: Rows of a block, whose margins at all points fit a core's cache.
BLOCK_ROWS = 2000


class _Scales:
    """One scaling for the shared rows, and for each task the matrix that leads from it to the task's own."""

    def __init__(self, tasks: list[HingeTask], d: int):
        shifts = [np.zeros(d) if t.shift is None else np.asarray(t.shift, dtype=float) for t in tasks]
        factors = [np.ones(d) if t.shift is None else np.asarray(t.factor, dtype=float) for t in tasks]
        self.shift, largest = shifts[0], np.max(factors, axis=0)
        self.factor = np.where(largest > 0, largest, 1.0)
        self.to_task = []
        for shift, factor in zip(shifts, factors):
            matrix = np.diag(np.append(factor / self.factor, 1.0))
            matrix[d, :d] = (self.shift - shift) * factor
            self.to_task.append(matrix)


def _as_blocks(rows: DataFrame, scales: _Scales) -> DataFrame:
    """``x`` (scaled, with a last column of ones), ``y`` and ``g`` of up to BLOCK_ROWS rows as the bytes of one."""
    shift, factor = scales.shift, scales.factor

    def pack(batches):
        for batch in batches:
            columns = as_arrays(batch)
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = {name: values[at : at + BLOCK_ROWS] for name, values in columns.items()}
                x = np.hstack([(part["x"] - shift) * factor, np.ones((len(part["x"]), 1))])
                group = part.get("g", np.full(len(x), -1))
                blocks = [x, part["y"], group]
                yield pa.RecordBatch.from_arrays([pa.array([b.astype(np.float64).tobytes()], pa.binary()) for b in blocks], ["x", "y", "g"])

    return rows.mapInArrow(pack, "x binary, y binary, g binary")


def _hinge_fold_many(tasks: list[HingeTask], to_task: list[np.ndarray], points: list[list[np.ndarray]], deltas: list[float], d: int):
    """Per Arrow batch of blocks: loss, row count, gradient and Hessian of each task at each of its points."""
    p = d + 1
    counts = [len(thetas) for thetas in points]
    matrices = np.repeat(np.array(to_task), counts, axis=0)
    shared = np.array([m @ theta for m, theta in zip(matrices, (theta for thetas in points for theta in thetas))])
    delta = np.repeat(deltas, counts)[:, None]

    def fold_block(x: np.ndarray, y: np.ndarray, group: np.ndarray) -> np.ndarray:
        keep = np.array([np.ones(len(x), dtype=bool) if t.group is None else group != t.group for t in tasks])
        sign = np.repeat([np.where(y == t.positive, 1.0, -1.0) for t in tasks], counts, axis=0)
        z = np.where(np.repeat(keep, counts, axis=0), 1.0 - sign * (shared @ x.T), 0.0)
        slope = np.clip(z / delta, 0.0, 1.0)
        out = np.empty((len(shared), 2 + p + p * p))
        out[:, 0] = (slope * (z - slope * delta / 2)).sum(axis=1)
        out[:, 1] = np.repeat(keep.sum(axis=1), counts)
        out[:, 2 : 2 + p] = -(slope * sign) @ x
        for i, curved in enumerate((slope > 0) & (slope < 1)):
            near = x[curved]
            out[i, 2 + p :] = (near.T @ near).ravel() / delta[i]
        return out

    def fold_batch(columns) -> np.ndarray:
        blocks = ([np.frombuffer(b) for b in row] for row in zip(columns["x"], columns["y"], columns["g"]))
        out = sum(fold_block(x.reshape(-1, p), y, group) for x, y, group in blocks)
        for i, m in enumerate(matrices):
            out[i, 2 : 2 + p] = out[i, 2 : 2 + p] @ m
            out[i, 2 + p :] = (m.T @ out[i, 2 + p :].reshape(p, p) @ m).ravel()
        return out.ravel()

    return fold_batch, (2 + p + p * p) * len(shared)


def _penalised(part: np.ndarray, theta: np.ndarray, delta: float, lam: float, l1: float):
    """Mean loss with its penalties, gradient and Hessian at ``theta``, from the sums of a pass."""
    p = len(theta)
    n = max(part[1], 1.0)
    w = np.append(theta[:-1], 0.0)
    size = np.abs(w)
    inner = size < delta
    free = np.append(np.ones(p - 1), 0.0)
    f = part[0] / n + lam / 2 * float(w @ w) + l1 * float(np.where(inner, size * size / (2 * delta), size - delta / 2).sum())
    g = part[2 : 2 + p] / n + lam * w + l1 * np.clip(w / delta, -1.0, 1.0)
    h = part[2 + p :].reshape(p, p) / n + np.diag(free * (lam + np.where(inner, l1 / delta, 0.0)))
    return f, g, h


def hinge_l2_many(rows: DataFrame, d: int, lam: float, tasks: list[HingeTask],
                  deltas=tuple(2.0 * 10.0 ** -k for k in range(0, 10)), newton_steps: int = 200,
                  l1: float = 0.0) -> list[LinearModel]:
    """Minimise mean max(0, 1 - s (w.x + b)) + lam / 2 |w|^2 + l1 |w|_1 for several tasks at once.

    The L1 term, when present, is smoothed like the hinge (quadratic within delta of zero) and
    sharpened with it, so the same damped Newton steps apply.

    ``rows`` has ``x`` (features), ``y`` (label) and optionally ``g`` (group). Each pass folds
    the smoothed objective, gradient and Hessian of every unfinished task, so k tasks cost the
    passes of the slowest one rather than k times as many.
    """
    scales = _Scales(tasks, d)
    cached = _as_blocks(rows, scales).persist(StorageLevel.MEMORY_AND_DISK)
    solvers = [_Damped(d, deltas, newton_steps) for _ in tasks]
    try:
        while True:
            active = [i for i, sv in enumerate(solvers) if not sv.done]
            if not active:
                break
            fold_batch, total_size = _hinge_fold_many(
                [tasks[i] for i in active], [scales.to_task[i] for i in active], [solvers[i].points for i in active], [solvers[i].delta for i in active], d
            )
            parts = iter(fold_rows(cached, fold_batch, total_size).reshape(-1, 2 + (d + 1) + (d + 1) ** 2))
            for i in active:
                sv = solvers[i]
                sv.feed([_penalised(next(parts), theta, sv.delta, lam, l1) for theta in sv.points])
        return [
            LinearModel(weights=sv.theta[:d], intercept=float(sv.theta[d]), has_intercept=True,
                        info={"converged": converged_or_warn(sv.converged, "hinge-loss fit")})
            for sv in solvers
        ]
    finally:
        cached.unpersist()


def hinge_l2(train: DataFrame, d: int, lam: float, features: str = "features", label: str = "label",
             deltas=tuple(2.0 * 10.0 ** -k for k in range(0, 10)), newton_steps: int = 200) -> LinearModel:
    """Minimise mean max(0, 1 - s (w.x + b)) + lam / 2 |w|^2 with an unpenalised intercept b.

    Levenberg-Marquardt-damped Newton steps on a hinge smoothed over a width delta (quadratic
    on (0, delta)), warm started as delta shrinks; the smoothed minimiser converges to the
    exact one as delta -> 0. Each step is one pass over the cached rows (gradient and Hessian
    together).
    """
    rows = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    return hinge_l2_many(rows, d, lam, [HingeTask(positive=1.0)], deltas, newton_steps)[0]


def hinge_l1(train: DataFrame, d: int, alpha: float, features: str = "features", label: str = "label",
             deltas=tuple(2.0 * 10.0 ** -k for k in range(0, 10)), newton_steps: int = 200) -> LinearModel:
    """Minimise mean max(0, 1 - s (w.x + b)) + alpha |w|_1 with an unpenalised intercept b."""
    rows = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    return hinge_l2_many(rows, d, 0.0, [HingeTask(positive=1.0)], deltas, newton_steps, l1=alpha)[0]
