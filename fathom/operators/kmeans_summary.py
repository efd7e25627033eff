"""K-means from a weighted summary (a coreset), which takes one read of the rows.

Each task reduces its rows to at most ``size`` weighted points, block by block: two summaries of
as many blocks merge into one, so a task holds a summary for each power of two of its blocks.
Summaries of all tasks merge in the same way, first in parallel, then in one task, which reads at
most ``size`` points from each shuffle partition. Points are drawn in proportion to their share in
the cost of a rough solution plus their share in their cluster, and weighted by the inverse, so that
the cost of any k centres over the summary stays close to that over all rows. The k centres are then
fitted to the summary on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.cluster import K, SEED
from fathom.operators.moments import as_arrays

#: Most points of a summary.
SUMMARY_SIZE = 4000
Weighted = tuple[np.ndarray, np.ndarray]


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and the squared distance to it."""
    squares = (points**2).sum(axis=1)[:, None] - 2.0 * points @ centres.T + (centres**2).sum(axis=1)
    owner = squares.argmin(axis=1)
    return owner, np.maximum(squares[np.arange(len(points)), owner], 0.0)


def _spread_seeds(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k points, each drawn in proportion to its weighted squared distance to those before it."""
    chances = weights
    picked: list[int] = []
    distance = np.full(len(points), np.inf)
    for _ in range(k):
        total = chances.sum()
        picked.append(int(rng.choice(len(points), p=chances / total if total > 0 else None)))
        distance = np.minimum(distance, ((points - points[picked[-1]]) ** 2).sum(axis=1))
        chances = weights * distance
    return points[picked]


def summarise(points: np.ndarray, weights: np.ndarray, size: int, k: int, rng: np.random.Generator) -> Weighted:
    """At most ``size`` of the points, with weights that keep the total and, nearly, every cost."""
    if len(points) <= size:
        return points, weights
    owner, distance = _nearest(points, _spread_seeds(points, weights, k, rng))
    cost = weights * distance
    share = weights / np.bincount(owner, weights, k)[owner]
    if cost.sum() > 0:
        share = share + k * cost / cost.sum()
    chance = share / share.sum()
    kept, times = np.unique(rng.choice(len(points), size, p=chance), return_counts=True)
    new = weights[kept] * times / chance[kept]
    return points[kept], new * (weights.sum() / new.sum())


def _merge(a: Weighted, b: Weighted) -> Weighted:
    return np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])


def _summaries(rows: DataFrame, size: int, k: int, seed: int) -> DataFrame:
    """One summary for each partition of ``rows (x, weight)``."""

    def reduce_task(batches):
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        levels: list[Weighted | None] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            columns = as_arrays(batch)
            part = summarise(columns["x"], columns["weight"], size, k, rng)
            level = 0
            while level < len(levels) and levels[level] is not None:
                part = summarise(*_merge(levels[level], part), size, k, rng)
                levels[level] = None
                level += 1
            if level == len(levels):
                levels.append(None)
            levels[level] = part
        left = [part for part in levels if part is not None]
        if not left:
            return
        total = left[0]
        for part in left[1:]:
            total = _merge(total, part)
        points, weights = summarise(*total, size, k, rng)
        offsets = pa.array(np.arange(len(points) + 1, dtype=np.int32) * points.shape[1])
        lists = pa.ListArray.from_arrays(offsets, pa.array(points.ravel()))
        yield pa.RecordBatch.from_arrays([lists, pa.array(weights)], ["x", "weight"])

    return rows.mapInArrow(reduce_task, "x array<double>, weight double")


def fit_kmeans_once(train: DataFrame, features: str = "features", k: int = K, size: int = SUMMARY_SIZE,
                    seed: int = SEED, restarts: int = 10, max_iter: int = 100) -> np.ndarray:
    """k centres (sorted, like those of ``cluster.fit_kmeans``) from one read of ``train``.

    With at most ``size`` rows the summary is the rows themselves. Fewer different rows than k give
    repeated centres; no rows give none.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = train.select(F.col(features).alias("x"), F.lit(1.0).alias("weight"))
    found = _summaries(rows, size, k, seed)
    for partitions in (parts, 1):
        found = _summaries(found.repartition(partitions), size, k, seed + partitions)
    summary = found.toArrow().combine_chunks()
    if summary.num_rows == 0:
        return np.zeros((0, 0))
    columns = as_arrays(summary.to_batches()[0])
    points, weights = columns["x"], columns["weight"]
    rng = np.random.default_rng(seed)
    fits = [_lloyd(points, weights, _spread_seeds(points, weights, k, rng), max_iter) for _ in range(restarts)]
    centres = min(fits, key=lambda fit: fit[0])[1]
    return centres[np.lexsort(centres.T[::-1])]


def _lloyd(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int) -> tuple[float, np.ndarray]:
    """Cost and centres after moving each centre to the mean of its points until nothing changes."""
    owner = None
    for _ in range(max_iter):
        before = owner
        owner, distance = _nearest(points, centres)
        if before is not None and (owner == before).all():
            break
        mass = np.bincount(owner, weights, len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points * weights[:, None])
        centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centres)
    return float(weights @ distance), centres
