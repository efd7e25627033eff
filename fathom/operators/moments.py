"""Distributed sufficient statistics of a feature table: n, sums and the Gram matrix.

One pass over the data gives everything that least squares, PCA and squared-loss gradient
descent need, so those fits never rescan the table per iteration. Each task folds its Arrow
batches into one partial with NumPy, and partials are added up element by element.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_PARTIAL = 512
#: Rows whose mean serves as origin of the sums; any point near the data keeps all digits.
ORIGIN_ROWS = 1000


@dataclass
class Moments:
    """Sums of rows relative to ``origin`` (features, then the label)."""

    n: float
    origin: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @property
    def _mean(self) -> np.ndarray:
        return self.origin + self.sums / max(self.n, 1.0)

    @property
    def mean_x(self) -> np.ndarray:
        return self._mean[:-1]

    @property
    def mean_y(self) -> float:
        return float(self._mean[-1])

    def _centred(self) -> np.ndarray:
        return self.products - np.outer(self.sums, self.sums) / max(self.n, 1.0)

    def centred_xtx(self) -> np.ndarray:
        return self._centred()[:-1, :-1]

    def centred_xty(self) -> np.ndarray:
        return self._centred()[:-1, -1]

    @property
    def xtx(self) -> np.ndarray:
        return self.centred_xtx() + self.n * np.outer(self.mean_x, self.mean_x)

    @property
    def xty(self) -> np.ndarray:
        return self.centred_xty() + self.n * self.mean_x * self.mean_y

    def covariance(self) -> np.ndarray:
        """Sample covariance (divisor n - 1)."""
        return self.centred_xtx() / (self.n - 1)


def as_arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Columns of an Arrow batch; an array column becomes a matrix without a copy for each row."""
    out = {}
    for name, column in zip(batch.schema.names, batch.columns):
        is_list = pa.types.is_list(column.type)
        values = (column.flatten() if is_list else column).to_numpy(zero_copy_only=False)
        out[name] = values.reshape(len(column), -1) if is_list else values
    return out


def fold_rows(df: DataFrame, fold_batch: Callable[[dict[str, np.ndarray]], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``fold_batch(columns) -> ndarray[size]`` over every Arrow batch of ``df``.

    Tasks return a matrix-sized partial as one row for each element, which Spark adds up before
    the driver sees them. Partials of at most SMALL_PARTIAL numbers go to the driver as they are,
    which spares the passes of an iterative fit a shuffle each.
    """

    def fold(batches):
        total, seen = np.zeros(size), False
        for batch in batches:
            if batch.num_rows:
                total += fold_batch(as_arrays(batch))
                seen = True
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "part"])

    parts = df.mapInArrow(fold, "at long, part double")
    if size > SMALL_PARTIAL:
        parts = parts.groupBy("at").agg(F.sum("part").alias("part"))
    found = parts.toArrow()
    return np.bincount(found["at"].to_numpy(), found["part"].to_numpy(), size)


def feature_moments(df: DataFrame, d: int, features: str = "features", label: str | None = None) -> Moments:
    """Moments of ``features`` (array<double> of length d) and optionally of ``label``."""
    y = F.lit(0.0) if label is None else F.col(label).cast("double")
    rows = df.select(F.concat(F.col(features), F.array(y)).alias("row"))
    p = d + 1
    some = rows.limit(ORIGIN_ROWS).agg(*[F.avg(F.get("row", j)) for j in range(p)]).first()
    origin = np.array([0.0 if v is None or not np.isfinite(v) else v for v in some])

    def fold_batch(columns: dict[str, np.ndarray]) -> np.ndarray:
        x = columns["row"] - origin
        return np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])

    total = fold_rows(rows, fold_batch, 1 + p + p * p)
    return Moments(float(total[0]), origin, total[1 : 1 + p], total[1 + p :].reshape(p, p))
