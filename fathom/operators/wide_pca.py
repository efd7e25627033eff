"""Principal components of wide sparse rows, without a d x d matrix.

Block power iteration: a basis of k + ``spare`` random directions is multiplied by the
covariance in one pass over the rows, made orthonormal on the driver, and multiplied again until
the leading k variances settle. With S = sum of x (x . Q) the product is (S - n m (m . Q)) / (n - 1),
so centring keeps the rows sparse. Memory is d x (k + spare) numbers for each task and the driver,
whatever the number of rows; tasks return only features that their rows hold, and Spark adds
these up by feature.

A row is a pair of arrays: ``indices`` (int, from 0) and ``values`` (double) of equal length. An
index may repeat within a row; its values add up. Rows with a null array count as all zeros.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.linear import NotConverged
from fathom.operators.pca import PrincipalComponents

#: Stored values that a task multiplies at a time.
BLOCK_VALUES = 100_000
#: Row of a pass that holds the count of rows instead of a feature.
ROW_COUNT = -1


def _sparse(rows: DataFrame, *others: str) -> DataFrame:
    """The sparse arrays (and ``others`` before them), empty where either is null."""
    whole = F.col("indices").isNotNull() & F.col("values").isNotNull()
    return rows.select(*others, F.when(whole, F.col("indices")).alias("indices"), F.when(whole, F.col("values")).alias("values"))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a batch in blocks: count of rows, then row, feature and value of each stored value."""
    columns = {name: batch.column(batch.schema.get_field_index(name)) for name in ("indices", "values")}
    lengths = columns["indices"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    features = columns["indices"].flatten().to_numpy(zero_copy_only=False)
    values = columns["values"].flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    row = 0
    while row < len(lengths):
        start = ends[row] - lengths[row]
        stop = max(row + 1, int(np.searchsorted(ends, start + BLOCK_VALUES, side="right")))
        rows = np.repeat(np.arange(stop - row), lengths[row:stop])
        yield stop - row, rows, features[start : ends[stop - 1]], values[start : ends[stop - 1]]
        row = stop


def _sum_by(keys: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their rows of ``parts``."""
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(parts[order], starts, axis=0) if len(found) else parts[:0]


def _coordinates(n: int, rows: np.ndarray, features: np.ndarray, values: np.ndarray, basis: np.ndarray) -> np.ndarray:
    out = np.zeros((n, basis.shape[1]))
    found, sums = _sum_by(rows, values[:, None] * basis[features])
    out[found] = sums
    return out


def _covariance_times(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Sample covariance of ``rows`` times ``basis``, from one pass."""
    d, width = basis.shape
    shared = rows.sparkSession.sparkContext.broadcast(basis)
    names = [f"c{j}" for j in range(width + 1)]

    def fold(batches):
        q = shared.value
        total = np.zeros((d, width + 1))  # the last column sums the features themselves
        n = 0
        for batch in batches:
            for count, at, features, values in _blocks(batch):
                n += count
                scores = _coordinates(count, at, features, values, q)
                parts = values[:, None] * np.hstack([scores, np.ones((count, 1))])[at]
                found, sums = _sum_by(features, parts)
                total[found] += sums
        touched = np.flatnonzero(total.any(axis=1))
        keys = np.append(touched, ROW_COUNT)
        cells = np.vstack([total[touched], np.full(width + 1, float(n))])
        for at in range(0, len(keys), 10_000):
            part = cells[at : at + 10_000]
            arrays = [pa.array(keys[at : at + 10_000])] + [pa.array(part[:, j].copy()) for j in range(width + 1)]
            yield pa.RecordBatch.from_arrays(arrays, ["feature", *names])

    schema = "feature long, " + ", ".join(f"{name} double" for name in names)
    summed = _sparse(rows).mapInArrow(fold, schema)
    found = summed.groupBy("feature").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    shared.unpersist()
    keys = found["feature"].to_numpy()
    cells = np.column_stack([found[name].to_numpy() for name in names])
    n = float(cells[keys == ROW_COUNT, 0].sum())
    total = np.zeros((d, width + 1))
    total[keys[keys != ROW_COUNT]] = cells[keys != ROW_COUNT]
    mean = total[:, -1] / max(n, 1.0)
    return (total[:, :-1] - n * np.outer(mean, mean @ basis)) / max(n - 1.0, 1.0)


def fit_wide_pca(rows: DataFrame, d: int, k: int, spare: int = 10, tol: float = 1e-6, max_passes: int = 30,
                 seed: int = 7) -> PrincipalComponents:
    """The ``k`` leading components of sparse ``rows`` with ``d`` features.

    Passes end when no leading variance changes by more than ``tol`` of the largest one. Fewer than
    k directions with variance leave the rest with a variance of 0. Persist ``rows`` if they are
    costly to derive: each pass reads them.
    """
    k = min(k, d)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, min(d, k + spare))))[0]
    before = np.full(k, np.inf)
    for _ in range(max_passes):
        product = _covariance_times(rows, basis)
        small = basis.T @ product
        variances, turns = np.linalg.eigh((small + small.T) / 2)
        leading = np.argsort(variances)[::-1][:k]
        found = np.maximum(variances[leading], 0.0)
        components = (basis @ turns[:, leading]).T
        if np.abs(found - before).max() <= tol * found.max():
            break
        before, basis = found, np.linalg.qr(product)[0]
    else:
        warnings.warn("principal components stopped at their limit of passes", NotConverged, stacklevel=2)
    return PrincipalComponents(_signed(components), found)


def _signed(components: np.ndarray) -> np.ndarray:
    """Each component with its largest loading positive."""
    pivots = np.abs(components).argmax(axis=1)
    signs = np.sign(components[np.arange(len(components)), pivots])
    return components * np.where(signs == 0, 1.0, signs)[:, None]


def project_wide(rows: DataFrame, key: str, pcs: PrincipalComponents, out: str = "coordinates") -> DataFrame:
    """``(key, out)``: each row's products with the components; like dense projection, not centred."""
    shared = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(pcs.components.T))

    def project(batches):
        for batch in batches:
            scores = [_coordinates(*block, shared.value) for block in _blocks(batch)]
            flat = np.concatenate(scores) if scores else np.zeros((0, shared.value.shape[1]))
            offsets = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [key, out])

    kind = rows.schema[key].dataType.simpleString()
    return _sparse(rows, key).mapInArrow(project, f"`{key}` {kind}, `{out}` array<double>")
