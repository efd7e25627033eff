"""K-means with ``pyspark.ml`` and its evaluation on held-out rows.

The held-out cost is one aggregate: each row's squared distance to every centre is an
arithmetic expression over the k literal centres, and the row keeps the smallest.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.moments import fold_rows

K = 5
MAX_ITER = 30
SEED = 42


def fit_kmeans(train: DataFrame, features: str = "features", k: int = K, max_iter: int = MAX_ITER,
               seed: int = SEED) -> np.ndarray:
    """Centres (k x d, sorted lexicographically so the result does not depend on cluster ids)."""
    # Materialise the vectors once; every k-means iteration rescans them.
    vec = train.select(array_to_vector(F.col(features)).alias("v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Dense vectors: the block solver works on matrix blocks with level-3 BLAS.
        model = KMeans(featuresCol="v", k=k, maxIter=max_iter, seed=seed, solver="block").fit(vec)
    finally:
        vec.unpersist()
    centres = np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()])
    order = np.lexsort(centres.T[::-1])
    return centres[order]


def kmeans_cost(df: DataFrame, centres: np.ndarray, features: str = "features") -> DataFrame:
    """``(n, cost)``: rows and their summed squared distance to the nearest centre.

    One pass: each task computes its rows' distances to the k centres as a NumPy matrix
    product per Arrow batch and keeps the per-row minimum; only (n, cost) partials combine.
    """
    c = np.asarray(centres, dtype=float)
    c_sq = (c * c).sum(axis=1)

    def fold_batch(columns) -> np.ndarray:
        x = columns["x"]
        dist = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ c.T) + c_sq[None, :]
        return np.array([len(x), float(np.maximum(dist.min(axis=1), 0.0).sum())])

    total = fold_rows(df.select(F.col(features).alias("x")), fold_batch, 2)
    spark = df.sparkSession
    n = int(total[0])
    return spark.createDataFrame([(n, float(total[1]) if n else None)], "n bigint, cost double")


def centres_table(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    rows = [(i, j, float(v)) for i, c in enumerate(centres) for j, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, feature_idx int, value double")
