"""Principal components from one distributed pass, and projection as column expressions.

The sample covariance comes from ``feature_moments`` (X'X and column sums, one pass); its
eigen-decomposition is a d x d problem on the driver. Components are signed so that their
largest-magnitude loading is positive, which makes the result reproducible. Projection does
not centre the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fathom.operators.moments import feature_moments


@dataclass
class PrincipalComponents:
    components: np.ndarray  # k x d, rows are unit eigenvectors
    eigenvalues: np.ndarray  # k

    @property
    def k(self) -> int:
        return len(self.eigenvalues)

    def top(self, k: int) -> "PrincipalComponents":
        return PrincipalComponents(self.components[:k], self.eigenvalues[:k])

    def project(self, df: DataFrame, features: str = "features", out: str | None = None) -> DataFrame:
        """Replace (or add) the projected features: one matrix product per Arrow batch.

        A k x d product written as column expressions grows with k * d and defeats code
        generation for wide inputs; per batch it is a single BLAS call inside the task.
        """
        out = out or features
        basis = self.components.T.copy()
        d = basis.shape[0]
        fields = [f for f in df.schema.fields if f.name != out]
        schema = StructType(fields + [StructField(out, ArrayType(DoubleType()))])
        names = [f.name for f in schema.fields]

        def project_batches(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.stack(pdf[features].to_numpy()).reshape(len(pdf), d)
                pdf = pdf.copy()
                pdf[out] = list(x @ basis)
                yield pdf[names]

        return df.mapInPandas(project_batches, schema)

    def loadings(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, j, float(v), float(self.eigenvalues[i]))
            for i, comp in enumerate(self.components)
            for j, v in enumerate(comp)
        ]
        return spark.createDataFrame(rows, "component int, feature_idx int, loading double, eigenvalue double")


def fit_pca(train: DataFrame, d: int, k: int, features: str = "features") -> PrincipalComponents:
    mom = feature_moments(train, d, features)
    cov = mom.covariance()
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T.copy()
    for comp in comps:
        pivot = int(np.argmax(np.abs(comp)))
        if comp[pivot] < 0:
            comp *= -1.0
    return PrincipalComponents(components=comps, eigenvalues=vals[order])
