"""A fitted linear model (weights + intercept) and how it scores rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTERCEPT_IDX = -1


def dot(features: str, weights: np.ndarray, intercept: float = 0.0) -> Column:
    """w . x + b as one arithmetic expression (kept in generated code, no per-row Python)."""
    x = F.col(features)
    total: Column = F.lit(float(intercept))
    for j, w in enumerate(weights):
        if w != 0.0:
            total = total + F.get(x, j) * F.lit(float(w))
    return total


@dataclass
class LinearModel:
    weights: np.ndarray
    intercept: float = 0.0
    has_intercept: bool = False
    info: dict = field(default_factory=dict)

    def margin(self, features: str = "features") -> Column:
        return dot(features, self.weights, self.intercept)

    def predict_class(self, features: str = "features") -> Column:
        """1.0 when the margin is strictly positive, else 0.0."""
        return F.when(self.margin(features) > 0, 1.0).otherwise(0.0)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """``(feature_idx, weight)``; the intercept, when fitted, is feature_idx -1."""
        rows = [(j, float(w)) for j, w in enumerate(self.weights)]
        if self.has_intercept:
            rows.append((INTERCEPT_IDX, float(self.intercept)))
        return spark.createDataFrame(rows, "feature_idx int, weight double")
