"""Feature scalers fitted on training rows, and row-wise L2 normalisation.

A fitted scaler is d shift/scale constants; applying it is a projection of d arithmetic
expressions that stays inside whole-stage code generation. Statistics come from one
aggregate with d partial/final pairs, so test rows never influence them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class FittedScaler:
    """x -> (x - shift) * factor, element-wise."""

    shift: np.ndarray
    factor: np.ndarray

    @property
    def d(self) -> int:
        return len(self.factor)

    def expression(self, features: str = "features") -> Column:
        x = F.col(features)
        parts = []
        for j in range(self.d):
            term = F.get(x, j)
            if self.shift[j] != 0.0:
                term = term - F.lit(float(self.shift[j]))
            parts.append(term * F.lit(float(self.factor[j])))
        return F.array(*parts)

    def transform(self, df: DataFrame, features: str = "features", out: str | None = None) -> DataFrame:
        return df.withColumn(out or features, self.expression(features))

    def as_sql_transformer(self, features: str = "features", prefix: str = "scaled_") -> SQLTransformer:
        """The same scaling as a persistable ``pyspark.ml`` stage: one column ``<prefix>j`` per feature."""
        parts = [
            f"(get({features}, {j}) - ({float(self.shift[j])!r})) * ({float(self.factor[j])!r}) AS {prefix}{j}"
            for j in range(self.d)
        ]
        return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _stats(train: DataFrame, d: int, features: str, *aggregates) -> list[np.ndarray]:
    """One array of d numbers for each aggregate; missing values are NaN."""
    row = train.agg(*[agg(F.get(F.col(features), j)) for agg in aggregates for j in range(d)]).first()
    values = np.array([np.nan if v is None else float(v) for v in row])
    return list(values.reshape(len(aggregates), d))


def fit_unit_std(train: DataFrame, d: int, features: str = "features") -> FittedScaler:
    """Divide by the training sample standard deviation, no centring; a zero deviation gives 0."""
    s, low, high = _stats(train, d, features, F.stddev_samp, F.min, F.max)
    # Merged partial deviations of a constant column can be tiny instead of zero.
    varies = np.isfinite(s) & (s != 0.0) & (low < high)
    factor = np.where(varies, 1.0 / np.where(varies, s, 1.0), 0.0)
    return FittedScaler(shift=np.zeros(d), factor=factor)


def fit_zscore(train: DataFrame, d: int, features: str = "features") -> FittedScaler:
    """Subtract the training mean, divide by the population deviation (zero counts as 1)."""
    mean, s, low, high = _stats(train, d, features, F.avg, F.stddev_pop, F.min, F.max)
    varies = (s > 0.0) & (low < high)
    shift = np.where(varies, mean, np.nan_to_num(low))
    return FittedScaler(shift=shift, factor=1.0 / np.where(varies, s, 1.0))


def normalize_l2(df: DataFrame, values: str = "values", out: str | None = None) -> DataFrame:
    """Divide a row's values by their Euclidean norm; a zero vector stays as it is.

    The norm is projected as its own column first, so the element-wise division reads it
    instead of recomputing it for every element.
    """
    norm = F.sqrt(F.aggregate(F.col(values), F.lit(0.0), lambda acc, v: acc + v * v))
    with_norm = df.withColumn("_norm", norm)
    scaled = F.when(F.col("_norm") > 0, F.transform(F.col(values), lambda v: v / F.col("_norm"))).otherwise(F.col(values))
    return with_norm.withColumn(out or values, scaled).drop("_norm")
