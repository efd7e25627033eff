"""Mean, variance and non-zero count of the columns of sparse rows, without losing digits and without a dense row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sparse_column_stats(rows: DataFrame, indices: str, values: str, size: int) -> DataFrame:
    """``feature_idx`` from 0 to ``size`` - 1, ``mean``, ``variance`` (divisor n - 1) and ``num_nonzeros``.

    Only stored entries are read one by one. Spark merges their means and squared deviations from task to task, and
    the absent zeros of a column are merged in at the end as one more group: its mean is 0, its deviations are 0, and
    what it adds to the squared deviations is mean^2 * stored * absent / n. No large squares are ever subtracted.
    """
    n_rows = rows.count()
    entries = rows.select(F.explode(F.arrays_zip(indices, values)).alias("e")).select(F.col(f"e.{indices}").alias("i"), F.col(f"e.{values}").alias("v"))
    stored = entries.groupBy("i").agg(F.count("v").alias("k"), F.avg("v").alias("m"), F.var_pop("v").alias("s"), F.count_if(F.col("v") != 0).alias("num_nonzeros"))
    every = rows.sparkSession.range(size).select(F.col("id").cast("int").alias("feature_idx"))
    joined = every.join(stored, F.col("i") == F.col("feature_idx"), "left").fillna(0, ["k", "m", "s", "num_nonzeros"])
    n, k, m = F.lit(max(n_rows, 1)), F.col("k"), F.col("m")
    squares = k * F.col("s") + m * m * k * ((n - k) / n)
    return joined.select(
        "feature_idx",
        F.when(F.lit(n_rows > 0), m * (k / n)).alias("mean"),
        F.when(n > 1, squares / (n - 1)).alias("variance"),
        "num_nonzeros",
    )
