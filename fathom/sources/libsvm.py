"""LIBSVM lines (``label i:v i:v ...``, 1-based ascending indices) to sparse rows.

Parsing is a column projection. The result keeps the sparse form as two arrays
(``indices`` 0-based, ``values``) plus ``size``; ``dense_features`` expands it for ``pyspark.ml`` stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.cells import DECIMAL_PATTERN, trim_ws

TOKEN_PATTERN = r"^[0-9]+:" + DECIMAL_PATTERN[1:]

REASON_EMPTY = "no_label"
REASON_TOKEN = "bad_token"
REASON_INDEX_RANGE = "index_out_of_range"
REASON_ORDER = "indices_not_ascending"


def parse_libsvm(lines: DataFrame, num_features: int, line_col: str = "line") -> DataFrame:
    """Every line with ``label``, ``size``, ``indices``, ``values`` and a ``reason``."""
    tokens = F.split(trim_ws(F.col(line_col)), " +", -1)
    parsed = lines.withColumn("_tok", tokens).withColumn("_pairs", F.slice(F.col("_tok"), 2, F.size("_tok")))
    idx = F.transform("_pairs", lambda t: F.substring_index(t, ":", 1).try_cast("int"))
    parsed = parsed.withColumn("_idx", idx)
    reason: Column = (
        F.when(~F.get(F.col("_tok"), 0).rlike(DECIMAL_PATTERN), F.lit(REASON_EMPTY))
        .when(F.exists("_pairs", lambda t: ~t.rlike(TOKEN_PATTERN)), F.lit(REASON_TOKEN))
        .when(
            F.exists("_idx", lambda i: i.isNull() | (i < 1) | (i > num_features)),
            F.lit(REASON_INDEX_RANGE),
        )
        .when(F.col("_idx") != F.array_sort(F.array_distinct("_idx")), F.lit(REASON_ORDER))
    )
    # The reason is projected once; the typed columns below only test it for null.
    parsed = parsed.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    return parsed.select(
        *[c for c in lines.columns],
        F.when(ok, F.get(F.col("_tok"), 0).try_cast("double")).alias("label"),
        F.when(ok, F.lit(num_features)).alias("size"),
        F.when(ok, F.transform("_idx", lambda i: i - 1)).alias("indices"),
        F.when(ok, F.transform("_pairs", lambda t: F.substring_index(t, ":", -1).try_cast("double"))).alias("values"),
        F.col("_reason").alias("reason"),
    )


def sparse_rows(lines: DataFrame, num_features: int) -> DataFrame:
    """Valid sparse rows: ``(line_id, label, size, indices, values)``."""
    return parse_libsvm(lines, num_features).where(F.col("reason").isNull()).drop("reason", "line")


def dense_features(size: int, indices: str = "indices", values: str = "values") -> Column:
    """Dense ``array<double>`` of length ``size`` from the sparse arrays; absent entries are 0."""
    lookup = F.map_from_arrays(F.col(indices), F.col(values))
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.try_element_at(lookup, i), F.lit(0.0)))
