"""Labeled examples from text files by path: delimited cells or LIBSVM lines.

A line ends at a line feed only. Each reader returns every line with its ``reason`` (null when
valid), ``label`` and ``features``, so callers can keep the valid rows and quarantine the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.delimited import LineLayout, parse_cells
from fathom.sources.libsvm import dense_features, parse_libsvm


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files at ``path`` in a column ``line``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, layout: LineLayout, label: int, features: list[int]) -> DataFrame:
    """Cell number ``label`` and the cells ``features`` of each line; header lines are dropped."""
    lines = read_lines(spark, path)
    if layout.header_marker is not None:
        lines = lines.where(~F.col("line").contains(layout.header_marker))
    values = parse_cells(lines, layout)
    chosen = F.when(F.col("reason").isNull(), F.array(*[F.get("values", i) for i in features]))
    return values.select("line", "reason", F.get("values", label).alias("label"), chosen.alias("features"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Label and all ``num_features`` values of each line; absent ones are 0."""
    parsed = parse_libsvm(read_lines(spark, path), num_features)
    features = F.when(F.col("reason").isNull(), dense_features(num_features))
    return parsed.select("line", "reason", "label", features.alias("features"))
