"""Parsing of headerless or headed delimited numeric lines into typed rows.

Every line is checked with column expressions only (split, trim, regex, cast), so parsing
is a narrow, whole-stage-generated projection that Spark fuses with the scan. Each line gets
a ``reason``: null when it parses, otherwise why it was rejected. ``land`` writes
valid and rejected lines with a single pass over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.cells import is_decimal, split_cells, trim_ws

# Reasons a line is rejected.
REASON_HEADER = "header"
REASON_CELL_COUNT = "cell_count"
REASON_BAD_CELL = "bad_cell"
REASON_BAD_LABEL = "bad_label"


@dataclass(frozen=True)
class LineLayout:
    """How one kind of delimited line is laid out."""

    sep: str
    n_cells: int
    header_marker: str | None = None
    binary_label_at: int | None = None


def parse_cells(lines: DataFrame, layout: LineLayout, line_col: str = "line") -> DataFrame:
    """Add ``cells`` (trimmed strings), ``values`` (doubles, valid lines only) and ``reason``."""
    trimmed = F.transform(split_cells(F.col(line_col), layout.sep), trim_ws)
    reason: Column = (
        F.when(F.size("_cells") != layout.n_cells, F.lit(REASON_CELL_COUNT))
        .when(F.exists("_cells", lambda c: ~is_decimal(c)), F.lit(REASON_BAD_CELL))
    )
    if layout.header_marker is not None:
        reason = F.when(F.col(line_col).contains(layout.header_marker), F.lit(REASON_HEADER)).otherwise(reason)
    if layout.binary_label_at is not None:
        label = F.col("_cells")[layout.binary_label_at].try_cast("double")
        reason = F.coalesce(reason, F.when(~label.isin(0.0, 1.0), F.lit(REASON_BAD_LABEL)))
    parsed = lines.withColumn("_cells", trimmed).withColumn("reason", reason)
    values = F.when(F.col("reason").isNull(), F.transform("_cells", lambda c: c.try_cast("double")))
    return parsed.withColumn("values", values).withColumnRenamed("_cells", "cells")


def land(typed: DataFrame, out_dir: str) -> None:
    """Write valid rows and the quarantine in one pass, partitioned by an ``accepted`` flag.

    ``typed`` holds every line with its ``reason`` and its typed columns (null when rejected).
    Readers select ``accepted = true`` or ``false`` and Spark prunes the other partition.
    """
    typed.withColumn("accepted", F.col("reason").isNull()).write.mode("errorifexists").partitionBy(
        "accepted"
    ).parquet(out_dir)
