"""Typed readers of the raw line tables: wine measurements, song features, conversion rows.

Each reader returns every input line with a ``reason`` (null when valid) and the typed
columns; ``valid_*`` keeps the parsed rows in the common learning layout
``(line_id, label, features: array<double>)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.sources.delimited import LineLayout, parse_cells

# Wine measurement columns in file order (11 features, then the quality score).
WINE_FEATURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]
WINE_HEADER_MARKER = "quality"

WINE = LineLayout(sep=";", n_cells=12, header_marker=WINE_HEADER_MARKER)
SONG = LineLayout(sep=",", n_cells=91)
CONVERSION = LineLayout(sep=",", n_cells=61, binary_label_at=0)


def _slice(values: str, start: int, length: int):
    return F.slice(F.col(values), start + 1, length)


def wine_typed(wine_lines: DataFrame) -> DataFrame:
    """All wine lines: key columns, ``reason`` and the 11 named features plus ``quality``."""
    parsed = parse_cells(wine_lines, WINE)
    named = [F.get(F.col("values"), i).alias(name) for i, name in enumerate(WINE_FEATURES)]
    return parsed.select(
        "line_id", "file_name", "line_no", *named, F.get(F.col("values"), 11).alias("quality"), "reason"
    )


def wine_rows(wine_lines: DataFrame) -> DataFrame:
    """Valid wine rows as ``(line_id, quality, features[11])``."""
    parsed = parse_cells(wine_lines, WINE)
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", F.get(F.col("values"), 11).alias("quality"), _slice("values", 0, 11).alias("features")
    )


def song_typed(song_lines: DataFrame) -> DataFrame:
    parsed = parse_cells(song_lines, SONG)
    return parsed.select(
        "line_id", F.get(F.col("values"), 0).alias("label"), _slice("values", 1, 90).alias("features"), "reason"
    )


def song_rows(song_lines: DataFrame) -> DataFrame:
    """Valid song rows: year label and 90 features."""
    return song_typed(song_lines).where(F.col("reason").isNull()).drop("reason")


def conversion_typed(conversion_lines: DataFrame) -> DataFrame:
    parsed = parse_cells(conversion_lines, CONVERSION)
    return parsed.select(
        "line_id",
        F.get(F.col("values"), 0).alias("label"),
        _slice("values", 1, 60).alias("features"),
        F.array_join(F.slice(F.col("cells"), 2, 60), " ").alias("raw_text"),
        "reason",
    )


def conversion_rows(conversion_lines: DataFrame) -> DataFrame:
    """Valid conversion rows: 0/1 label and 60 features."""
    return conversion_typed(conversion_lines).where(F.col("reason").isNull()).drop("reason", "raw_text")
