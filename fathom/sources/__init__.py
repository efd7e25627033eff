"""Readers of raw line tables into typed rows plus a quarantine of rejected lines."""

from fathom.sources.datasets import (
    WINE_FEATURES,
    conversion_rows,
    conversion_typed,
    song_rows,
    song_typed,
    wine_rows,
    wine_typed,
)
from fathom.sources.delimited import LineLayout, land, parse_cells
from fathom.sources.libsvm import dense_features, parse_libsvm, sparse_rows

__all__ = [
    "WINE_FEATURES",
    "LineLayout",
    "conversion_rows",
    "conversion_typed",
    "dense_features",
    "land",
    "parse_cells",
    "parse_libsvm",
    "song_rows",
    "song_typed",
    "sparse_rows",
    "wine_rows",
    "wine_typed",
]
