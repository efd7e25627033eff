"""Cell-level checks for delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around a cell: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

# A decimal number: optional sign, digits, optional fraction, optional exponent. ``\z`` is the very end, where ``$`` also
# matches before a final line break.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def trim_ws(c: Column) -> Column:
    """Strip spaces, tabs, carriage returns and line feeds from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def split_cells(line: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty cells (including trailing ones)."""
    return F.split(line, re.escape(sep), -1)
