"""Word splitting and text decoding used by the counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_words(text: Column) -> Column:
    """Words of a text split on single spaces, empty tokens dropped; case and tabs kept."""
    return F.filter(F.split(text, " ", -1), lambda w: w != F.lit(""))


def utf8_text(raw: Column) -> Column:
    """Binary decoded as UTF-8; null when null or not valid UTF-8."""
    return F.when(F.is_valid_utf8(raw), raw.cast("string"))
