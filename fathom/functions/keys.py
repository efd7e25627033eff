"""Seeded, order-independent pseudo-random numbers derived from a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def seeded_unit(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<key>').

    It depends only on the key and the seed, so a split built on it is the same however the
    data is partitioned or ordered, and another engine can recompute it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_32)
