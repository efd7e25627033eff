"""Reproducible splits and a contiguous global row index.

``random_split`` is a projection: the side of a row depends only on its key and the seed.
``global_index`` numbers rows 0..n-1 in a total order without funnelling them through one
task: rows are range-partitioned on the order key (Spark samples the bounds, so a hot key
range is spread out), numbered inside each partition, and shifted by the row counts of the
partitions before them. Only one count per partition reaches the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.keys import seeded_unit
from fathom.session import checkpoint_root

SPLIT_SEED = 11
TRAIN_WEIGHT = 0.6
FOLD_SEED = 33

# monotonically_increasing_id keeps the partition id in the bits above 33.
_ROW_BITS = 33


def with_unit(df: DataFrame, key: str, seed: int = SPLIT_SEED, out: str = "u") -> DataFrame:
    return df.withColumn(out, seeded_unit(F.col(key), seed))


def random_split(df: DataFrame, key: str, seed: int = SPLIT_SEED, train_weight: float = TRAIN_WEIGHT) -> DataFrame:
    """Add ``u`` and ``split`` ('train' when u < train_weight, else 'test')."""
    out = with_unit(df, key, seed)
    return out.withColumn("split", F.when(F.col("u") < train_weight, "train").otherwise("test"))


def global_index(df: DataFrame, order: list[str], out: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` (which must be a total order)."""
    return indexed_with_total(df, order, out, partitions)[0]


def indexed_with_total(df: DataFrame, order: list[str], out: str = "idx",
                       partitions: int | None = None) -> tuple[DataFrame, int]:
    """``global_index`` and the number of rows, which the per-partition counts already give."""
    spark = df.sparkSession
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    # Materialise once in the shared checkpoint folder so both passes see the same numbering.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).count().collect()
    rows, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        rows.append((int(row["_part"]), running))
        running += int(row["count"])
    # One offset per partition, so this side is bounded by the partition count.
    offsets = spark.createDataFrame(rows, "_part long, _offset long")
    indexed = (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part", "left")
        .withColumn(out, (local + F.col("_offset")).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
    return indexed, running


def exact_split(df: DataFrame, key: str, test_fraction: float = 0.4, seed: int = SPLIT_SEED) -> DataFrame:
    """Order by (u, key); the first ceil(test_fraction * n) rows are 'test'. Adds ``pos``, ``split``."""
    ordered, n = indexed_with_total(with_unit(df, key, seed), ["u", key], out="pos")
    n_test = math.ceil(Fraction(str(test_fraction)) * n)
    return ordered.withColumn("split", F.when(F.col("pos") < n_test, "test").otherwise("train"))


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Fold = (position in (u, key) order) mod k: shuffled folds whose sizes differ by at most one."""
    ordered = global_index(with_unit(df, key, seed), ["u", key], out="_pos")
    return ordered.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")
