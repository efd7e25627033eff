"""Token, hashed term-frequency and bigram features of text lines.

Tokenising and hashing use ``pyspark.ml``'s ``Tokenizer`` and ``HashingTF`` (MurmurHash3
x86 32-bit, seed 42, on UTF-8 bytes). Counting the bigrams of a line happens inside the row:
the line's bigrams are sorted and run-length counted with array functions, so no shuffle is
needed however long the line is.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, text: str = "value", out: str = "tokens") -> DataFrame:
    """Lower-case and split at every single white-space character (inner empty tokens kept)."""
    return Tokenizer(inputCol=text, outputCol=out).transform(df)


def hashing_tf(df: DataFrame, num_buckets: int = 25, tokens: str = "tokens") -> DataFrame:
    """One row per (line, bucket) with at least one token: ``bucket`` and ``tf``."""
    hashed = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=num_buckets).transform(df)
    dense = hashed.withColumn("_tf", vector_to_array("_tf"))
    exploded = dense.select(*[c for c in df.columns if c != tokens], F.posexplode("_tf").alias("bucket", "tf"))
    return exploded.where(F.col("tf") > 0).withColumn("bucket", F.col("bucket").cast("int"))


def bigrams(df: DataFrame, tokens: str = "tokens", out: str = "bigrams") -> DataFrame:
    """Adjacent token pairs joined by a space (``NGram(n=2)``); fewer than two tokens give none."""
    return NGram(n=2, inputCol=tokens, outputCol=out).transform(df)


def count_in_row(df: DataFrame, items: str, keep: list[str]) -> DataFrame:
    """One row per row of ``df`` and distinct element of ``items``: ``item`` and its count ``n``.

    The array is sorted once, run starts are found in one pass, and each run's length is
    the distance to the next start: O(k log k) per row, no shuffle.
    """
    s = F.col("_sorted")
    n = F.size(s)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (n > 0) & ((i == 1) | (F.element_at(s, i) != F.element_at(s, F.greatest(i - 1, F.lit(1))))),
    )
    st = F.col("_starts")
    m = F.size(st)
    runs = F.transform(
        st,
        lambda p, k: F.struct(
            F.element_at(s, p).alias("item"),
            (F.when(k + 1 < m, F.element_at(st, F.least(k + 2, m))).otherwise(n + 1) - p).cast("bigint").alias("n"),
        ),
    )
    staged = df.select(*keep, F.array_sort(F.col(items)).alias("_sorted")).withColumn("_starts", starts)
    return staged.select(*keep, F.inline(runs))


def bigram_counts(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row per line and distinct bigram: ``bigram`` and ``n``."""
    with_bi = bigrams(df, tokens)
    keep = [c for c in df.columns if c != tokens]
    return count_in_row(with_bi, "bigrams", keep).withColumnRenamed("item", "bigram")
