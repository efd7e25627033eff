"""The exact best matches of many query vectors among all vectors, by inner product of integer vectors.

Each vector is cut into segments, and the mean and the deviation of every segment are kept, for a few and
for many segments. By the inequality of Cauchy and Schwarz, two vectors can't be more alike (their distance
can't be smaller) than their segments' means and deviations allow. A block of queries and candidates is
compared coarse to fine: by the statistics of few segments, then of more, and pairs that can't enter the
query's best matches any more are dropped. Exact products are computed for the pairs that are left: one by
one if they are few, and as one matrix product if statistics could rule out only a part of the block.

Queries are dealt in blocks, and each block meets every candidate, in shares of a fixed size. A task returns
at most ``k`` rows for each query. A vector that is repeated very often costs no more than others.

Vectors that are null or have a null or non-finite component take no part, nor do rows without an id. A
shorter vector counts as padded with zeros. Equal products are ranked by the smaller id. A row that repeats
an id is a vector of its own: it is compared with its twin, and as a query it gets matches of its own. Products
have to stay below 2**63.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import scratch_dir

#: Segments of each level, coarse to fine.
SEGMENTS = (4, 16)
#: Queries of one task, and candidates that one task compares them with.
QUERY_BLOCK, CANDIDATE_SHARE = 1 << 14, 1 << 18
#: Queries and candidates of one matrix product.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 1024, 4096
_LOWEST = np.int64(-(1 << 62))
#: Below this share of a block's pairs, products are computed pair by pair.
SPARSE = 0.02


def on_grid(vector: Column, steps: int) -> Column:
    """Components as multiples of 1 / ``steps``, rounded down; null if one is null, infinite or not a number."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of each row's segments, scaled so that products of two rows bound their inner product."""
    parts = x.reshape(len(x), segments, x.shape[1] // segments)
    mean = parts.mean(axis=2)
    spread = np.sqrt(np.square(parts - mean[:, :, None]).sum(axis=2))
    return np.hstack([mean * np.sqrt(parts.shape[2]), spread]).astype(np.float32)


class _Vectors:
    """Vectors of one side of a comparison with the statistics of all levels."""

    def __init__(self, x: np.ndarray, levels: tuple[int, ...]):
        size = max(levels)
        exact = np.pad(x, ((0, 0), (0, -x.shape[1] % size))).astype(np.float64)
        self.levels = [segment_statistics(exact, s) for s in levels]
        self.norms = np.sqrt(np.square(exact).sum(axis=1))
        self.x = x


def _product_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds every inner product of two rows exactly."""
    if not a.size or not b.size:
        return np.float32
    most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def candidates_above(queries: _Vectors, q: slice, others: _Vectors, c: slice, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Pairs of a block (query, candidate, product) above the queries' ``floor``, and the number of exact products computed.

    Pairs that ``k`` others of the block surpass may be left out.
    """
    slack = 1e-4 * queries.norms[q] * others.norms[c].max(initial=0) + 1e-3
    reachable = (floor - slack).astype(np.float32)[:, None]
    pairs = None
    for a, b in zip(queries.levels, others.levels):
        a, b = a[q], b[c]
        if pairs is None:
            possible = a @ b.T > reachable
            if np.count_nonzero(possible) <= SPARSE * possible.size:
                pairs = np.nonzero(possible)
        else:
            left = np.einsum("ij,ij->i", a[pairs[0]], b[pairs[1]]) > reachable[pairs[0], 0]
            pairs = pairs[0][left], pairs[1][left]
    x, y = queries.x[q], others.x[c]
    if pairs is not None:
        product = np.einsum("ij,ij->i", x[pairs[0]].astype(np.int64), y[pairs[1]].astype(np.int64))
        above = product > floor[pairs[0]]
        return pairs[0][above], pairs[1][above], product[above], len(product)
    kind = _product_type(x, y)
    products = x.astype(kind) @ y.T.astype(kind)
    above = products > floor.astype(kind)[:, None]
    many = np.flatnonzero(np.count_nonzero(above, axis=1) > 4 * k)
    if len(many):
        above[many] &= products[many] >= np.partition(products[many], -k, axis=1)[:, -k, None]
    rows, columns = np.divmod(np.flatnonzero(above), above.shape[1])
    return rows, columns, products[rows, columns].astype(np.int64), products.size


def best_matches(queries: np.ndarray, query_rows: np.ndarray, others: np.ndarray, other_rows: np.ndarray, other_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, product) of the ``k`` best of ``others`` for each query, except its own row; equal products by id.

    Candidates are read in the order of their ids, so one that only equals the ``k``-th best never replaces it.
    """
    order = np.argsort(other_ids, kind="stable")
    ids, rows = other_ids[order], other_rows[order]
    levels = tuple(s for s in SEGMENTS if 2 * s < queries.shape[1]) or (1,)
    a, b = _Vectors(queries, levels), _Vectors(others[order], levels)
    found = []
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        q = slice(start, start + _QUERIES_AT_ONCE)
        n = len(queries[q])
        floor = np.full(n, _LOWEST)
        best = np.zeros((3, 0), dtype=np.int64)  # query, place among the candidates, product
        for at in range(0, len(ids), _CANDIDATES_AT_ONCE):
            i, j, product, _ = candidates_above(a, q, b, slice(at, at + _CANDIDATES_AT_ONCE), floor, k + 1)
            other = rows[at + j] != query_rows[start + i]
            if not other.any():
                continue
            best = np.hstack([best, np.stack([i, at + j, product])[:, other]])
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            first = np.searchsorted(best[0], best[0])
            place = np.arange(best.shape[1]) - first
            best = best[:, place < k]
            last = np.flatnonzero(place[place < k] == k - 1)
            floor[best[0, last]] = best[2, last]
        found.append(np.stack([best[0] + start, ids[best[1]], best[2]]))
    query, key, product = np.hstack(found) if found else np.zeros((3, 0), dtype=np.int64)
    return query, key, product


def _matrix(packed: pd.Series, kind: str, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=kind).reshape(len(packed), size)


def _compare(kind: str, size: int, k: int) -> Callable:
    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("row", "query_id", "match_id", "score")})
        query, key, product = best_matches(
            _matrix(queries["v"], kind, size), queries["row"].to_numpy(), _matrix(others["v"], kind, size), others["row"].to_numpy(), others["id"].to_numpy(), k
        )
        return pd.DataFrame({"row": queries["row"].to_numpy()[query], "query_id": queries["id"].to_numpy()[query], "match_id": key, "score": product})

    return compare


def _packed(kind: str, size: int) -> Callable:
    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        out = np.zeros((len(vectors), size), dtype=kind)
        for i, v in enumerate(vectors):
            out[i, : len(v)] = v
        return pd.Series([v.tobytes() for v in out], dtype=object)

    return pack


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``match_id`` and ``score`` of the ``k`` best matches of each query row.

    ``key`` is an integer column, ``vector`` an array of integers, and ``is_query`` marks the rows to search for.
    """
    spark, root = vectors.sparkSession, scratch_dir(vectors.sparkSession, "vector-search")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))
    size, low, high = rows.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    size, most = max(size or 0, 1), max(-(low or 0), high or 0)
    kind = next(f"<i{n}" for n in (1, 2, 4, 8) if most < 1 << (8 * n - 1))
    rows.select(F.monotonically_increasing_id().alias("row"), "id", "query", _packed(kind, size)("v").alias("v")).write.parquet(f"{root}/vectors")

    stored = spark.read.parquet(f"{root}/vectors")
    n, n_queries = stored.agg(F.count("*"), F.count_if("query")).first()
    blocks, shares = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_SHARE))
    dealt = lambda parts, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    queries = stored.where("query").select("row", "id", "v", dealt(blocks, 1).alias("block"), every(shares).alias("share"))
    others = spark.read.parquet(f"{root}/vectors").select("row", "id", "v", every(blocks).alias("block"), dealt(shares, 2).alias("share"))
    found = queries.groupBy("block", "share").cogroup(others.groupBy("block", "share")).applyInPandas(_compare(kind, size, k), "row long, query_id long, match_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "match_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "match_id", "score")
