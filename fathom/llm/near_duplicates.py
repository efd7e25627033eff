"""Documents that share most of their five-word runs, found without comparing all pairs.

The similarity of two texts is the Jaccard coefficient of their sets of word runs (shingles).

1. Texts with equal words are one text from here on, so a group of exact copies costs one row.
2. Every text gets a MinHash signature. Texts that agree in a band of it meet in a bucket; at a
   similarity of 0.8, all 24 bands miss a pair once in 300,000 times.
3. Within a bucket, signatures are compared a few values at a time. A pair is dropped as soon as
   the posterior probability that it reaches the threshold falls below a tolerance.
4. The pairs left connect texts to clusters. Each cluster's texts are read again, and all its pairs
   are verified on the whole shingle sets, which also gives each text's number of links.

Buckets and clusters of any size are handled: they are cut into blocks, and each task compares two
blocks. Pairs never leave a task; it returns at most a few rows for each text.

A text of fewer than five words is one shingle. Null and empty texts have none and are linked to
nothing. Every row is judged by its text: rows may lack an id or repeat one, with the same text or another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.words import NON_ALPHANUMERIC, chunks, run_hashes, split_words
from fathom.session import scratch_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 4
#: A pair is dropped when its chance of reaching the threshold falls below this.
TOLERANCE = 1e-4
#: Signatures of a bucket, and texts of a cluster, that one task compares with as many others.
BUCKET_BLOCK, CLUSTER_BLOCK = 2048, 1024
_PAIRS_AT_ONCE = 1 << 16
_COLUMNS_AT_ONCE = 4096


def _shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle) of all texts, and a hash of each text's words (0 if it has none)."""
    words = split_words(texts, NON_ALPHANUMERIC, lower=True)
    h, counts = words.hashes(), words.counts()
    run, first = run_hashes(h, words.doc, SHINGLE_WORDS)
    starts = np.cumsum(counts) - counts
    place = np.arange(len(h), dtype=np.uint64) - starts[words.doc].astype(np.uint64)
    spread = (h ^ (h >> np.uint64(31))) * (np.uint64(2) * place + np.uint64(0x9E3779B97F4A7C15))
    total = np.r_[np.uint64(0), np.cumsum(spread ^ (spread >> np.uint64(29)), dtype=np.uint64)]
    whole = total[starts + counts] - total[starts]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    doc = np.concatenate([words.doc[first], short])
    shingle = np.concatenate([run, whole[short]])
    if len(short):
        order = np.argsort(doc, kind="stable")
        doc, shingle = doc[order], shingle[order]
    return doc, shingle, np.where(counts > 0, np.maximum(whole, np.uint64(1)), np.uint64(0))


def _signatures(doc: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """MinHash values of each text, one row of BANDS * ROWS each."""
    rng = np.random.default_rng(3)
    out = np.zeros((n, BANDS * ROWS), dtype=np.uint32)
    if not len(doc):
        return out
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    low, high = shingle.astype(np.uint32), (shingle >> np.uint64(32)).astype(np.uint32)
    for k in range(BANDS * ROWS):
        a, b = (np.uint32(x) for x in rng.integers(1, 1 << 32, 2, dtype=np.uint64))
        if k % 8 == 0:  # other bits now and then, so that values don't depend on each other
            low = (low ^ (low >> np.uint32(15))) * np.uint32(0x2C1B3C6D) ^ high
        out[doc[starts], k] = np.minimum.reduceat(low * (a | np.uint32(1)) + b, starts)
    return out


def _signature_column() -> Callable:
    @F.pandas_udf("text_id long, signature binary")
    def signature(texts: pd.Series) -> pd.DataFrame:
        ids, rows = [], []
        for run in chunks(texts.tolist()):
            doc, shingle, whole = _shingles(run)
            ids.append(whole.view(np.int64))
            rows += [r.tobytes() for r in _signatures(doc, shingle, len(run))]
        return pd.DataFrame({"text_id": np.concatenate(ids), "signature": rows})

    return signature


def _bands_column() -> Callable:
    @F.pandas_udf("array<long>")
    def bands(signatures: pd.Series) -> pd.Series:
        s = np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
        key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(s), 1))
        for k in range(ROWS):
            key = (key ^ s[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        return pd.Series(list(key.view(np.int64)))

    return bands


def least_agreements(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values of ``compared`` that leave a pair a chance of ``tolerance`` to reach the threshold.

    With all similarities equally likely beforehand, k equal values of n leave a beta distribution,
    whose upper tail at t is the chance of at most k successes in n + 1 trials of probability t.
    """
    tail = 0.0
    for k in range(compared + 1):
        tail += math.comb(compared + 1, k) * threshold**k * (1 - threshold) ** (compared + 1 - k)
        if tail >= tolerance:
            return k
    return compared


def _likely(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 16) -> np.ndarray:
    """Which of the pairs (a, b) may still reach the threshold when all values are compared."""
    left, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
    for at in range(0, signatures.shape[1], step):
        part = signatures[:, at : at + step]
        equal = equal + (part[a[left]] == part[b[left]]).sum(axis=1)
        kept = equal >= least_agreements(min(at + step, signatures.shape[1]))
        left, equal = left[kept], equal[kept]
    return left


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the lowest node connected to it by the edges (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of sorted ``batches`` in runs that never end inside a ``task``."""
    rest = None
    for pdf in batches:
        if not len(pdf):
            continue
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        tasks = pdf["task"].to_numpy()
        cut = int(np.searchsorted(tasks, tasks[-1]))
        if cut:
            yield pdf.iloc[:cut].reset_index(drop=True)
        rest = pdf.iloc[cut:]
    if rest is not None:
        yield rest.reset_index(drop=True)


def _pairs(group: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within each run of equal ``group``, some at a time; of two blocks, only pairs across them.

    ``side`` is 0 for a block that is compared with itself, else 1 or 2.
    """
    n = len(group)
    ends = np.searchsorted(group, group, side="right")
    later = ends - np.arange(n) - 1
    total = np.cumsum(later)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _PAIRS_AT_ONCE, side="right")))
        sizes = later[at:to]
        a = np.repeat(np.arange(at, to), sizes)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        across = (side[a] == 0) | (side[a] != side[b])
        yield a[across], b[across]
        at = to


def _link_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (text, lower text) that connect the texts of each bucket whose signatures agree well enough."""
    for pdf in _whole_groups(batches):
        signatures = np.frombuffer(b"".join(pdf["signature"]), dtype=np.uint32).reshape(len(pdf), -1)
        found = [(a[k], b[k]) for a, b in _pairs(pdf["task"].to_numpy(), pdf["side"].to_numpy()) for k in [_likely(signatures, a, b)]]
        yield _stars(pdf["text_id"].to_numpy(), found)


def _stars(ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a, b = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)]) for i in (0, 1))
    root = _lowest_reachable(len(ids), a, b)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}).drop_duplicates()


def _in_blocks(members: DataFrame, group: str, block: int) -> DataFrame:
    """``members`` of each ``group`` of two or more, once for each ``task`` (pair of blocks) that needs them."""
    sizes = members.groupBy(group).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = members.join(sizes, group).withColumn("blocks", blocks).withColumn("own", own).select("*", other)
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2)
    task = F.when(F.col("blocks") == 1, F.col(group)).otherwise(F.xxhash64(group, low, high))
    return rows.withColumns({"task": task, "side": side}).drop("count", "blocks", "own", "other")


def components(edges: DataFrame, root: str) -> DataFrame:
    """``node`` and the lowest node connected to it (``lowest``), for all nodes of ``edges`` (a, b).

    Each round points every neighbour of a node to the lowest one, first the higher neighbours and
    then the lower ones, until nothing changes. Rounds are written below ``root``.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    turn, before = 0, None
    while True:
        edges.write.parquet(f"{root}/round-{turn}")
        edges = spark.read.parquet(f"{root}/round-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("lowest"))
        higher = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()
        lowest = higher.groupBy("a").agg(F.min("b").alias("lowest"))
        lower = higher.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        own = lowest.select("a", F.col("lowest").alias("b"))
        edges = lower.unionByName(own).where("a != b").distinct()
        turn, before = turn + 1, now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("lowest"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("lowest")).distinct())


def _shingle_sets_column() -> Callable:
    @F.pandas_udf("text_id long, shingles binary")
    def sets(texts: pd.Series) -> pd.DataFrame:
        ids, rows = [], []
        for run in chunks(texts.tolist()):
            doc, shingle, whole = _shingles(run)
            ids.append(whole.view(np.int64))
            rows += [np.unique(s).tobytes() for s in np.split(shingle, np.searchsorted(doc, np.arange(1, len(run))))]
        return pd.DataFrame({"text_id": np.concatenate(ids), "shingles": rows})

    return sets


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets, as products of 0/1 matrices over some shingles at a time."""
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    kept = common[column]
    doc, column = doc[kept], (np.cumsum(common) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(common.sum()), _COLUMNS_AT_ONCE):
        some = slice(*np.searchsorted(column, [at, at + _COLUMNS_AT_ONCE]))
        x = np.zeros((len(sets), _COLUMNS_AT_ONCE), dtype=np.float32)
        x[doc[some], column[some] - at] = 1
        out += x @ x.T
    return out


def _verify_clusters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text of a task its number of verified links, and a lower text that it is connected to."""
    for pdf in _whole_groups(batches):
        pdf = pdf.drop_duplicates(["task", "text_id"], ignore_index=True)
        tasks, side, ids = pdf["task"].to_numpy(), pdf["side"].to_numpy(), pdf["text_id"].to_numpy()
        edges = np.flatnonzero(np.r_[True, tasks[1:] != tasks[:-1], True])
        links, root = np.zeros(len(pdf), np.int64), np.arange(len(pdf))
        for start, end in zip(edges[:-1], edges[1:]):
            sets = [np.frombuffer(s, dtype=np.uint64) for s in pdf["shingles"].iloc[start:end]]
            sizes = np.array([len(s) for s in sets])
            shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2) if len(sets) == 2 else _shared_counts(sets)
            linked = np.triu(shared >= THRESHOLD * (sizes[:, None] + sizes - shared) - 1e-3, 1)
            own = side[start:end]
            linked &= (own[:, None] == 0) | (own[:, None] != own)
            a, b = np.nonzero(linked)
            links[start:end] = np.bincount(np.r_[a, b], minlength=end - start)
            root[start:end] = start + _lowest_reachable(end - start, a, b)
        found = links > 0
        yield pd.DataFrame({"text_id": ids[found], "links": links[found], "lower": ids[root[found]]})


def text_hash(text: Column) -> Column:
    """What tells the rows of one id apart; equal for equal texts."""
    return F.xxhash64(text)


def classes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each row of ``docs``: its id, class, number of links to other texts, and number of copies.

    ``class_id`` is the lowest id of all documents connected by links or equal words, null if none has an id.
    ``class_hash`` is the same for all rows of a class and null for texts without words; ``text_hash`` is that of
    the row's text.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), text_hash(F.col(text)).alias("text_hash"))
    signed = stored(docs.select("key", "text_hash", _signature_column()("text").alias("s")).select("key", "text_hash", "s.*"), "signatures")
    with_words = signed.where("text_id != 0")
    texts = with_words.groupBy("text_id").agg(
        F.min("key").alias("first_key"), F.min("text_hash").alias("text_hash"), F.count("*").alias("copies"), F.first("signature").alias("signature")
    )
    texts = stored(texts, "texts")

    banded = texts.select("text_id", F.explode(_bands_column()("signature")).alias("band"))
    bucketed = _in_blocks(banded, "band", BUCKET_BLOCK).join(texts.select("text_id", "signature"), "text_id")
    sorted_rows = bucketed.select("task", "side", "text_id", "signature").repartition("task").sortWithinPartitions("task", "text_id")
    clusters = components(sorted_rows.mapInPandas(_link_buckets, "a long, b long"), f"{root}/candidates")
    clusters = clusters.select(F.col("node").alias("text_id"), F.col("lowest").alias("cluster"))

    # One row of each text is read again, found by its hash; copies are dropped before they leave their task.
    wanted = texts.join(clusters, "text_id").select("text_hash")
    members = docs.select("text_hash", "text").join(wanted, "text_hash", "left_semi").dropDuplicates(["text_hash"])
    members = members.select(_shingle_sets_column()("text").alias("s")).select("s.*")
    to_verify = members.join(_in_blocks(clusters, "cluster", CLUSTER_BLOCK), "text_id").select("task", "side", "text_id", "shingles").repartition("task").sortWithinPartitions("task", "text_id")
    verified = stored(to_verify.mapInPandas(_verify_clusters, "text_id long, links long, lower long"), "verified")

    links = verified.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    joined = components(verified.select(F.col("text_id").alias("a"), F.col("lower").alias("b")), f"{root}/classes")
    members = joined.join(texts.select(F.col("text_id").alias("node"), "first_key"), "node")
    lowest_key = members.groupBy("lowest").agg(F.min("first_key").alias("class_id"))
    linked = members.join(lowest_key, "lowest").select(F.col("node").alias("text_id"), "class_id", "lowest", F.lit(True).alias("linked")).join(links, "text_id")
    per_text = texts.select("text_id", "first_key", "copies").join(linked, "text_id", "left")
    per_text = per_text.select(
        "text_id",
        F.when(F.col("linked"), F.col("class_id")).otherwise(F.col("first_key")).alias("class_id"),
        F.coalesce("lowest", "text_id").alias("class_hash"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"),
    )
    found = signed.select("key", "text_hash", "text_id").join(per_text, "text_id", "left")
    none = F.lit(0).cast("long")
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("text_id") == 0, F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", none).alias("n_links"),
        F.coalesce("n_copies", none).alias("n_copies"),
        "class_hash",
        "text_hash",
    )


def one_of_each_class(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with one row of each class: that with the lowest id, or any one if none has an id.

    Rows without words all stay.
    """
    found = classes(docs, key, text).withColumn("_id", F.col(key)).where("class_hash IS NOT NULL")
    order = F.struct(F.col("_id").isNull(), "_id", "text_hash")
    first = found.groupBy("class_hash").agg(F.min(order).alias("first"))
    rows = found.groupBy("_id", "text_hash", "class_hash").count().join(first, "class_hash").select("_id", "text_hash", "count", (order == F.col("first")).alias("chosen"))
    rows.where("NOT chosen OR count > 1").write.parquet(root := scratch_dir(docs.sparkSession, "repeated-rows"))
    rows = docs.sparkSession.read.parquet(root)

    def same(named: DataFrame) -> Column:
        return F.col(f"`{key}`").eqNullSafe(named["_id"]) & (text_hash(F.col(f"`{text}`")) == named["text_hash"])

    once = docs.join(rows, same(rows), "left_anti")
    repeated = rows.where("chosen")
    return once.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([key, text]))
