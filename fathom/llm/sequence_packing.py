"""Packing tokenized documents into as few training sequences of a fixed length as possible.

A document longer than a sequence is cut; all its pieces but the first are full sequences. The
other pieces are packed by a grouping genetic algorithm. A solution is a list of bins, and
crossover copies whole well-filled bins of one parent into the other, takes the lengths that are
now there twice out of that parent's emptiest bins, and puts displaced pieces where they fit best.

Pieces are dealt at random to islands of bounded size, so no task sees more than some thousand
pieces, whatever the input. Only lengths matter for a solution: after each epoch every island
hands its best bins, as lists of lengths, to the next island, which can fill them with its own
pieces. At most one sequence for each island is lost to the split.

Null and empty texts are documents of the end token alone. Repeated rows are packed as separate
documents. An empty table gives no pieces. Extra columns are ignored.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.tokens import encoder
from fathom.llm.words import chunks
from fathom.session import scratch_dir

SEQUENCE_TOKENS = 2048
ISLAND_PIECES = 10_000
EPOCHS = 3
GENERATIONS = 12
MIGRANTS = 200
#: Number of a stored piece, which tells repeated rows apart.
ROW = "_stored_row"

Bin = tuple[int, ...]


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens: key, piece, start, length, ids_crc32 and, if asked for, ids.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every executor can read.
    """
    fields = "start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    @F.pandas_udf(f"array<struct<{fields.replace(' ', ':')}>>".replace(",:", ","))
    def pieces(texts: pd.Series) -> pd.Series:
        own, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        return pd.Series([list(_cut(ids + end, size, with_ids)) for run in chunks(texts.tolist()) for ids in own.encode(run)], dtype=object)

    found = docs.select(F.col(key).alias("key"), pieces(text).alias("pieces"))
    return found.select("key", F.posexplode("pieces").alias("piece", "p")).select(F.col("key").alias(key), "piece", "p.*")


def _cut(ids: bytes, size: int, with_ids: bool) -> Iterable[dict]:
    n, start = len(ids) // 4, 0
    end = n % size or min(n, size)
    while start < n:
        part = ids[4 * start : 4 * end]
        row = {"start": start, "length": end - start, "ids_crc32": zlib.crc32(part)}
        yield row | ({"ids": list(memoryview(part).cast("I"))} if with_ids else {})
        start, end = end, end + size


class _Packing:
    """Bins that are being filled, found by the room they have left."""

    def __init__(self, bins: Iterable[Bin], size: int):
        self.size, self.by_room, self.rooms = size, [[] for _ in range(size + 1)], 0
        for b in bins:
            self._put(b, size - sum(b))

    def _put(self, b: Bin, room: int) -> None:
        self.by_room[room].append(b)
        self.rooms |= 1 << room

    def best_fit(self, lengths: Iterable[int]) -> None:
        for n in lengths:
            fitting = self.rooms >> n
            if not fitting:
                self._put((n,), self.size - n)
                continue
            room = n + (fitting & -fitting).bit_length() - 1
            b = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            self._put((*b, n), room - n)

    def bins(self) -> list[Bin]:
        """The fullest first."""
        return [b for same in self.by_room for b in same]


def _fitness(bins: list[Bin], size: int) -> tuple[int, int]:
    """Fewer bins are better; of as many, uneven filling, which leaves room where it can be used."""
    return -len(bins), sum(sum(b) ** 2 for b in bins)


def cross(parent: list[Bin], injected: list[Bin], size: int) -> list[Bin]:
    """``parent`` with the bins ``injected``, whose lengths it holds elsewhere, taken over whole."""
    twice = Counter(n for b in injected for n in b)
    left = sum(twice.values())
    kept, displaced = [], []
    for b in reversed(parent):
        if left and any(twice[n] for n in b):
            for n in b:
                if twice[n]:
                    twice[n] -= 1
                    left -= 1
                else:
                    displaced.append(n)
        else:
            kept.append(b)
    packing = _Packing([*injected, *kept], size)
    packing.best_fit(sorted(displaced, reverse=True))
    return packing.bins()


def _available(bins: Iterable[Bin], lengths: Counter) -> list[Bin]:
    """The bins that can be filled side by side with ``lengths``."""
    left, out = lengths.copy(), []
    for b in bins:
        need = Counter(b)
        if all(left[n] >= k for n, k in need.items()):
            left -= need
            out.append(b)
    return out


def evolve(lengths: list[int], best: list[Bin], visitors: list[Bin], size: int, seed: int) -> list[Bin]:
    """The best packing of ``lengths`` after GENERATIONS, starting from ``best`` and from the ``visitors``' bins."""
    rng = random.Random(seed)
    ordered = sorted(lengths, reverse=True)
    plain = _Packing([], size)
    plain.best_fit(ordered)
    population = [plain.bins()]
    if best:
        population.append(best)
    if visitors:
        population.append(cross(population[-1], _available(visitors, Counter(lengths)), size))
    while len(population) < 4:
        other = _Packing([], size)
        other.best_fit(sorted(lengths, key=lambda n: -n * rng.uniform(0.8, 1)))
        population.append(other.bins())
    lower_bound = -(-sum(lengths) // size)
    for _ in range(GENERATIONS):
        population.sort(key=lambda p: _fitness(p, size), reverse=True)
        if len(population[0]) == lower_bound:
            break
        mother, father = rng.sample(population, 2)
        start = rng.randrange(max(1, len(father) // 2))
        population[-1] = cross(mother, father[start : start + max(1, len(father) // 20)], size)
    return max(population, key=lambda p: _fitness(p, size))


def _evolve_column(size: int):
    @F.pandas_udf("array<array<int>>")
    def step(island: pd.Series, lengths: pd.Series, best: pd.Series, visitors: pd.Series) -> pd.Series:
        as_bins = lambda x: [] if x is None else [tuple(map(int, b)) for b in x]
        return pd.Series([
            [list(b) for b in evolve([int(n) for n in own], as_bins(b), as_bins(v), size, int(i))]
            for i, own, b, v in zip(island, lengths, best, visitors)
        ], dtype=object)

    return step


def _solve(short: DataFrame, islands: int, size: int, root: str) -> DataFrame:
    """Bins of lengths for each island of ``short``; each epoch is written, so a lost executor repeats one at most."""
    spark = short.sparkSession
    step = _evolve_column(size)
    state = short.groupBy("island").agg(F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths"))
    state = state.withColumns({"best": F.lit(None).cast("array<array<int>>"), "visitors": F.lit(None).cast("array<array<int>>")})
    for epoch in range(EPOCHS):
        evolved = state.withColumn("best", step("island", "lengths", "best", "visitors")).drop("visitors")
        evolved.write.parquet(f"{root}/epoch-{epoch}")
        state = spark.read.parquet(f"{root}/epoch-{epoch}")
        elite = state.select(((F.col("island") + 1) % islands).alias("island"), F.slice("best", 1, MIGRANTS).alias("visitors"))
        state = state.join(elite, "island", "left")
    return state.select("island", "best")


def _place(pieces: pd.DataFrame, solution: pd.DataFrame) -> pd.DataFrame:
    """Fill the bins of one island with its pieces; pieces of equal length are interchangeable."""
    lengths, bins, offsets = [], [], []
    for i, b in enumerate(solution["best"].iloc[0]):
        at = 0
        for n in b:
            lengths.append(n)
            bins.append(i)
            offsets.append(at)
            at += n
    slots = pd.DataFrame({"length": lengths, "bin": bins, "offset": offsets}).sort_values("length", kind="stable")
    pieces = pieces.sort_values("length", kind="stable")
    return pieces.assign(sequence_id=(pieces["island"].to_numpy() << 32) + slots["bin"].to_numpy(), offset=slots["offset"].to_numpy()).drop(columns="island")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``size``) with their ``sequence_id`` and ``offset`` in it.

    These two columns and ROW must not be among those of ``pieces``.
    """
    spark = pieces.sparkSession
    root = scratch_dir(spark, "packing")
    pieces.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(f"{root}/pieces")
    stored = spark.read.parquet(f"{root}/pieces")
    full = stored.where(F.col("length") == size)
    full = full.withColumns({"sequence_id": -1 - F.col(ROW), "offset": F.lit(0).cast("long")})
    short = stored.where(F.col("length") < size)
    islands = max(1, -(-short.count() // ISLAND_PIECES))
    dealt = short.withColumn("island", F.pmod(F.xxhash64(ROW), F.lit(islands)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
    placed = dealt.groupBy("island").cogroup(_solve(dealt, islands, size, root).groupBy("island")).applyInPandas(_place, f"{fields}, sequence_id long, offset long")
    return full.unionByName(placed).drop(ROW)
