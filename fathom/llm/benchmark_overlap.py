"""Passages of test questions and answers inside documents.

A document word is hit if it lies in an occurrence of 13 consecutive words of a benchmark item (or
of the whole item, if that is shorter). Words are runs of letters, digits and non-ASCII characters
with A-Z folded, so punctuation, case and line breaks don't hide a copy.

The items go into an Aho-Corasick automaton that reads each text once; a large benchmark is cut into
parts with one automaton each, and a worker holds one of them at a time. An automaton doesn't hold the
windows themselves, which overlap by 12 words, but every 7th word's 7-word seed: any window of 13
words holds one such seed whole. A seed that is found is extended word by word in both directions,
and counts if the common run has 13 words.

Null and empty texts have no words and no hits. Benchmark rows of one id are one item; a null id is
written as an empty string, and items without words can't be found. Repeated documents get equal
results.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.words import folded_words
from fathom.session import scratch_dir

WINDOW_WORDS = 13
#: Text of the items of one automaton, which takes some hundred bytes of a worker's memory for each.
MAX_ITEM_BYTES = 4_000_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
RESULT = "n_words long, n_hit long, items array<string>, passages array<struct<item string, start long, end long>>"


def normalised_words(text: str | None) -> list[bytes]:
    return folded_words((text or "").encode("utf-8", "surrogatepass"))


@dataclass
class ItemIndex:
    """Benchmark items as word lists, with the automaton built once in each worker that needs it."""

    ids: list[str]
    words: list[list[bytes]]
    window: int

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        seeds: dict[bytes, list[tuple[int, int, int]]] = {}
        size = (self.window + 1) // 2
        for item, words in enumerate(self.words):
            whole = len(words) < self.window
            for at in [0] if whole else range(0, len(words) - size + 1, size):
                seed = words if whole else words[at : at + size]
                seeds.setdefault(b" ".join(seed), []).append((item, at, len(seed)))
        out = ahocorasick.Automaton()
        for seed, places in seeds.items():
            out.add_word(f" {seed.decode('latin-1')} ", places)
        out.make_automaton()
        return out

    def runs(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(item, first word, end word) of every common run of a window or more."""
        if not words or not len(self.automaton):
            return []
        line = f" {b' '.join(words).decode('latin-1')} "
        found, word, at = [], 0, 0
        reached: dict[tuple[int, int], int] = {}
        for position, places in self.automaton.iter(line):
            word += line.count(" ", at, position)  # words that end before this position
            at = position
            for item, start, size in places:
                other, first = self.words[item], word - size
                if reached.get((item, first - start), 0) >= word:
                    continue  # inside a run that was extended before
                a, b, end, other_end = first, start, word, start + size
                while a and b and words[a - 1] == other[b - 1]:
                    a, b = a - 1, b - 1
                while end < len(words) and other_end < len(other) and words[end] == other[other_end]:
                    end, other_end = end + 1, other_end + 1
                reached[item, first - start] = end
                if end - a >= min(self.window, len(other)):
                    found.append((item, a, end))
        return found

    def passages(self, text: str, runs: list[tuple[int, int, int]]) -> list[dict]:
        """The code point ranges of ``runs`` in the text as it is, in order."""
        places = [m.span() for m in _WORD.finditer(text)] if runs else []
        found = {(self.ids[i], places[a][0], places[b - 1][1]) for i, a, b in runs}
        return [dict(zip(("item", "start", "end"), p)) for p in sorted(found, key=lambda p: (p[1], p[2], p[0]))]


def _item_rows(items: DataFrame, key: str, text: str) -> DataFrame:
    return items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")


def _index(rows: DataFrame, window: int) -> ItemIndex:
    texts = [(r["key"], words) for r in rows.distinct().collect() if (words := normalised_words(r["text"]))]
    return ItemIndex([k for k, _ in texts], [w for _, w in texts], window)


def index_items(items: DataFrame, key: str, text: str, window: int = WINDOW_WORDS) -> ItemIndex:
    """Read a small benchmark to the Spark driver, after a check of its size; ``find`` takes any size."""
    rows = _item_rows(items, key, text)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"benchmark texts have {size} bytes, over {MAX_ITEM_BYTES}: index and scan them in several parts")
    return _index(rows, window)


def _parts(rows: DataFrame) -> list[DataFrame]:
    """``rows`` in parts of at most MAX_ITEM_BYTES of text, unless texts that share a hash value are longer."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= MAX_ITEM_BYTES:
        return [rows]
    bucket = F.pmod(F.xxhash64("key", "text"), F.lit(16 * -(-size // MAX_ITEM_BYTES)))
    sizes = rows.groupBy(bucket.alias("bucket")).agg(F.sum(F.octet_length("text")).alias("size")).orderBy("bucket").collect()
    first, filled = [sizes[0]["bucket"]], 0
    for r in sizes:
        if filled and filled + r["size"] > MAX_ITEM_BYTES:
            first, filled = [*first, r["bucket"]], 0
        filled += r["size"]
    return [rows.where((bucket >= a) & (bucket < b)) for a, b in zip(first, [*first[1:], sizes[-1]["bucket"] + 1])]


def _covered(runs: list[tuple[int, int, int]]) -> int:
    total = end = 0
    for _, a, b in sorted(runs, key=lambda r: r[1:]):
        total += max(0, b - max(a, end))
        end = max(end, b)
    return total


def scanner(index: ItemIndex) -> Callable[[Column], Column]:
    """A column function that gives each text's RESULT; passages are code point ranges of the text as it is."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        own, rows = shared.value, []
        for text in texts:
            words = normalised_words(text)
            runs = own.runs(words)
            rows.append((len(words), _covered(runs), sorted({own.ids[i] for i, _, _ in runs}), own.passages(text, runs)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "passages"])

    return scan


def _n_words() -> Callable[[Column], Column]:
    @F.pandas_udf("long")
    def n_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len(normalised_words(t))).astype("int64")

    return n_words


def _hit_ranges(index: ItemIndex) -> Callable[[Column], Column]:
    """A column function that gives each text's hit word ranges and passages, null without hits."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf("hits array<struct<start long, end long>>, " + RESULT[RESULT.index("passages") :])
    def hits(texts: pd.Series) -> pd.DataFrame:
        own, rows = shared.value, []
        for text in texts:
            runs = own.runs(normalised_words(text))
            rows.append(([{"start": a, "end": b} for a, b in sorted({r[1:] for r in runs})], own.passages(text, runs)) if runs else (None, None))
        return pd.DataFrame(rows, columns=["hits", "passages"])

    return hits


def find(docs: DataFrame, text: str, items: DataFrame, key: str, item_text: str, name: str, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with each text's RESULT in a new column ``name``.

    Each part of a large benchmark scans the texts in a job of its own. Only texts with hits are
    stored, once for all copies; their word ranges are merged, so that a word in items of several
    parts counts once.
    """
    parts = _parts(_item_rows(items, key, item_text))
    if len(parts) == 1:
        return docs.withColumn(name, scanner(_index(parts[0], window))(text))
    spark, root = docs.sparkSession, scratch_dir(docs.sparkSession, "benchmark-overlap")
    digest = F.sha2(F.col(text).cast("binary"), 256)
    for i, part in enumerate(parts):
        found = docs.select(digest.alias("_digest"), _hit_ranges(_index(part, window))(text).alias("h")).where("h.hits IS NOT NULL")
        found.select("_digest", "h.*").dropDuplicates(["_digest"]).write.parquet(f"{root}/hits/part={i}")
    merged = spark.read.parquet(f"{root}/hits").groupBy("_digest").agg(
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"), F.array_distinct(F.flatten(F.collect_list("passages"))).alias("passages")
    )
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    add = lambda s, r: F.struct((s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], s["end"]))).alias("n"), F.greatest(s["end"], r["end"]).alias("end"))
    by_place = F.transform("passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), p["item"].alias("item")))
    in_order = F.transform(F.array_sort(by_place), lambda p: F.struct(p["item"].alias("item"), p["start"].alias("start"), p["end"].alias("end")))
    merged = merged.select("_digest", F.aggregate("hits", none, add, lambda s: s["n"]).alias("_n_hit"), in_order.alias("_passages"))
    merged.write.parquet(f"{root}/merged")
    joined = docs.withColumn("_digest", digest).join(spark.read.parquet(f"{root}/merged"), "_digest", "left")
    passages = F.coalesce("_passages", F.array().cast("array<struct<item string, start long, end long>>"))
    result = F.struct(
        _n_words()(text).alias("n_words"),
        F.coalesce("_n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(passages, lambda p: p["item"]))).alias("items"),
        passages.alias("passages"),
    )
    return joined.withColumn(name, result).select(*(F.col(f"`{c}`") for c in docs.columns), name)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
