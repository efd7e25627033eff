"""Choosing documents that resemble a target collection, by importance weights of hashed words and word pairs.

The features of a text are its words and its pairs of neighbouring words, each in one of ``buckets`` buckets by
its CRC-32. A bucket's gain compares how often it occurs in the target and in all documents; a document's weight
is the mean gain of its features. A random term for each document, drawn from a Gumbel distribution by its id,
turns the highest scores into a sample without replacement whose odds follow the weights.

Words are found by an Aho-Corasick automaton over a dictionary of frequent words, each between two spaces and
with its CRC and length as payload. CRCs are linear, so those of two neighbours and the second one's length give
the CRC of the pair, and no pair is ever spelt out. The dictionary is only there for speed: it holds at most
DICTIONARY_WORDS words, counted over all documents, and a word outside it gets its payload from its bytes.

Counts and gains are as many numbers as there are buckets, whatever the input. Ranks come from a distributed
sort. Null and empty texts have no features and weigh nothing. A null id draws like an empty one. Repeated rows
count each time. Columns of the input may have any names. Words are runs of ASCII letters, digits and all other
non-ASCII characters, with A-Z folded.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.words import chunks, folded_words
from fathom.operators.split import indexed_with_total
from fathom.session import scratch_dir

BUCKETS = 10_000
DICTIONARY_WORDS = 20_000
#: A task hands on the words that make up more than this share of some megabytes of text, 100,000 at most.
_FREQUENT = 1e-5
_COUNTED_BYTES = 1 << 24


def _append_zeros() -> np.ndarray:
    """What 1, 2, 4 ... zero bytes do to a CRC, as tables for each of its four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (byte & np.uint32(1)))
    step = np.stack([byte, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3))])
    out = [step]
    while len(out) < 32:
        out.append(_apply(out[-1], out[-1]))
    return np.stack(out)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    low, high = crc & np.uint32(0xFFFF), crc >> np.uint32(16)
    return table[0][low & np.uint32(255)] ^ table[1][low >> np.uint32(8)] ^ table[2][high & np.uint32(255)] ^ table[3][high >> np.uint32(8)]


_ZEROS = _append_zeros()


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings one after another, from their CRCs and the length of the second."""
    out = first.copy()
    for k in range(int(second_length.max(initial=0)).bit_length()):
        longer = np.flatnonzero((second_length >> k) & 1)
        out[longer] = _apply(_ZEROS[k], out[longer])
    return out ^ second


class WordPayloads:
    """CRC and length of every word of a text, found by an automaton over the frequent words."""

    def __init__(self, dictionary: list[bytes]):
        self.automaton = ahocorasick.Automaton()
        for word in dictionary:
            self.automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
        self.automaton.make_automaton()

    def read(self, line: bytes) -> np.ndarray:
        """``line`` holds words with single spaces before, between and after them."""
        spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
        matches = self.automaton.iter(line.decode("latin-1")) if len(self.automaton) else ()
        found = np.fromiter(chain.from_iterable(matches), dtype=np.int64).reshape(-1, 2)
        if len(found) == len(spaces) - 1:
            return found[:, 1]
        out = np.zeros(len(spaces) - 1, dtype=np.int64)
        out[np.searchsorted(spaces, found[:, 0]) - 1] = found[:, 1]
        other = np.flatnonzero(out == 0)
        start, end = spaces[other] + 1, spaces[other + 1]
        out[other] = [zlib.crc32(line[a:b]) | (b - a) << 32 for a, b in zip(start.tolist(), end.tolist())]
        return out


def features(texts: list[bytes], payloads: WordPayloads, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every feature of ``texts``, and each text's number of words."""
    lines = [b" ".join(folded_words(t)) for t in texts]
    read = [payloads.read(b" %b " % x) if x else np.zeros(0, np.int64) for x in lines]
    counts = np.array([len(x) for x in read], dtype=np.int64)
    words, text = np.concatenate([np.zeros(0, np.int64), *read]), np.repeat(np.arange(len(texts)), counts)
    crc, length = (words & 0xFFFFFFFF).astype(np.uint32), words >> 32
    pair = np.flatnonzero(text[1:] == text[:-1])
    spaced = joined_crc(crc[pair], np.full(len(pair), zlib.crc32(b" "), np.uint32), np.ones(len(pair), np.int64))
    both = joined_crc(spaced, crc[pair + 1], length[pair + 1])
    return np.concatenate([text, text[pair]]), np.concatenate([crc, both]) % np.uint32(buckets), counts


def frequent_words(docs: DataFrame, text: str, most: int = DICTIONARY_WORDS) -> list[bytes]:
    """The words that occur most often in all texts, at most ``most``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in chain.from_iterable(chunks(pdf["text"].tolist(), _COUNTED_BYTES) for pdf in batches):
            counts = Counter(chain.from_iterable(map(folded_words, run)))
            least = _FREQUENT * sum(counts.values())
            kept = [(w, n) for w, n in counts.items() if n > least]
            yield pd.DataFrame(kept, columns=["word", "n"])

    counted = docs.select(F.col(text).alias("text")).where("text IS NOT NULL").mapInPandas(count, "word binary, n long")
    return [bytes(r["word"]) for r in counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()]


@lru_cache(maxsize=1)
def _payloads_of(key: bytes) -> WordPayloads:
    return WordPayloads(key.split())


def bucket_counts(docs: DataFrame, text: str, dictionary: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """Number of features of all texts in each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(b" ".join(dictionary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for run in chain.from_iterable(chunks(pdf["text"].tolist()) for pdf in batches):
            total += np.bincount(features(run, _payloads_of(shared.value), buckets)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    out = np.zeros(buckets, dtype=np.int64)
    counted = docs.select(F.col(text).alias("text")).where("text IS NOT NULL").mapInPandas(count, "bucket long, n long")
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> list[int]:
    """Thousandths of the log ratio between the buckets' shares of target and source, with one feature added to each bucket."""
    t, s, more = float(target.sum()), float(source.sum()), len(source)
    return [math.floor(1000 * math.log((a + 1) * (s + more) / ((b + 1) * (t + more)))) for a, b in zip(target.tolist(), source.tolist())]


def scorer(gains: list[int], dictionary: list[bytes]) -> Callable:
    """A column function that gives each text's ``n_words``, ``n_features`` and ``weight``, the floored mean gain."""
    shared = SparkSession.active().sparkContext.broadcast((b" ".join(dictionary), np.array(gains, dtype=np.int64)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def score(texts: pd.Series) -> pd.DataFrame:
        words, own = shared.value
        rows = [np.zeros((0, 3), dtype=np.int64)]
        for run in chunks(texts.tolist()):
            text, bucket, counts = features(run, _payloads_of(words), len(own))
            n = np.bincount(text, minlength=len(run))
            order = np.argsort(text, kind="stable")
            total = np.r_[0, np.cumsum(own[bucket[order]])]
            ends = np.cumsum(n)
            rows.append(np.stack([counts, n, (total[ends] - total[ends - n]) // np.maximum(n, 1)], axis=1))
        return pd.DataFrame(np.concatenate(rows), columns=["n_words", "n_features", "weight"])

    return score


def resample(docs: DataFrame, key: str, text: str, target: DataFrame, target_text: str, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Each document's ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` in the sample, null if not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down.
    """
    dictionary = frequent_words(docs, text)
    gains = bucket_gains(bucket_counts(target, target_text, dictionary, buckets), bucket_counts(docs, text, dictionary, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = docs.select(F.col(key).alias("key"), scorer(gains, dictionary)(text).alias("s")).select("key", "s.*")
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored.write.parquet(root := scratch_dir(docs.sparkSession, "importance"))  # sorting reads its input twice
    scored = docs.sparkSession.read.parquet(root)

    order = scored.withColumns({"_short": F.col("n_words") < min_words, "_order": -F.col("score")})
    placed, _ = indexed_with_total(order, ["_short", "_order", "key"], out="_place")
    drawn = placed.where(~F.col("_short")).count() * percent // 100
    rank = F.when(~F.col("_short") & (F.col("_place") < drawn), F.col("_place") + 1)
    return placed.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", rank.alias("rank"))
