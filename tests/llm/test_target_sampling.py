"""Importance resampling, against a plain version that spells out every word pair."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fathom.llm import target_sampling


def _plain_buckets(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spelt = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in spelt]


def _plain_sample(docs, target):
    """(id, features, weight, score, rank) of all documents."""
    s, t = (Counter(b for text in texts for b in _plain_buckets(text)[1]) for texts in ([x for _, x in docs], target))
    total, rows = [10000 + sum(c.values()) for c in (s, t)], []
    for key, text in docs:
        n_words, found = _plain_buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1]))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(order[: 25 * len(order) // 100], start=1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("dictionary", [20_000, 5, 0])
def test_samples_equal_a_plain_count(spark, documents, make_prose, rng, monkeypatch, dictionary):
    monkeypatch.setattr(target_sampling.frequent_words, "__defaults__", (dictionary,))
    odd = [None, "", "!", "one", "TWO words", "Ünï-cödé 日本語 ÄB", "ka " * 4000, "y" * 9000 + " end", "\x00a\x7fb\n"]
    texts = [*odd, *(make_prose(rng.randint(1, 60)) for _ in range(120))]
    target = [None, "", *(make_prose(30) for _ in range(5)), texts[-1]]
    docs = [(i, t) for i, t in enumerate(texts)]
    found = target_sampling.resample(documents(docs), "doc_id", "text", spark.createDataFrame([(t,) for t in target], "text string"), "text")
    got = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got)) == _plain_sample(docs, target)


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents, make_prose):
    text = make_prose(30)
    target = spark.createDataFrame([], "words string")
    found = target_sampling.resample(documents([(1, text)] * 8 + [(None, text)] * 4), "doc_id", "text", target, "words").collect()
    assert len(found) == 12 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert target_sampling.resample(documents([]), "doc_id", "text", target, "words").count() == 0


def test_checksums_of_joined_strings(rng):
    parts = [(bytes(rng.randbytes(rng.randint(0, 9))), bytes(rng.randbytes(rng.choice([0, 1, 5, 300, 70_000])))) for _ in range(60)]
    crc = [np.array([zlib.crc32(p[k]) for p in parts], dtype=np.uint32) for k in (0, 1)]
    joined = target_sampling.joined_crc(*crc, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]
