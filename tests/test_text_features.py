"""Tokens, hashed term counts and bigrams against plain-Python versions of the same rules."""

import re
from collections import Counter

import pytest

from fathom.operators import text_features

# Made-up lines covering the odd cases: separators only, leading/trailing/double separators,
# tabs and other white space, accents, CJK and an empty line.
LINES = [
    "One Two  Three",
    "  leading and trailing  ",
    "\ttab\tseparated\rcarriage",
    "   ",
    "",
    "Ünïcode ÄÖÜ 漢字 test",
    "a b a b a b",
    "x\x0by\x0cz",
]


def _tokens(text):
    parts = re.split(r"[ \t\n\x0b\x0c\r]", text.lower())
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f", i, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


def test_tokenize_keeps_inner_and_leading_empties(lines):
    got = {r["line_no"]: list(r["tokens"]) for r in text_features.tokenize(lines).collect()}
    for i, text in enumerate(LINES):
        assert got[i] == _tokens(text), (text, got[i])


def test_hashing_tf_uses_murmur3_buckets(lines):
    toks = text_features.tokenize(lines).drop("value")
    got = {(r["line_no"], r["bucket"]): r["tf"] for r in text_features.hashing_tf(toks, 25).collect()}
    want = {}
    for i, text in enumerate(LINES):
        for t in _tokens(text):
            b = _murmur3_32(t.encode("utf-8")) % 25
            want[(i, b)] = want.get((i, b), 0.0) + 1.0
    assert got == want


def test_bigram_counts_match_brute_force(lines):
    toks = text_features.tokenize(lines).drop("value")
    got = {(r["line_no"], r["bigram"]): r["n"] for r in text_features.bigram_counts(toks).collect()}
    want = {}
    for i, text in enumerate(LINES):
        t = _tokens(text)
        for pair, n in Counter(f"{a} {b}" for a, b in zip(t, t[1:])).items():
            want[(i, pair)] = n
    assert got == want
