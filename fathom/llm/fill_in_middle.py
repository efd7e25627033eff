"""Fill-in-the-middle examples: a text is cut twice between lines, and its middle part moves to the end.

A model that reads prefix and suffix first learns to write what stands between them. Which document is
changed, in which order its parts stand and where it is cut depend only on a seed and the document's id, so
a rerun gives the same examples and no document waits for another one.

The cuts are found without a Python object for each line. UTF-8 bytes are read eight at a time as 64-bit
numbers, arithmetic marks the bytes that end a line, and the marks of each number are counted. The running
total leads to the number that holds the wanted line end, whose place in it is then resolved. The same
counts give lengths in code points. Texts themselves never return from the Python workers: only the
positions do, and Spark puts the parts together.

Null and empty texts have no lines and stay as they are, as do texts that hold one of the separators. A null
id draws like an empty one. Repeated rows give equal examples. Columns of the input may have any names.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.words import chunks

#: What stands before the prefix, the suffix and the middle.
SEPARATORS = ("<P>", "<S>", "<M>")
_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_ONE, _THREE = np.uint64(1), np.uint64(3)


class MarkedBytes:
    """Marked bytes (the high bit of each) of a run of 64-bit words, with their running total."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.r_[0, np.cumsum(np.bitwise_count(marks), dtype=np.int64)]

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of marked bytes before each byte position."""
        word, rest = at >> 3, (at & 7).astype(np.uint64)
        inside = np.r_[self.marks, np.uint64(0)][word] & ((_ONE << (rest << _THREE)) - _ONE)
        return self.before[word] + np.bitwise_count(inside)

    def select(self, number: np.ndarray) -> np.ndarray:
        """Byte position of the marked byte with each 0-based number."""
        word = np.searchsorted(self.before, number, side="right") - 1
        left, marks = number - self.before[word], self.marks[word]
        for skipped in range(7):
            marks = np.where(left > skipped, marks & (marks - _ONE), marks)
        lowest = marks & (~marks + _ONE)
        return 8 * word + (np.bitwise_count(lowest - _ONE) >> 3)


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """The high bit of every byte that equals ``byte``; no carry ever leaves a byte."""
    x = words ^ (np.uint64(byte) * _ONES)
    return ~(((x & _LOW) + _LOW) | x | _LOW)


def continuation_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte 10xxxxxx, which continues a character."""
    return words & ~(words << _ONE) & _HIGH


def cut_texts(texts: list[bytes], first: np.ndarray, second: np.ndarray, end: int = 10) -> pd.DataFrame:
    """Where each text of n units is cut: after the smaller and the larger of the two draws modulo n + 1.

    A unit ends with the byte ``end`` or with the text. ``prefix_end`` and ``middle_end`` are bytes.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = 8 * np.r_[0, np.cumsum((sizes + 7) >> 3)]
    words = np.frombuffer(b"".join(t.ljust((len(t) + 7) & ~7, b"\0") for t in texts), dtype="<u8")
    ends, inner = MarkedBytes(equal_bytes(words, end)), MarkedBytes(continuation_bytes(words))
    starts = starts[:-1]
    before = ends.rank(starts)
    complete = ends.rank(starts + sizes) - before
    n = complete + np.array([len(t) > 0 and t[-1] != end for t in texts], dtype=np.int64)

    def after(units: np.ndarray) -> np.ndarray:
        out = np.where(units > complete, sizes, 0)
        found = np.flatnonzero((units > 0) & (units <= complete))
        out[found] = ends.select((before + units)[found] - 1) + 1 - starts[found]
        return out

    a, b = first % (n + 1), second % (n + 1)
    a, b = after(np.minimum(a, b)), after(np.maximum(a, b))
    at = [inner.rank(starts + x) for x in (np.zeros_like(a), a, b)]
    return pd.DataFrame({"n": n, "prefix_end": a, "middle_end": b, "prefix_chars": a - at[1] + at[0], "middle_chars": b - a - at[2] + at[1]})


def _cuts(end: str) -> Callable:
    @F.pandas_udf("n long, prefix_end long, middle_end long, prefix_chars long, middle_chars long")
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        first, second, at, found = first.to_numpy(), second.to_numpy(), 0, []
        for run in chunks(texts.tolist()):
            found.append(cut_texts(run, first[at : at + len(run)], second[at : at + len(run)], ord(end)))
            at += len(run)
        return pd.concat(found, ignore_index=True) if found else cut_texts([], first, second)

    return cuts


def rearrange(docs: DataFrame, key: str, text: str, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, separators: tuple[str, str, str] = SEPARATORS, end: str = "\n") -> DataFrame:
    """One row for each document: ``key``, its number of lines ``n``, the ``form``, and the text as ``output``.

    Of all texts that can be cut, ``percent`` are rearranged. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``. ``prefix_chars`` and ``middle_chars`` count code points and
    are null for plain texts. ``end`` is the ASCII character that ends a unit.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(digest, 8 * i + 1, F.lit(8)), 16, 10).cast("long"))
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"), whole.cast("binary").alias("bytes"), draw.alias("h"))
    rows = rows.select("*", _cuts(end)("bytes", F.col("h")[0], F.col("h")[1]).alias("cut"))

    unusable = F.col("text") == ""
    for s in separators:
        unusable |= F.contains("text", F.lit(s))
    form = F.when(unusable | (F.col("h")[2] % 100 >= percent), "plain").when(F.col("h")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    part = lambda start, stop: F.substring("bytes", (start + 1).cast("int"), (stop - start).cast("int"))
    a, b = F.col("cut.prefix_end"), F.col("cut.middle_end")
    prefix, suffix, middle = (
        F.concat(F.lit(s).cast("binary"), p) for s, p in zip(separators, (part(F.lit(0), a), part(b, F.octet_length("bytes")), part(a, b)))
    )
    output = F.when(F.col("form") == "plain", F.col("bytes")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    changed = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        F.col("key").alias(key),
        "cut.n",
        "form",
        *(F.when(changed, F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")),
        output.cast("string").alias("output"),
    )


def restore(output: Column, form: Column, separators: tuple[str, str, str] = SEPARATORS) -> Column:
    """The text from which ``rearrange`` made ``output``."""
    p, s, m = separators

    def between(start: str, stop: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), stop, 1)

    middle = F.substring_index(output, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )
