"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A batch of texts is laid end to end as UTF-8 bytes. Prefix sums of a polynomial over these bytes
give the hash of any byte range by one subtraction, so words, their prefixes and runs of words
are hashed without a Python object for each word. Equal byte ranges have equal hashes everywhere:
nothing depends on the process, the batch or the position in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that end a word: ASCII white space.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that end a word when only letters and digits count; every non-ASCII byte is in a word.
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if NON_ALPHANUMERIC[b] else b for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z folded."""
    return text.translate(_FOLD).split()


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of a chunk of texts: ``doc`` is each word's text (ascending), ``start``/``end`` its bytes."""

    data: np.ndarray
    n_docs: int
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    _sums: np.ndarray

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of the given byte ranges."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        size = _power_size(len(self.data))
        return mix((self._sums[end] - self._sums[start]) * _powers(_INVERSE, size)[start])

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.doc, minlength=self.n_docs)


def _power_size(n: int) -> int:
    return max(CHUNK_BYTES, 1 << int(n).bit_length()) + 1


def split_words(texts: list[bytes], separators: np.ndarray, lower: bool = False) -> Words:
    """Words (runs of bytes that are not ``separators``) of all ``texts``; ``lower`` folds A-Z."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    doc = np.searchsorted(ends_of_texts, start, side="right")
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, _power_size(len(data)))[: len(data)], out=sums[1:])
    return Words(data, len(texts), doc, start, end, sums)


def chunks(texts: list[str | bytes | None], limit: int = CHUNK_BYTES, most: int = 1 << 16) -> Iterator[list[bytes]]:
    """``texts`` as UTF-8 in runs of about ``limit`` bytes and at most ``most`` texts.

    A longer text stands alone; null is empty.
    """
    run, size = [], 0
    for t in texts:
        b = t if isinstance(t, bytes) else (t or "").encode("utf-8", "surrogatepass")
        if run and (size + len(b) > limit or len(run) == most):
            yield run
            run, size = [], 0
        run.append(b)
        size += len(b)
    if run:
        yield run


def run_hashes(h: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of every run of ``width`` neighbouring words within one text."""
    n = len(h) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + h[k : k + n]
    first = np.flatnonzero(doc[:n] == doc[width - 1 :])
    return mix(out[first]), first
