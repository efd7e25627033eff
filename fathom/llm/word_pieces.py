"""Numbers of word pieces, without making the pieces.

Greedy tokenizers cut a word into the longest pieces of a vocabulary, from left to right. Trying
every length at every position takes quadratic time. Here the vocabulary is a trie whose nodes have
failure links, as in string search: where the word leaves the trie, the link leads to the node that
stands for what remains after the pieces which are certain by then, and a number stored with the
link says how many these are. A word is so read once, byte by byte, and only counts are added up.

The last byte of a word is a symbol of its own, since such vocabularies tell pieces at the end of a
word from others. A word that can't be cut is one unknown piece. Null and empty texts have no pieces.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fathom.llm.tokens import byte_of_character

#: Added to a byte at the end of a word.
LAST = 256
MAX_KEPT = 300_000
_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:(?!\s)[\W_])+")


class PieceCounter:
    """Counts pieces; each one is a sequence of bytes, the last one with LAST added if it ends a word."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.step: dict[int, int] = {}
        whole, parent = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for symbol in piece:
                if (after := self.step.get(node << 9 | symbol)) is None:
                    after = self.step[node << 9 | symbol] = len(whole)
                    whole.append(False)
                    parent.append((node, symbol))
                node = after
            whole[node] = bool(piece)
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        self._connect(whole, parent)
        self.known: dict[str, tuple[int, int]] = {}

    def _connect(self, whole: list[bool], parent: list[tuple[int, int]]) -> None:
        children: list[list[int]] = [[] for _ in whole]
        for node in range(1, len(whole)):
            children[parent[node][0]].append(node)
        todo = deque(children[0])
        while todo:
            node = todo.popleft()
            todo.extend(children[node])
            if whole[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            before, symbol = parent[node]
            at, count = self.link[before], self.popped[before]
            while at >= 0 and (at << 9 | symbol) not in self.step:
                count += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.step[at << 9 | symbol], count

    def count(self, word: bytes) -> int:
        """Pieces of a word, or 0 if the vocabulary can't build it."""
        node = count = 0
        for symbol in (*word[:-1], word[-1] + LAST):
            while (after := self.step.get(node << 9 | symbol)) is None:
                count += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 0
            node = after
        while node:
            count += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 0
        return count

    def count_text(self, text: str) -> tuple[int, int]:
        """Pieces and unknown words of a text, whose white-space-separated parts are kept for reuse."""
        pieces = unknown = 0
        for part in text.lower().split():
            if (found := self.known.get(part)) is None:
                counts = [self.count(w.encode("utf-8", "surrogatepass")) for w in _WORD.findall(part)]
                found = sum(max(c, 1) for c in counts), counts.count(0)
                if len(part) <= 40:
                    self.known[part] = found
            pieces += found[0]
            unknown += found[1]
        if len(self.known) > MAX_KEPT:
            self.known.clear()
        return pieces, unknown


@lru_cache(maxsize=1)
def read_counter(path: str, word_end: str = "</w>") -> PieceCounter:
    """This worker's counter for the vocabulary of a byte-level tokenizer file with word-end pieces."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    special, byte = {t["content"] for t in content.get("added_tokens", [])}, byte_of_character()
    pieces = []
    for piece in content["model"]["vocab"]:
        if piece not in special:
            symbols = tuple(byte[c] for c in piece.removesuffix(word_end))
            pieces.append((*symbols[:-1], symbols[-1] + LAST) if piece.endswith(word_end) else symbols)
    return PieceCounter(pieces)


def piece_counts(path: str) -> Callable[[Column], Column]:
    """A column function: ``n_pieces`` and ``n_unknown`` of each text; every executor reads the file at ``path``."""

    @F.pandas_udf("n_pieces long, n_unknown long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter = read_counter(path)
        return pd.DataFrame([counter.count_text(t or "") for t in texts], columns=["n_pieces", "n_unknown"])

    return counts
