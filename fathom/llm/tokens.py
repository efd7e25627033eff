"""Token ids of many texts.

Latin texts go whole to the faster of two libraries that give the same ids for one vocabulary. For other
scripts, where their character tables may differ, the tokenizer file's own library decides, which is some ten
times slower. Its ids are therefore kept for each word: a byte-level BPE tokenizer splits a text before it merges
bytes, and always beside a single space or line feed between two other characters. So the ids of a text are those
of its words one after another, each taken with the character before it. A batch's words are hashed and sorted, its
distinct words are looked up once, and only words that the worker hasn't seen yet are encoded. Texts with runs of
white space or rare white-space characters are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from fathom.llm.words import Words, split_words

#: Words whose ids a worker keeps; when there are more, it starts anew. Some 200 bytes each.
MAX_KEPT = 100_000
#: Longer words are rarely seen twice and aren't kept.
MAX_KEPT_BYTES = 40
#: How the tokenizer splits a text before it merges bytes, but for the last character of a run of white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
#: That character belongs to what follows the run. Looking ahead for it makes splitting much slower.
SPLIT_WITH_RUNS = SPLIT.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"

_SEPARATORS = np.isin(np.arange(256), [10, 32])
#: UTF-8 bytes of the white-space characters that take three.
_WIDE_SPACES = [int.from_bytes(c.encode(), "big") for c in map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))]
_BEYOND_LATIN = re.compile(r"[^\x00-\u024F]")
#: All bytes but the lead bytes of the same characters, and of a few Latin ones.
_LATIN_BYTES = bytes(range(0xC9))
#: Two white-space characters of Latin texts side by side.
_RUN = re.compile(r"[\t-\r \x85\xA0]{2}")


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path} doesn't number its pieces in the order of the merges")
        special, byte = {t["content"]: t["id"] for t in content.get("added_tokens", [])}, byte_of_character()
        ranks = {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        self.fast, self.fast_with_runs = (
            tiktoken.Encoding("words", pat_str=split, mergeable_ranks=ranks, special_tokens=special) for split in (SPLIT, SPLIT_WITH_RUNS)
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.token_bytes[list(ranks.values())] = [len(piece) for piece in ranks]
        self.known: dict[int, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        own = Tokenizer.from_file(self.path)
        own.encode_special_tokens = True  # their strings in a text are ordinary text
        return own

    def _encode_latin(self, text: str) -> np.ndarray:
        fast = self.fast_with_runs if _RUN.search(text) else self.fast
        return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def _encode(self, text: str) -> bytes:
        if not _BEYOND_LATIN.search(text):
            return self._encode_latin(text).tobytes()
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text (UTF-8), as little-endian unsigned 32-bit numbers."""
        other = [i for i, t in enumerate(texts) if t.translate(None, _LATIN_BYTES)]
        out = dict(zip(other, self._encode_by_word([texts[i] for i in other]) if other else ()))
        return [out[i] if i in out else self._encode_latin(t.decode("utf-8", "replace")).tobytes() for i, t in enumerate(texts)]

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        words = split_words(texts, _SEPARATORS)
        ids, ends = self._joined(words)
        sizes = np.bincount(words.doc, ends - np.r_[0, ends[:-1]], len(texts)).astype(np.int64)
        cuts = 4 * np.r_[0, np.cumsum(sizes)]
        whole = _has_odd_white_space(words.data, texts)
        return [self._encode(t.decode("utf-8", "replace")) if odd else ids[a:b] for t, odd, a, b in zip(texts, whole, cuts[:-1], cuts[1:])]

    def _joined(self, words: Words) -> tuple[bytes, np.ndarray]:
        """The ids of all words one after another, and the number of ids up to the end of each."""
        if not len(words.doc):
            return b"", np.zeros(0, np.int64)
        if len(self.known) > MAX_KEPT:
            self.known.clear()
        before = np.where(np.r_[True, words.doc[1:] != words.doc[:-1]], 0, words.data[words.start - 1]).astype(np.uint64)
        keys, first, place = np.unique(words.hashes() + before * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_inverse=True)
        found = [self.known.get(k) for k in keys.tolist()]
        new = np.array([i for i, ids in enumerate(found) if ids is None], dtype=np.int64)
        start, end = (words.start - (before > 0))[first[new]], words.end[first[new]]
        for i, key, size, ids in zip(new.tolist(), keys[new].tolist(), (end - start).tolist(), self._encode_parts(words.data, start, end, before[first[new]] > 0)):
            found[i] = ids
            if size <= MAX_KEPT_BYTES:
                self.known[key] = ids
        sizes = np.array([len(x) for x in found]) // 4
        own, starts = sizes[place], (np.cumsum(sizes) - sizes)[place]
        ends = np.cumsum(own)
        every = np.frombuffer(b"".join(found), dtype="<u4")
        return every[np.repeat(starts - ends + own, own) + np.arange(ends[-1])].tobytes(), ends

    def _encode_parts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, separate: np.ndarray) -> list[bytes]:
        """Ids of byte ranges; ``separate`` ones begin with a separator, so Latin ones are encoded as one text."""
        beyond_latin = np.r_[0, np.cumsum(data >= 0xC9)]
        together = separate & (beyond_latin[end] == beyond_latin[start])
        raw = data.tobytes()
        parts = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
        joined = b"".join(p for p, t in zip(parts, together.tolist()) if t).decode("utf-8", "surrogatepass")
        ids = self._encode_latin(joined)
        # A range ends where the tokens' bytes add up to its end.
        cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum((end - start)[together])) + 1
        ids, at = ids.tobytes(), iter(zip([0, *(4 * cuts).tolist()], (4 * cuts).tolist()))
        return [ids[slice(*next(at))] if t else self._encode(p.decode("utf-8", "replace")) for p, t in zip(parts, together.tolist())]


def _has_odd_white_space(data: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Texts where a separator is first, last or beside another one, or that have other white space."""
    after, second = np.r_[data[1:], np.uint8(10)], np.r_[data[2:], np.uint8(10), np.uint8(10)]
    odd = (_SEPARATORS[data] & _SEPARATORS[after]) | ((data < 32) & (data != 10))
    lead = np.flatnonzero(np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3]))
    character = (data[lead].astype(int) << 16) | (after[lead].astype(int) << 8) | second[lead]
    two_bytes = data[lead] == 0xC2
    odd[lead] = np.where(two_bytes, np.isin(after[lead], [0x85, 0xA0]), np.isin(character, _WIDE_SPACES))
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = ends - [len(t) + 1 for t in texts]
    odd[ends[:-1] - 1] = False  # the line feed between two texts; what stands beside it is looked at below
    total = np.r_[0, np.cumsum(odd)]
    edges = _SEPARATORS[data[starts]] | _SEPARATORS[data[np.maximum(ends - 2, starts)]]
    return edges | (total[ends - 1] > total[starts])


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the byte-level BPE tokenizer file at ``path``."""
    return WordEncoder(path)
