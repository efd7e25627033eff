"""Quality rules: statistics of a text, and an isolation forest that finds unusual combinations.

Two plain rules reject very short texts and texts that mostly repeat themselves. The forest judges
the rest: each tree cuts the space of the rule statistics at random places until a cell holds one
good text at most, so texts that a few cuts separate from the good ones are outliers. A threshold
on the score is then chosen from labelled rows.

Null and empty texts have no words, so the plain rules reject them. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.words import SPACES, chunks, run_hashes, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of good labelled texts that the forest may reject.
MAX_GOOD_REJECTED = 0.002

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def rule_statistics(texts: list[bytes]) -> pd.DataFrame:
    """COUNTS of each text, and its ASCII punctuation."""
    words = split_words(texts, SPACES)
    n = len(texts)
    edges = np.r_[0, np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]

    def per_text(marked: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(marked)]
        return total[edges[1:]] - total[edges[:-1]]

    starts_character = (words.data & 0xC0) != 0x80
    h = words.hashes()
    return pd.DataFrame({
        "n_words": words.counts(),
        "word_chars": per_text(starts_character & ~SPACES[words.data]),
        "n_symbols": per_text(_SYMBOLS[words.data]),
        "n_dup_lines": _duplicate_lines(words, n),
        "n_repeat_words": _repeated_words(words.doc, h, n),
        "n_punctuation": per_text(_PUNCTUATION[words.data]),
    }).astype(np.int64)


def _distinct(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs: text, count, and for each input row its pair."""
    order = np.lexsort((h, doc))
    d, v = doc[order], h[order]
    new = np.r_[True, (d[1:] != d[:-1]) | (v[1:] != v[:-1])][: len(d)]
    group = np.cumsum(new) - 1
    back = np.empty(len(d), np.int64)
    back[order] = group
    return d[new], np.bincount(group, minlength=int(new.sum())), back


def _duplicate_lines(words, n: int) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, character by character."""
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.start)
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]][: len(line)])
    start = np.r_[0, breaks + 1][line[first]]
    doc, count, _ = _distinct(words.doc[first], words.hashes(start, breaks[line[first]]))
    return np.bincount(doc, count - 1, minlength=n)


def _repeated_words(doc: np.ndarray, h: np.ndarray, n: int, width: int = 3) -> np.ndarray:
    """Words inside a run of ``width`` words that the text has twice or more."""
    run, first = run_hashes(h, doc, width)
    _, count, back = _distinct(doc[first], run)
    repeated = first[count[back] > 1]
    inside = np.zeros(len(doc), dtype=bool)
    for k in range(width):
        inside[repeated + k] = True
    return np.bincount(doc[inside], minlength=n)


def _features(s: pd.DataFrame) -> np.ndarray:
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.column_stack([
        s["word_chars"] / words,
        np.log1p(1000 * s["n_symbols"] / chars),
        s["n_repeat_words"] / words,
        np.log1p(100 * s["n_punctuation"] / chars),
    ]).astype(float)


@dataclass
class IsolationForest:
    """Trees as arrays: a node's feature (-1 in a leaf), cut, left child (the right one follows) and path length."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    length: np.ndarray
    usual: float
    threshold: float = 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher is more unusual."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, left, length in zip(self.feature, self.cut, self.left, self.length):
            at = np.zeros(len(x), np.int64)
            while (inner := feature[at] >= 0).any():
                at = np.where(inner, left[at] + (x[rows, feature[at]] >= cut[at]), at)
            total += length[at]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _average_path(n: float) -> float:
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(x: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 5) -> IsolationForest:
    """Trees that cut the box from ``low`` to ``high`` around random samples of ``x``."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(x))
    deepest, built = int(np.ceil(np.log2(max(sample, 2)))), []
    for _ in range(trees):
        nodes = [[-1, 0.0, 0, 0.0]]
        todo = [(0, x[rng.choice(len(x), sample, replace=False)], 0, low, high)]
        while todo:
            at, rows, depth, a, b = todo.pop()
            wide = np.flatnonzero(b > a)
            if depth >= deepest or len(rows) <= 1 or not len(wide):
                nodes[at][3] = depth + _average_path(len(rows))
                continue
            k = rng.choice(wide)
            cut = rng.uniform(a[k], b[k])
            nodes[at][:3] = k, cut, len(nodes)
            at_cut = np.arange(len(a)) == k
            todo.append((len(nodes), rows[rows[:, k] < cut], depth + 1, a, np.where(at_cut, cut, b)))
            todo.append((len(nodes) + 1, rows[rows[:, k] >= cut], depth + 1, np.where(at_cut, cut, a), b))
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        built.append(nodes)
    size = max(map(len, built))
    table = np.array([nodes + [[-1, 0.0, 0, 0.0]] * (size - len(nodes)) for nodes in built])
    return IsolationForest(table[..., 0].astype(int), table[..., 1], table[..., 2].astype(int), table[..., 3], max(_average_path(sample), 1.0))


def statistics_column() -> Callable[[Column], Column]:
    @F.pandas_udf(", ".join(f"{c} long" for c in [*COUNTS, "n_punctuation"]))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        parts = [rule_statistics(run) for run in chunks(texts.tolist())]
        return pd.concat(parts, ignore_index=True)

    return statistics


def fit(labelled: DataFrame, text: str, good: str) -> IsolationForest:
    """Grow the forest on ``labelled``, whose number of rows the caller has bounded, and set its threshold.

    The threshold rejects the most bad texts, less ten times the good ones; at most
    MAX_GOOD_REJECTED of the good texts may be lost. Texts that the plain rules reject don't count.
    """
    s = labelled.where(F.col(good).isNotNull()).select(F.col(good).cast("int").alias("good"), statistics_column()(text).alias("s")).select("good", "s.*").toPandas()
    s = s[~base_rules(s)]
    if not len(s):
        return grow_forest(np.zeros((1, 4)), np.zeros(4), np.ones(4))
    x, is_good = _features(s), s["good"].to_numpy() == 1
    forest = grow_forest(x[is_good] if is_good.any() else x, x.min(axis=0), x.max(axis=0))
    scores = forest.scores(x)
    order = np.argsort(-scores, kind="stable")
    ranked = np.r_[scores[order], 0.0]
    lost, caught = np.cumsum(is_good[order]), np.cumsum(~is_good[order])
    last_of_ties = np.diff(ranked) != 0
    gain = np.where(last_of_ties & (lost <= MAX_GOOD_REJECTED * is_good.sum()), caught - 10 * lost, 0)
    if gain.max() > 0:
        forest.threshold = float(ranked[gain.argmax() : gain.argmax() + 2].mean())
    return forest


def base_rules(s: pd.DataFrame) -> pd.Series:
    """True where the plain rules reject a text."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def judge(forest: IsolationForest) -> Callable[[Column], Column]:
    """A column function: a text's statistics, ``base_failed``, ``outlier_score`` and ``kept``."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, outlier_score double, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for run in chunks(texts.tolist()):
            s = rule_statistics(run)
            score = forest.scores(_features(s))
            failed = base_rules(s)
            parts.append(s[COUNTS].assign(base_failed=failed, outlier_score=score, kept=~failed & (score < forest.threshold)))
        return pd.concat(parts, ignore_index=True)

    return verdict
