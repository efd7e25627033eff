"""Text quality by the votes of the most similar labelled texts.

A text becomes a vector of hashed terms: its words, their outer shape (case, digits, punctuation),
and marks for words that repeat the one before and for runs of three words seen before. A singular
value decomposition of labelled texts turns these into a few latent dimensions. Every text is then
compared with all labelled reference vectors by exact cosine products, a block of texts at a time,
and the labels of its nearest references are averaged with the similarity as weight.

References and the texts behind the decomposition are bounded, so what a task needs is small
whatever the input. Null and empty texts resemble no reference and get the references' mean label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.words import SPACES, chunks, mix, run_hashes, split_words

BITS = 13
DIMENSIONS = 48
NEIGHBOURS = 30
#: Labelled texts that vote, and those of them that the decomposition is made of.
MAX_REFERENCES = 8_000
MAX_BASIS_TEXTS = 2_000
#: Texts that are compared with all references at once.
BLOCK_TEXTS = 512

_SHAPE = np.array([ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(256)], dtype=np.uint64)


def term_vectors(texts: list[bytes]) -> np.ndarray:
    """Square roots of the share of each hashed term among the terms of a text, one row for each text."""
    words = split_words(texts, SPACES)
    h, doc = words.hashes(), words.doc
    ends = [_SHAPE[words.data[at]] for at in (words.start, np.maximum(words.end - 2, words.start), words.end - 1)]
    shapes = mix(ends[0] << np.uint64(16) | ends[1] << np.uint64(8) | ends[2])
    again = np.flatnonzero((h[1:] == h[:-1]) & (doc[1:] == doc[:-1])) + 1
    run, first = run_hashes(h, doc, 3)
    order = np.lexsort((run, doc[first]))
    run, run_doc = run[order], doc[first][order]
    seen = run_doc[1:][(run[1:] == run[:-1]) & (run_doc[1:] == run_doc[:-1])]
    docs = np.concatenate([doc, doc, doc[again], seen])
    marks = np.repeat(mix(np.array([1, 2], dtype=np.uint64)), [len(again), len(seen)])
    terms = (np.concatenate([h, shapes, marks]) >> np.uint64(64 - BITS)).astype(np.int64)
    counts = np.bincount((docs << BITS) + terms, minlength=len(texts) << BITS).reshape(len(texts), -1).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class Neighbours:
    basis: np.ndarray
    references: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = terms @ self.basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(terms), usual)
        cosine = self.project(terms) @ self.references.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(cosine, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(float) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 1e-9, (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), usual)


def _sparse_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for run in chunks(pdf["text"].tolist(), most=BLOCK_TEXTS):
            terms = term_vectors(run)
            used = [np.flatnonzero(t) for t in terms]
            yield pd.DataFrame({"term": [u.astype(np.int32) for u in used], "value": [t[u] for t, u in zip(terms, used)]})


def _latent_vectors(model: Neighbours):
    def latent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            at = 0
            for run in chunks(pdf["text"].tolist(), most=BLOCK_TEXTS):
                yield pd.DataFrame({"label": pdf["label"].to_numpy()[at : at + len(run)], "vector": list(model.project(term_vectors(run)))})
                at += len(run)

    return latent


def fit(labelled: DataFrame, text: str, label: str) -> Neighbours:
    """Learn from all rows of ``labelled``, whose number the caller has bounded by MAX_REFERENCES."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")).where("label IS NOT NULL")
    share = MAX_BASIS_TEXTS / max(rows.count(), MAX_BASIS_TEXTS)
    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))
    found = some.select("text").mapInPandas(_sparse_terms, "term array<int>, value array<float>").toPandas()
    terms = np.zeros((len(found), 1 << BITS), dtype=np.float32)
    for row, term, value in zip(terms, found["term"], found["value"]):
        row[term] = value
    model = Neighbours(_leading_directions(terms), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0))
    latent = rows.mapInPandas(_latent_vectors(model), "label double, vector array<float>").toPandas()
    if len(latent):
        model.references, model.labels = np.stack(latent["vector"]).astype(np.float32), latent["label"].to_numpy(dtype=float)
    return model


def _leading_directions(terms: np.ndarray) -> np.ndarray:
    """The right singular vectors of the largest singular values, from the products of rows."""
    if not len(terms):
        return np.zeros((terms.shape[1], DIMENSIONS), np.float32)
    squares, left = np.linalg.eigh((terms @ terms.T).astype(float))
    top = [i for i in np.argsort(-squares)[:DIMENSIONS] if squares[i] > 1e-6]
    return (terms.T @ (left[:, top] / np.sqrt(squares[top]))).astype(np.float32)


def voter(model: Neighbours) -> Callable[[Column], Column]:
    """A column function: the similarity-weighted mean label, from 0 to 1, of a text's neighbours."""

    @F.pandas_udf("double")
    def votes(texts: pd.Series) -> pd.Series:
        parts = [model.scores(term_vectors(run)) for run in chunks(texts.tolist(), most=BLOCK_TEXTS)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return votes
