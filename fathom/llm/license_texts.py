"""Licence notices in texts, by the words they share with known templates.

A template and a stretch of words are compared by the Dice coefficient of their sets of word pairs: twice the
common pairs, divided by the pairs of both. Two sets can only reach the threshold if their sizes are close, and if
enough pairs of the template stand near each other. These bounds rule out nearly every template before anything is
compared. Where they leave one, the stretch from one common pair to another with the best coefficient is taken; of
stretches that overlap, the one closest to its template gives the licence its name.

Letter case, punctuation, comment marks and line breaks don't matter, nor does the text around a notice. Null and
empty texts hold no notice. Repeated rows get equal results.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fathom.llm.words import NON_ALPHANUMERIC, chunks, run_hashes, split_words

THRESHOLD = 0.75

#: Usual notices of public licences, as they stand in files and under works.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software.""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version.""",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:""",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
        version.""",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License version 2 as published by the Free Software Foundation.""",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)
        any later version.""",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "EPL-2.0": [
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at https://www.eclipse.org/legal/epl-2.0/""",
    ],
    "EPL-1.0": [
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
        which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html""",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
RESULT = "array<struct<license:string,start:long,end:long,dice:double>>"


@dataclass
class TemplateIndex:
    names: list[str]
    sizes: np.ndarray
    """Different word pairs of each template."""
    lengths: np.ndarray
    """All word pairs of each template."""
    pairs: np.ndarray
    """All word pairs of the templates, ascending."""
    holds: np.ndarray
    """Whether a template (column) has a pair (row)."""


def index_templates(templates: dict[str, list[str]]) -> TemplateIndex:
    named = [(name, text) for name, texts in templates.items() for text in texts]
    words = split_words([t.encode() for _, t in named], NON_ALPHANUMERIC, lower=True)
    pair, first = run_hashes(words.hashes(), words.doc, 2)
    pairs, row = np.unique(pair, return_inverse=True)
    holds = np.zeros((len(pairs), len(named)), dtype=bool)
    holds[row, words.doc[first]] = True
    return TemplateIndex([n for n, _ in named], holds.sum(axis=0), np.bincount(words.doc[first], minlength=len(named)), pairs, holds)


def _stretches(at: np.ndarray, size: int, length: int, threshold: float) -> list[tuple[int, int]]:
    """First and last of the common pairs (at ascending positions ``at``) of each stretch that may reach the threshold.

    Of n pairs, at most ``size`` are common, so 2 * size / (n + size) bounds n, and n >= common bounds the common ones.
    """
    least, most = int(np.ceil(threshold * size / (2 - threshold))), size * (2 / threshold - 1)
    start = np.flatnonzero(at[least - 1 :] - at[: max(0, len(at) - least + 1)] < most)
    if not len(start):
        return []
    dice, end = (np.concatenate(x) for x in zip(*(_best_ends(at, start[i : i + 4096], size, length, least, int(most)) for i in range(0, len(start), 4096))))
    taken: list[tuple[int, int]] = []
    for k in np.argsort(-dice, kind="stable").tolist():
        if dice[k]:
            _take(taken, int(start[k]), int(end[k]) + 1)
    return [(a, b - 1) for a, b in taken]


def _best_ends(at: np.ndarray, start: np.ndarray, size: int, length: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For the stretches that begin at each common pair ``start``, the best coefficient and the pair they end at."""
    end = start[:, None] + np.arange(least - 1, max(least, most + 1))
    inside = end < len(at)
    end = np.minimum(end, len(at) - 1)
    common, pairs = end - start[:, None] + 1, at[end] - at[start][:, None] + 1
    dice = np.where(inside & (pairs <= most + length - size), 2 * np.minimum(common, length) / (pairs + length), 0)
    best = dice.argmax(axis=1)
    return dice[np.arange(len(start)), best], end[np.arange(len(start)), best]


def _take(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Add a range to sorted ranges if it overlaps none of them."""
    i = bisect_left(taken, (end,))
    free = i == 0 or taken[i - 1][1] <= start
    if free:
        taken.insert(i, (start, end))
    return free


def find_notices(texts: list[bytes], index: TemplateIndex, threshold: float = THRESHOLD) -> list[list[dict]]:
    words = split_words(texts, NON_ALPHANUMERIC, lower=True)
    found: list[dict[tuple[str, int, int], float]] = [{} for _ in texts]
    pair, first = run_hashes(words.hashes(), words.doc, 2)
    row = np.minimum(np.searchsorted(index.pairs, pair), len(index.pairs) - 1)
    shared = np.flatnonzero(index.pairs[row] == pair)
    row, word = row[shared], first[shared]
    place = word + words.doc[word] * (4 * int(index.lengths.max()))  # no stretch reaches from one text into the next
    text_start = np.cumsum([0, *(len(t) + 1 for t in texts)])
    for t, name in enumerate(index.names):
        own = np.flatnonzero(index.holds[row, t])
        for a, b in _stretches(place[own], int(index.sizes[t]), int(index.lengths[t]), threshold):
            a, b = own[a], own[b]
            size = len(np.unique(pair[shared[a] : shared[b] + 1]))
            dice = 2 * index.holds[np.unique(row[a : b + 1]), t].sum() / (size + index.sizes[t])
            if dice >= threshold:
                doc = words.doc[word[a]]
                found[doc][name, int(words.start[word[a]] - text_start[doc]), int(words.end[word[b] + 1] - text_start[doc])] = float(dice)
    return [_widest(f, t) for f, t in zip(found, texts)]


def _widest(found: dict[tuple[str, int, int], float], text: bytes) -> list[dict]:
    """Notices that overlap no better one, with byte ranges turned into code point ranges."""
    out: list[tuple[str, int, int, float]] = []
    taken: list[tuple[int, int]] = []
    for (name, a, b), dice in sorted(found.items(), key=lambda f: (-f[1], f[0][1] - f[0][2], f[0])):
        if _take(taken, a, b):
            out.append((name, a, b, dice))
    if out:
        characters = np.r_[0, np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)]
    at = lambda n: int(characters[n])
    return [{"license": n, "start": at(a), "end": at(b), "dice": d} for n, a, b, d in sorted(out, key=lambda o: o[1])]


def scanner(templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD) -> Callable[[Column], Column]:
    """A column function: the notices of each text, with code point ranges and the template's Dice coefficient."""
    index = index_templates(templates)

    @F.pandas_udf(RESULT)
    def notices(texts: pd.Series) -> pd.Series:
        return pd.Series([n for run in chunks(texts.tolist()) for n in find_notices(run, index, threshold)], dtype=object)

    return notices
