"""Licence notices in text by a trained passage classifier.

Overlapping windows run over the words of the whole text, across line breaks,
since notices are often wrapped. Each is classified: a logistic regression on word
uni- and bigrams tells licence families apart, with ``unknown`` as a class of its own
learned from the corpus's ordinary passages; its probabilities are calibrated on
passages held out of training. A predicted family counts only if the window also
holds enough of one of that family's notices, which then gives the place.

The model is fitted once from the notices below and a bounded sample of
documents; every whole text is then scored where it lies.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.llm.staging import staged

#: Names and usual short notices of each family.
NOTICES = {
    "Apache-2.0": (
        "Apache License, Version 2.0", "Apache License 2.0", "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License."),
    "GPL": (
        "GNU General Public License", "GNU GPL",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "LGPL": (
        "GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL",
        "This library is licensed under the GNU Lesser General Public License.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"),
    "AGPL": (
        "GNU Affero General Public License", "GNU AGPL",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation"),
    "GFDL": (
        "GNU Free Documentation License",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License"),
    "MIT": (
        "MIT License", "Released under the MIT License.", "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files"),
    "ISC": (
        "ISC License", "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"),
    "BSD": (
        "BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "Zlib": (
        "zlib License",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely"),
    "BSL-1.0": ("Boost Software License", "Distributed under the Boost Software License, Version 1.0."),
    "MPL-2.0": (
        "Mozilla Public License", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "EPL": (
        "Eclipse Public License",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0": ("CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0"),
    "CC-BY": (
        "Licensed under CC BY 4.0.", "CC BY 4.0", "Creative Commons Attribution License",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike License",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.", "CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.", "CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
}
#: What follows ``SPDX-License-Identifier:`` in each family.
IDENTIFIERS = {
    "Apache-2.0": ("Apache-2.0",), "MIT": ("MIT",), "ISC": ("ISC",), "Zlib": ("Zlib",), "BSL-1.0": ("BSL-1.0",),
    "GPL": ("GPL-2.0", "GPL-2.0+", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1", "LGPL-2.1+", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"), "GFDL": ("GFDL-1.3-only", "GFDL-1.3-or-later"),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause", "0BSD"), "MPL-2.0": ("MPL-2.0",), "EPL": ("EPL-1.0", "EPL-2.0"),
    "Unlicense": ("Unlicense",), "CC0": ("CC0-1.0",), "CC-BY": ("CC-BY-4.0",), "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",), "CC-BY-NC-SA": ("CC-BY-NC-SA-4.0",), "CC-BY-ND": ("CC-BY-ND-4.0",),
}
FAMILIES = (*NOTICES, "unknown")
WINDOW, STRIDE = 48, 24
NEAR = 16  # notices of one family with fewer words between them are one
_EDGE = ".,;:!?()[]{}<>\"'*#/|-_%"


def _words(text: str) -> list[str]:
    """Lower-case words without punctuation around them; marks that stand alone, as before comment lines, are none."""
    return [w for t in text.lower().split() if (w := t.strip(_EDGE))]


def _grams(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _pairs(words: list[str]) -> frozenset[str]:
    return frozenset(f"{a} {b}" for a, b in zip(words, words[1:]))


def known_notices() -> list[list[list[str]]]:
    """The words of each notice, by family."""
    return [[_words(n) for n in (*own, *(f"SPDX-License-Identifier: {i}" for i in IDENTIFIERS[family]))]
            for family, own in NOTICES.items()]


def _passage(words: list[str], notice: frozenset[str]) -> tuple[int, int]:
    """First and last word of the run of ``words`` that holds the most pairs of ``notice`` with the fewest others."""
    best, sum_, first, found = 0, 0, 0, (0, len(words) - 1)
    for i, pair in enumerate(zip(words, words[1:])):
        if sum_ <= 0:
            sum_, first = 0, i
        sum_ += 1 if " ".join(pair) in notice else -1
        if sum_ > best:
            best, found = sum_, (first, i + 1)
    return found


@dataclass
class LicenceModel:
    """Weights of the known n-grams for each family, and the calibration's temperature."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    temperature: float

    def __post_init__(self) -> None:
        self.known = frozenset(g for g in self.weights if " " not in g)
        self.notices = [[_pairs(n) for n in own] for own in known_notices()]

    def probabilities(self, words: list[str]) -> np.ndarray:
        own = [self.weights[g] for g in set(_grams(words)) if g in self.weights]
        z = (self.bias + np.sum(own, axis=0) / np.sqrt(len(own)) if own else self.bias) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()

    def notice(self, words: list[str], least: float, similar: float) -> tuple[int, int, str, float, float] | None:
        """First and last word, family, probability and similarity of a notice among ``words``.

        The likeliest family of which they hold a notice counts, if it is likelier than
        ``unknown`` and the passage that holds the notice is of that family by itself too.
        """
        if self.known.isdisjoint(words):
            return None
        chances, own = self.probabilities(words), _pairs(words)
        for family in np.argsort(-chances):
            if family == len(NOTICES):
                return None
            held = [n for n in self.notices[family] if len(own & n) >= similar * len(n)]
            if held:
                notice = max(held, key=len)
                first, last = _passage(words, notice)
                passage = words[first:last + 1]
                chance, share = self.probabilities(passage), len(_pairs(passage) & notice) / len(notice)
                if int(np.argmax(chance)) == family and chance[family] >= least and share >= similar:
                    return first, last, FAMILIES[family], float(chance[family]), share
        return None

    def passages(self, words: list[str], least: float, similar: float) -> list[list]:
        """First and last word, family, probability and similarity of each notice, in order; none overlap."""
        hits = set()
        for at in range(0, max(len(words) - STRIDE, 1), STRIDE):
            parts = [(at, words[at:at + WINDOW])]
            while parts:
                start, part = parts.pop()
                if hit := self.notice(part, least, similar):
                    first, last = hit[:2]
                    hits.add((start + first, start + last, *hit[2:]))
                    parts += [(start, part[:first]), (start + last + 1, part[last + 1:])]
        found: list[list] = []
        for first, last, family, chance, held in sorted(hits):
            if found and family == found[-1][2] and first <= found[-1][1] + NEAR:
                found[-1][1:] = max(last, found[-1][1]), family, max(chance, found[-1][3]), max(held, found[-1][4])
            elif not found or first > found[-1][1]:
                found.append([first, last, family, chance, held])
            elif (last - first, held) > (found[-1][1] - found[-1][0], found[-1][4]):
                found[-1] = [first, last, family, chance, held]
        return found

    def scan(self, text: str | None, least: float, similar: float) -> list[dict]:
        """Notices of a whole text, each from the start of its sentence or line to the end of its sentence or line."""
        tokens = (text or "").lower().split()
        places = [i for i, t in enumerate(tokens) if t.strip(_EDGE)]
        found = self.passages([tokens[i].strip(_EDGE) for i in places], least, similar)
        if not found:
            return []
        spans = [m.span() for m in re.finditer(r"\S+", text)]

        def parted(i: int) -> bool:
            """Whether a sentence or line ends between word ``i`` and the next."""
            return tokens[i].rstrip("\"')]")[-1:] in (".", "!", "?") or "\n" in text[spans[i][1]:spans[i + 1][0]]

        out, free = [], 0
        for k, (first, last, family, chance, held) in enumerate(found):
            start, end = places[first], places[last]
            limit = places[found[k + 1][0]] if k + 1 < len(found) else len(tokens)
            while start > free and not parted(start - 1):
                start -= 1
            while end + 1 < limit and not parted(end):
                end += 1
            out.append({"start": spans[start][0], "end": spans[end][1], "family": family, "probability": chance,
                        "similarity": held})
            free = end + 1
        return out


def fit_licence_model(ordinary: list[str], copies: int = 20, seed: int = 11) -> LicenceModel:
    """Fit on the notices, each ``copies`` times with words lost and ordinary text around, and ordinary passages."""
    rng = np.random.default_rng(seed)
    notices = known_notices()
    pairs = [_pairs(n) for own in notices for n in own]
    # A passage that holds much of a notice is no example of ordinary text.
    plain = [w for w in map(_words, ordinary) if w and not any(len(_pairs(w) & n) >= 0.5 * len(n) for n in pairs)]
    plain = plain or [["text"]]
    rows, labels = [], []
    for family, own in enumerate(notices):
        for notice in own:
            for k in range(copies):
                words = [w for w in notice if k == 0 or len(notice) < 6 or rng.random() > 0.1]
                other = plain[rng.integers(len(plain))]
                cut = int(rng.integers(0, min(len(other), 20) + 1)) if k % 2 else 0
                rows.append(other[:cut] + words if k % 4 == 1 else words + other[:cut])
                labels.append(family)
    rows += plain
    labels += [len(NOTICES)] * len(plain)
    common = Counter(g for w in plain for g in set(_grams(w)))
    wanted = Counter(g for own in notices for n in own for g in set(_grams(n)))
    # Words that ordinary paragraphs often hold say nothing of licences.
    grams = [g for g in wanted if g and common[g] <= 0.01 * len(plain)]
    column = {g: i for i, g in enumerate(grams)}
    x, y = np.zeros((len(rows), len(grams)), dtype=np.float32), np.array(labels)
    for i, words in enumerate(rows):
        own = [column[g] for g in set(_grams(words)) if g in column]
        if own:
            x[i, own] = 1 / np.sqrt(len(own))
    test = rng.random(len(y)) < 0.2
    target = np.eye(len(FAMILIES), dtype=np.float32)[y]
    w, b = np.zeros((len(grams), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    fit = x[~test]
    for _ in range(400):
        z = fit @ w + b
        p = np.exp(z - z.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - target[~test]) / np.float32(len(fit))
        w -= 20 * (fit.T @ error + 1e-5 * w)
        b -= 20 * error.sum(0)

    def loss(temperature: float) -> float:
        z = (x[test] @ w + b) / temperature
        z -= z.max(1, keepdims=True)
        return float((np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), y[test]]).mean())

    temperature = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=loss) if test.any() else 1.0
    return LicenceModel({g: w[i] for g, i in column.items()}, b, temperature)


def sample_passages(documents: DataFrame, max_documents: int = 2000, max_passages: int = 4000) -> list[str]:
    """At most ``max_passages`` passages of 48 words from all over at most ``max_documents`` texts.

    Both are chosen by their hashes. Texts with large hashes are left out before any
    are ordered, and the passages are stored before they are fetched, so neither a task
    nor the driver takes in more as the corpus grows.
    """
    share = min(4 * max_documents / max(documents.count(), 1), 1.0)
    chosen = documents.select("text", F.xxhash64("doc_id", "text").alias("h")).where("text IS NOT NULL").where(
        F.col("h") <= F.lit(int(min(-2.0 ** 63 + share * 2.0 ** 64, 2.0 ** 63 - 1024)))).orderBy("h").limit(max_documents)
    words = F.split(F.trim("text"), r"\s+")
    passages = chosen.select(words.alias("words")).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words"), F.lit(WINDOW)), lambda i: F.array_join(F.slice("words", i, WINDOW), " "))).alias("passage"))
    sample = staged(passages.orderBy(F.xxhash64("passage"), "passage").limit(max_passages), "ordinary-passages")
    return sorted(r["passage"] for r in sample.collect())


def find_licences(documents: DataFrame, model: LicenceModel, least: float = 0.6, similar: float = 0.6) -> DataFrame:
    """Add ``licences``: the notices in each whole text, in order.

    Each has ``start`` and ``end`` (code points, end exclusive; a sentence or line that it
    begins or ends in is taken whole), ``family``,
    ``probability`` (at least ``least``) and ``similarity``, the share of a known
    notice's word pairs that it holds (at least ``similar``). A null or empty text has
    none. A column named ``licences`` is replaced, all others are kept.
    """
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([model.scan(t, least, similar) for t in texts], dtype=object)

    kind = "array<struct<start: bigint, end: bigint, family: string, probability: double, similarity: double>>"
    return documents.withColumn("licences", F.pandas_udf(scan, kind)("text"))
