"""Licence families that resemble each other are told apart, and ordinary text names none."""

from __future__ import annotations

import random

import pytest

from arflow.llm import licences

HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
          "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
          "later version.")
CASES = {
    HEADER.format("Affero General"): "AGPL", HEADER.format("General"): "GPL", HEADER.format("Lesser General"): "LGPL",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL", "# SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "/* SPDX-License-Identifier: MIT */": "MIT", "MIT License": "MIT", "## ISC License": "ISC",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice appears in all copies.": "ISC",
    "All content is made available under the terms of the Eclipse Public License v2.0.": "EPL",
    "The text is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA",
    "Photos: CC BY-SA 4.0": "CC-BY-SA", "Photos: CC BY 4.0": "CC-BY", "Data under CC BY-NC-SA 4.0.": "CC-BY-NC-SA",
}
WORDS = "the of a road house to and public general software work version free under terms river in people wrote long".split()


def ordinary(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    return licences.fit_licence_model([ordinary(i, 48) for i in range(400)])


@pytest.mark.parametrize("notice", CASES)
def test_similar_families_are_told_apart(model, notice):
    for text in (notice, f"{ordinary(901, 60)}.\n{notice}\n{ordinary(902, 60)}."):
        found = model.scan(text, 0.6, 0.6)
        assert [m["family"] for m in found] == [CASES[notice]], found
        assert notice.strip("/#* ") in text[found[0]["start"]:found[0]["end"]] + "."


def test_ordinary_text_names_no_licence(model):
    assert not any(model.scan(ordinary(1000 + i, 300), 0.6, 0.6) for i in range(200))


def test_the_sample_is_bounded_and_reaches_all_parts_of_a_text(spark):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(480))) for i in range(50)] + [(None, None), (99, ""), (99, "")]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    whole = licences.sample_passages(documents)
    assert len(whole) == 50 * 10 + 2 and f"w7x479" in " ".join(whole)
    assert len(licences.sample_passages(documents, 10, 20)) == 20
    assert licences.sample_passages(documents.limit(0)) == []
