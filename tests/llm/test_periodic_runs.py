"""Periodic runs and common extensions against plain comparisons on small made-up sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from arflow.llm import periodic_runs
from arflow.llm.periodic_runs import collapse_periodic_runs
from arflow.llm.recompression import Grammar


def made_up(rng, n):
    """Random words of a small or large vocabulary with periodic stretches in between."""
    words = []
    while len(words) < n:
        few = rng.choice((1, 2, 3, 50))
        part = [rng.randrange(few) for _ in range(rng.randrange(1, 12))]
        words += part * rng.choice((1, 1, 3, 4, 9))
        words += part[:rng.randrange(len(part))]
    return words[:n]


def plain_runs(words, least=24, repeats=3):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                length = i + p - start
                if length >= max(least, repeats * p):
                    found.setdefault((start, length), p)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(30))
def test_extensions_equal_plain_comparison(seed):
    words = np.array(made_up(random.Random(seed), random.Random(seed).randrange(2, 200)))
    i, j = (x[x2] for x, x2 in zip(np.triu_indices(len(words) + 1, 1), (slice(None),) * 2))
    got = Grammar(words).extensions(i, j)
    for a, b, n in zip(i, j, got):
        true = 0
        while b + true < len(words) and words[a + true] == words[b + true]:
            true += 1
        assert n == true, (a, b)


def test_runs_equal_plain_search(monkeypatch):
    rng = random.Random(3)
    for i in range(300):
        monkeypatch.setattr(periodic_runs, "_PAIRS", rng.choice((10, 300, 1 << 20)))
        words = made_up(rng, rng.randrange(0, 260))
        assert [tuple(r) for r in periodic_runs.periodic_runs(np.array(words, np.int64))] == plain_runs(words), words


def test_documents_keep_one_period(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b c " * 8 + "d"), (4, "a b c " * 8 + "d"), (None, "x\x0by " * 5000 + "é"),
            (5, "one two three " * 7)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, runs int")
    got = sorted((r["document"]["doc_id"] or 0, r["document"]["runs"], r["n_words"], [tuple(x) for x in r["runs"]], r["kept"])
                 for r in collapse_periodic_runs(df).collect())
    four = (4, 0, 25, [(0, 24, 3)], "a b c d")
    assert got == [(0, 0, 10001, [(0, 10000, 2)], "x y é"), (1, 0, 0, [], ""), (2, 0, 0, [], ""), (3, 0, 0, [], ""), four, four,
                   (5, 0, 21, [], " ".join(["one two three"] * 7))]
    assert collapse_periodic_runs(df.limit(0)).collect() == []
