"""Removal of repeated passages against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re

from arflow.llm import repeated_passages, words
from arflow.llm.repeated_passages import remove_repeated_passages


def expected(rows, window):
    """``n_words``, ``n_removed`` and ``kept`` of every row, window by window."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, texts):
        for s in range(len(w) - window + 1 if i is not None else 0):
            key = tuple(w[s:s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, _), w in zip(rows, texts):
        gone = {p for s in range(len(w) - window + 1 if i is not None else 0)
                if first[tuple(w[s:s + window])] < i for p in range(s, s + window)}
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(out, key=repr)


def test_repeated_passages_equal_those_found_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 2000)
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(n)) for n in (12, 13, 14, 60)]
    rows = []
    for i in range(160):
        parts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randrange(30))) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(passages))
        rows.append((rng.randrange(-50, 10**6), rng.choice([" ", "\n", "\x0b\t ", "  "]).join(parts)))
    rows += [(None, passages[3]), (7, passages[3]), (7, passages[3]), (8, None), (9, ""), (10, " \n\r "),
             (11, "é\xa0x\x1c " * 40), (12, "é\xa0x\x1c " * 13), (13, " ".join(["same"] * 9000)), (14, " ".join(["same"] * 30))]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, kept string, _keys int")
    got = remove_repeated_passages(df.repartition(5)).collect()
    assert sorted(((r["document"]["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got), key=repr) \
        == expected(rows, 13)
    assert {(r["document"]["kept"], r["document"]["_keys"]) for r in got} == {("x", 1)}
    assert remove_repeated_passages(df.limit(0)).collect() == []


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    rows = [(i, " ".join(f"w{(i * 7 + j) % 500}" for j in range(40))) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    full = repeated_passages.sketch_of_repeats(df) | 255
    monkeypatch.setattr(repeated_passages, "sketch_of_repeats", lambda *_: full)
    got = [(r["document"]["doc_id"], r["n_words"], r["n_removed"], r["kept"])
           for r in remove_repeated_passages(df).collect()]
    assert sorted(got, key=repr) == expected(rows, 13)
