"""Stretches of a text that repeat the same words over and over.

A *run* is a stretch in which words ``period`` apart are equal, at least ``MIN_REPEATS``
periods and ``MIN_WORDS`` words long, that no neighbouring word extends. For every period
p, a run holds two neighbouring multiples of p, so those places are the only ones to
look at: all of them for all periods number n log n (a harmonic sum). Where the words after two
such places agree, a grammar of the text tells how far both ways they do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.llm.recompression import Grammar
from arflow.llm.words import joined, split_words, text_slices, word_numbers

MIN_WORDS = 24
MIN_REPEATS = 3
_PAIRS = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("kept", pa.string())])


def _shared_words() -> int:
    """How many words from a run's first multiple of its period on recur a period later, for any period."""
    return min(max(MIN_WORDS, MIN_REPEATS * p) - 2 * p + 1 for p in range(1, MIN_WORDS))


def _grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbouring multiples ``(g, g + p)`` of every period p, as arrays of g and p in parts of bounded size."""
    p = 1
    while p <= n // MIN_REPEATS:
        last = min(n // MIN_REPEATS, p + max(_PAIRS * p // n, 1) - 1)
        periods = np.arange(p, last + 1)
        counts = (n - 1) // periods
        ends = np.cumsum(counts)
        repeated = np.repeat(periods, counts)
        yield (np.arange(ends[-1]) - np.repeat(ends - counts, counts)) * repeated, repeated
        p = last + 1


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of whole numbers from 0: rows of start, length and least period, in that order."""
    n = len(words)
    if n < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    shared = _shared_words()
    padded = np.append(words, -1 - np.arange(shared))
    grammars: tuple[Grammar, Grammar] | None = None
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _grid(n):
        for i in range(shared):
            same = padded[at + i] == padded[at + period + i]
            at, period = at[same], period[same]
        if not len(at):
            continue
        grammars = grammars or (Grammar(words), Grammar(words[::-1]))
        after = grammars[0].extensions(at, at + period)
        before = grammars[1].extensions(n - at - period, n - at)
        length = before + period + after
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.unique(np.stack([at - before, length, period], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also has the multiples of its least period, which comes first.
    least = np.ones(len(runs), bool)
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> pa.Array:
    results = []
    for start, length in text_slices(texts):
        words, counts = split_words(texts.slice(start, length))
        numbers, ends = word_numbers(words), np.cumsum(counts)
        stay, found = np.ones(len(words), bool), []
        for end, n in zip(ends, counts):
            runs = periodic_runs(numbers[end - n:end])
            for first, size, period in runs + [end - n, 0, 0]:
                stay[first + period:first + size] = False
            found.append(runs)
        of_text = np.repeat(np.arange(length), counts)
        left = np.bincount(of_text[stay], minlength=length)
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        runs = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], fields=list(_RUN))
        results.append(pa.StructArray.from_arrays(
            [pa.array(counts), pa.ListArray.from_arrays(offsets, runs), joined(words.filter(pa.array(stay)), left)],
            fields=list(_RESULT)))
    return pa.concat_arrays(results) if results else pa.array([], _RESULT)


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Every document with its runs, and its words with each run cut to its first period.

    Needs ``text``. Returns a row per row: ``document``, the row as it came with all its
    columns, ``n_words``, ``runs`` (``start`` as word number from 0, ``length``, least ``period``; by
    start, then period) and ``kept``, the remaining words joined by one space. Runs may
    overlap; a word goes if any run holds it after that run's first period.

    A null, empty or blank text has no words, no runs and keeps ''. Rows are judged each for
    itself, so repeated ones give equal results. Texts may have any length.
    """
    result = F.arrow_udf(_collapse, "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string")
    whole = documents.select(F.struct("*").alias("document"))
    return whole.select("document", result("document.text").alias("result")).select("document", "result.*")
