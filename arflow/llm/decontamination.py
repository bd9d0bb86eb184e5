"""Find benchmark passages in training text by the q-gram lemma.

An occurrence of a passage of ``n`` characters with at most ``e`` edits shares
at least ``n + 1 - q * (e + 1)`` of its q-grams with the document, all of them
within ``e`` diagonals of each other (diagonal: place in the document minus
place in the passage). Shared q-grams are therefore counted in diagonal bands
that overlap by ``e``, so that every occurrence falls whole into some band.
Bands that reach the count are verified by an alignment confined to the band.
``q`` is 8, and less for short passages, whose count would otherwise fall to nothing.

The benchmark travels to the tasks, in blocks of at most ``BLOCK_CHARS``
characters; documents are read where they lie and never shuffled. Whole texts
are searched, long ones in overlapping windows of bounded size.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.llm.staging import free_name

Q = 8
BLOCK_CHARS = 1_000_000
WINDOW = 1 << 20
_FILTER_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MATCHES = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"


def _blank_table() -> np.ndarray:
    table = np.zeros(65536, dtype=bool)
    table[[i for i in range(65536) if chr(i).isspace()]] = True
    return table


def _lower_table() -> np.ndarray:
    """Lower case of each character of the basic plane that has one of a single character."""
    table = np.arange(65536, dtype=np.uint32)
    for i in range(65536):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


class _Tables:
    """Character tables, made on first use in each process."""

    blank: np.ndarray | None = None
    lower: np.ndarray | None = None


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with each run of white space as one blank, and their places in ``text``."""
    if _Tables.blank is None:
        _Tables.blank, _Tables.lower = _blank_table(), _lower_table()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    plane = np.minimum(codes, 65535)
    blank = _Tables.blank[plane]
    keep = np.flatnonzero(~(blank & np.concatenate(([True], blank[:-1]))))
    low = np.where(codes < 65536, _Tables.lower[plane], codes)
    low[blank] = 32
    return low[keep], keep


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of each q-gram."""
    n = len(codes) - q + 1
    h = np.zeros(max(n, 0), dtype=np.uint64)
    if n > 0:
        wide = codes.astype(np.uint64)
        for k in range(q):
            h *= _FACTOR
            h += wide[k:k + n]
        h *= _FACTOR
    return h


def band_costs(item: np.ndarray, text: np.ndarray, first: int, width: int, anchored: bool = False) -> np.ndarray:
    """Fewest edits between ``item`` and a stretch of ``text``, for each diagonal of a band it can end on.

    The band has the diagonals ``first`` to ``first + width - 1``; ending on diagonal ``d`` is
    ending at place ``d + len(item)`` (exclusive). ``anchored``: the stretch begins at place 0,
    else anywhere in the band. Places outside the text hold a sign that fits no character,
    which costs as much as leaving the item's out.
    """
    lack = np.full(len(item) + width, -1, dtype=np.int64)
    low, high = max(first, 0), min(first + len(lack), len(text))
    if low < high:
        lack[low - first:high - first] = text[low:high]
    differs = (np.lib.stride_tricks.sliding_window_view(lack, width)[:len(item)] != item[:, None]).astype(np.int32)
    steps = np.arange(width, dtype=np.int32)
    # Costs less the number of the diagonal: running on in the text is then a running minimum.
    cost = -steps
    if anchored:
        cost = np.where(first + steps >= 0, np.int32(first), np.int32(len(item) + width))
    for row in differs:
        row += cost
        np.minimum(row[:-1], cost[1:] + 2, out=row[:-1])
        cost = np.minimum.accumulate(row)
    return cost + steps


class PassageIndex:
    """The q-grams of passages for which the lemma allows the same ``q``, with their budgets of edits."""

    def __init__(self, items: list[tuple[int, np.ndarray, int]], q: int) -> None:
        self.q = q
        self.ids = [i for i, _, _ in items]
        self.codes = [c for _, c, _ in items]
        self.edits = np.array([e for _, _, e in items], dtype=np.int64)
        size = np.array([len(c) for c in self.codes], dtype=np.int64)
        self.need = size + 1 - q * (self.edits + 1)
        self.longest = int((size + self.edits).max())
        self.band = max(32, int(self.edits.max()))
        grams = [_grams(c, q) for c in self.codes]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.known, self.first, self.times = np.unique(self.hashes, return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def bands(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage number, band) wherever enough q-grams are shared."""
        grams = _grams(codes, self.q)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        if not len(at):
            return
        own = np.minimum(np.searchsorted(self.known, grams[at]), len(self.known) - 1)
        real = self.known[own] == grams[at]
        at, own = at[real], own[real]
        low, many = self.first[own], self.times[own]
        total = int(many.sum())
        if not total:
            return
        hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(total)
        # A passage of which the whole text holds too few q-grams reaches the count in no band.
        held = np.zeros(len(self.hashes), dtype=bool)
        held[hit] = True
        item = self.item[hit]
        enough = (np.bincount(self.item[held], minlength=len(self.need)) >= self.need)[item]
        if not enough.any():
            return
        item, hit = item[enough], hit[enough]
        place = self.place[hit]
        diagonal = np.repeat(at, many)[enough] - place + self.longest  # never negative
        band, rest = np.divmod(diagonal, self.band)
        shared = rest < self.edits[item]  # the band before reaches over these diagonals too
        span = len(codes) // self.band + self.longest // self.band + 3
        keys = np.concatenate((item * span + band + 1, item[shared] * span + band[shared]))
        # Each q-gram of the passage counts once in a band, however often the text repeats it.
        keys = np.unique(keys * self.longest + np.concatenate((place, place[shared]))) // self.longest
        keys, counts = np.unique(keys, return_counts=True)
        for key in keys[counts >= self.need[keys // span]].tolist():
            yield key // span, key % span - 1

    def _ends(self, codes: np.ndarray) -> dict[int, set[tuple[int, int]]]:
        """For each passage found, (edits, end) of every place where an occurrence within its budget ends."""
        found: dict[int, set[tuple[int, int]]] = {}
        for begin in range(0, max(len(codes), 1), WINDOW):
            part = codes[begin:begin + WINDOW + self.longest]
            for item, band in self.bands(part):
                first = band * self.band - self.longest
                cost = band_costs(self.codes[item], part, first, self.band + int(self.edits[item]))
                near = np.flatnonzero(cost <= self.edits[item])
                ends = np.minimum(first + len(self.codes[item]) + near, len(part)) + begin
                if len(near):
                    found.setdefault(item, set()).update(zip(cost[near].tolist(), ends.tolist()))
        return found

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Occurrences as (item_id, start, end, edits). Where those of one passage overlap, the one of fewest edits stays."""
        for item, ends in self._ends(codes).items():
            passage, edits = self.codes[item], int(self.edits[item])
            taken: list[tuple[int, int]] = []  # by start; never overlapping
            for cost, end in sorted(ends):
                at = bisect(taken, (end,))
                before = taken[at - 1][1] if at else 0
                if before > end - len(passage) + cost:  # even the shortest occurrence would overlap
                    continue
                back = codes[max(end - len(passage) - edits, 0):end][::-1]
                lengths = band_costs(passage[::-1], back, -edits, 2 * edits + 1, anchored=True)
                start = max(end - len(passage) + edits - int(np.argmin(lengths)), 0)
                if before <= start:
                    taken.insert(at, (start, end))
                    yield self.ids[item], start, end, cost


def passage_indexes(items: list[tuple[int, str]], rate: float) -> list[PassageIndex]:
    """Indexes of all passages, the short ones by shorter q-grams, so that the lemma always asks for a shared one."""
    alike: dict[int, list[tuple[int, np.ndarray, int]]] = {}
    for i, text in items:
        codes = normalised(text.strip())[0]
        if len(codes):
            edits = min(int(len(codes) * rate), len(codes) - 1)
            alike.setdefault(min(Q, len(codes) // (edits + 1)), []).append((i, codes, edits))
    return [PassageIndex(own, q) for q, own in sorted(alike.items())]


def passages_in(text: str | None, indexes: list[PassageIndex]) -> list[tuple[int, int, int, int]]:
    """Occurrences in a whole text as (item_id, start, end, edits) by start, places in code points of ``text``."""
    codes, places = normalised(text or "")
    found = sorted((s, i, e, c) for index in indexes for i, s, e, c in index.search(codes))
    return [(i, int(places[s]), int(places[e - 1]) + 1, c) for s, i, e, c in found]


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    rows = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield block


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, rate: float = 0.1, into: str = "leaks") -> DataFrame:
    """Add ``leaks``: the benchmark passages that each whole text holds.

    ``benchmark`` has ``item_id`` and ``text``. A passage counts as found within
    ``rate`` edits a character, letter case and the amount of white space apart.
    Each leak has ``item_id``, ``start`` and ``end`` (code points, end exclusive)
    and ``edits``. A null or empty text has none. Every passage is searched for, so a
    very short one is found wherever its letters occur; equal passages are found
    under their smallest id. Of overlapping occurrences of one passage, the one with
    the fewest edits is given. The new column is called ``into``. One of that name is replaced,
    all others are kept.
    """
    def search(items: list[tuple[int, str]]):
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            indexes = passage_indexes(items, rate)
            for texts in batches:
                yield pd.Series([[dict(zip(("item_id", "start", "end", "edits"), m)) for m in passages_in(t, indexes)]
                                 for t in texts], dtype=object)
        run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, _MATCHES)

    found = [search(block)("text") for block in _benchmark_blocks(benchmark)]
    return documents.withColumn(into, F.concat(*found))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, rate: float = 0.1) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    leaks = free_name(documents, "leaks")
    return find_benchmark_passages(documents, benchmark, rate, leaks).where(F.size(leaks) == 0).select(
        *[F.col(f"`{c}`") for c in documents.columns])
