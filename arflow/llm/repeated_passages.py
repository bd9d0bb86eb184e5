"""Removal of passages that an earlier document holds already.

A window is a stretch of consecutive words of one document. Words in a window that
a document with a smaller id holds as well go; the rest stays, in order.

Grouping all windows of a corpus would move many times its size. A count-min sketch
picks those worth it. Every window is counted in the cell of its *anchor*, the
shorter word group of least hash inside it, so that equal windows always share a
cell and neighbouring ones mostly do. Partitions send the cells they touched, these
are added up slice by slice of the sketch, and one bit per cell tells whether its
windows may occur twice. The estimate is never too low, so no repeat is lost.
Only windows of such cells are then grouped, by 128-bit word hashes of which 96 bits
make the key.

The sketch has ``2 ** SKETCH_BITS`` cells whatever the input, 64 MB of bits that every
executor gets. It stays selective up to about two billion words; beyond that, raise it
with the memory of the executors: more windows are grouped for nothing when it is full,
but the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arflow.llm.words import joined, split_words, text_slices, word_hashes

WINDOW = 13
ANCHOR = 7
SKETCH_BITS = 29
_PART_BITS = 20
_TWICE = np.uint32(1 << 31)
_RESULT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _groups(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    factor = 1
    for i in range(size if len(total) else 0):
        total += hashes[i:i + len(total)] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
    return _mixed(total)


class _Windows:
    """All windows of a slice of texts: which text each is of, where it starts there, and its hashes."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        self.words, self.counts = split_words(texts)
        hashes = word_hashes(self.words)
        self.low, self.high = (np.ascontiguousarray(hashes[:, i]) for i in (0, 1))
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.window = window
        self.starts = np.flatnonzero(text[:max(len(text) - window + 1, 0)] == text[window - 1:])
        self.text = text[self.starts]

    def keys(self) -> np.ndarray:
        return _groups(self.low, self.window)[self.starts].view(np.int64)

    def more_key_bits(self) -> np.ndarray:
        return (_groups(self.high, self.window)[self.starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def cells(self) -> np.ndarray:
        """The sketch's cell of each window."""
        size = min(ANCHOR, self.window)
        groups = _groups(self.low, size)
        n = max(len(self.low) - self.window + 1, 0)
        least = groups[:n].copy()
        for i in range(1, self.window - size + 1):
            np.minimum(least, groups[i:i + n], out=least)
        return (_mixed(least[self.starts]) >> np.uint64(64 - SKETCH_BITS)).astype(np.uint32)


def _touched_cells(window: int):
    """Cells that each slice of texts touches, once or more often, by part of the sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch["text"]):
                windows = _Windows(batch["text"].slice(start, length), window)
                cells = windows.cells()
                # Neighbouring windows of one text that share an anchor count once.
                first = np.ones(len(cells), bool)
                first[1:] = (cells[1:] != cells[:-1]) | (windows.text[1:] != windows.text[:-1])
                cells, times = np.unique(cells[first], return_counts=True)
                part = cells >> np.uint32(_PART_BITS)
                places = (cells & np.uint32((1 << _PART_BITS) - 1)) | np.where(times > 1, _TWICE, np.uint32(0))
                cuts = np.flatnonzero(np.diff(part)) + 1
                if len(cells):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[np.append(0, cuts)].astype(np.int32)),
                         pa.array([p.tobytes() for p in np.split(places, cuts)], pa.binary())], ["part", "places"])
    return run


def _repeated_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit per cell of each part: set if the cell was touched more than once. Rows come sorted by part."""
    part, counts = None, np.zeros(1 << _PART_BITS, np.uint8)

    def bits() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])],
                                          ["part", "bits"])
    for batch in batches:
        for number, places in zip(batch["part"].to_pylist(), batch["places"]):
            if number != part:
                if part is not None:
                    yield bits()
                part = number
                counts[:] = 0
            cells = np.frombuffer(places.as_buffer(), np.uint32)
            at = cells & ~_TWICE
            counts[at] = np.minimum(counts[at] + 1 + (cells >= _TWICE), 2)
    if part is not None:
        yield bits()


def sketch_of_repeats(texts: DataFrame, window: int = WINDOW) -> np.ndarray:
    """Bits of all cells of the sketch whose windows may occur more than once in ``text``."""
    touched = texts.select("text").mapInArrow(_touched_cells(window), "part int, places binary")
    parts = touched.repartition("part").sortWithinPartitions("part").mapInArrow(_repeated_cells, "part int, bits binary")
    sketch = np.zeros(1 << (SKETCH_BITS - 3), np.uint8)
    size = 1 << (_PART_BITS - 3)
    for row in parts.collect():
        sketch[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return sketch


def _candidates(sketch, window: int):
    """Windows of repeated cells, once per text.

    ``known`` ones have a text of smaller id beside them in the same slice. They need no
    comparison and are spread by ``salt``, so a window that many texts share gives one
    row a slice to the group that compares it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = sketch.value
        for batch in batches:
            for start, length in text_slices(batch["text"]):
                windows = _Windows(batch["text"].slice(start, length), window)
                cells = windows.cells()
                maybe = (repeated[cells >> np.uint32(3)] >> (7 - (cells & np.uint32(7))).astype(np.uint8)) & 1 == 1
                ids = np.asarray(batch["doc_id"].slice(start, length))[windows.text[maybe]]
                key, more = windows.keys()[maybe], windows.more_key_bits()[maybe]
                order = np.lexsort((ids, more, key))
                ids, key, more = ids[order], key[order], more[order]
                same = np.zeros(len(ids), bool)
                same[1:] = (key[1:] == key[:-1]) & (more[1:] == more[:-1])
                firsts = np.flatnonzero(~same)
                known = ids > np.repeat(ids[firsts], np.diff(np.append(firsts, len(ids))))
                once = ~same
                once[1:] |= ids[1:] != ids[:-1]
                ids, key, more, known = ids[once], key[once], more[once], known[once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(key), pa.array(more), pa.array(np.where(known, ids, -1)), pa.array(known)],
                    ["doc_id", "key", "more", "salt", "known"])
    return run


def _without(window: int):
    def run(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        results = []
        for start, length in text_slices(texts):
            windows = _Windows(texts.slice(start, length), window)
            keys, found = windows.keys(), np.zeros(len(windows.starts), bool)
            own = repeated.slice(start, length)
            bounds = np.searchsorted(windows.text, np.arange(length + 1))
            for i in np.flatnonzero(np.asarray(pc.fill_null(pc.list_value_length(own), 0)) > 0):
                here = slice(bounds[i], bounds[i + 1])
                found[here] = np.isin(keys[here], np.asarray(own[int(i)].values))
            edges = np.zeros(len(windows.words) + 1, np.int64)
            np.add.at(edges, windows.starts[found], 1)
            np.add.at(edges, windows.starts[found] + window, -1)
            stay = np.cumsum(edges[:-1]) == 0
            text = np.repeat(np.arange(length), windows.counts)
            left = np.bincount(text[stay], minlength=length)
            results.append(pa.StructArray.from_arrays(
                [pa.array(windows.counts), pa.array(windows.counts - left), joined(windows.words.filter(pa.array(stay)), left)],
                fields=list(_RESULT)))
        return pa.concat_arrays(results) if results else pa.array([], _RESULT)
    return run


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the passages that one with a smaller ``doc_id`` holds too.

    Needs ``doc_id`` (a whole number) and ``text``. Returns a row per row: ``document``, the
    row as it came with all its columns, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space. Windows are judged on the texts as they came.

    A null or blank text has no words and keeps ''. Texts of fewer words than a window
    stay whole, as do rows without an id, with which nothing is compared. Rows that repeat an
    id are no repeats of each other. Texts may have any length.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = spark.sparkContext.broadcast(sketch_of_repeats(texts, window))
    windows = texts.mapInArrow(_candidates(sketch, window),
                               "doc_id bigint, key bigint, more int, salt bigint, known boolean")
    # A running minimum over sorted rows: Spark keeps none of a group's rows in memory.
    so_far = (Window.partitionBy("key", "more", "salt").orderBy("doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    repeated = (windows.withColumn("first", F.min("doc_id").over(so_far)).where("known OR first < doc_id")
                .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list("key").alias("_keys")))
    whole = documents.select(F.struct("*").alias("document"))
    joined_up = whole.join(repeated, whole["document.doc_id"].cast("bigint") == repeated["_of"], "left")
    result = F.arrow_udf(_without(window), "n_words bigint, n_removed bigint, kept string")
    return (joined_up.select("document", result("document.text", "_keys").alias("result"))
            .select("document", "result.*"))
