"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it, so similar texts differ in few bits. Equal fingerprints are
merged first, which takes care of exact copies however many there are.

Fingerprints within ``radius`` bits of each other agree on at least two of
``radius + 2`` bit blocks. Each pair of blocks with its value names a shard, and
a BK-tree over each shard, whose children are keyed by their distance to the
parent, finds the neighbours by following only edges within the radius. A tree
goes to the task that holds its queries: trees for all documents together grow
with the corpus and are never broadcast. Shards of more than ``TREE`` members are
dealt into parts, and every two parts meet in a task of their own.

A member is linked to its neighbours only where they were not yet connected, so
a dense group of ``n`` copies gives at most ``n - 1`` links a shard, not ``n`` squared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.llm.staging import staged
from arflow.operators.components import link_components

SEED = 42
TREE = 1024
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a whole text, unsigned; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    ends = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), _CHUNK):
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in
                           zip(starts[i:i + _CHUNK].tolist(), ends[i:i + _CHUNK].tolist())], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints in a tree whose children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            own, children = todo.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            if children:
                todo += [child for d, child in children.items() if distance - radius <= d <= distance + radius]
        return found


def spanning_links(stored: list[int], queries: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect what the near pairs of both lists connect."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    tree, links = BKTree(), []
    same = stored is queries
    if not same:
        for value in stored:
            tree.add(value)
    for value in queries:
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        if same:
            tree.add(value)
    return links


def _shards(radius: int) -> Column:
    """Every pair of bit blocks of ``fp`` with its number, as one array of shard keys."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    return F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def near_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (``fp``, bigint) that connect all near ones."""
    keys = fingerprints.select("fp", F.explode(_shards(radius)).alias("shard"))
    sizes = staged(keys.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shards")
    parts = F.ceil(F.col("n") / TREE).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    # Part i meets part j once, as (smaller, larger); a part also meets itself.
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.struct(
        F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    rows = keys.join(sizes, "shard").select("fp", "shard", own.alias("part"), F.explode(meets).alias("meet"))
    groups = rows.groupBy("shard", "meet").agg(
        F.collect_list(F.when(F.col("part") == F.col("meet.i"), F.col("fp"))).alias("stored"),
        F.collect_list(F.when(F.col("part") != F.col("meet.i"), F.col("fp"))).alias("queries"))

    def link(stored: pd.Series, queries: pd.Series, within: pd.Series) -> pd.Series:
        wide = (1 << 64) - 1
        out = []
        for s, q, one in zip(stored, queries, within):
            members = [x & wide for x in s.tolist()]
            found = spanning_links(members, members if one else [x & wide for x in q.tolist()], radius)
            out.append([{"a": a - (a >> 63 << 64), "b": b - (b >> 63 << 64)} for a, b in found])
        return pd.Series(out, dtype=object)

    found = F.pandas_udf(link, "array<struct<a: bigint, b: bigint>>")(
        "stored", "queries", F.col("meet.i") == F.col("meet.j"))
    return groups.select(F.inline(found)).distinct()


def _with_fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    def hash_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return documents.withColumn("fp", F.pandas_udf(hash_texts, "bigint")("text"))


def _fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``fp``, ``component`` (its group's smallest fingerprint) and ``component_id`` (smallest ``doc_id``)."""
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = link_components(near_fingerprints(distinct, radius))
    named = staged(distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")), "fingerprint-groups")
    smallest = staged(named.groupBy("component").agg(F.min("first").alias("component_id")), "component-names")
    return staged(named.join(smallest, "component").select("fp", "component", "component_id"), "fingerprint-names")


def simhash_components(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` (bigint) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of fingerprints,
    each within ``radius`` bits of the next, reaches from the document. Texts
    without words (null, empty, blank) have fingerprint 0 and are linked like
    any others. Repeated rows stay; a null ``doc_id`` never names a component
    unless all of its documents lack one.
    """
    prints = staged(_with_fingerprints(documents.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    return prints.join(_fingerprint_groups(prints, radius), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest ``doc_id``.

    If rows repeat that ``doc_id``, or no document of the group has one, one of
    them stays. All columns are kept.
    """
    whole = documents.select(F.struct("*").alias("document"), "doc_id", "text")
    marked = staged(_with_fingerprints(whole, shingle).drop("text").withColumn("_row", F.monotonically_increasing_id()),
                    "fingerprinted")
    rows = marked.select("_row", "doc_id", "fp")
    kept = (rows.join(_fingerprint_groups(rows, radius), "fp")
            .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("_row").alias("_row")))
    return marked.join(kept.select("_row"), "_row", "left_semi").select("document.*")
