"""Exact nearest vectors by inner product with a vector-approximation file.

Each component of a vector is also kept as the number of a cell between the
smallest and largest value of its dimension. For a query, the inner product with
a cell's middle, give or take what the cell's width allows, bounds the true
score (Weber, Schek and Blott, 1998). A block's cells are scanned for these
bounds; exact vectors are read in the order of their upper bounds only until the
``k``-th best score is certain to beat all that follow.

Queries are taken in blocks of ``QUERY_BLOCK``; each block visits every partition
of the vectors where it lies. Only the best ``k`` of each partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arflow.llm.staging import staged

QUERY_BLOCK = 4096
CELLS = 16
_ROWS = 4096


def scaled_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, each component x as floor(``scale`` * x) in double.

    Rows take no part that have no id, no vector, a null or non-finite component,
    or another number of components than most vectors have (of ties the larger).
    """
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    whole = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad)
    sizes = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.where(F.size("embedding") == (sizes["n"] if sizes else 0)).select("vec_id", cells.alias("v"))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  low: np.ndarray, width: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, the rows of its ``k`` best vectors and their scores; its own id left out."""
    cells = np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8)
    # Components are whole numbers, so a cell's values lie within half its width less one of the middle.
    half = (width - 1) / 2
    middle = (low + cells * width + half).astype(np.float32)
    about = queries.astype(np.float32) @ middle.T
    slack = np.abs(queries) @ half
    slack += 1e-5 * (np.abs(queries) @ np.maximum(np.abs(low), np.abs(low + width * CELLS))) + 1e-3
    for q in range(len(queries)):
        upper = about[q]
        if len(upper) > k + 1:
            # k + 1 of the vectors, the query's own perhaps among them, score at least this.
            sure = np.partition(upper, len(upper) - k - 1)[len(upper) - k - 1] - 2 * slack[q]
            order = np.flatnonzero(upper >= sure)
            order = order[np.argsort(-upper[order])]
        else:
            order = np.arange(len(upper))
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for i in range(0, len(order), 4 * k):
            if len(scores) == k and upper[order[i]] + slack[q] < scores[-1]:
                break
            part = order[i:i + 4 * k]
            part = part[ids[part] != query_ids[q]]
            rows, scores = np.concatenate((rows, part)), np.concatenate((scores, vectors[part] @ queries[q]))
            first = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[first], scores[first]
        yield q, rows, scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all rows of ``vectors`` but its own.

    Both tables have ``vec_id`` and ``v``, whole numbers as doubles, all of one
    length. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal
    scores the smaller ``vec_id`` comes first. Fewer rows give fewer results.
    Exact while products sum to less than 2^53.
    """
    data, asked = staged(vectors, "vectors"), staged(queries, "queries")
    spans = data.select(F.posexplode("v").alias("d", "x")).groupBy("d").agg(
        F.min("x").alias("low"), F.max("x").alias("high")).orderBy("d").collect()
    low = np.array([r["low"] for r in spans])
    width = np.maximum(np.ceil((np.array([r["high"] for r in spans]) - low + 1) / CELLS), 1)

    def scan(block: np.ndarray, block_ids: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), _ROWS):
                    part = batch.iloc[i:i + _ROWS]
                    ids, rows = part["vec_id"].to_numpy(), np.stack(part["v"].to_numpy())
                    found = list(best_in_block(block, block_ids, ids, rows, low, width, k))
                    yield pd.DataFrame({
                        "query_id": np.repeat(block_ids, [len(r) for _, r, _ in found]),
                        "vec_id": ids[np.concatenate([r for _, r, _ in found])],
                        "score": np.concatenate([s for _, _, s in found]).astype(np.int64)})
        return run

    schema = "query_id bigint, vec_id bigint, score bigint"
    results: DataFrame | None = None
    last = None
    while True:
        later = asked if last is None else asked.where(F.col("vec_id") > last)
        block = later.orderBy("vec_id").limit(QUERY_BLOCK).toPandas()
        if block.empty:
            break
        last = int(block["vec_id"].iloc[-1])
        block = block.drop_duplicates("vec_id")
        part = data.mapInPandas(scan(np.stack(block["v"].to_numpy()), block["vec_id"].to_numpy()), schema)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        part = staged(part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "top-scores")
        results = part if results is None else results.unionByName(part)
    if results is None:
        results = data.sparkSession.createDataFrame([], schema + ", rank int")
    return results.select("query_id", "rank", "vec_id", "score")
