"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised once, where they lie, and cut only if they are longer
than a sequence. How many pieces there are of each length, a table of at most
``capacity`` rows, decides the packing (see ``bin_completion``). Pieces are then
numbered by length with a distributed sort, and each number has its place in
the packing; no task ever sees more than its share of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.llm.bin_completion import Packing, pack_sizes
from arflow.llm.staging import staged
from arflow.llm.tokens import WordTokenizer
from arflow.operators.common import global_position

_PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def split_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Each document's ids are those of its whole text (null: empty) and ``end_id``;
    only longer ones are cut. ``ids`` holds unsigned 32-bit little-endian ids.
    ``tokenizer_path`` must be readable on every executor.
    """
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = WordTokenizer(tokenizer_path).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        for texts in batches:
            out = []
            for text in texts:
                ids = encode(text or "") + end
                out.append([{"piece": k, "start": i // 4, "length": len(part) // 4, "ids": part}
                            for k, i in enumerate(range(0, len(ids), 4 * capacity))
                            for part in (ids[i:i + 4 * capacity],)])
            yield pd.Series(out, dtype=object)
    cut.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return documents.select("doc_id", F.inline(F.pandas_udf(cut, _PIECES)("text")))


def _places(packing: Packing) -> tuple[np.ndarray, ...]:
    """Runs of places for pieces in falling order of length.

    Of each run: number of the first piece, first sequence, pieces a sequence,
    offset of the first of them, length.
    """
    runs, sequence = [], 0
    for filling, times in packing:
        offset = 0
        for size in sorted(set(filling), reverse=True):
            each = filling.count(size)
            runs.append((-size, sequence, each, offset, times * each))
            offset += size * each
        sequence += times
    runs.sort()
    size, first, each, offset, pieces = np.array(runs, dtype=np.int64).reshape(-1, 5).T
    return np.cumsum(pieces) - pieces, first, each, offset, -size


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``capacity``.

    Uses as few sequences as the search finds; pieces lie in a sequence without
    gaps from offset 0. Repeated rows are packed like any others; an empty table
    gives an empty one.
    """
    kept = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}
    begin, first, each, offset, size = _places(pack_sizes(counts, capacity))

    def place(positions: pd.Series) -> pd.DataFrame:
        number = positions.to_numpy() - 1
        run = np.searchsorted(begin, number, "right") - 1
        turn, slot = np.divmod(number - begin[run], each[run])
        return pd.DataFrame({"sequence_id": first[run] + turn, "offset": offset[run] + slot * size[run]})

    numbered = global_position(kept.select("_row", "length"), [F.col("length").desc(), F.col("_row")])
    placed = numbered.select("_row", F.pandas_udf(place, "sequence_id bigint, offset bigint")("position").alias("at"))
    return kept.join(placed, "_row").select(
        *[F.col(f"`{c}`") for c in pieces.columns], "at.sequence_id", "at.offset")
