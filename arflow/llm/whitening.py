"""Whitening of whole-number vectors with an exact covariance.

Sums of products of large whole numbers lose digits in floating point, and the
covariance is their small difference. Here they are counted instead. A block of rows
is turned into bit planes: for every dimension, bit ``a`` of all rows, less the block's
smallest value, is packed into machine words. The number of set bits in ``plane a of x AND
plane b of y``, times ``2 ** (a + b)``, is that pair's share of the sum of ``x * y``. A
dimension that is always 1 gives the sums and the number of rows on the way. Spark adds
up the blocks as decimals, and the driver, which gets one number for every two
dimensions, centres them as integers before it takes the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components do not fit the exact sums.
LARGEST = 1 << 46
_BLOCK = 1 << 14


def block_products(x: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns of ``x``, as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).T
    dims, rows = shifted.shape
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = np.zeros((bits, dims, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        planes[b, :, :-(-rows // 8)] = np.packbits((shifted >> b & 1).astype(bool), axis=1)
    words = planes.reshape(bits * dims, -1).view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for i in range(len(words)):
        common[i, i:] = common[i:, i] = np.bitwise_count(words[i] & words[i:]).sum(axis=1, dtype=np.int64)
    common = common.reshape(bits, dims, bits, dims)
    total = np.zeros((dims, dims), object)
    for s in range(2 * bits - 1):
        share = sum(common[a, :, s - a, :] for a in range(max(0, s - bits + 1), min(s, bits - 1) + 1))
        total += share.astype(object) << s
    # (x + low) * (y + low) = x * y + low * (x + y) + low * low, summed over the rows
    sums, low = shifted.sum(axis=1).astype(object), low.astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _rows(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for start in range(0, len(batch), _BLOCK):
            x = _rows(batch["v"].slice(start, _BLOCK))
            total = total + block_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
    if not isinstance(total, int):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(
            [Decimal(int(t)) for t in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])


@dataclass
class Whitening:
    """What ``fit_whitening`` learned: row count, exact sums, eigenvalues and, as rows, components."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """The first ``components`` principal components of ``v``, arrays of whole numbers of one length.

    The covariance is exact up to one rounding of each entry. Components without variance,
    as when there are fewer rows than dimensions, are left out; no rows give none.
    """
    sent = vectors.select("v").mapInArrow(_products, "i int, j int, total decimal(38,0)")
    totals = {(r["i"], r["j"]): int(r["total"]) for r in sent.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    n = totals.get((0, 0), 0)
    dims = max((j for _, j in totals), default=0)
    sums = [totals[0, d] for d in range(1, dims + 1)]
    covariance = np.zeros((dims, dims))
    for (i, j), total in totals.items():
        if i:
            covariance[i - 1, j - 1] = covariance[j - 1, i - 1] = (n * total - sums[i - 1] * sums[j - 1]) / n**2
    variances, vectors_ = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-variances, kind="stable")[:components]
             if variances[i] > max(variances) * dims * np.finfo(float).eps]
    return Whitening(n, sums, variances[order], vectors_.T[order], variances[order] / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened``, one number for each component.

    ``whitened`` is the row less the mean, projected on the component and divided by its
    standard deviation. ``deviation`` is the exact sum over dimensions of ``(n * x - sum)`` squared;
    null where that does not fit 64 bits.
    """
    sums = np.array(fit.sums, object)
    scaled = fit.components.T / np.sqrt(fit.variances)
    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    def run(batch: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], kind)
        x = _rows(batch)
        # n * (x - middle) stays small where n * x may not; what is left over is below n.
        middle = np.array([s // fit.n for s in sums], np.int64)
        rest = np.array([s % fit.n for s in sums], np.int64)
        near = np.abs(x - middle).astype(float) * fit.n + rest
        fits = (near**2).sum(axis=1) < 2.0**62
        centred = np.where(fits[:, None], x - middle, 0) * fit.n - rest
        whitened = ((x - middle) - rest / fit.n) @ scaled
        return pa.StructArray.from_arrays([
            pa.array((centred**2).sum(axis=1), mask=~fits),
            pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * scaled.shape[1], pa.int32()), pa.array(whitened.ravel()))],
            fields=list(kind))
    result = F.arrow_udf(run, "deviation bigint, whitened array<double>")
    return vectors.withColumn("_result", result("v")).select(*vectors.columns, "_result.*")


def identity_error(whitened: DataFrame) -> float:
    """Largest entry by which the covariance of ``whitened``, measured over all rows, misses the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                z = _rows(batch["whitened"])
                i, j = np.triu_indices(z.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                                                  pa.array((z.T @ z)[i, j]), pa.array(np.full(len(i), len(z)))], ["i", "j", "total", "n"])
    sums = (whitened.select("whitened").mapInArrow(run, "i int, j int, total double, n bigint").groupBy("i", "j")
            .agg((F.sum("total") / F.sum("n")).alias("covariance")))
    worst = sums.agg(F.max(F.abs(F.col("covariance") - (F.col("i") == F.col("j")).cast("double")))).first()[0]
    return worst or 0.0
