"""Which requests have been applied, as ranges of their numbers.

Requests are numbered nearly without gaps, so those applied are kept as ``first`` and ``last`` of
each unbroken range: a few bytes for every ``BLOCK`` numbers instead of one entry per request. Ranges end
at the borders of blocks. Blocks are thus worked on apart, and one holds at most ``BLOCK`` / 2 ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def _block(seq: str | Column) -> Column:
    return F.floor((F.col(seq) if isinstance(seq, str) else seq) / F.lit(BLOCK))


def with_applied(applied: DataFrame | None, requests: DataFrame) -> DataFrame:
    """``applied`` (``source``, ``block``, ``first``, ``last``) with the requests (``source``, ``seq``) put in.

    Requests that are there already, or more than once, change nothing.
    """
    spans = requests.select("source", _block("seq").alias("block"), F.col("seq").alias("first"), F.col("seq").alias("last"))
    if applied is not None:
        spans = spans.unionByName(applied)
    order = Window.partitionBy("source", "block").orderBy("first")
    # A span starts a new range if it lies beyond the number after all that came before.
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_new", (reach.isNull() | (F.col("first") > reach + 1)).cast("int"))
    ranges = starts.withColumn("_range", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (ranges.groupBy("source", "block", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_range"))


def not_applied(requests: DataFrame, applied: DataFrame) -> DataFrame:
    """Rows of ``requests`` whose ``seq`` lies in no range of ``applied``."""
    ranges = applied.select("block", "first", "last")
    inside = (_block(requests["seq"]) == ranges["block"]) & requests["seq"].between(ranges["first"], ranges["last"])
    return requests.join(ranges, inside, "left_anti")
