"""Small building blocks shared by several operator modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arflow.sources.tables import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    The frame is range-sorted and checkpointed (so every later read sees the
    same partitions), each partition's row count is summed into an offset over
    a table with one row per partition, and each row adds its index within
    the partition. ``order`` must be a total order for the numbering to be
    deterministic.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mid", F.monotonically_increasing_id()))
    sorted_df = cut_lineage(sorted_df)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running total is cheap whatever the data size.
    offsets = counts.select(
        "__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    local = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (sorted_df.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + local + 1).cast("bigint"))
            .drop("__pid", "__mid", "__off"))
