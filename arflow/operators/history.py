"""What happened over time: moves through the sales funnel and the audit log by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arflow.operators.common import global_position
from arflow.operators.merge import validate_funnel_changes
from arflow.sources.tables import written

#: Sequence numbers are unique, so a block of them holds at most so many rows of one phone.
SEQ_BLOCK = 1_000_000


def with_previous(rows: DataFrame, value: str, name: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Add ``name``: ``value`` of the row before, of the same ``telefone`` in order of ``seq``.

    Rows are ordered within blocks of sequence numbers, and each block starts from
    the last value of the phone's block before, so no phone gathers in one task.
    """
    blocks = rows.withColumn("__block", F.floor(F.col("seq") / block))
    last = blocks.groupBy("telefone", "__block").agg(F.max(F.struct("seq", value))[value].alias("__last"))
    by_block = Window.partitionBy("telefone").orderBy("__block")
    carried = last.select("telefone", "__block", F.lag("__last").over(by_block).alias("__carried"))
    in_block = F.lag(value).over(Window.partitionBy("telefone", "__block").orderBy("seq"))
    return (blocks.withColumn(name, in_block).join(carried, ["telefone", "__block"], "left")
            .withColumn(name, F.coalesce(name, "__carried")).drop("__block", "__carried"))


def funnel_transitions(funnel_changes: DataFrame, crm_data: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Moves between each pair of funnel statuses, who made them and how long they took.

    ``crm_data`` is the state before the changes. A change to the status that a
    phone has already is no move. ``days`` sums the days since the phone's move
    before, over the ``timed_moves`` that have one.
    """
    changes = validate_funnel_changes(funnel_changes).where("accepted AND status_crm IS NOT NULL").select(
        "telefone", "seq", F.to_date("ts").alias("day"), F.col("status_crm").alias("to_status"))
    before = crm_data.select("telefone", F.col("status_crm").alias("__saved"))
    moves = written(
        with_previous(changes, "to_status", "from_status", block).join(before, "telefone", "left")
        .withColumn("from_status", F.coalesce("from_status", "__saved", F.lit("")))
        .where("from_status <> to_status").drop("__saved"), "funnel-moves")
    gap = F.datediff("day", "day_before")
    return with_previous(moves, "day", "day_before", block).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("telefone").alias("contacts"),
        F.count("day_before").alias("timed_moves"), F.coalesce(F.sum(gap), F.lit(0)).alias("days"))


def write_log_by_day(logs: DataFrame, path: str) -> DataFrame:
    """Write the audit log to ``path`` by day, ids renumbered from 1 in order of time, and read it back.

    Rows of equal time keep the order of their old ids. Raises ``ValueError`` if
    the written ids have a gap or a repeat.
    """
    numbered = global_position(logs.withColumnRenamed("id", "old_id"), [F.col("timestamp"), F.col("old_id")], "id")
    numbered.withColumn("day", F.to_date("timestamp")).write.partitionBy("day").parquet(path)
    return checked_log(logs.sparkSession, path)


def checked_log(spark: SparkSession, path: str) -> DataFrame:
    """The log by day in ``path``, if its ids run from 1 without gap or repeat."""
    log = spark.read.parquet(path)
    found = log.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids"),
                    F.min("id").alias("low"), F.max("id").alias("high")).first()
    if found["n"] and (found["ids"], found["low"], found["high"]) != (found["n"], 1, found["n"]):
        raise ValueError(f"audit log ids have gaps or repeats: {found['n']} rows, {found['ids']} ids "
                         f"from {found['low']} to {found['high']} in {path}")
    return log.select(F.col("day").cast("date").alias("day"), "id", "old_id", "timestamp", "action_type", "details",
                      "client_phone", "client_name", "username")
