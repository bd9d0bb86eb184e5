"""Streaming job: seller scores of the month, kept current as audit rows arrive.

A streaming aggregation (one row per seller, so its state stays small) in
complete mode; each micro-batch writes the whole score table to a folder
named by its batch id, and the checkpoint makes a restart resume without
losing or double-counting rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arflow.operators import activity as A
from arflow.schemas import ACTION_LOGS_SCHEMA
from arflow.streaming.changes import _version_path, read_latest, stream_source


def start_score_stream(spark: SparkSession, source: str, state_root: str, as_of: dt.date,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(ACTION_LOGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    logs = reader.parquet(stream_source(spark, source))
    scores = A.monthly_scores(A.sales_interactions(logs, as_of))
    out = f"{state_root.rstrip('/')}/scores"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_version_path(out, batch_id))

    return (scores.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
            .trigger(availableNow=True).start())


def current_scores(spark: SparkSession, state_root: str) -> DataFrame | None:
    return read_latest(spark, f"{state_root.rstrip('/')}/scores")
