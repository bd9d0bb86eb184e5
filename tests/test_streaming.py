"""Streams against the batch jobs: split input, a stop and a restart, late and repeated rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from arflow.operators import activity as A
from arflow.streaming import scores as SS
from oracle import _norm


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_score_stream_restart_equals_batch(spark, sf001):
    logs = spark.read.parquet(os.path.join(sf001, "action_logs.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    as_of = dt.date(2024, 1, 20)
    logs.where(F.col("id") % 3 == 0).repartition(2).write.mode("append").parquet(landing)
    SS.start_score_stream(spark, landing, state, as_of, max_files_per_trigger=1).awaitTermination()
    logs.where(F.col("id") % 3 != 0).repartition(2).write.mode("append").parquet(landing)
    SS.start_score_stream(spark, landing, state, as_of, max_files_per_trigger=1).awaitTermination()
    expected = A.monthly_scores(A.sales_interactions(logs, as_of))
    assert _rows(SS.current_scores(spark, state)) == _rows(expected)
