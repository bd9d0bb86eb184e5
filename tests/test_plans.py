"""Plan checks: pushed-down filters, pruned columns, no Python in the hot paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arflow.operators.receivables import attach_collection_state
from arflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_worklist_stays_in_the_jvm(spark, sf001):
    plan = _plan(jobs.collections_worklist(spark, sf001))
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_month_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.monthly_scores(spark, sf001))
    assert "PushedFilters" in plan and "timestamp" in plan.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.message_counts(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "details" not in read_schema and "client_name" not in read_schema


def test_recent_logs_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(jobs.recent_logs(spark, sf001)).split("Exchange")[-1]


@pytest.mark.parametrize("job", [jobs.logs_for_role, jobs.recent_logs, jobs.activity_series, jobs.seller_dashboard])
def test_the_log_is_read_once(spark, sf001, job):
    assert _plan(job(spark, sf001)).count("FileScan parquet") == 1


def test_a_hot_phone_is_split(spark):
    # Made-up invoices: one phone on a third of all rows.
    invoices = spark.range(0, 300_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.lit("0")).otherwise(F.col("id").cast("string")).alias("telefone"),
        F.lit("01/01/2024").alias("vencimento"), F.sha2(F.col("id").cast("string"), 512).alias("mensagem"))
    state = spark.range(50_000).select("id", F.col("id").cast("string").alias("telefone"),
                                       F.lit("01/01/2024").alias("data_vencimento"), F.lit("a").alias("observacao"),
                                       F.lit(True).alias("is_sent"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        joined = attach_collection_state(invoices, state)
        assert len(joined.collect()) == 300_000
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
