"""Table upkeep: constraint audits and point-in-time snapshots of state tables."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_TABLES = ["client_data", "crm_data", "action_logs", "customers", "settings"]

# Declared rules of the state tables: (table, kind, columns).
CONSTRAINTS = [
    ("client_data", "unique", ["id"]),
    ("client_data", "not_null", ["telefone"]),
    ("client_data", "not_null", ["data_vencimento"]),
    ("client_data", "unique", ["telefone", "data_vencimento"]),
    ("crm_data", "not_null", ["telefone"]),
    ("crm_data", "unique", ["telefone"]),
    ("action_logs", "unique", ["id"]),
    ("action_logs", "not_null", ["timestamp"]),
    ("action_logs", "not_null", ["action_type"]),
    ("customers", "unique", ["id"]),
    ("customers", "not_null", ["nome_completo"]),
    ("customers", "not_null", ["whatsapp"]),
    ("customers", "unique", ["cpf"]),
    ("settings", "unique", ["key"]),
]


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each NOT NULL and UNIQUE rule; one aggregate pass per table.

    For a unique rule the count is rows beyond the first per value, ignoring
    rows with a NULL in the rule's columns: non-NULL rows minus distinct values.
    """
    parts = []
    for name, df in tables.items():
        rules = [(kind, cols) for t, kind, cols in CONSTRAINTS if t == name]
        aggs = []
        for i, (kind, cols) in enumerate(rules):
            if kind == "not_null":
                aggs.append(F.count_if(F.col(cols[0]).isNull()).alias(f"r{i}"))
            else:
                present = F.lit(True)
                for c in cols:
                    present = present & F.col(c).isNotNull()
                aggs.append((F.count_if(present) - F.count_distinct(*[F.col(c) for c in cols])).alias(f"r{i}"))
        counts = df.agg(*aggs)
        stacked = F.array(*[F.struct(F.lit(f"{kind}:{','.join(cols)}").alias("rule"),
                                     F.col(f"r{i}").cast("bigint").alias("violations"))
                            for i, (kind, cols) in enumerate(rules)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.explode(stacked).alias("x"))
                     .select("table_name", "x.rule", "x.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contents(tables: dict[str, DataFrame]) -> DataFrame:
    """What each table holds: ``table_name``, ``columns`` with their types, ``rows`` and a ``digest`` of all rows.

    Two tables of equal columns have equal digests if they hold the same rows, each as often, in any order.
    NULL and '' differ. Every row gives two 64-bit hashes, which are added up.
    """
    parts = []
    for name, df in tables.items():
        # Spark's hash passes over NULLs, so whether a value is one is hashed beside it.
        values = [x for c in df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
        sums = [F.sum(F.xxhash64(F.lit(n), *values).cast("decimal(38,0)")) for n in (1, 2)]
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *sums).alias("digest")).select(
            F.lit(name).alias("table_name"), F.lit(df.schema.simpleString()).alias("columns"), "rows", "digest"))
    return reduce(DataFrame.unionByName, parts)


def snapshot_tables(tables: dict[str, DataFrame], target: str) -> tuple[str, DataFrame]:
    """Write every table, and its ``contents``, under a new stamped folder below ``target``; never overwrite.

    Returns the snapshot folder and, per table, the row count of the copy as
    read back, so a partial copy cannot go unnoticed.
    """
    spark = next(iter(tables.values())).sparkSession
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    folder = f"{target.rstrip('/')}/snapshot-{stamp}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    contents(tables).write.parquet(f"{folder}/contents.parquet")
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in restore_tables(spark, folder, list(tables)).items()]
    return folder, reduce(DataFrame.unionByName, counts)


def restore_tables(spark: SparkSession, folder: str, names: list[str] = STATE_TABLES) -> dict[str, DataFrame]:
    """Read a snapshot back, table by table, unchanged."""
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in names}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for tests.

def _rule_sql(table: str, kind: str, cols: list[str]) -> str:
    rule = f"{kind}:{','.join(cols)}"
    if kind == "not_null":
        expr = f"count(*) FILTER (WHERE {cols[0]} IS NULL)"
    else:
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        expr = f"count(*) FILTER (WHERE {nn}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {table} WHERE {nn}))"
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({expr} AS BIGINT) AS violations FROM {table}"


AUDIT_CONSTRAINTS_SQL = " UNION ALL ".join(_rule_sql(t, k, c) for t, k, c in CONSTRAINTS)

SNAPSHOT_STATE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in STATE_TABLES)
