"""Message-template settings: defaults for missing keys and checked updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.functions import sql as S
from arflow.schemas import ACTION_SETTINGS, KNOWN_SETTINGS, SYSTEM_USER, allowed_fields, default_setting
from arflow.sources.changes import SETTINGS_ENDPOINT, field_type, string_field, with_payload

# Brace tokens of a template: doubled braces, a field in braces, or a lone brace.
BRACE_TOKEN_PATTERN = r"\{\{|\}\}|\{[^{}]*\}|[{}]"


def seed_settings(settings: DataFrame) -> DataFrame:
    """Existing rows unchanged (``added`` false) plus defaults for absent known keys."""
    spark = settings.sparkSession
    defaults = spark.createDataFrame([(k, default_setting(k)) for k in KNOWN_SETTINGS],
                                     "key string, value string")
    missing = defaults.join(settings.select("key"), "key", "left_anti").withColumn("added", F.lit(True))
    return settings.select("key", "value", F.lit(False).alias("added")).unionByName(missing)


def template_is_valid(key: Column, value: Column) -> Column:
    """Only the key's own fields, no format spec or conversion, no lone brace."""
    tokens = F.regexp_extract_all(value, F.lit(BRACE_TOKEN_PATTERN), 0)

    def ok_for(fields: list[str]) -> Column:
        allowed = ["{{", "}}"] + ["{" + f + "}" for f in fields]
        return F.forall(tokens, lambda t: t.isin(allowed))

    return (F.when(key.startswith("msg_"), ok_for(allowed_fields("msg_x")))
            .when(key.startswith("crm_msg_"), ok_for(allowed_fields("crm_msg_x")))
            .otherwise(ok_for([])))


def settings_updates(requests: DataFrame) -> DataFrame:
    """One row per (seq, known key) a settings form carries, with validity."""
    forms = with_payload(requests.where(F.col("endpoint") == SETTINGS_ENDPOINT)).where("_is_object")
    v = F.col("_v")
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), string_field(v, k).alias("value"),
                               field_type(v, k).alias("type")) for k in KNOWN_SETTINGS])
    exploded = forms.select("seq", "received_at", "username", F.explode(pairs).alias("p")).select(
        "seq", "received_at", "username", "p.key", "p.value", "p.type")
    present = exploded.where(F.col("value").isNotNull())
    return present.withColumn("valid", template_is_valid(F.col("key"), F.col("value")))


def merge_settings(settings: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current settings after the accepted updates; rejects; one audit row per applied form."""
    updates = settings_updates(requests)
    accepted = updates.where("valid")
    latest = accepted.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("w"))
    merged = (settings.join(latest, "key", "full_outer")
              .select("key", F.when(F.col("w").isNotNull(), F.col("w.value")).otherwise(F.col("value"))
                      .alias("value")))
    rejects = updates.where(~F.col("valid")).select(
        "seq", "key", F.lit("template uses an unknown field or a bad brace").alias("reason"))
    audit = (accepted.groupBy("seq", "received_at", "username")
             .agg(F.array_join(F.array_sort(F.collect_list("key")), ", ").alias("keys"))
             .select("seq", F.col("received_at").alias("timestamp"),
                     F.lit(ACTION_SETTINGS).alias("action_type"),
                     F.concat(F.lit("Modelos de mensagem atualizados: "), F.col("keys")).alias("details"),
                     F.lit(None).cast("string").alias("client_phone"),
                     F.lit(None).cast("string").alias("client_name"),
                     F.coalesce("username", F.lit(SYSTEM_USER)).alias("username")))
    return merged, rejects, audit


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for tests.

SEED_SETTINGS_SQL = f"""
SELECT key, value, false AS added FROM settings
UNION ALL
SELECT d.key, d.value, true FROM (VALUES {", ".join(f"({S.sql_str(k)}, {S.sql_str(default_setting(k))})" for k in KNOWN_SETTINGS)}) d(key, value)
WHERE d.key NOT IN (SELECT key FROM settings)
"""


def _pair_sql(key: str) -> str:
    value = f"json_extract_string(payload, '$.\"{key}\"')"
    allowed = "[" + ", ".join(S.sql_str(a) for a in ["{{", "}}"] + ["{" + f + "}" for f in allowed_fields(key)]) + "]"
    tokens = f"regexp_extract_all({value}, {S.sql_str(BRACE_TOKEN_PATTERN)}, 0)"
    valid = f"coalesce(list_bool_and(list_transform({tokens}, lambda t: list_contains({allowed}, t))), true)"
    return (f"SELECT seq, '{key}' AS key, {value} AS v0, {valid} AS valid_flag FROM f "
            f"WHERE json_type(payload, '$.\"{key}\"') = 'VARCHAR'")


_PAIRS = " UNION ALL ".join(_pair_sql(k) for k in KNOWN_SETTINGS)

MERGE_SETTINGS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (seq) * FROM change_requests WHERE endpoint = '/configuracoes'
           AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
p AS ({_PAIRS}),
w AS (SELECT key, arg_max(v0, seq) AS nv FROM p WHERE valid_flag GROUP BY key)
SELECT key, CASE WHEN w.key IS NOT NULL THEN w.nv ELSE s.value END AS value
FROM settings s FULL OUTER JOIN w USING (key)
"""
