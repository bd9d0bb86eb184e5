"""Team activity from the audit log: seller scores, rankings, daily series, views.

Time predicates are half-open timestamp ranges on the raw column, so Parquet
row-group statistics (and a ``day`` partition column, when the log is written
partitioned) prune the scan. Counting is a partial-then-final aggregate; the
only windows run over one row per seller or over at most 100 rows per role.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arflow.operators.common import global_position
from arflow.schemas import ACTION_CRM_MESSAGE, ACTION_CRM_NOTE, ACTION_MESSAGE, ACTION_SYSTEM, SYSTEM_USER

ROLES = ["venda", "cobranca", "admin"]
SALES_ACTIONS = [ACTION_CRM_MESSAGE, ACTION_CRM_NOTE]


def month_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(as_of.year, as_of.month, 1)
    end = dt.datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1)
    return start, end


def day_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(as_of.year, as_of.month, as_of.day)
    return start, start + dt.timedelta(days=1)


def _in_range(col: str, bounds: tuple[dt.datetime, dt.datetime]) -> F.Column:
    lo, hi = bounds
    return (F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(col) < F.lit(hi).cast("timestamp_ntz"))


def sales_interactions(logs: DataFrame, as_of: dt.date) -> DataFrame:
    """CRM sends and CRM notes of the calendar month of ``as_of`` by a real user."""
    return (logs
            .where(F.col("action_type").isin(SALES_ACTIONS) & _in_range("timestamp", month_bounds(as_of))
                   & F.col("username").isNotNull() & (F.col("username") != SYSTEM_USER))
            .select("id", "timestamp", "username", "action_type"))


def monthly_scores(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("username").agg(F.count(F.lit(1)).alias("score"))


def leaderboard(scores: DataFrame) -> DataFrame:
    """Distinct positions by score descending, then username.

    The input has one row per seller, so the single ordered window sees only
    as many rows as there are staff members, whatever the size of the log.
    """
    order = Window.orderBy(F.desc("score"), F.asc("username"))
    return scores.withColumn("posicao", F.row_number().over(order).cast("int"))


def podium(board: DataFrame, k: int = 3) -> DataFrame:
    return board.where(F.col("posicao") <= k).select("posicao", "username", "score")


def daily_interactions(interactions: DataFrame) -> DataFrame:
    return (interactions.groupBy(F.to_date("timestamp").alias("dia"), "username")
            .agg(F.count(F.lit(1)).alias("interacoes")))


def activity_series(daily: DataFrame) -> DataFrame:
    """Zero-filled (user, active day) grid.

    ``daily`` has one row per seller and active day of a month, however long the
    log is, so one window over all of it can tell every row the active days. That
    way the log is read once.
    """
    days = F.collect_set("dia").over(Window.partitionBy())
    counts = F.map_from_entries(F.collect_list(F.struct("dia", "interacoes")))
    grid = (daily.withColumn("days", days).groupBy("username")
            .agg(F.any_value("days").alias("days"), counts.alias("counts"))
            .select("username", "counts", F.explode("days").alias("dia")))
    return grid.select("username", "dia", F.date_format("dia", "dd/MM").alias("label"),
                       F.coalesce(F.try_element_at("counts", "dia"), F.lit(0)).cast("bigint").alias("interacoes"))


def seller_dashboard(series: DataFrame) -> DataFrame:
    """Ranking plus each seller's series over the active days, as arrays."""
    per_user = (series.groupBy("username")
                .agg(F.sum("interacoes").alias("score"),
                     F.array_sort(F.collect_list(F.struct("dia", "label", "interacoes"))).alias("s")))
    return leaderboard(per_user).select("username", "score", "posicao", F.col("s.label").alias("dias"),
                                        F.col("s.interacoes").alias("serie"))


def starts_with_crm(col: str = "action_type") -> F.Column:
    """``CRM`` prefix ignoring ASCII case."""
    return F.upper(F.substring(F.col(col), 1, 3)) == "CRM"


def user_actions_today(logs: DataFrame, as_of: dt.date) -> DataFrame:
    return (logs.where(_in_range("timestamp", day_bounds(as_of)) & starts_with_crm()
                       & F.col("username").isNotNull())
            .groupBy("username").agg(F.count(F.lit(1)).alias("actions")))


def message_counts(logs: DataFrame, as_of: dt.date) -> DataFrame:
    """WhatsApp collection messages today and ever, in one pruned scan."""
    sends = logs.where(F.col("action_type") == ACTION_MESSAGE)
    return sends.agg(F.count_if(_in_range("timestamp", day_bounds(as_of))).alias("envios_hoje"),
                     F.count(F.lit(1)).alias("total_envios"))


def role_filter(role: str) -> F.Column:
    """Rows a role may see: sellers the CRM rows, collectors the rest, admins all."""
    if role == "venda":
        return starts_with_crm()
    if role == "cobranca":
        return ~starts_with_crm()
    if role == "admin":
        return F.lit(True)
    raise ValueError(f"role {role!r} may not read the audit log")


def logs_for_roles(logs: DataFrame, roles: list[str] = ROLES) -> DataFrame:
    """Every log row once for each role that may see it, from one scan."""
    seen_by = F.array_compact(F.array(*[F.when(role_filter(role), F.lit(role)) for role in roles]))
    return logs.withColumn("role", F.explode(seen_by))


def recent_logs(logs: DataFrame, roles: list[str] = ROLES, n: int = 100) -> DataFrame:
    """The ``n`` highest ids each role may see, with display defaults.

    Spark applies the limit on ``position`` before the shuffle too, so each
    task sends at most ``n`` rows per role.
    """
    position = F.row_number().over(Window.partitionBy("role").orderBy(F.desc("id"))).cast("int")
    return logs_for_roles(logs, roles).withColumn("position", position).where(F.col("position") <= n).select(
        "role", "id", "position", "timestamp", "action_type", "details",
        F.when(F.col("client_phone").isNull() | (F.col("client_phone") == ""), F.lit("-"))
        .otherwise(F.col("client_phone")).alias("client_phone"),
        "client_name",
        F.when(F.col("username").isNull() | (F.col("username") == ""), F.lit(SYSTEM_USER))
        .otherwise(F.col("username")).alias("username"))


def audit_text_lines(logs: DataFrame) -> DataFrame:
    """``[dd/MM/yyyy HH:mm:ss] [user] type - details (Cliente: name)`` per row."""
    name = F.when(F.col("client_name").isNull() | (F.col("client_name") == ""), F.lit("N/A")) \
        .otherwise(F.col("client_name"))
    line = F.concat(F.lit("["), F.date_format("timestamp", "dd/MM/yyyy HH:mm:ss"), F.lit("] ["),
                    F.coalesce("username", F.lit(SYSTEM_USER)), F.lit("] "), F.col("action_type"),
                    F.lit(" - "), F.coalesce("details", F.lit("")), F.lit(" (Cliente: "), name,
                    F.lit(")"))
    return logs.select("id", line.alias("line"))


def write_audit_text(lines: DataFrame, path: str) -> None:
    """Write the lines as text files, globally ordered by id across the files."""
    lines.orderBy("id").select("line").write.mode("errorifexists").text(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for tests.

_MONTH = "timestamp >= TIMESTAMP '2024-01-01 00:00:00' AND timestamp < TIMESTAMP '2024-02-01 00:00:00'"
_TODAY = "timestamp >= TIMESTAMP '2024-01-20 00:00:00' AND timestamp < TIMESTAMP '2024-01-21 00:00:00'"

SALES_INTERACTIONS_SQL = f"""
SELECT id, timestamp, username, action_type FROM action_logs
WHERE action_type IN ('CRM WHATSAPP', 'OBSERVACAO SALVA (CRM)') AND {_MONTH}
  AND username IS NOT NULL AND username <> 'Sistema'
"""

MONTHLY_SCORES_SQL = f"""
SELECT username, CAST(count(*) AS BIGINT) AS score FROM ({SALES_INTERACTIONS_SQL}) GROUP BY username
"""

LEADERBOARD_SQL = f"""
SELECT username, score, CAST(row_number() OVER (ORDER BY score DESC, username COLLATE "C") AS INTEGER) AS posicao
FROM ({MONTHLY_SCORES_SQL})
"""

PODIUM_SQL = f"SELECT posicao, username, score FROM ({LEADERBOARD_SQL}) WHERE posicao <= 3"

DAILY_INTERACTIONS_SQL = f"""
SELECT CAST(timestamp AS DATE) AS dia, username, CAST(count(*) AS BIGINT) AS interacoes
FROM ({SALES_INTERACTIONS_SQL}) GROUP BY ALL
"""

ACTIVITY_SERIES_SQL = f"""
WITH d AS ({DAILY_INTERACTIONS_SQL})
SELECT u.username, t.dia, strftime(t.dia, '%d/%m') AS label, CAST(coalesce(d.interacoes, 0) AS BIGINT) AS interacoes
FROM (SELECT DISTINCT username FROM d) u CROSS JOIN (SELECT DISTINCT dia FROM d) t
LEFT JOIN d ON d.username = u.username AND d.dia = t.dia
"""

SELLER_DASHBOARD_SQL = f"""
WITH s AS ({ACTIVITY_SERIES_SQL})
SELECT b.username, b.score, b.posicao,
  list(s.label ORDER BY s.dia) AS dias, list(s.interacoes ORDER BY s.dia) AS serie
FROM ({LEADERBOARD_SQL}) b JOIN s USING (username) GROUP BY b.username, b.score, b.posicao
"""

USER_ACTIONS_TODAY_SQL = f"""
SELECT username, CAST(count(*) AS BIGINT) AS actions FROM action_logs
WHERE {_TODAY} AND upper(substr(action_type, 1, 3)) = 'CRM' AND username IS NOT NULL
GROUP BY username
"""

MESSAGE_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {_TODAY}) AS BIGINT) AS envios_hoje, CAST(count(*) AS BIGINT) AS total_envios
FROM action_logs WHERE action_type = 'MENSAGEM WHATSAPP'
"""

_ROLE_SQL = """
SELECT r.role, l.* FROM action_logs l JOIN (VALUES ('venda'), ('cobranca'), ('admin')) r(role)
ON (r.role = 'admin' OR (r.role = 'venda') = (upper(substr(l.action_type, 1, 3)) = 'CRM'))
"""

LOGS_FOR_ROLE_SQL = f"SELECT role, id FROM ({_ROLE_SQL})"

RECENT_LOGS_SQL = f"""
SELECT role, id, position, timestamp, action_type, details,
  CASE WHEN client_phone IS NULL OR client_phone = '' THEN '-' ELSE client_phone END AS client_phone,
  client_name, CASE WHEN username IS NULL OR username = '' THEN 'Sistema' ELSE username END AS username
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY id DESC) AS INTEGER) AS position FROM ({_ROLE_SQL}))
WHERE position <= 100
"""

EXPORT_AUDIT_TEXT_SQL = """
SELECT id, '[' || strftime(timestamp, '%d/%m/%Y %H:%M:%S') || '] [' || coalesce(username, 'Sistema') || '] '
  || action_type || ' - ' || coalesce(details, '') || ' (Cliente: '
  || CASE WHEN client_name IS NULL OR client_name = '' THEN 'N/A' ELSE client_name END || ')' AS line
FROM action_logs
"""


def numbered_events(events: DataFrame) -> tuple[DataFrame, int]:
    """Audit rows with ``id`` 1, 2, ... in (timestamp, seq) order, and how many there are.

    Numbering uses ``global_position`` (range sort plus per-partition
    offsets), so no single task sees every new row.
    """
    if "client_name" not in events.columns:
        events = events.withColumn("client_name", F.lit(None).cast("string"))
    order = [F.asc("timestamp"), F.asc("seq")] if "seq" in events.columns else [F.asc("timestamp")]
    numbered = global_position(events, order, "id").select(
        "id", "timestamp", "action_type", "details", "client_phone", "client_name", "username")
    return numbered, numbered.count()


def system_event(spark: SparkSession, details: str, at: dt.datetime) -> DataFrame:
    """One audit row that no user caused."""
    return spark.createDataFrame([(at, ACTION_SYSTEM, details, None, None, SYSTEM_USER)],
                                 "timestamp timestamp_ntz, action_type string, details string, client_phone string, "
                                 "client_name string, username string")
