"""Keyed merges of change requests into state tables, and their audit rows.

A state row is updated by many requests in ``seq`` order. Because every
request overwrites whole fields, replaying requests one at a time gives the
same result as taking, per key and per field, the value of the highest
``seq`` that set that field. That is a struct ``max`` per key, which Spark
combines map-side, followed by one full outer join with the current state:
no per-key ordering, no replay loop, and a hot key costs one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.schemas import (ACTION_CRM_MESSAGE, ACTION_CRM_NOTE, ACTION_MESSAGE, ACTION_NOTE,
                            SYSTEM_USER)

INVOICE_KEYS = ["telefone", "data_vencimento"]
FUNNEL_KEYS = ["telefone"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def validate_invoice_changes(changes: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason``: a phone, then a due date, are required."""
    reason = (F.when(_blank("telefone"), F.lit("telefone"))
              .when(_blank("data_vencimento"), F.lit("data_vencimento")))
    return changes.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def validate_funnel_changes(changes: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason``: a phone is required."""
    reason = F.when(_blank("telefone"), F.lit("telefone"))
    return changes.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def valid_changes(invoice_changes: DataFrame, funnel_changes: DataFrame) -> DataFrame:
    inv = validate_invoice_changes(invoice_changes).select(
        F.lit("invoice").alias("source"), "seq", "accepted", "reason")
    fun = validate_funnel_changes(funnel_changes).select(
        F.lit("funnel").alias("source"), "seq", "accepted", "reason")
    return inv.unionByName(fun)


def winning_values(changes: DataFrame, keys: list[str], fields: list[str],
                   ts_col: str = "ts") -> DataFrame:
    """Per key: the winning (highest ``seq``) value of each field, as structs.

    ``__w_<field>`` is ``(s, v)`` of the highest-seq change that set the field,
    ``__w_ts`` the ``(seq, ts)`` of the latest change touching any field and
    ``__first_seq`` the lowest touching seq, which gives a new key its id. Winner tables of two change sets
    combine with the same ``max`` / ``min``, which is what lets a stream keep
    them as its state.
    """
    touched = F.lit(False)
    for f in fields:
        touched = touched | F.col(f).isNotNull()
    touching = changes.where(touched)
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("seq").alias("s"), F.col(f).alias("v"))))
            .alias(f"__w_{f}") for f in fields]
    aggs += [F.max(F.struct(F.col("seq").alias("s"), F.col(ts_col).alias("v"))).alias("__w_ts"),
             F.min("seq").alias("__first_seq")]
    return touching.groupBy(*keys).agg(*aggs)


def new_id(highest: Column, seq: Column) -> Column:
    """An id above ``highest`` that depends on nothing but the unique ``seq``, negative ones included."""
    return highest + 1 + F.when(seq < 0, -2 * seq - 1).otherwise(2 * seq)


def seq_of_id(highest: int, record_id: str) -> Column:
    """The ``seq`` that ``new_id`` made an id of."""
    n = F.col(record_id) - F.lit(highest) - 1
    return F.when(n % 2 == 0, F.floor(n / 2)).otherwise(-F.floor((n + 1) / 2)).cast("bigint")


def _of_earlier(a: DataFrame, b: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """Both tables stacked, and the aggregate that takes ``name`` from ``a`` where it has the key."""
    ranked = [df.withColumn(name, F.struct(F.lit(n).alias("rank"), F.col(name).alias("v")))
              for n, df in enumerate((a, b))]
    return ranked[0].unionByName(ranked[1]), F.min(name)["v"].alias(name)


def combine_winners(a: DataFrame, b: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Winners of the union of two change sets, from their two winner tables.

    A key that ``a`` has keeps the ``__first_seq`` it has there, so that the id
    made of it stays when ``b`` brings a change of a lower ``seq``.
    """
    both, first_seq = _of_earlier(a, b, "__first_seq")
    aggs = [F.max(f"__w_{f}").alias(f"__w_{f}") for f in fields]
    aggs += [F.max("__w_ts").alias("__w_ts"), first_seq]
    return both.groupBy(*keys).agg(*aggs)


def apply_winners(state: DataFrame, win: DataFrame, keys: list[str], fields: list[str],
                  defaults: dict[str, Column], id_col: str | None = None) -> DataFrame:
    """The state after the changes summarised by ``win`` (see ``winning_values``).

    Touched rows get ``last_updated`` = the ``ts`` of their latest touching
    change; new keys start from ``defaults`` and, when ``id_col`` is given,
    get ids above the current maximum by their first ``seq``, so they are unique
    without numbering rows in one task and stay as later changes arrive.
    """
    # Repeated keys in the stored state collapse to the row with the highest id
    # (or any one row when the table has no id), so the result has one row per key.
    others = [c for c in state.columns if c not in keys]
    order = id_col if id_col else others[0]
    state = (state.groupBy(*keys)
             .agg(F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in others])).alias("__r"))
             .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others]))
    joined = state.withColumn("__exists", F.lit(True)).join(win, keys, "full_outer")
    exists = F.col("__exists").isNotNull()
    out = []
    for c in state.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in fields:
            base = F.when(exists, F.col(c)).otherwise(defaults.get(c, F.lit(None)))
            out.append(F.when(F.col(f"__w_{c}").isNotNull(), F.col(f"__w_{c}.v")).otherwise(base).alias(c))
        elif c == "last_updated":
            out.append(F.coalesce(F.col("__w_ts.v"), F.col(c)).alias(c))
        elif c == id_col:
            max_id = state.select(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar()
            out.append(F.when(exists, F.col(c)).otherwise(new_id(max_id, F.col("__first_seq"))).alias(c))
        else:
            out.append(F.when(exists, F.col(c)).otherwise(defaults.get(c, F.lit(None))).alias(c))
    return joined.select(*out)


def merge_changes(state: DataFrame, changes: DataFrame, keys: list[str], fields: list[str],
                  defaults: dict[str, Column], id_col: str | None = None) -> DataFrame:
    """Upsert ``fields`` of ``state`` from ``changes``; highest ``seq`` wins per field."""
    return apply_winners(state, winning_values(changes, keys, fields), keys, fields, defaults, id_col)


def invoice_defaults() -> dict[str, Column]:
    return {"observacao": F.lit(""), "is_sent": F.lit(False)}


def funnel_defaults() -> dict[str, Column]:
    return {"observacao": F.lit(""), "status_crm": F.lit("")}


def merge_invoice_state(client_data: DataFrame, changes: DataFrame,
                        fields: tuple[str, ...] = ("is_sent", "observacao")) -> DataFrame:
    accepted = validate_invoice_changes(changes).where("accepted")
    merged = merge_changes(client_data, accepted, INVOICE_KEYS, list(fields), invoice_defaults(),
                           id_col="id")
    return merged.select("telefone", "data_vencimento", "id", "observacao", "is_sent", "last_updated")


def merge_funnel_state(crm_data: DataFrame, changes: DataFrame,
                       fields: tuple[str, ...] = ("status_crm", "observacao")) -> DataFrame:
    accepted = validate_funnel_changes(changes).where("accepted")
    merged = merge_changes(crm_data, accepted, FUNNEL_KEYS, list(fields), funnel_defaults())
    return merged.select("telefone", "status_crm", "observacao", "last_updated")


def audit_events(invoice_changes: DataFrame | None, funnel_changes: DataFrame | None) -> DataFrame:
    """One audit row per field an accepted change sets."""
    parts = []
    user = F.coalesce(F.col("username"), F.lit(SYSTEM_USER))
    if invoice_changes is not None:
        inv = validate_invoice_changes(invoice_changes).where("accepted")
        sent_text = F.when(F.col("is_sent"), F.lit("Enviado")).otherwise(F.lit("Desmarcado"))
        parts.append(inv.where(F.col("is_sent").isNotNull()).select(
            F.lit("invoice").alias("source"), "seq", F.lit(ACTION_MESSAGE).alias("action_type"),
            F.col("ts").alias("timestamp"),
            F.concat(F.lit("Status alterado para: "), sent_text, F.lit(" referente ao vcto "),
                     F.col("data_vencimento")).alias("details"),
            F.col("telefone").alias("client_phone"), user.alias("username")))
        parts.append(inv.where(F.col("observacao").isNotNull()).select(
            F.lit("invoice").alias("source"), "seq", F.lit(ACTION_NOTE).alias("action_type"),
            F.col("ts").alias("timestamp"),
            F.concat(F.lit("Nova observação registrada para o vcto "), F.col("data_vencimento"))
            .alias("details"),
            F.col("telefone").alias("client_phone"), user.alias("username")))
    if funnel_changes is not None:
        fun = validate_funnel_changes(funnel_changes).where("accepted")
        parts.append(fun.where(F.col("status_crm").isNotNull()).select(
            F.lit("funnel").alias("source"), "seq", F.lit(ACTION_CRM_MESSAGE).alias("action_type"),
            F.col("ts").alias("timestamp"),
            F.concat(F.lit("Funil CRM alterado para: "), F.col("status_crm")).alias("details"),
            F.col("telefone").alias("client_phone"), user.alias("username")))
        parts.append(fun.where(F.col("observacao").isNotNull()).select(
            F.lit("funnel").alias("source"), "seq", F.lit(ACTION_CRM_NOTE).alias("action_type"),
            F.col("ts").alias("timestamp"), F.lit("Nova observação registrada no CRM").alias("details"),
            F.col("telefone").alias("client_phone"), user.alias("username")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def claim_summary(funnel_changes: DataFrame) -> DataFrame:
    """Per phone: the first named change and the first change by a known user.

    ``__id_seq`` gives the phone's customer its id if it has none yet.
    """
    named = (validate_funnel_changes(funnel_changes).where("accepted")
             .where(F.col("cliente_nome").isNotNull() & (F.col("cliente_nome") != "")))
    return named.groupBy(F.col("telefone").alias("whatsapp")).agg(
        F.min(F.struct("seq", "cliente_nome")).alias("__first"),
        F.min(F.when(F.col("username").isNotNull(), F.struct("seq", "username"))).alias("__user"),
        F.min("seq").alias("__id_seq"))


def combine_claims(a: DataFrame, b: DataFrame) -> DataFrame:
    """Summary of the union of two change sets; phones that ``a`` has keep their ``__id_seq``."""
    both, id_seq = _of_earlier(a, b, "__id_seq")
    return both.groupBy("whatsapp").agg(F.min("__first").alias("__first"), F.min("__user").alias("__user"), id_seq)


def apply_claims(customers: DataFrame, per_phone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First-touch ownership from a claim summary.

    Per phone: with no customer, the first named change inserts one owned by
    the first non-NULL user among the phone's changes. With customers whose
    lowest-id row has no owner, every row of the phone goes to that user (or
    to NULL when all the changes come from a NULL user). Returns the per-phone
    report and the new customers table.
    """
    holders = customers.groupBy("whatsapp").agg(F.min(F.struct("id", "assigned_to")).alias("__low"))
    j = per_phone.join(holders, "whatsapp", "left")
    first_user = F.col("__user.username")
    existed = F.col("__low").isNotNull()
    unowned = existed & F.col("__low.assigned_to").isNull()
    action = (F.when(~existed, F.lit("insert"))
              .when(unowned & first_user.isNotNull(), F.lit("claim"))
              .otherwise(F.lit("none")))
    owner = F.when(~existed | unowned, first_user).otherwise(F.col("__low.assigned_to"))
    report = j.select("whatsapp", action.alias("action"), owner.alias("assigned_to"),
                      F.when(~existed, F.col("__first.cliente_nome")).alias("nome_completo"),
                      F.col("__id_seq").alias("__seq"), unowned.alias("__reassign"))
    # Rows of phones whose lowest-id row had no owner all take the new owner.
    reassign = report.where("__reassign").select(
        "whatsapp", F.col("assigned_to").alias("__owner"), F.lit(True).alias("__re"))
    updated = (customers.join(reassign, "whatsapp", "left")
               .withColumn("assigned_to", F.when(F.col("__re"), F.col("__owner"))
                           .otherwise(F.col("assigned_to")))
               .drop("__owner", "__re"))
    max_id = customers.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    inserted = report.where(F.col("action") == "insert").select(
        new_id(max_id, F.col("__seq")).alias("id"), "nome_completo", "whatsapp",
        "assigned_to", F.lit(False).alias("lgpd_consent"))
    table = updated.unionByName(inserted, allowMissingColumns=True)
    return report.drop("__seq", "__reassign"), table


def claim_customers(customers: DataFrame, funnel_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First-touch ownership from named funnel changes (see ``apply_claims``)."""
    return apply_claims(customers, claim_summary(funnel_changes))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for tests.

VALID_CHANGES_SQL = """
SELECT 'invoice' AS source, seq,
  NOT (telefone IS NULL OR telefone = '' OR data_vencimento IS NULL OR data_vencimento = '') AS accepted,
  CASE WHEN telefone IS NULL OR telefone = '' THEN 'telefone'
       WHEN data_vencimento IS NULL OR data_vencimento = '' THEN 'data_vencimento' END AS reason
FROM invoice_changes
UNION ALL
SELECT 'funnel', seq, NOT (telefone IS NULL OR telefone = ''),
  CASE WHEN telefone IS NULL OR telefone = '' THEN 'telefone' END
FROM funnel_changes
"""


def _merge_sql(state: str, changes: str, keys: list[str], fields: list[str], defaults: dict[str, str],
               out_cols: list[str], accept: str, id_col: str | None) -> str:
    k = ", ".join(keys)
    touch = " OR ".join(f"{f} IS NOT NULL" for f in fields)
    wins = ", ".join(f"arg_max({f}, seq) FILTER (WHERE {f} IS NOT NULL) AS new_{f}, "
                     f"bool_or({f} IS NOT NULL) AS set_{f}" for f in fields)
    others = [c for c in out_cols if c not in keys]
    dedup = ", ".join((f"arg_max_null({c}, {id_col})" if id_col else f"first({c})") + f" AS {c}"
                      for c in others)
    sel = []
    for c in out_cols:
        if c in keys:
            sel.append(c)
        elif c in fields:
            sel.append(f"CASE WHEN w.set_{c} THEN w.new_{c} WHEN s.ex THEN s.{c} ELSE {defaults[c]} END AS {c}")
        elif c == "last_updated":
            sel.append("coalesce(w.ts, s.last_updated) AS last_updated")
        elif c == id_col:
            sel.append(f"CASE WHEN s.ex THEN s.{c} ELSE (SELECT coalesce(max({c}), 0) FROM {state}) + 1 + "
                       f"CASE WHEN w.first_seq < 0 THEN -2 * w.first_seq - 1 ELSE 2 * w.first_seq END END AS {c}")
        else:
            sel.append(f"CASE WHEN s.ex THEN s.{c} ELSE {defaults[c]} END AS {c}")
    return f"""
WITH acc AS (SELECT * FROM {changes} WHERE {accept}),
t AS (SELECT * FROM acc WHERE {touch}),
w AS (SELECT {k}, {wins}, arg_max(ts, seq) AS ts, min(seq) AS first_seq FROM t GROUP BY {k}),
s AS (SELECT {k}, {dedup}, true AS ex FROM {state} GROUP BY {k})
SELECT {", ".join(sel)} FROM s FULL OUTER JOIN w USING ({k})
"""


_INV_ACCEPT = "telefone IS NOT NULL AND telefone <> '' AND data_vencimento IS NOT NULL AND data_vencimento <> ''"
_FUN_ACCEPT = "telefone IS NOT NULL AND telefone <> ''"
_INV_COLS = ["telefone", "data_vencimento", "id", "observacao", "is_sent", "last_updated"]
_FUN_COLS = ["telefone", "status_crm", "observacao", "last_updated"]
_INV_DEF = {"observacao": "''", "is_sent": "false"}
_FUN_DEF = {"observacao": "''", "status_crm": "''"}

MERGE_SENT_STATUS_SQL = _merge_sql("client_data", "invoice_changes", INVOICE_KEYS, ["is_sent"], _INV_DEF,
                                   _INV_COLS, _INV_ACCEPT, "id")
MERGE_INVOICE_NOTES_SQL = _merge_sql("client_data", "invoice_changes", INVOICE_KEYS, ["observacao"], _INV_DEF,
                                     _INV_COLS, _INV_ACCEPT, "id")
APPLY_INVOICE_CHANGES_SQL = _merge_sql("client_data", "invoice_changes", INVOICE_KEYS, ["is_sent", "observacao"],
                                       _INV_DEF, _INV_COLS, _INV_ACCEPT, "id")
MERGE_FUNNEL_STATUS_SQL = _merge_sql("crm_data", "funnel_changes", FUNNEL_KEYS, ["status_crm"], _FUN_DEF,
                                     _FUN_COLS, _FUN_ACCEPT, None)
MERGE_FUNNEL_NOTES_SQL = _merge_sql("crm_data", "funnel_changes", FUNNEL_KEYS, ["observacao"], _FUN_DEF,
                                    _FUN_COLS, _FUN_ACCEPT, None)
APPLY_FUNNEL_CHANGES_SQL = _merge_sql("crm_data", "funnel_changes", FUNNEL_KEYS, ["status_crm", "observacao"],
                                      _FUN_DEF, _FUN_COLS, _FUN_ACCEPT, None)

AUDIT_EVENTS_SQL = f"""
WITH i AS (SELECT * FROM invoice_changes WHERE {_INV_ACCEPT}),
f AS (SELECT * FROM funnel_changes WHERE {_FUN_ACCEPT})
SELECT 'invoice' AS source, seq, 'MENSAGEM WHATSAPP' AS action_type, ts AS timestamp,
  'Status alterado para: ' || CASE WHEN is_sent THEN 'Enviado' ELSE 'Desmarcado' END || ' referente ao vcto ' || data_vencimento AS details,
  telefone AS client_phone, coalesce(username, 'Sistema') AS username FROM i WHERE is_sent IS NOT NULL
UNION ALL
SELECT 'invoice', seq, 'OBSERVACAO SALVA', ts, 'Nova observação registrada para o vcto ' || data_vencimento,
  telefone, coalesce(username, 'Sistema') FROM i WHERE observacao IS NOT NULL
UNION ALL
SELECT 'funnel', seq, 'CRM WHATSAPP', ts, 'Funil CRM alterado para: ' || status_crm,
  telefone, coalesce(username, 'Sistema') FROM f WHERE status_crm IS NOT NULL
UNION ALL
SELECT 'funnel', seq, 'OBSERVACAO SALVA (CRM)', ts, 'Nova observação registrada no CRM',
  telefone, coalesce(username, 'Sistema') FROM f WHERE observacao IS NOT NULL
"""

CLAIM_CUSTOMERS_SQL = f"""
WITH n AS (SELECT * FROM funnel_changes WHERE {_FUN_ACCEPT} AND cliente_nome IS NOT NULL AND cliente_nome <> ''),
p AS (SELECT telefone AS whatsapp, arg_min(cliente_nome, seq) AS first_name,
        arg_min(username, seq) FILTER (WHERE username IS NOT NULL) AS first_user FROM n GROUP BY 1),
h AS (SELECT whatsapp, arg_min_null(assigned_to, id) AS low_owner, true AS ex FROM customers GROUP BY 1)
SELECT p.whatsapp,
  CASE WHEN h.ex IS NULL THEN 'insert' WHEN h.low_owner IS NULL AND p.first_user IS NOT NULL THEN 'claim' ELSE 'none' END AS action,
  CASE WHEN h.ex IS NULL OR h.low_owner IS NULL THEN p.first_user ELSE h.low_owner END AS assigned_to,
  CASE WHEN h.ex IS NULL THEN p.first_name END AS nome_completo
FROM p LEFT JOIN h USING (whatsapp)
"""
