"""Collections: validate sheet rows, age invoices into buckets, attach saved state.

Rows arrive one per sheet line (``row_id`` in file order). Every operator here
is a narrow projection or filter, an equi-join on the clean phone key, or an
aggregate with map-side partial combine, so nothing gathers a bucket or a
phone into one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow.functions import sql as S
from arflow.functions.amounts import display_amount
from arflow.functions.dates import with_date
from arflow.functions.phones import legacy_phone, with_clean_phone
from arflow.functions.text import percent_encode, render_tokens, strip_ws, template_tokens, whatsapp_link
from arflow.operators.merge import new_id
from arflow.schemas import (BUCKETS, DEFAULT_BUCKET_TEMPLATE, REMINDER_DAYS, SLIGHTLY_LATE_DAYS)

REQUIRED_COLUMNS = ["Nome", "Telefone", "Valor", "Vencimento"]


def bucket_dimension(spark: SparkSession) -> DataFrame:
    """The four buckets with their display position (a fixed four-row table)."""
    return spark.createDataFrame([(b, i + 1) for i, b in enumerate(BUCKETS)],
                                 "group_key string, bucket_position int")


def valid_receivables(rows: DataFrame) -> DataFrame:
    """Rows with all four fields present and a usable name and phone.

    Name and phone are stripped of Unicode white space and rejected when blank
    or the text ``nan``; amount and due date pass through untouched.
    """
    nome = strip_ws(F.col("Nome"))
    tel = strip_ws(F.col("Telefone"))
    return (rows
            .where(F.col("Nome").isNotNull() & F.col("Telefone").isNotNull()
                   & F.col("Valor").isNotNull() & F.col("Vencimento").isNotNull())
            .select("row_id", nome.alias("Nome"), tel.alias("Telefone"), "Valor", "Vencimento")
            .where(~F.col("Nome").isin("", "nan") & ~F.col("Telefone").isin("", "nan")))


def is_valid_receivable() -> Column:
    """Whether ``valid_receivables`` keeps a row."""
    usable = F.lit(True)
    for c in REQUIRED_COLUMNS:
        usable = usable & F.col(c).isNotNull()
    return usable & ~strip_ws(F.col("Nome")).isin("", "nan") & ~strip_ws(F.col("Telefone")).isin("", "nan")


def bucket_of(d: F.Column, reminder_days: int = REMINDER_DAYS,
              slightly_late_days: int = SLIGHTLY_LATE_DAYS) -> F.Column:
    return (F.when((d >= 1) & (d <= reminder_days), F.lit("lembrete"))
            .when(d == 0, F.lit("hoje"))
            .when((d < 0) & (d >= -slightly_late_days), F.lit("atraso_leve"))
            .when(d < -slightly_late_days, F.lit("atraso_grave")))


def age_receivables(valid: DataFrame, as_of: dt.date, reminder_days: int = REMINDER_DAYS,
                    slightly_late_days: int = SLIGHTLY_LATE_DAYS) -> DataFrame:
    """Bucket rows by ``d = due - as_of``; drop bad dates and invoices due later."""
    d = F.datediff(F.col("due"), F.lit(as_of))
    return (with_date(valid, "Vencimento", "due", as_of)
            .where(F.col("due").isNotNull())
            .withColumn("d", d)
            .where(F.col("d") <= reminder_days)
            .withColumn("group_key", bucket_of(F.col("d"), reminder_days, slightly_late_days))
            .withColumn("dias", F.abs(F.col("d")).cast("int")))


def with_display_columns(aged: DataFrame) -> DataFrame:
    """Clean phone, formatted amount and ``dd/MM/yyyy`` due date."""
    return (with_clean_phone(aged, "Telefone")
            .withColumn("valor", display_amount(F.col("Valor")))
            .withColumn("vencimento", F.date_format("due", "dd/MM/yyyy")))


def latest_collection_state(client_data: DataFrame) -> DataFrame:
    """One saved state per (phone, due date); of repeated keys the highest id wins.

    The two keys are grouped as one value. Spark then shuffles the result anew for
    a join on them, and only a join right after its shuffles can split a hot phone.
    """
    latest = F.max_by(F.struct("observacao", "is_sent"), F.col("id"))
    return (client_data
            .groupBy(F.struct("telefone", F.col("data_vencimento").alias("vencimento")).alias("key"))
            .agg(latest.alias("s"))
            .select("key.telefone", "key.vencimento",
                    F.coalesce(F.col("s.observacao"), F.lit("")).alias("observacao"),
                    F.coalesce(F.col("s.is_sent"), F.lit(False)).alias("is_sent")))


def attach_collection_state(worklist: DataFrame, client_data: DataFrame) -> DataFrame:
    """Left join saved note and sent flag by (telefone, vencimento) text.

    The state grows with the data, so no broadcast is forced: adaptive
    execution broadcasts it only when its measured size is small, and splits a
    skewed phone (such as a placeholder number) across tasks otherwise.
    """
    state = latest_collection_state(client_data)
    return (worklist.join(state, ["telefone", "vencimento"], "left")
            .withColumn("observacao", F.coalesce("observacao", F.lit("")))
            .withColumn("is_sent", F.coalesce("is_sent", F.lit(False))))


def bucket_templates(settings: DataFrame) -> DataFrame:
    """Template of each bucket: setting ``msg_<bucket>``, else the default text.

    Settings are filtered to the four bucket keys (unique keys), so the result
    has exactly four rows and is safe to broadcast.
    """
    spark = settings.sparkSession
    keyed = (settings.where(F.col("key").isin([f"msg_{b}" for b in BUCKETS]))
             .select(F.substring("key", F.lit(5), F.length("key")).alias("group_key"), F.col("value")))
    return (bucket_dimension(spark)
            .join(F.broadcast(keyed), "group_key", "left")
            .select("group_key", "bucket_position",
                    F.coalesce("value", F.lit(DEFAULT_BUCKET_TEMPLATE)).alias("template")))


def render_bucket_messages(worklist: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``mensagem`` (rendered bucket template) and ``whatsapp_url``."""
    templates = bucket_templates(settings).select(
        "group_key", template_tokens(F.col("template")).alias("_tokens"))
    fields = {"nome": F.col("Nome"), "valor": F.col("valor"), "vencimento": F.col("vencimento")}
    return (worklist.join(F.broadcast(templates), "group_key", "left")
            .withColumn("mensagem", render_tokens(F.col("_tokens"), fields))
            .withColumn("whatsapp_url", whatsapp_link(F.col("telefone"), F.col("mensagem"),
                                                      F.col("is_whatsapp")))
            .drop("_tokens"))


WORKLIST_COLUMNS = ["row_id", "group_key", "nome", "telefone", "valor", "vencimento", "dias",
                    "whatsapp_url", "is_whatsapp", "mensagem", "observacao", "is_sent"]


def collections_worklist(receivables: DataFrame, client_data: DataFrame, settings: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """Every actionable invoice with bucket, saved state, message and link."""
    aged = with_display_columns(age_receivables(valid_receivables(receivables), as_of))
    with_state = attach_collection_state(aged, client_data)
    rendered = render_bucket_messages(with_state, settings)
    return rendered.withColumnRenamed("Nome", "nome").select(*WORKLIST_COLUMNS)


def collections_worklist_history(receivables: DataFrame, client_data: DataFrame, settings: DataFrame,
                                 days: list[dt.date]) -> DataFrame:
    """The worklists of several days side by side, each row with its bucket of the day before.

    Sheet rows are cleaned and joined with their saved state once, then repeated
    for each day. Two-digit years are read relative to the day, so days of
    different years, and the first day of a year, are worked out apart.
    """
    eve = dt.timedelta(days=1)
    valid = valid_receivables(receivables)
    parts = []
    for _, same in groupby(sorted(set(days)), key=lambda day: (day.year, (day - eve).year)):
        group = list(same)
        dated = with_date(valid, "Vencimento", "due", group[0])
        if (group[0] - eve).year == group[0].year:
            dated = dated.withColumn("due_before", F.col("due"))
        else:
            dated = with_date(dated, "Vencimento", "due_before", group[0] - eve)
        near = F.datediff("due", F.lit(group[-1])) <= REMINDER_DAYS
        state = attach_collection_state(with_display_columns(dated.where(near)), client_data)
        each = state.withColumn("as_of", F.explode(F.array(*[F.lit(day) for day in group])))
        d = F.datediff("due", "as_of")
        parts.append(each.withColumn("group_key", bucket_of(d)).where(F.col("group_key").isNotNull())
                     .withColumn("dias", F.abs(d).cast("int"))
                     .withColumn("previous_group_key", bucket_of(F.datediff("due_before", "as_of") + 1)))
    rendered = render_bucket_messages(reduce(DataFrame.unionByName, parts), settings)
    return rendered.withColumnRenamed("Nome", "nome").select("as_of", *WORKLIST_COLUMNS, "previous_group_key")


# Built-in messages of the older worklist, one per bucket.
LEGACY_MESSAGES = {
    "lembrete": "Olá {nome}, lembrete: sua fatura de R$ {valor} vence em {vencimento}.",
    "hoje": "Olá {nome}, sua fatura de R$ {valor} vence hoje ({vencimento}).",
    "atraso_leve": "Olá {nome}, sua fatura de R$ {valor} venceu em {vencimento}. Podemos ajudar?",
    "atraso_grave": "Olá {nome}, sua fatura de R$ {valor} vencida em {vencimento} segue em aberto. Vamos negociar?",
}


def collections_worklist_legacy(receivables: DataFrame, as_of: dt.date) -> DataFrame:
    """Older worklist: legacy phone key, fixed messages, no state, always a link."""
    aged = age_receivables(valid_receivables(receivables), as_of)
    fields = {"nome": F.col("Nome"), "valor": F.col("valor"), "vencimento": F.col("vencimento")}
    template = F.lit(None).cast("string")
    for bucket, text in LEGACY_MESSAGES.items():
        template = F.when(F.col("group_key") == bucket, F.lit(text)).otherwise(template)
    out = (aged.withColumn("telefone", legacy_phone(F.col("Telefone")))
           .withColumn("valor", display_amount(F.col("Valor")))
           .withColumn("vencimento", F.date_format("due", "dd/MM/yyyy"))
           .withColumn("mensagem", render_tokens(template_tokens(template), fields)))
    url = F.concat(F.lit("https://wa.me/"), F.col("telefone"), F.lit("?text="),
                   percent_encode(F.col("mensagem")))
    return out.select("row_id", "group_key", F.col("Nome").alias("nome"), "telefone", "valor",
                      "vencimento", "dias", "mensagem", url.alias("whatsapp_url"))


def bucket_counts(worklist: DataFrame) -> DataFrame:
    """Invoices per bucket; all four buckets, zero when empty."""
    counts = worklist.groupBy("group_key").agg(F.count(F.lit(1)).alias("invoices"))
    return (bucket_dimension(worklist.sparkSession)
            .join(counts, "group_key", "left")
            .select("group_key", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices")))


def collections_send_progress(worklist: DataFrame) -> DataFrame:
    """Per bucket: invoices, sent, and reachable ones still waiting."""
    counts = worklist.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("is_sent")).alias("sent"),
        F.count_if(F.col("is_whatsapp") & ~F.col("is_sent")).alias("reachable_unsent"))
    return (bucket_dimension(worklist.sparkSession).join(counts, "group_key", "left")
            .select("group_key", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ["invoices", "sent", "reachable_unsent"]]))


def approx_distinct_debtors(worklist: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct phones per bucket (mergeable partials)."""
    est = worklist.groupBy("group_key").agg(
        F.approx_count_distinct("telefone", rsd).alias("debtors_estimate"))
    return (bucket_dimension(worklist.sparkSession).join(est, "group_key", "left")
            .select("group_key", F.coalesce("debtors_estimate", F.lit(0)).cast("bigint")
                    .alias("debtors_estimate")))


def approx_days_late_quantiles(worklist: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ``dias`` per bucket."""
    q = worklist.groupBy("group_key").agg(
        F.percentile_approx("dias", [0.5, 0.9], accuracy).alias("q"))
    return (bucket_dimension(worklist.sparkSession).join(q, "group_key", "left")
            .select("group_key", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def first_per_phone(aged_with_phone: DataFrame) -> DataFrame:
    """Per non-empty clean phone, the row with the smallest ``row_id``.

    ``min`` over a (row_id, name) struct combines map-side, so a phone that
    holds a third of all rows still leaves each task with one partial row.
    """
    first = F.min(F.struct("row_id", F.col("Nome").alias("nome")))
    return (aged_with_phone.where(F.col("telefone") != "")
            .groupBy("telefone").agg(first.alias("f"))
            .select("telefone", "f.row_id", "f.nome"))


def sync_new_customers(firsts: DataFrame, customers: DataFrame) -> DataFrame:
    """Worklist phones with no customer whose ``whatsapp`` equals them."""
    known = customers.select(F.col("whatsapp").alias("telefone"))
    return (firsts.join(known, "telefone", "left_anti")
            .select(F.col("telefone").alias("whatsapp"),
                    strip_ws(F.col("nome")).alias("nome_completo")))


def new_customer_rows(firsts: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer-master rows for phones of ``first_per_phone`` that no customer has.

    Ids lie above the current maximum and follow from the phone's ``row_id`` alone.
    """
    max_id = customers.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    known = customers.select(F.col("whatsapp").alias("telefone"))
    return firsts.join(known, "telefone", "left_anti").select(
        new_id(max_id, F.col("row_id")).alias("id"), strip_ws(F.col("nome")).alias("nome_completo"),
        F.lit(None).cast("string").alias("cpf"), F.col("telefone").alias("whatsapp"),
        F.lit(False).alias("lgpd_consent"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"))


def processing_log_entry(worklist: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The ``SISTEMA`` audit row a processed sheet adds, with the row count."""
    return (worklist.agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(as_of).cast("timestamp_ntz").alias("timestamp"),
                    F.lit("SISTEMA").alias("action_type"),
                    F.format_string("Planilha processada. %d clientes analisados.", F.col("n"))
                    .alias("details"),
                    F.lit(None).cast("string").alias("client_phone"),
                    F.lit(None).cast("string").alias("client_name"),
                    F.lit("Sistema").alias("username")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views, for tests.

_AS_OF = dt.date(2024, 1, 20)

VALID_RECEIVABLES_SQL = f"""
SELECT row_id, Nome, Telefone, Valor, Vencimento FROM (
  SELECT row_id, {S.strip('Nome')} AS Nome, {S.strip('Telefone')} AS Telefone, Valor, Vencimento
  FROM receivable_rows
  WHERE Nome IS NOT NULL AND Telefone IS NOT NULL AND Valor IS NOT NULL AND Vencimento IS NOT NULL)
WHERE Nome NOT IN ('', 'nan') AND Telefone NOT IN ('', 'nan')
"""

AGE_RECEIVABLES_SQL = f"""
WITH v AS ({VALID_RECEIVABLES_SQL}),
p AS (SELECT *, {S.parse_date('Vencimento', _AS_OF)} AS due FROM v),
d AS (SELECT *, date_diff('day', DATE '{_AS_OF}', due) AS d FROM p WHERE due IS NOT NULL)
SELECT row_id, due,
  CASE WHEN d BETWEEN 1 AND 3 THEN 'lembrete' WHEN d = 0 THEN 'hoje'
       WHEN d BETWEEN -15 AND -1 THEN 'atraso_leve' ELSE 'atraso_grave' END AS group_key,
  CAST(abs(d) AS INTEGER) AS dias
FROM d WHERE d <= 3
"""

_WORKLIST_BASE_SQL = f"""
WITH v AS ({VALID_RECEIVABLES_SQL}),
a AS (SELECT v.row_id, v.Nome AS raw_nome, v.Telefone AS raw_tel, v.Valor AS raw_valor, g.due, g.group_key, g.dias
      FROM v JOIN ({AGE_RECEIVABLES_SQL}) g USING (row_id)),
c AS (SELECT *, {S.phone_core(S.digits('raw_tel'))} AS core FROM a),
w AS (SELECT row_id, raw_nome AS nome, raw_tel, group_key, dias, due,
        {S.phone_key('core')} AS telefone, {S.phone_flag('core')} AS is_whatsapp,
        coalesce({S.format_amount(S.parse_amount('raw_valor'))}, raw_valor) AS valor,
        strftime(due, '%d/%m/%Y') AS vencimento FROM c)
"""

COLLECTIONS_WORKLIST_SQL = _WORKLIST_BASE_SQL + f""",
st AS (SELECT telefone, data_vencimento AS vencimento,
         arg_max_null(observacao, id) AS observacao, arg_max_null(is_sent, id) AS is_sent
       FROM client_data GROUP BY ALL),
tp AS (SELECT b.group_key, coalesce(s.value, {S.sql_str(DEFAULT_BUCKET_TEMPLATE)}) AS template
       FROM (VALUES ('lembrete'), ('hoje'), ('atraso_leve'), ('atraso_grave')) b(group_key)
       LEFT JOIN settings s ON s.key = 'msg_' || b.group_key),
m AS (SELECT w.*, coalesce(st.observacao, '') AS observacao, coalesce(st.is_sent, false) AS is_sent,
        {S.render('tp.template', {'nome': 'w.nome', 'valor': 'w.valor', 'vencimento': 'w.vencimento'})} AS mensagem
      FROM w LEFT JOIN st USING (telefone, vencimento) JOIN tp USING (group_key))
SELECT row_id, group_key, nome, telefone, valor, vencimento, dias,
  CASE WHEN is_whatsapp THEN 'https://wa.me/' || telefone || '?text=' || {S.percent_encode('mensagem')} ELSE '' END
    AS whatsapp_url,
  is_whatsapp, mensagem, observacao, is_sent
FROM m
"""

BUCKET_COUNTS_SQL = f"""
WITH w AS ({COLLECTIONS_WORKLIST_SQL})
SELECT b.group_key, CAST(count(w.row_id) AS BIGINT) AS invoices
FROM (VALUES ('lembrete'), ('hoje'), ('atraso_leve'), ('atraso_grave')) b(group_key)
LEFT JOIN w USING (group_key) GROUP BY b.group_key
"""

COLLECTIONS_SEND_PROGRESS_SQL = f"""
WITH w AS ({COLLECTIONS_WORKLIST_SQL})
SELECT b.group_key, CAST(count(w.row_id) AS BIGINT) AS invoices,
  CAST(count(*) FILTER (WHERE w.is_sent) AS BIGINT) AS sent,
  CAST(count(*) FILTER (WHERE w.is_whatsapp AND NOT w.is_sent) AS BIGINT) AS reachable_unsent
FROM (VALUES ('lembrete'), ('hoje'), ('atraso_leve'), ('atraso_grave')) b(group_key)
LEFT JOIN w USING (group_key) GROUP BY b.group_key
"""

FIRST_PER_PHONE_SQL = _WORKLIST_BASE_SQL + """
SELECT telefone, min(row_id) AS row_id, arg_min(nome, row_id) AS nome
FROM w WHERE telefone <> '' GROUP BY telefone
"""

SYNC_NEW_CUSTOMERS_SQL = f"""
WITH f AS ({FIRST_PER_PHONE_SQL})
SELECT telefone AS whatsapp, {S.strip('nome')} AS nome_completo FROM f
WHERE telefone NOT IN (SELECT whatsapp FROM customers WHERE whatsapp IS NOT NULL)
"""

ATTACH_COLLECTION_STATE_SQL = f"""
WITH w AS ({COLLECTIONS_WORKLIST_SQL})
SELECT row_id, telefone, vencimento, observacao, is_sent FROM w
"""

ATTACH_BUCKET_TEMPLATE_SQL = f"""
SELECT b.group_key, coalesce(s.value, {S.sql_str(DEFAULT_BUCKET_TEMPLATE)}) AS template
FROM (VALUES ('lembrete'), ('hoje'), ('atraso_leve'), ('atraso_grave')) b(group_key)
LEFT JOIN settings s ON s.key = 'msg_' || b.group_key
"""

_LEGACY_DIGITS = S.digits("raw_tel")
_LEGACY_TEMPLATE = "CASE group_key " + " ".join(
    f"WHEN '{b}' THEN {S.sql_str(t)}" for b, t in LEGACY_MESSAGES.items()) + " END"

COLLECTIONS_WORKLIST_LEGACY_SQL = _WORKLIST_BASE_SQL + f""",
l AS (SELECT *, (CASE WHEN length({_LEGACY_DIGITS}) BETWEEN 9 AND 11 AND NOT starts_with({_LEGACY_DIGITS}, '55')
                  THEN '55' || {_LEGACY_DIGITS} ELSE {_LEGACY_DIGITS} END) AS legacy_tel,
        {S.render(_LEGACY_TEMPLATE, {'nome': 'nome', 'valor': 'valor', 'vencimento': 'vencimento'})} AS mensagem
      FROM w)
SELECT row_id, group_key, nome, legacy_tel AS telefone, valor, vencimento, dias, mensagem,
  'https://wa.me/' || legacy_tel || '?text=' || {S.percent_encode('mensagem')} AS whatsapp_url
FROM l
"""

_CORE = S.phone_core(S.digits("Telefone"))

NORMALIZE_PHONES_SQL = f"""
SELECT row_id, {S.phone_key('core')} AS telefone, {S.phone_flag('core')} AS is_whatsapp
FROM (SELECT row_id, {_CORE} AS core FROM receivable_rows)
"""

NORMALIZE_PHONES_LEGACY_SQL = f"""
SELECT row_id, CASE WHEN length(d) > 8 AND length(d) <= 11 AND NOT starts_with(d, '55') THEN '55' || d ELSE d END AS telefone
FROM (SELECT row_id, {S.digits('Telefone')} AS d FROM receivable_rows)
"""

PARSE_DATES_SQL = f"SELECT row_id, {S.parse_date('Vencimento', _AS_OF)} AS due FROM receivable_rows"

PARSE_AMOUNTS_SQL = f"SELECT row_id, {S.parse_amount('Valor')} AS amount FROM receivable_rows"

FORMAT_AMOUNTS_SQL = f"""
SELECT row_id, coalesce({S.format_amount(S.parse_amount('Valor'))}, Valor) AS valor FROM receivable_rows
"""

WHATSAPP_LINKS_SQL = f"""
SELECT row_id, CASE WHEN {S.phone_flag('core')} THEN 'https://wa.me/' || {S.phone_key('core')} || '?text='
  || {S.percent_encode(f"coalesce({S.strip('Nome')}, '')")} ELSE '' END AS whatsapp_url
FROM (SELECT row_id, Nome, {_CORE} AS core FROM receivable_rows)
"""

RENDER_MESSAGES_SQL = f"""
SELECT row_id, {S.render(f"coalesce((SELECT value FROM settings WHERE key = 'msg_lembrete'), {S.sql_str(DEFAULT_BUCKET_TEMPLATE)})",
                         {'nome': 'Nome', 'valor': 'Valor', 'vencimento': 'Vencimento'})} AS mensagem
FROM receivable_rows
"""
