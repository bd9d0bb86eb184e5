"""CRM: contact cards, campaign messages, birthdays, purchase cohorts, funnel board.

A contact sheet row becomes one card (``crm_cards``); every other view is a
filter, explode or aggregate over cards, so the expensive cleaning runs once
and callers may ``persist`` the cards when they build several views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.functions import sql as S
from arflow.functions.dates import (MONTHS_PT, cohort_label, day_month_label, full_date_label,
                                    with_date)
from arflow.functions.phones import with_clean_phone
from arflow.functions.text import render_tokens, strip_ws, template_tokens, whatsapp_link
from arflow.operators.common import global_position
from arflow.schemas import CAMPAIGN_CODES, DEFAULT_CAMPAIGN_TEMPLATE, FUNNEL_STAGES, NO_APPROACH

REQUIRED_CONTACT_COLUMNS = ["NOME", "TELEFONE1", "NASCIMENTO", "ULTCOMPRA"]
OPTIONAL_CONTACT_COLUMNS = ["SOBRENOME", "SEXO", "LIMITE"]


def check_contact_columns(contacts: DataFrame) -> None:
    """Fail before reading rows when a required contact column is missing."""
    missing = [c for c in REQUIRED_CONTACT_COLUMNS if c not in contacts.columns]
    if missing:
        raise ValueError(f"contact sheet lacks required column {missing[0]!r}")


def valid_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with a usable full name (first name + optional surname) and phone."""
    check_contact_columns(contacts)
    for c in OPTIONAL_CONTACT_COLUMNS:
        if c not in contacts.columns:
            contacts = contacts.withColumn(c, F.lit(None).cast("string"))
    first = F.coalesce(strip_ws(F.col("NOME")), F.lit(""))
    last = F.coalesce(strip_ws(F.col("SOBRENOME")), F.lit(""))
    return (contacts
            .where(F.col("TELEFONE1").isNotNull())
            .select("row_id",
                    strip_ws(F.concat(first, F.lit(" "), last)).alias("nome"),
                    strip_ws(F.col("TELEFONE1")).alias("telefone_raw"),
                    F.coalesce(strip_ws(F.col("SEXO")), F.lit("")).alias("sexo"),
                    F.coalesce(F.col("LIMITE"), F.lit("")).alias("limite"),
                    "NASCIMENTO", "ULTCOMPRA")
            .where(~F.col("telefone_raw").isin("", "nan") & ~F.col("nome").isin("", "nan")))


def with_contact_dates(valid: DataFrame, as_of: dt.date) -> DataFrame:
    """Parsed birth and purchase dates plus their display labels."""
    df = with_date(valid, "NASCIMENTO", "birth", as_of)
    df = with_date(df, "ULTCOMPRA", "purchase", as_of)
    return (df.withColumn("nascimento", day_month_label(F.col("birth")))
            .withColumn("ultcompra", full_date_label(F.col("purchase")))
            .withColumn("cohort", cohort_label(F.col("purchase"))))


def attach_funnel_state(cards: DataFrame, crm_data: DataFrame) -> DataFrame:
    """Left join saved status and note by clean phone (phones are unique in the state)."""
    state = crm_data.select("telefone", F.col("observacao").alias("_obs"),
                            F.col("status_crm").alias("_status"))
    return (cards.join(state, "telefone", "left")
            .withColumn("obs_salva", F.coalesce("_obs", F.lit("")))
            .withColumn("status_crm", F.coalesce("_status", F.lit("")))
            .drop("_obs", "_status"))


def campaign_templates(settings: DataFrame) -> DataFrame:
    """One row holding the tokenised template of each campaign code.

    A global aggregate over the settings rows, so exactly one row: safe to
    broadcast onto every card.
    """
    keyed = settings.where(F.col("key").isin([f"crm_msg_{c}" for c in CAMPAIGN_CODES]))
    cols = []
    for code in CAMPAIGN_CODES:
        value = F.max(F.when(F.col("key") == f"crm_msg_{code}", F.col("value")))
        cols.append(template_tokens(F.coalesce(value, F.lit(DEFAULT_CAMPAIGN_TEMPLATE)))
                    .alias(f"_tpl_{code}"))
    return keyed.agg(*cols).withColumn("_one", F.lit(1))


def with_campaign_messages(cards: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``mensagens``: code -> (texto, url) for the six campaigns."""
    tpl = campaign_templates(settings)
    joined = cards.withColumn("_one", F.lit(1)).join(F.broadcast(tpl), "_one")
    fields = {"nome": F.col("nome"), "ultcompra": F.col("ultcompra"),
              "nascimento": F.col("nascimento")}
    entries: list[Column] = []
    for code in CAMPAIGN_CODES:
        texto = render_tokens(F.col(f"_tpl_{code}"), fields)
        url = whatsapp_link(F.col("telefone"), texto, F.col("is_whatsapp"))
        entries += [F.lit(code), F.struct(texto.alias("texto"), url.alias("url"))]
    return (joined.withColumn("mensagens", F.create_map(*entries))
            .drop("_one", *[f"_tpl_{c}" for c in CAMPAIGN_CODES]))


CARD_COLUMNS = ["row_id", "nome", "telefone", "is_whatsapp", "nascimento", "ultcompra", "limite",
                "sexo", "obs_salva", "status_crm", "mensagens"]


def contact_base(contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Valid contacts with clean phone and parsed dates (no state, no messages)."""
    return with_clean_phone(with_contact_dates(valid_contacts(contacts), as_of), "telefone_raw")


def crm_cards(contacts: DataFrame, crm_data: DataFrame, settings: DataFrame, as_of: dt.date,
              keep_internal: bool = False) -> DataFrame:
    """One card per valid contact: phone, labels, saved funnel state, six messages."""
    cards = with_campaign_messages(attach_funnel_state(contact_base(contacts, as_of), crm_data),
                                   settings)
    return cards if keep_internal else cards.select(*CARD_COLUMNS)


def campaign_messages(cards: DataFrame) -> DataFrame:
    """Cards in long form: one row per (contact, campaign code)."""
    return cards.select("row_id", F.explode("mensagens").alias("code", "m")).select(
        "row_id", "code", "m.texto", "m.url")


def filter_audience(cards: DataFrame, whatsapp_only: bool = True, sex: str | None = None) -> DataFrame:
    out = cards
    if whatsapp_only:
        out = out.where(F.col("is_whatsapp"))
    if sex is not None:
        out = out.where(F.upper(F.col("sexo")) == sex)
    return out


def is_birthday(birth: Column, as_of: dt.date) -> Column:
    """Same day and month as ``as_of`` (29 February only matches on 29 February)."""
    return (F.month(birth) == as_of.month) & (F.dayofmonth(birth) == as_of.day)


def birthdays_today(base: DataFrame, as_of: dt.date) -> DataFrame:
    grupo = f"Hoje ({as_of:%d/%m})"
    return (base.where(is_birthday(F.col("birth"), as_of))
            .select("row_id", F.lit(grupo).alias("grupo"), "nome", "telefone"))


def birthday_campaign(cards_internal: DataFrame, as_of: dt.date) -> DataFrame:
    return (cards_internal.where(is_birthday(F.col("birth"), as_of))
            .select("row_id", "nome", "telefone", "is_whatsapp",
                    F.col("mensagens")["aniversario"]["texto"].alias("texto"),
                    F.col("mensagens")["aniversario"]["url"].alias("url")))


def next_steps(status: Column) -> Column:
    """Funnel steps a seller may take from ``status``; ``aniversario`` always."""
    def arr(*codes: str) -> Column:
        return F.array(*[F.lit(c) for c in codes])

    steps = (F.when((status == "") | (status == NO_APPROACH), arr("aquisicao"))
             .when(status.contains("Aquisição"), arr("nutricao"))
             .when(status.contains("Nutrição"), arr("oferta"))
             .when(status.contains("Oferta"), arr("posvenda", "recuperacao"))
             .when(status.contains("Pós-venda") | status.contains("Recuperação")
                   | status.contains("Aniversário"), arr("nutricao", "oferta"))
             .otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.concat(steps, arr("aniversario")))


def funnel_next_actions(cards: DataFrame) -> DataFrame:
    return (cards.where(F.col("is_whatsapp"))
            .select("row_id", F.explode(next_steps(F.col("status_crm"))).alias("next_step")))


def purchase_cohorts(base: DataFrame) -> DataFrame:
    return base.groupBy("cohort").agg(F.count(F.lit(1)).alias("contacts"))


def cohort_listing(valid: DataFrame, as_of: dt.date) -> DataFrame:
    """Cohort view order: cohort label descending, newest purchase first, file order."""
    df = with_date(with_date(valid, "ULTCOMPRA", "purchase", as_of), "ULTCOMPRA", "purchase_ts",
                   as_of, timestamp=True)
    df = df.withColumn("cohort", cohort_label(F.col("purchase"))).select("row_id", "cohort", "purchase_ts")
    order = [F.desc("cohort"), F.desc_nulls_last("purchase_ts"), F.asc("row_id")]
    return global_position(df, order).select("row_id", "cohort", "position")


def funnel_board(cards: DataFrame) -> DataFrame:
    """Counts per stage in fixed order; the no-approach column only when non-empty."""
    spark = cards.sparkSession
    stages = [(label, i + 1) for i, (_, label) in enumerate(FUNNEL_STAGES)] + [(NO_APPROACH, 7)]
    dim = spark.createDataFrame(stages, "stage string, position int")
    stage = F.when(F.col("status_crm") == "", F.lit(NO_APPROACH)).otherwise(F.col("status_crm"))
    labels = [label for label, _ in stages]
    counts = (cards.select(stage.alias("stage")).where(F.col("stage").isin(labels))
              .groupBy("stage").agg(F.count(F.lit(1)).alias("contacts")))
    out = dim.join(counts, "stage", "left").select(
        "stage", "position", F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"))
    return out.where((F.col("position") < 7) | (F.col("contacts") > 0))


def crm_kpis(base: DataFrame, as_of: dt.date) -> DataFrame:
    return base.agg(F.count(F.lit(1)).alias("total_contacts"),
                    F.count_if(is_birthday(F.col("birth"), as_of)).alias("birthdays_today"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), for tests.

_AS_OF = dt.date(2024, 1, 20)
_MONTHS = "[" + ", ".join(S.sql_str(m) for m in MONTHS_PT) + "]"

VALID_CONTACTS_SQL = f"""
SELECT row_id, nome, telefone_raw, sexo, limite FROM (
  SELECT row_id, {S.strip(f"coalesce({S.strip('NOME')}, '') || ' ' || coalesce({S.strip('SOBRENOME')}, '')")} AS nome,
    {S.strip('TELEFONE1')} AS telefone_raw, coalesce({S.strip('SEXO')}, '') AS sexo,
    coalesce(LIMITE, '') AS limite
  FROM contact_rows WHERE TELEFONE1 IS NOT NULL)
WHERE telefone_raw NOT IN ('', 'nan') AND nome NOT IN ('', 'nan')
"""

_CONTACT_BASE_SQL = f"""
WITH v AS ({VALID_CONTACTS_SQL}),
r AS (SELECT v.*, c.NASCIMENTO AS raw_birth, c.ULTCOMPRA AS raw_purchase FROM v JOIN contact_rows c USING (row_id)),
p AS (SELECT *, {S.parse_date('raw_birth', _AS_OF)} AS birth, {S.parse_date('raw_purchase', _AS_OF)} AS purchase,
        {S.phone_core(S.digits('telefone_raw'))} AS core FROM r),
b AS (SELECT *, {S.phone_key('core')} AS telefone, {S.phone_flag('core')} AS is_whatsapp,
        coalesce(strftime(birth, '%d/%m'), 'Não Informado') AS nascimento,
        coalesce(strftime(purchase, '%d/%m/%Y'), 'Não Informado') AS ultcompra,
        coalesce(strftime(purchase, '%Y-%m') || ' (' || {_MONTHS}[month(purchase)] || '/' || strftime(purchase, '%Y') || ')',
                 'Data Desconhecida') AS cohort
      FROM p)
"""

LABEL_DATES_SQL = f"""
WITH p AS (SELECT row_id, {S.parse_date('NASCIMENTO', _AS_OF)} AS birth, {S.parse_date('ULTCOMPRA', _AS_OF)} AS purchase
           FROM contact_rows)
SELECT row_id, coalesce(strftime(birth, '%d/%m'), 'Não Informado') AS nascimento,
  coalesce(strftime(purchase, '%d/%m/%Y'), 'Não Informado') AS ultcompra,
  coalesce(strftime(purchase, '%Y-%m') || ' (' || {_MONTHS}[month(purchase)] || '/' || strftime(purchase, '%Y') || ')',
           'Data Desconhecida') AS cohort
FROM p
"""

ATTACH_FUNNEL_STATE_SQL = _CONTACT_BASE_SQL + """
SELECT b.row_id, b.telefone, coalesce(s.observacao, '') AS obs_salva, coalesce(s.status_crm, '') AS status_crm
FROM b LEFT JOIN crm_data s ON s.telefone = b.telefone
"""

_CAMPAIGN_SQL = _CONTACT_BASE_SQL + ",\n" + f"""
st AS (SELECT b.*, coalesce(s.observacao, '') AS obs_salva, coalesce(s.status_crm, '') AS status_crm
       FROM b LEFT JOIN crm_data s ON s.telefone = b.telefone),
tp AS (SELECT c.code, coalesce(s.value, {S.sql_str(DEFAULT_CAMPAIGN_TEMPLATE)}) AS template
       FROM (VALUES {", ".join(f"('{c}')" for c in CAMPAIGN_CODES)}) c(code)
       LEFT JOIN settings s ON s.key = 'crm_msg_' || c.code),
cm AS (SELECT st.row_id, tp.code, st.is_whatsapp, st.telefone,
         {S.render('tp.template', {'nome': 'st.nome', 'ultcompra': 'st.ultcompra', 'nascimento': 'st.nascimento'})} AS texto
       FROM st, tp)
"""

CAMPAIGN_MESSAGES_SQL = _CAMPAIGN_SQL + f"""
SELECT row_id, code, texto,
  CASE WHEN is_whatsapp THEN 'https://wa.me/' || telefone || '?text=' || {S.percent_encode('texto')} ELSE '' END AS url
FROM cm
"""

BIRTHDAYS_TODAY_SQL = _CONTACT_BASE_SQL + """
SELECT row_id, 'Hoje (20/01)' AS grupo, nome, telefone FROM b
WHERE month(birth) = 1 AND day(birth) = 20
"""

BIRTHDAY_CAMPAIGN_SQL = _CAMPAIGN_SQL + f"""
SELECT cm.row_id, b.nome, b.telefone, b.is_whatsapp, cm.texto,
  CASE WHEN b.is_whatsapp THEN 'https://wa.me/' || b.telefone || '?text=' || {S.percent_encode('cm.texto')} ELSE '' END AS url
FROM cm JOIN b USING (row_id)
WHERE cm.code = 'aniversario' AND month(b.birth) = 1 AND day(b.birth) = 20
"""

FILTER_AUDIENCE_SQL = _CONTACT_BASE_SQL + """
SELECT row_id, nome, telefone FROM b WHERE is_whatsapp AND upper(sexo) = 'F'
"""

_STEP_RULES = """CASE
  WHEN status_crm = '' OR status_crm = 'Nenhuma abordagem registrada' THEN ['aquisicao']
  WHEN contains(status_crm, 'Aquisição') THEN ['nutricao']
  WHEN contains(status_crm, 'Nutrição') THEN ['oferta']
  WHEN contains(status_crm, 'Oferta') THEN ['posvenda', 'recuperacao']
  WHEN contains(status_crm, 'Pós-venda') OR contains(status_crm, 'Recuperação') OR contains(status_crm, 'Aniversário')
    THEN ['nutricao', 'oferta']
  ELSE [] END"""

FUNNEL_NEXT_ACTIONS_SQL = _CAMPAIGN_SQL + f"""
SELECT DISTINCT row_id, unnest(list_concat({_STEP_RULES}, ['aniversario'])) AS next_step
FROM st WHERE is_whatsapp
"""

PURCHASE_COHORTS_SQL = _CONTACT_BASE_SQL + """
SELECT cohort, CAST(count(*) AS BIGINT) AS contacts FROM b GROUP BY cohort
"""

FUNNEL_BOARD_SQL = _CAMPAIGN_SQL + """,
dim AS (SELECT * FROM (VALUES ('1 - Aquisição', 1), ('2 - Nutrição', 2), ('3 - Oferta', 3), ('4 - Pós-venda', 4),
          ('5 - Recuperação', 5), ('Especial - Aniversário', 6), ('Nenhuma abordagem registrada', 7)) d(stage, position)),
c AS (SELECT CASE WHEN status_crm = '' THEN 'Nenhuma abordagem registrada' ELSE status_crm END AS stage, count(*) AS n
      FROM st GROUP BY 1)
SELECT dim.stage, CAST(dim.position AS INTEGER) AS position, CAST(coalesce(c.n, 0) AS BIGINT) AS contacts
FROM dim LEFT JOIN c USING (stage) WHERE dim.position < 7 OR coalesce(c.n, 0) > 0
"""

CRM_KPIS_SQL = _CONTACT_BASE_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_contacts,
  CAST(count(*) FILTER (WHERE month(birth) = 1 AND day(birth) = 20) AS BIGINT) AS birthdays_today
FROM b
"""
