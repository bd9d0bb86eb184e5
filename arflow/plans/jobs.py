"""One entry point per named query: ``fn(spark, data_dir) -> DataFrame``.

Each reads the tables it needs from ``data_dir`` and runs the operators of
its area. The reporting day is ``AS_OF`` unless given; jobs never read the
clock, so a rerun gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow.functions.amounts import display_amount, parse_amount
from arflow.functions.dates import with_date
from arflow.functions.phones import legacy_phone, with_clean_phone
from arflow.functions.text import render_tokens, strip_ws, template_tokens, whatsapp_link
from arflow.operators import activity as A
from arflow.operators import balances as B
from arflow.operators import crm as C
from arflow.operators import customers as CU
from arflow.operators import history as H
from arflow.operators import merge as M
from arflow.plans import ingest as IN
from arflow.sources import changes as CH
from arflow.sources import exports as EX
from arflow.operators import receivables as R
from arflow.operators import settings as ST
from arflow.operators import upkeep as UP
from arflow.schemas import DEFAULT_BUCKET_TEMPLATE
from arflow.sources.tables import fresh_path, read_table, table_path, written
from arflow.streaming import changes as SC
from arflow.streaming import funnel as SF
from arflow.streaming import scores as SS
from arflow.streaming import uploads as SU

AS_OF = dt.date(2024, 1, 20)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ----------------------------------------------------------------- collections

def collections_worklist(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.collections_worklist(_t(spark, data_dir, "receivable_rows"),
                                  _t(spark, data_dir, "client_data"),
                                  _t(spark, data_dir, "settings"), as_of)


def collections_worklist_history(spark: SparkSession, data_dir: str,
                                 days: list[dt.date] | None = None) -> DataFrame:
    """The worklists of ``days`` (default: the week up to the reporting day) side by side."""
    days = days or [AS_OF - dt.timedelta(days=n) for n in range(7)]
    return R.collections_worklist_history(_t(spark, data_dir, "receivable_rows"), _t(spark, data_dir, "client_data"),
                                          _t(spark, data_dir, "settings"), days)


def debtor_balances(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return B.debtor_balances(valid_receivables(spark, data_dir), as_of)


def collections_worklist_legacy(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.collections_worklist_legacy(_t(spark, data_dir, "receivable_rows"), as_of)


def valid_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_receivables(_t(spark, data_dir, "receivable_rows"))


def age_receivables(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    aged = R.age_receivables(valid_receivables(spark, data_dir), as_of)
    return aged.select("row_id", "due", "group_key", "dias")


def bucket_counts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.bucket_counts(collections_worklist(spark, data_dir, as_of))


def collections_send_progress(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.collections_send_progress(collections_worklist(spark, data_dir, as_of))


def approx_distinct_debtors(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.approx_distinct_debtors(collections_worklist(spark, data_dir, as_of))


def approx_days_late_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.approx_days_late_quantiles(collections_worklist(spark, data_dir, as_of))


def _aged_with_phone(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return with_clean_phone(R.age_receivables(valid_receivables(spark, data_dir), as_of), "Telefone")


def first_per_phone(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.first_per_phone(_aged_with_phone(spark, data_dir, as_of))


def attach_collection_state(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    aged = R.with_display_columns(R.age_receivables(valid_receivables(spark, data_dir), as_of))
    joined = R.attach_collection_state(aged, _t(spark, data_dir, "client_data"))
    return joined.select("row_id", "telefone", "vencimento", "observacao", "is_sent")


def attach_bucket_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bucket_templates(_t(spark, data_dir, "settings")).select("group_key", "template")


def sync_new_customers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.sync_new_customers(first_per_phone(spark, data_dir, as_of),
                                _t(spark, data_dir, "customers"))


# ---------------------------------------------------------------- column jobs

def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _t(spark, data_dir, "receivable_rows").select("row_id", "Telefone")
    return with_clean_phone(rows, "Telefone").select("row_id", "telefone", "is_whatsapp")


def normalize_phones_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _t(spark, data_dir, "receivable_rows")
    return rows.select("row_id", legacy_phone(F.col("Telefone")).alias("telefone"))


def parse_dates(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    rows = _t(spark, data_dir, "receivable_rows")
    return with_date(rows.select("row_id", "Vencimento"), "Vencimento", "due", as_of).select("row_id", "due")


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _t(spark, data_dir, "receivable_rows")
    return rows.select("row_id", parse_amount(F.col("Valor")).alias("amount"))


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _t(spark, data_dir, "receivable_rows")
    return rows.select("row_id", display_amount(F.col("Valor")).alias("valor"))


def render_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the ``msg_lembrete`` template for every sheet row with raw values.

    The template is tokenised once on the settings side and attached with a
    broadcast equi-join on the setting key (unique keys, so at most one row).
    """
    rows = _t(spark, data_dir, "receivable_rows").withColumn("key", F.lit("msg_lembrete"))
    template = (_t(spark, data_dir, "settings").where(F.col("key") == "msg_lembrete")
                .select("key", template_tokens(F.col("value")).alias("_tokens")))
    tokens = F.coalesce(F.col("_tokens"), template_tokens(F.lit(DEFAULT_BUCKET_TEMPLATE)))
    fields = {"nome": F.col("Nome"), "valor": F.col("Valor"), "vencimento": F.col("Vencimento")}
    joined = rows.join(F.broadcast(template), "key", "left")
    return joined.select("row_id", render_tokens(tokens, fields).alias("mensagem"))


def whatsapp_links(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_clean_phone(_t(spark, data_dir, "receivable_rows"), "Telefone")
    text = F.coalesce(strip_ws(F.col("Nome")), F.lit(""))
    return rows.select("row_id", whatsapp_link(F.col("telefone"), text, F.col("is_whatsapp"))
                       .alias("whatsapp_url"))


# -------------------------------------------------------------------- activity

def sales_interactions(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.sales_interactions(_t(spark, data_dir, "action_logs"), as_of)


def monthly_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.monthly_scores(sales_interactions(spark, data_dir, as_of))


def leaderboard(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.leaderboard(monthly_scores(spark, data_dir, as_of))


def podium(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.podium(leaderboard(spark, data_dir, as_of))


def daily_interactions(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.daily_interactions(sales_interactions(spark, data_dir, as_of))


def activity_series(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.activity_series(daily_interactions(spark, data_dir, as_of))


def seller_dashboard(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Ranking and daily series from one pruned scan of the month's log rows."""
    return A.seller_dashboard(activity_series(spark, data_dir, as_of))


def user_actions_today(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.user_actions_today(_t(spark, data_dir, "action_logs"), as_of)


def message_counts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return A.message_counts(_t(spark, data_dir, "action_logs"), as_of)


def logs_for_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.logs_for_roles(_t(spark, data_dir, "action_logs")).select("role", "id")


def recent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.recent_logs(_t(spark, data_dir, "action_logs"))


def export_audit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_text_lines(_t(spark, data_dir, "action_logs"))


# ------------------------------------------------------------------------- CRM

def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "contact_rows")


def crm_cards(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return C.crm_cards(_contacts(spark, data_dir), _t(spark, data_dir, "crm_data"),
                       _t(spark, data_dir, "settings"), as_of)


def valid_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_contacts(_contacts(spark, data_dir)).drop("NASCIMENTO", "ULTCOMPRA")


def label_dates(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    rows = _contacts(spark, data_dir).select("row_id", "NASCIMENTO", "ULTCOMPRA")
    return C.with_contact_dates(rows, as_of).select("row_id", "nascimento", "ultcompra", "cohort")


def attach_funnel_state(spark: SparkSession, data_dir: str) -> DataFrame:
    base = with_clean_phone(C.valid_contacts(_contacts(spark, data_dir)), "telefone_raw")
    return C.attach_funnel_state(base, _t(spark, data_dir, "crm_data")).select(
        "row_id", "telefone", "obs_salva", "status_crm")


def campaign_messages(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    base = C.contact_base(_contacts(spark, data_dir), as_of)
    return C.campaign_messages(C.with_campaign_messages(base, _t(spark, data_dir, "settings")))


def filter_audience(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Reachable female contacts, the audience of a women's campaign."""
    cards = crm_cards(spark, data_dir, as_of)
    return C.filter_audience(cards, whatsapp_only=True, sex="F").select("row_id", "nome", "telefone")


def birthdays_today(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return C.birthdays_today(C.contact_base(_contacts(spark, data_dir), as_of), as_of)


def birthday_campaign(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    cards = C.crm_cards(_contacts(spark, data_dir), _t(spark, data_dir, "crm_data"),
                        _t(spark, data_dir, "settings"), as_of, keep_internal=True)
    return C.birthday_campaign(cards, as_of)


def funnel_next_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = with_clean_phone(C.valid_contacts(_contacts(spark, data_dir)), "telefone_raw")
    return C.funnel_next_actions(C.attach_funnel_state(base, _t(spark, data_dir, "crm_data")))


def purchase_cohorts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    valid = C.valid_contacts(_contacts(spark, data_dir))
    return C.purchase_cohorts(C.with_contact_dates(valid, as_of))


def cohort_listing(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return C.cohort_listing(C.valid_contacts(_contacts(spark, data_dir)), as_of)


def funnel_board(spark: SparkSession, data_dir: str) -> DataFrame:
    base = with_clean_phone(C.valid_contacts(_contacts(spark, data_dir)), "telefone_raw")
    return C.funnel_board(C.attach_funnel_state(base, _t(spark, data_dir, "crm_data")))


def crm_kpis(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    valid = C.valid_contacts(_contacts(spark, data_dir))
    return C.crm_kpis(with_date(valid, "NASCIMENTO", "birth", as_of), as_of)


# ------------------------------------------------------------ changes, merges

def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.decode_changes(_t(spark, data_dir, "change_requests"))


def valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.valid_changes(_t(spark, data_dir, "invoice_changes"), _t(spark, data_dir, "funnel_changes"))


def merge_sent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_invoice_state(_t(spark, data_dir, "client_data"),
                                 _t(spark, data_dir, "invoice_changes"), fields=("is_sent",))


def merge_invoice_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_invoice_state(_t(spark, data_dir, "client_data"),
                                 _t(spark, data_dir, "invoice_changes"), fields=("observacao",))


def apply_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_invoice_state(_t(spark, data_dir, "client_data"),
                                 _t(spark, data_dir, "invoice_changes"))


def merge_funnel_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_funnel_state(_t(spark, data_dir, "crm_data"),
                                _t(spark, data_dir, "funnel_changes"), fields=("status_crm",))


def merge_funnel_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_funnel_state(_t(spark, data_dir, "crm_data"),
                                _t(spark, data_dir, "funnel_changes"), fields=("observacao",))


def apply_funnel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_funnel_state(_t(spark, data_dir, "crm_data"), _t(spark, data_dir, "funnel_changes"))


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.audit_events(_t(spark, data_dir, "invoice_changes"), _t(spark, data_dir, "funnel_changes"))


def claim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    report, _ = M.claim_customers(_t(spark, data_dir, "customers"), _t(spark, data_dir, "funnel_changes"))
    return report


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.funnel_transitions(_t(spark, data_dir, "funnel_changes"), _t(spark, data_dir, "crm_data"))


def audit_log_by_day(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The audit log written by day with ids in order of time."""
    return H.write_log_by_day(_t(spark, data_dir, "action_logs"), target or fresh_path(spark, "audit-log"))


# ------------------------------------------------------------- customer master

def valid_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.validate_signups(_t(spark, data_dir, "signups")).select("seq", "accepted")


def match_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = CU.validate_signups(_t(spark, data_dir, "signups")).where("accepted")
    return CU.match_signups(accepted, _t(spark, data_dir, "customers"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = CU.validate_signups(_t(spark, data_dir, "signups")).where("accepted")
    return CU.customer_identity_groups(_t(spark, data_dir, "customers"), accepted)


def merge_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.merge_signups(_t(spark, data_dir, "customers"), _t(spark, data_dir, "signups"))


def register_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, signups = _t(spark, data_dir, "customers"), _t(spark, data_dir, "signups")
    accepted = CU.validate_signups(signups).where("accepted")
    return CU.signup_outcomes(signups, CU.replay_signups(customers, accepted))


def save_customer_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    changed, _, _ = CU.save_customer_edits(_t(spark, data_dir, "customers"),
                                           _t(spark, data_dir, "change_requests"))
    return changed


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = CU.requested_customer_ids(_t(spark, data_dir, "change_requests"))
    return CU.lookup_customers(_t(spark, data_dir, "customers"), ids)


def consent_receipts(spark: SparkSession, data_dir: str,
                     issued_at: dt.datetime = dt.datetime(AS_OF.year, AS_OF.month, AS_OF.day)) -> DataFrame:
    return CU.consent_receipts(_t(spark, data_dir, "customers"), _t(spark, data_dir, "settings"), issued_at)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.customer_directory(_t(spark, data_dir, "customers"))


def consent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.consent_counts(_t(spark, data_dir, "customers"))


def mask_cpfs(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.mask_cpfs(_t(spark, data_dir, "customers"))


def format_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.format_identifiers(_t(spark, data_dir, "customers"))


def conform_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.conform_customer_table(_t(spark, data_dir, "customers"))


def consolidate_customers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One record per person; written as ``customers`` beside ``customer_ids``, which maps old ids to kept ones."""
    target = target or fresh_path(spark, "consolidated")
    customers = _t(spark, data_dir, "customers")
    B.consolidate_customers(CU.conform_customer_table(customers)).write.parquet(f"{target}/customers")
    people = spark.read.parquet(f"{target}/customers")
    B.kept_customer_ids(customers, people).write.parquet(f"{target}/customer_ids")
    return people


def customer_overview(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Debts, funnel status, last purchase and last contact of every customer."""
    facts = B.phone_facts(debtor_balances(spark, data_dir, as_of), _t(spark, data_dir, "crm_data"),
                          C.valid_contacts(_contacts(spark, data_dir)), _t(spark, data_dir, "action_logs"), as_of)
    return B.customer_overview(_t(spark, data_dir, "customers"), written(facts, "phone-facts"))


# ----------------------------------------------------------- settings, upkeep

def seed_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.seed_settings(_t(spark, data_dir, "settings"))


def merge_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, _, _ = ST.merge_settings(_t(spark, data_dir, "settings"), _t(spark, data_dir, "change_requests"))
    return merged


def _state_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, data_dir, name) for name in UP.STATE_TABLES}


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return UP.audit_constraints(_state_tables(spark, data_dir))


def snapshot_state_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Snapshot the state tables under ``target`` (default: the shared work folder)."""
    _, counts = UP.snapshot_tables(_state_tables(spark, data_dir), target or fresh_path(spark, "snapshots"))
    return counts


# ---------------------------------------------------------------------- ingest

def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "export_files")


def latest_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.latest_upload(_files(spark, data_dir))


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.scan_csv_exports(_files(spark, data_dir))


def scan_html_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = EX.scan_html_reports(_files(spark, data_dir))
    return rows.where(F.col("line") > 0).select("path", "line", *EX.STANDARD_COLUMNS)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = EX.scan_workbooks(_files(spark, data_dir))
    return rows.where(F.col("line") > 0).select("path", "line", *EX.STANDARD_COLUMNS)


def scan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard rows of every usable upload, and one row saying why for each other one."""
    return EX.scan_exports(_files(spark, data_dir)).where("line > 0 OR status <> 'ok'")


def check_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.check_export_columns(_files(spark, data_dir))


def ingest_contact_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = EX.ingest_contact_exports(_files(spark, data_dir))
    return rows


def ingest_receivable_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered standard rows of all usable uploads, and the reason for each unusable one."""
    return IN.ingest_receivable_exports(_files(spark, data_dir))


# ------------------------------------------------------------------- streaming

def stream_change_requests(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the change stream over ``change_requests`` and return the final client_data."""
    root = state_root or fresh_path(spark, "change-stream")
    query = SC.start_change_stream(spark, table_path(data_dir, "change_requests"), root, data_dir=data_dir)
    query.awaitTermination()
    return SC.current_client_data(spark, _t(spark, data_dir, "client_data"), root)


def stream_monthly_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                          state_root: str | None = None) -> DataFrame:
    """Run the score stream over ``action_logs`` and return the scores after it."""
    root = state_root or fresh_path(spark, "score-stream")
    query = SS.start_score_stream(spark, table_path(data_dir, "action_logs"), root, as_of)
    query.awaitTermination()
    scores = SS.current_scores(spark, root)
    return scores if scores is not None else A.monthly_scores(
        A.sales_interactions(_t(spark, data_dir, "action_logs").limit(0), as_of))


def stream_funnel_board(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the funnel board stream over ``change_requests`` and return the board after it."""
    root = state_root or fresh_path(spark, "funnel-stream")
    phones = with_clean_phone(C.valid_contacts(_contacts(spark, data_dir)), "telefone_raw").select("telefone")
    contacts, crm_data = written(phones, "contact-phones"), _t(spark, data_dir, "crm_data")
    SF.start_funnel_board(spark, table_path(data_dir, "change_requests"), contacts, crm_data, root).awaitTermination()
    return SF.current_board(spark, contacts, crm_data, root)


def stream_uploads(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the upload stream over ``export_files`` and return what it knows of every receivables upload."""
    root = state_root or fresh_path(spark, "upload-stream")
    SU.start_upload_stream(spark, table_path(data_dir, "export_files"), root).awaitTermination()
    return SU.uploads(spark, root)
