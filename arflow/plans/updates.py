"""Jobs that change stored state: ``fn(spark, data_dir, target) -> DataFrame``.

``target`` is a folder of table versions (see ``state``; default: a new place in the shared work
folder). A job starts from the versions in force there, or from the tables of ``data_dir`` where there
are none yet. All it decides is put in force at once when it ends: the next versions of state
tables, rows added to the one audit log, and reports such as the requests that were refused. The next job
with the same ``target`` goes on from there; ``state.read_state`` reads any of them. What is returned is
read back from disk, so nothing is computed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow.operators import activity as A
from arflow.operators import customers as CU
from arflow.operators import merge as M
from arflow.operators import receivables as R
from arflow.operators import settings as ST
from arflow.operators import upkeep as UP
from arflow.plans import ingest as IN
from arflow.plans import jobs
from arflow.plans.state import StateRun
from arflow.sources import changes as CH
from arflow.sources import exports as EX
from arflow.sources.tables import fresh_path, written


def _run(spark: SparkSession, data_dir: str, target: str | None) -> StateRun:
    return StateRun(spark, data_dir, target or fresh_path(spark, "state"))


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


# ----------------------------------------------------------------- collections

def collections_worklist(spark: SparkSession, data_dir: str, target: str | None = None,
                         as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """Save the day's ``worklist`` and log how many invoices it holds."""
    with _run(spark, data_dir, target) as run:
        worklist = run.save("worklist", R.collections_worklist(
            run.table("receivable_rows"), run.table("client_data"), run.table("settings"), as_of))
        run.log(R.processing_log_entry(worklist, _midnight(as_of)))
    return worklist


def sync_new_customers(spark: SparkSession, data_dir: str, target: str | None = None,
                       as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """Add a customer for every worklist phone that the customer master lacks."""
    with _run(spark, data_dir, target) as run:
        return _sheet_customers(run, as_of).select("whatsapp", "nome_completo")


def _sheet_customers(run: StateRun, as_of: dt.date) -> DataFrame:
    firsts = jobs.first_per_phone(run.spark, run.data_dir, as_of)
    return run.add("customers", R.new_customer_rows(firsts, run.table("customers"), as_of))


def latest_upload_worklist(spark: SparkSession, data_dir: str, target: str | None = None,
                           as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """From the newest receivables upload to its worklist (see ``ingest``)."""
    with _run(spark, data_dir, target) as run:
        return IN.latest_upload_worklist(run, run.table("export_files"), as_of).select(
            "group_key", "nome", "telefone", "valor", "vencimento", "dias", "whatsapp_url", "is_whatsapp", "mensagem",
            "observacao", "is_sent")


# --------------------------------------------------------- invoices and funnel

def _invoice_state(spark: SparkSession, data_dir: str, target: str | None, fields: tuple[str, ...]) -> DataFrame:
    with _run(spark, data_dir, target) as run:
        return run.save("client_data", M.merge_invoice_state(
            run.table("client_data"), run.table("invoice_changes"), fields))


def merge_sent_status(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``client_data``, with the sent flags of the requests."""
    return _invoice_state(spark, data_dir, target, ("is_sent",))


def merge_invoice_notes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``client_data``, with the notes of the requests."""
    return _invoice_state(spark, data_dir, target, ("observacao",))


def apply_invoice_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``client_data`` with all waiting changes, those refused, and a log row per change."""
    with _run(spark, data_dir, target) as run:
        return _invoice_changes(run)


def _invoice_changes(run: StateRun) -> DataFrame:
    changes = written(M.validate_invoice_changes(run.waiting("invoice_changes")), "invoice-changes")
    run.save("rejected_invoice_changes", changes.where("NOT accepted").drop("accepted"))
    run.log(M.audit_events(changes, None))
    return run.save("client_data", M.merge_invoice_state(run.table("client_data"), changes))


def _funnel_state(spark: SparkSession, data_dir: str, target: str | None, fields: tuple[str, ...]) -> DataFrame:
    with _run(spark, data_dir, target) as run:
        return run.save("crm_data", M.merge_funnel_state(run.table("crm_data"), run.table("funnel_changes"), fields))


def merge_funnel_status(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``crm_data``, with the statuses of the requests."""
    return _funnel_state(spark, data_dir, target, ("status_crm",))


def merge_funnel_notes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``crm_data``, with the notes of the requests."""
    return _funnel_state(spark, data_dir, target, ("observacao",))


def apply_funnel_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``crm_data`` and ``customers`` with all waiting changes, those refused, and a log row per change."""
    with _run(spark, data_dir, target) as run:
        return _funnel_changes(run)


def _funnel_changes(run: StateRun) -> DataFrame:
    changes = written(M.validate_funnel_changes(run.waiting("funnel_changes")), "funnel-changes")
    run.save("rejected_funnel_changes", changes.where("NOT accepted").drop("accepted"))
    run.save("customers", M.claim_customers(run.table("customers"), changes)[1])
    run.log(M.audit_events(None, changes))
    return run.save("crm_data", M.merge_funnel_state(run.table("crm_data"), changes))


def claim_customers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``customers`` with their new owners, and ``claims``, which tells what happened to each phone."""
    with _run(spark, data_dir, target) as run:
        report, customers = M.claim_customers(run.table("customers"), run.table("funnel_changes"))
        run.save("customers", customers)
        return run.save("claims", report)


def valid_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Tell which changes are accepted; those refused are ``rejected_changes``."""
    with _run(spark, data_dir, target) as run:
        checked = run.save("checked_changes", M.valid_changes(run.table("invoice_changes"), run.table("funnel_changes")))
        run.save("rejected_changes", checked.where("NOT accepted"))
    return checked


def decode_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The typed changes, and ``rejected_requests``, whose payload is no JSON object."""
    with _run(spark, data_dir, target) as run:
        requests = run.table("change_requests")
        run.save("rejected_requests", CH.quarantine(CH.with_payload(requests)))
        return run.save("decoded_changes", CH.decode_changes(requests))


# ------------------------------------------------------------------- audit log

def audit_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the log rows of all accepted changes to the audit log."""
    with _run(spark, data_dir, target) as run:
        events = written(M.audit_events(run.table("invoice_changes"), run.table("funnel_changes")), "audit-events")
        run.log(events)
    return events


def export_audit_text(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the audit log as text files, in the order of ids, and return the lines."""
    target = target or fresh_path(spark, "audit-text")
    lines = A.audit_text_lines(_run(spark, data_dir, target).table("action_logs"))
    A.write_audit_text(lines, f"{target}/text")
    return lines


# ------------------------------------------------------------- customer master

def valid_signups(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Tell which sign-ups are accepted; the others are ``rejected_signups``."""
    with _run(spark, data_dir, target) as run:
        run.save("rejected_signups", CU.signup_rejects(run.table("signups")).drop("accepted"))
    return jobs.valid_signups(spark, data_dir)


def merge_signups(spark: SparkSession, data_dir: str, target: str | None = None,
                  as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """The next ``customers`` after all sign-ups, and the ``changed_customers``."""
    with _run(spark, data_dir, target) as run:
        customers = run.table("customers")
        changed = run.save("changed_customers", CU.merge_signups(customers, run.table("signups")))
        run.save("customers", CU.with_changes(customers, changed, _midnight(as_of)))
    return changed


def register_signups(spark: SparkSession, data_dir: str, target: str | None = None,
                     as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """The next ``customers`` after all waiting sign-ups, those refused, a consent receipt for each other one, and outcomes."""
    with _run(spark, data_dir, target) as run:
        return _registrations(run, as_of)


def _registrations(run: StateRun, as_of: dt.date) -> DataFrame:
    customers, signups = run.table("customers"), written(run.waiting("signups"), "signups")
    accepted = CU.validate_signups(signups).where("accepted")
    results = CU.replay_signups(customers, accepted)
    run.save("rejected_signups", CU.signup_rejects(signups).drop("accepted"))
    run.save("customers", CU.with_changes(customers, CU.signed_up_customers(accepted, results), _midnight(as_of)))
    consenting = accepted.withColumn("id", F.col("seq")).withColumn("lgpd_consent", F.lit(True))
    run.save("consent_receipts", CU.consent_receipts(consenting, run.table("settings"), _midnight(as_of))
             .withColumnRenamed("id", "seq"))
    return run.save("signup_outcomes", CU.signup_outcomes(signups, results))


def save_customer_edits(spark: SparkSession, data_dir: str, target: str | None = None,
                        as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """The next ``customers`` after all forms, the changed ones, ``rejected_edits``, and a log row per applied form."""
    with _run(spark, data_dir, target) as run:
        customers = run.table("customers")
        changed, rejected, events = CU.save_customer_edits(customers, run.table("change_requests"))
        changed = run.save("changed_customers", changed)
        run.save("rejected_edits", rejected)
        run.log(events)
        run.save("customers", CU.with_changes(customers, changed, _midnight(as_of)))
    return changed


# ------------------------------------------------------------ settings, uploads

def merge_settings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next ``settings`` after all forms, ``rejected_templates``, and a log row per applied form."""
    with _run(spark, data_dir, target) as run:
        merged, rejected, events = ST.merge_settings(run.table("settings"), run.table("change_requests"))
        run.save("rejected_templates", rejected)
        run.log(events)
        return run.save("settings", merged)


def ingest_contact_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The ``contact_rows`` of all usable contact sheets, and ``rejected_files``."""
    with _run(spark, data_dir, target) as run:
        rows, rejected = EX.ingest_contact_exports(run.table("export_files"))
        run.save("rejected_files", rejected)
        return run.save("contact_rows", rows)


# -------------------------------------------------------------------- snapshots

def restore_snapshot(spark: SparkSession, data_dir: str | None, target: str, folder: str,
                     now: dt.datetime | None = None) -> DataFrame:
    """Put the tables of the snapshot in ``folder`` in force under ``target``, or none of them.

    The tables are copied first, and the copies are held against what the snapshot held when it
    was taken. Returns ``table_name``, ``rows`` found, ``sound`` and ``restored`` for each. Only if all are sound do
    they come into force, with a row in the audit log; otherwise nothing changes.
    """
    run = StateRun(spark, data_dir, target)
    copies = {name: run.save(name, df) for name, df in UP.restore_tables(spark, folder).items()}
    saved = spark.read.parquet(f"{folder}/contents.parquet").drop("rows")
    found = UP.contents(copies).join(saved.withColumn("_same", F.lit(True)), ["table_name", "columns", "digest"], "left")
    report = written(found.select("table_name", "rows", F.col("_same").isNotNull().alias("sound")), "restore")
    restored = report.where("NOT sound").isEmpty()
    if restored:
        run.log(A.system_event(spark, "Restauração do sistema concluída.", now or dt.datetime.now()))
        run.commit()
    return report.withColumn("restored", F.lit(restored))


# ------------------------------------------------------------------ all at once

def _top_id(customers: DataFrame) -> int:
    return customers.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def update_all_state(spark: SparkSession, data_dir: str, target: str | None = None,
                     as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """Apply all waiting invoice changes, funnel changes and sign-ups, then add customers for new worklist phones.

    Each step starts from what the one before left, and all come into force together. Returns every
    customer with where it comes from: ``origin`` and ``ref`` are 'existing' and its id, 'funnel' or 'signup' and
    the ``seq`` of the request that inserted it, or 'sheet' and the ``row_id`` of its first invoice.
    """
    with _run(spark, data_dir, target) as run:
        before = _top_id(run.table("customers"))
        _invoice_changes(run)
        _funnel_changes(run)
        after_funnel = _top_id(run.table("customers"))
        _registrations(run, as_of)
        after_signups = _top_id(run.table("customers"))
        _sheet_customers(run, as_of)
        customers = run.table("customers")
    origin, ref = F.lit("sheet"), M.seq_of_id(after_signups, "id")
    for name, top, start in (("signup", after_signups, after_funnel), ("funnel", after_funnel, before)):
        origin = F.when(F.col("id") <= top, F.lit(name)).otherwise(origin)
        ref = F.when(F.col("id") <= top, M.seq_of_id(start, "id")).otherwise(ref)
    old = F.col("id") <= before
    return customers.select(
        F.when(old, F.lit("existing")).otherwise(origin).alias("origin"), F.when(old, F.col("id")).otherwise(ref).alias("ref"),
        "nome_completo", "cpf", "whatsapp", "endereco", "outros_dados", "lgpd_consent", "assigned_to")
