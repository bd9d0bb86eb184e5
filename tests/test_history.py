"""Balances, overviews, merged customers, histories and funnel moves against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import pytest

from arflow.operators import history as H
from arflow.plans import jobs
from arflow.streaming import funnel as SF

AS_OF = dt.date(2024, 1, 20)


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_debtor_balances(spark, folder):
    phone = {r.row_id: r.telefone for r in jobs.normalize_phones(spark, folder).collect()}
    amount = {r.row_id: r.amount for r in jobs.parse_amounts(spark, folder).collect()}
    due = {r.row_id: r.due for r in jobs.parse_dates(spark, folder).collect()}
    groups = defaultdict(list)
    for r in jobs.valid_receivables(spark, folder).collect():
        groups[phone[r.row_id]].append(r)
    got = {r.telefone: r for r in jobs.debtor_balances(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        r, sums = got[key], [amount[x.row_id] for x in rows]
        late = [amount[x.row_id] for x in rows if due[x.row_id] and due[x.row_id] < AS_OF]
        assert (r.nome, r.invoices, r.unpriced) == (min(rows, key=lambda x: x.row_id).Nome, len(rows), sums.count(None))
        assert math.isclose(r.owed, sum(a for a in sums if a and a > 0), abs_tol=1e-6)
        assert math.isclose(r.overdue, sum(a for a in late if a and a > 0), abs_tol=1e-6)
        assert math.isclose(r.credits, -sum(a for a in sums if a and a < 0), abs_tol=1e-6)
        assert r.oldest_due == min((due[x.row_id] for x in rows if due[x.row_id]), default=None)


def test_customer_overview(spark, folder):
    balances = {r.telefone: r for r in jobs.debtor_balances(spark, folder).collect()}
    status = {r.telefone: r.status_crm or "" for r in _table(spark, folder, "crm_data")}
    logged = defaultdict(list)
    for r in _table(spark, folder, "action_logs"):
        logged[r.client_phone].append(r.timestamp)
    found = jobs.customer_overview(spark, folder).collect()
    assert sorted(r.id for r in found) == sorted(r.id for r in _table(spark, folder, "customers"))
    assert any(r.last_purchase for r in found)
    for r in found:
        debts = balances.get(r.telefone) if r.telefone else None
        times = logged[r.telefone] if r.telefone else []
        assert r.invoices == (debts.invoices if debts else 0)
        assert math.isclose(r.owed, debts.owed if debts else 0, abs_tol=1e-6)
        assert r.status_crm == (status.get(r.telefone, "") if r.telefone else "")
        assert (r.actions, r.last_action) == (len(times), max(times, default=None))


def test_consolidated_customers(spark, folder, tmp_path):
    people = defaultdict(list)
    for r in _table(spark, folder, "customers"):
        digits = "".join(c for c in r.cpf or "" if c in "0123456789")
        people[digits if len(digits) == 11 and len(set(digits)) > 1 else r.id].append(r)
    found = {r.id: r for r in jobs.consolidate_customers(spark, folder, str(tmp_path / "out")).collect()}
    assert len(found) == len(people)
    ids = {r.old_id: r.id for r in spark.read.parquet(str(tmp_path / "out/customer_ids")).collect()}
    for rows in people.values():
        rows.sort(key=lambda r: r.id)
        got = found[rows[0].id]
        assert got.merged == len(rows) and {ids[r.id] for r in rows} == {got.id}
        consent = {r.lgpd_consent for r in rows}
        assert got.lgpd_consent == (True if True in consent else False if False in consent else None)
        for c in ("nome_completo", "cpf", "whatsapp", "email", "cidade", "orcamento"):
            assert got[c] == next((r[c] for r in rows if r[c]), rows[0][c])


def test_worklist_history_equals_single_days(spark, sf0001):
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    found = jobs.collections_worklist_history(spark, sf0001, days).collect()
    bucket = {}
    for day in [days[0] - dt.timedelta(days=1), *days]:
        single = jobs.collections_worklist(spark, sf0001, day).collect()
        bucket |= {(day, r.row_id): r.group_key for r in single}
        if day in days:
            assert sorted(tuple(r)[1:-1] for r in found if r.as_of == day) == sorted(map(tuple, single))
    for r in found:
        assert r.previous_group_key == bucket.get((r.as_of - dt.timedelta(days=1), r.row_id))


@pytest.mark.parametrize("block", [3, H.SEQ_BLOCK])
def test_funnel_transitions(spark, folder, block):
    now = {r.telefone: r.status_crm or "" for r in _table(spark, folder, "crm_data")}
    moved, expected, contacts = {}, defaultdict(Counter), defaultdict(set)
    for r in sorted(_table(spark, folder, "funnel_changes"), key=lambda r: r.seq):
        if not (r.telefone or "") or r.status_crm is None or r.status_crm == now.get(r.telefone, ""):
            continue
        pair, day = (now.get(r.telefone, ""), r.status_crm), r.ts.date()
        contacts[pair].add(r.telefone)
        expected[pair] += Counter(moves=1)
        if r.telefone in moved:
            expected[pair].update(timed=1, days=(day - moved[r.telefone]).days)
        now[r.telefone], moved[r.telefone] = r.status_crm, day
    changes, state = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("funnel_changes", "crm_data"))
    got = {(r.from_status, r.to_status): (r.moves, r.contacts, r.timed_moves, r.days)
           for r in H.funnel_transitions(changes, state, block).collect()}
    assert got == {p: (c["moves"], len(contacts[p]), c["timed"], c["days"]) for p, c in expected.items()}


def test_audit_log_by_day(spark, folder, tmp_path):
    found = sorted(jobs.audit_log_by_day(spark, folder, str(tmp_path / "log")).collect(), key=lambda r: r.id)
    logs = sorted(_table(spark, folder, "action_logs"), key=lambda r: (r.timestamp, r.id))
    assert [(r.id, r.old_id, r.day, r.details, r.client_name) for r in found] == [
        (n, r.id, r.timestamp.date(), r.details, r.client_name) for n, r in enumerate(logs, start=1)]


def test_log_with_repeated_ids_is_refused(spark, tmp_path):
    spark.sql("SELECT explode(array(1, 2, 2)) AS id, date'2024-01-20' AS day").write.parquet(str(tmp_path / "log"))
    with pytest.raises(ValueError, match="gaps or repeats"):
        H.checked_log(spark, str(tmp_path / "log"))


def test_funnel_board_stream_survives_a_restart(spark, sf0001):
    requests = spark.read.parquet(f"{sf0001}/change_requests.parquet")
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="board-")
    crm = spark.read.parquet(f"{sf0001}/crm_data.parquet")
    contacts = jobs.attach_funnel_state(spark, sf0001).select("telefone")
    for part in ("seq % 2 = 1", "seq % 2 = 0", "seq % 3 = 0"):  # newer ones first, then repeats
        requests.where(part).repartition(2).write.mode("append").parquet(landing)
        SF.start_funnel_board(spark, landing, contacts, crm, root, max_files_per_trigger=1).awaitTermination()
    now = {r.telefone: r.status_crm or "" for r in crm.collect()}
    decoded = jobs.decode_changes(spark, sf0001).where("kind = 'funnel_status'").collect()
    now |= {r.telefone: r.status_crm for r in sorted(decoded, key=lambda r: r.seq) if r.telefone}
    stages = Counter(now.get(r.telefone, "") or "Nenhuma abordagem registrada" for r in contacts.collect())
    board = SF.current_board(spark, contacts, crm, root).collect()
    assert {r.position for r in board} >= set(range(1, 7))
    assert {r.stage: r.contacts for r in board} == {r.stage: stages[r.stage] for r in board}
