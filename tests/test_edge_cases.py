"""Hand-derived edge cases of the cleaning rules, merges and funnel steps.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from arflow.functions.dates import with_date
from arflow.functions.phones import with_clean_phone
from arflow.functions.text import percent_encode, render_template, strip_ws
from arflow.operators import crm, merge, receivables
from arflow.plans import jobs

AS_OF = dt.date(2024, 1, 20)


def test_phone_keys(spark):
    cases = [
        ("+55 (11) 98765-4321", "5511987654321", True), ("011 98765-4321", "5511987654321", True),
        ("55 011 98765-4321", "5511987654321", True), ("98765-4321", "5519987654321", True),
        ("3234-5678", "551932345678", False), ("(11) 2345-6789", "551123456789", True),
        ("(55) 98765-4321", "5555987654321", True), ("55123456789012", "123456789012", False),
        ("123", "123", False), ("sem telefone", "", False), (None, "", False),
        ("(00) 0000-0000", "550000000000", True), ("１１９８７６５４３２１", "55１１９８７６５４３２１", True),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = with_clean_phone(df, "raw").collect()
    assert [(r.telefone, r.is_whatsapp) for r in got] == [(c[1], c[2]) for c in cases]


def test_due_dates_and_buckets(spark):
    cases = [("24/01/2024", None, None), ("23/01/2024", "lembrete", 3), ("21/01/2024", "lembrete", 1),
             ("20/01/2024 23:59:00", "hoje", 0), ("19/01/2024", "atraso_leve", 1),
             ("05/01/2024", "atraso_leve", 15), ("2024-01-04", "atraso_grave", 16),
             ("31/02/2024", None, None), ("1/2/24", None, None), ("20.01.2024", "hoje", 0),
             ("20-1-24", "hoje", 0), ("a vencer", None, None)]
    rows = [(i, "Ana", "11987654321", "10,00", c[0]) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "row_id long, Nome string, Telefone string, Valor string, Vencimento string")
    aged = {r.row_id: (r.group_key, r.dias) for r in receivables.age_receivables(df, AS_OF).collect()}
    for i, (_, bucket, dias) in enumerate(cases):
        assert aged.get(i, (None, None)) == (bucket, dias), cases[i]


def test_two_digit_years_pivot_around_as_of(spark):
    df = spark.createDataFrame([("01/01/74",), ("01/01/73",), ("29/02/00",)], "t string")
    got = [r.d for r in with_date(df, "t", "d", AS_OF).collect()]
    assert got == [dt.date(1974, 1, 1), dt.date(2073, 1, 1), dt.date(2000, 2, 29)]


def test_template_single_pass_and_literal_braces(spark):
    df = spark.createDataFrame([("{valor}", "10")], "nome string, valor string")
    out = df.select(render_template(F.lit("{{x}} {nome} {valor} {outro}"),
                                    {"nome": F.col("nome"), "valor": F.col("valor")})).first()[0]
    assert out == "{x} {valor} 10 {outro}"


def test_percent_encoding(spark):
    df = spark.createDataFrame([("a b/c~d*e+á!",)], "t string")
    assert df.select(percent_encode(F.col("t"))).first()[0] == "a%20b/c~d%2Ae%2B%C3%A1%21"


def test_unicode_strip(spark):
    df = spark.createDataFrame([(" \t Ana 　\n",)], "t string")
    assert df.select(strip_ws(F.col("t"))).first()[0] == "Ana"


def _invoice_changes(spark, rows):
    return spark.createDataFrame(rows, "seq long, ts timestamp_ntz, username string, telefone string, "
                                       "data_vencimento string, is_sent boolean, observacao string")


def test_invoice_merge_keeps_other_field(spark):
    t = dt.datetime(2024, 1, 1)
    state = spark.createDataFrame([], "id long, telefone string, data_vencimento string, observacao string, "
                                      "is_sent boolean, last_updated timestamp_ntz")
    changes = _invoice_changes(spark, [(1, t, "u", "55119", "01/01/2024", True, None),
                                       (2, t, "u", "55119", "01/01/2024", None, "a"),
                                       (3, t, "u", "55119", "01/01/2024", False, None)])
    got = merge.merge_invoice_state(state, changes).collect()
    assert [(r.is_sent, r.observacao) for r in got] == [(False, "a")]


def test_late_change_does_not_undo_newer_one(spark):
    state = spark.createDataFrame([], "telefone string, status_crm string, observacao string, last_updated timestamp_ntz")
    changes = spark.createDataFrame(
        [(5, dt.datetime(2024, 1, 1), "u", "55119", "", "3 - Oferta", None),
         (4, dt.datetime(2024, 1, 2), "u", "55119", "", "1 - Aquisição", "a"),
         (6, dt.datetime(2023, 12, 1), "u", "55119", "", None, "")],
        "seq long, ts timestamp_ntz, username string, telefone string, cliente_nome string, "
        "status_crm string, observacao string")
    got = merge.merge_funnel_state(state, changes).first()
    assert (got.status_crm, got.observacao, got.last_updated) == ("3 - Oferta", "", dt.datetime(2023, 12, 1))


def test_first_touch_ownership(spark):
    customers = spark.createDataFrame([(1, "A", "55119", None), (2, "B", "55119", "u1"), (3, "C", "55118", None)],
                                      "id long, nome_completo string, whatsapp string, assigned_to string")
    changes = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "u9", "55117", "", "x", None),
         (2, dt.datetime(2024, 1, 1), None, "55119", "Ana", "x", None),
         (3, dt.datetime(2024, 1, 1), "u2", "55119", "Ana", "x", None),
         (4, dt.datetime(2024, 1, 1), "u3", "55119", "Ana", "x", None),
         (5, dt.datetime(2024, 1, 1), "u4", "55116", "Bia", None, "n")],
        "seq long, ts timestamp_ntz, username string, telefone string, cliente_nome string, "
        "status_crm string, observacao string")
    report, table = merge.claim_customers(customers, changes)
    rep = {r.whatsapp: (r.action, r.assigned_to, r.nome_completo) for r in report.collect()}
    assert rep == {"55119": ("claim", "u2", None), "55116": ("insert", "u4", "Bia")}
    owners = {r.id: r.assigned_to for r in table.where("whatsapp = '55119'").collect()}
    assert owners == {1: "u2", 2: "u2"}


def test_funnel_next_steps(spark):
    statuses = ["", "Nenhuma abordagem registrada", "1 - Aquisição", "2 - Nutrição", "3 - Oferta",
                "4 - Pós-venda", "Especial - Aniversário", "outro"]
    df = spark.createDataFrame([(s,) for s in statuses], "s string")
    got = [r[0] for r in df.select(crm.next_steps(F.col("s"))).collect()]
    assert got == [["aquisicao", "aniversario"], ["aquisicao", "aniversario"], ["nutricao", "aniversario"],
                   ["oferta", "aniversario"], ["posvenda", "recuperacao", "aniversario"],
                   ["nutricao", "oferta", "aniversario"], ["nutricao", "oferta", "aniversario"],
                   ["aniversario"]]


def test_cohort_listing_order(spark):
    contacts = spark.createDataFrame(
        [(1, "Ana", "11987654321", None, "15/03/2023"), (2, "Bia", "11987654322", None, "10/01/2024"),
         (3, "Caio", "11987654323", None, "nunca"), (4, "Davi", "11987654324", None, "10/01/2024 09:00")],
        "row_id long, NOME string, TELEFONE1 string, NASCIMENTO string, ULTCOMPRA string")
    got = [(r.row_id, r.position) for r in crm.cohort_listing(crm.valid_contacts(contacts), AS_OF)
           .orderBy("position").collect()]
    assert got == [(3, 1), (4, 2), (2, 3), (1, 4)]


def test_audit_log_ids_follow_time_then_seq(spark):
    from arflow.operators import activity

    events = spark.createDataFrame(
        [(3, dt.datetime(2024, 1, 2), "CRM WHATSAPP", "a", "55119", "u1"),
         (1, dt.datetime(2024, 1, 3), "CRM WHATSAPP", "b", "55119", "u1"),
         (2, dt.datetime(2024, 1, 2), "OBSERVACAO SALVA", "c", "55118", "u2")],
        "seq long, timestamp timestamp_ntz, action_type string, details string, client_phone string, username string")
    rows, n = activity.numbered_events(events)
    assert n == 3 and [(r.id, r.details) for r in rows.orderBy("id").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_crm_cards_hold_state_labels_and_messages(spark):
    contacts = spark.createDataFrame(
        [(1, "  Ana ", "Souza", "(11) 98765-4321", "05/03/1990", "10/12/2023", "F", "3000"),
         (2, "Bia {nascimento}", None, "3234-5678", "x", None, None, None),
         (3, None, " ", "11987654321", None, None, "F", None), (4, "Caio", None, None, None, None, None, None)],
        "row_id long, NOME string, SOBRENOME string, TELEFONE1 string, NASCIMENTO string, ULTCOMPRA string, "
        "SEXO string, LIMITE string")
    state = spark.createDataFrame([("5511987654321", "2 - Nutrição", None)],
                                  "telefone string, status_crm string, observacao string")
    settings = spark.createDataFrame([("crm_msg_oferta", "{nome}: {ultcompra} & {nascimento}"), ("crm_msg_nutricao", None)],
                                     "key string, value string")
    ana, bia = crm.crm_cards(contacts, state, settings, AS_OF).orderBy("row_id").collect()
    assert (ana.nome, ana.telefone, ana.is_whatsapp, ana.sexo, ana.limite) == ("Ana Souza", "5511987654321", True, "F", "3000")
    assert (ana.obs_salva, ana.status_crm, bia.obs_salva, bia.status_crm) == ("", "2 - Nutrição", "", "")
    assert (bia.nome, bia.telefone, bia.is_whatsapp, bia.limite) == ("Bia {nascimento}", "551932345678", False, "")
    codes = {"aquisicao", "nutricao", "oferta", "posvenda", "recuperacao", "aniversario"}
    assert set(ana.mensagens) == set(bia.mensagens) == codes
    assert ana.mensagens["oferta"].texto == f"Ana Souza: {ana.ultcompra} & {ana.nascimento}"
    assert "2023" in ana.ultcompra and "05" in ana.nascimento
    assert bia.mensagens["oferta"].texto == f"Bia {{nascimento}}: {bia.ultcompra} & {bia.nascimento}"
    assert {ana.mensagens[c].texto for c in codes - {"oferta"}} == {"Olá Ana Souza!"}
    assert "5511987654321" in ana.mensagens["nutricao"].url and ana.mensagens["nutricao"].url.endswith("Ol%C3%A1%20Ana%20Souza%21")
    assert {m.url for m in bia.mensagens.values()} == {""}


def test_worklist_estimates_lie_near_the_exact_values(spark, sf001):
    exact = {}
    for r in jobs.collections_worklist(spark, sf001).select("group_key", "telefone", "dias").collect():
        exact.setdefault(r.group_key, []).append((r.telefone, r.dias))
    debtors = {r.group_key: r.debtors_estimate for r in jobs.approx_distinct_debtors(spark, sf001).collect()}
    late = {r.group_key: r for r in jobs.approx_days_late_quantiles(spark, sf001).collect()}
    assert set(debtors) == set(late) == {"lembrete", "hoje", "atraso_leve", "atraso_grave"}
    for key in debtors:
        rows = exact.get(key, [])
        n = len({phone for phone, _ in rows})
        assert abs(debtors[key] - n) <= 0.05 * n
        days = sorted(d for _, d in rows)
        for share, value in ((0.5, late[key].p50), (0.9, late[key].p90)):
            if not days:
                assert value is None
                continue
            low, high = bisect_left(days, value), bisect_right(days, value)
            slack = max(0.01 * len(days), 1)
            assert low < high and low + 1 - slack <= share * len(days) <= high + slack
