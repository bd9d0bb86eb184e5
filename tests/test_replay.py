"""Order-dependent customer merges against a one-at-a-time replay in plain Python."""

from __future__ import annotations

import os
import random

import pandas as pd
from arflow.plans import jobs

FIELDS = ["nome_completo", "cpf", "whatsapp", "endereco", "outros_dados"]


def brute_force_signups(customers: pd.DataFrame, signups: pd.DataFrame):
    rows = {("existing", int(r.id)): {f: getattr(r, f) for f in FIELDS} | {"lgpd_consent": r.lgpd_consent}
            for r in customers.itertuples()}
    def order(k):
        return (0 if k[0] == "existing" else 1, k[1])
    changed, outcomes = set(), {}
    for s in signups.sort_values("seq").itertuples():
        ok = all(isinstance(getattr(s, f), str) and getattr(s, f) != "" for f in ["nome_completo", "cpf", "whatsapp"])
        if not ok or s.lgpd_consent != "on":
            outcomes[s.seq] = ("rejected", None, None)
            continue
        hits = sorted((k for k, r in rows.items() if r["cpf"] == s.cpf), key=order)
        how = "cpf"
        if not hits:
            hits, how = sorted((k for k, r in rows.items() if r["whatsapp"] == s.whatsapp), key=order), "phone"
        if hits:
            rec = rows[hits[0]]
            rec.update(nome_completo=s.nome_completo, endereco=s.endereco, outros_dados=s.outros_dados,
                       lgpd_consent=True)
            rec["whatsapp" if how == "cpf" else "cpf"] = s.whatsapp if how == "cpf" else s.cpf
            key = hits[0]
        else:
            how, key = "new", ("inserted", int(s.seq))
            rows[key] = {f: getattr(s, f) for f in FIELDS} | {"lgpd_consent": True}
        changed.add(key)
        outcomes[s.seq] = (how, key[0], key[1])
    return {k: rows[k] for k in changed}, outcomes


def _norm(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_merge_signups_equals_replay(spark, sf001):
    customers = pd.read_parquet(os.path.join(sf001, "customers.parquet"))
    signups = pd.read_parquet(os.path.join(sf001, "signups.parquet"))
    expected, outcomes = brute_force_signups(customers, signups)
    got = {(r.origin, r.ref): {f: r[f] for f in FIELDS} | {"lgpd_consent": r.lgpd_consent}
           for r in jobs.merge_signups(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, rec in expected.items():
        assert {f: _norm(v) for f, v in rec.items()} == {f: _norm(v) for f, v in got[k].items()}, k
    reg = {r.seq: (r.outcome, r.origin, r.ref) for r in jobs.register_signups(spark, sf001).collect()}
    assert reg == outcomes


def test_identity_groups_are_connected_components(spark, sf001):
    groups = jobs.customer_identity_groups(spark, sf001).toPandas()
    customers = pd.read_parquet(os.path.join(sf001, "customers.parquet"))
    signups = pd.read_parquet(os.path.join(sf001, "signups.parquet"))
    ok = (signups.nome_completo.fillna("") != "") & (signups.cpf.fillna("") != "") & \
         (signups.whatsapp.fillna("") != "") & (signups.lgpd_consent == "on")
    recs = [("customer", int(r.id), r.cpf, r.whatsapp) for r in customers.itertuples()] + \
           [("signup", int(r.seq), r.cpf, r.whatsapp) for r in signups[ok].itertuples()]
    parent = {(k, r): (k, r) for k, r, _, _ in recs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen: dict[str, tuple] = {}
    for k, r, cpf, ph in recs:
        for v in (("c", cpf), ("p", ph)):
            if isinstance(v[1], str) and v[1] != "":
                if v in seen:
                    a, b = find(seen[v]), find((k, r))
                    parent[max(a, b, key=lambda t: (t[0] != "customer", t[1]))] = \
                        min(a, b, key=lambda t: (t[0] != "customer", t[1]))
                else:
                    seen[v] = (k, r)
    expected = {(k, r): find((k, r)) for k, r, _, _ in recs}
    got = {(r.kind, r.ref): (r.group_kind, r.group_ref) for r in groups.itertuples()}
    assert got == expected
