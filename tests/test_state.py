"""Table versions that follow each other, the shared audit log, and requests that are applied once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from arflow.operators.applied import BLOCK, not_applied, with_applied
from arflow.sources.tables import written


def test_applied_requests_are_kept_as_ranges(spark):
    rng = random.Random(1)
    seen, applied = set(), None
    for _ in range(4):
        seqs = [rng.randrange(-2 * BLOCK, 3 * BLOCK) for _ in range(6000)]
        df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(3)
        if applied is not None:
            assert {r.seq for r in not_applied(df, applied).collect()} == set(seqs) - seen
        applied = written(with_applied(applied, df.withColumn("source", F.lit("a"))), "applied")
        seen |= set(seqs)
    rows = applied.collect()
    assert sum(r.last - r.first + 1 for r in rows) == len(seen) and {s for r in rows for s in range(r.first, r.last + 1)} == seen
    whole = with_applied(applied, spark.range(-2 * BLOCK, 3 * BLOCK).select(F.lit("a").alias("source"), F.col("id").alias("seq")))
    assert whole.count() == 5


def _one_at_a_time(tables):
    """Customers after all funnel changes, sign-ups and new worklist phones, applied one by one."""
    people = [dict(r.asDict(), origin="existing", ref=r.id) for r in sorted(tables["customers"], key=lambda r: r.id)]

    def insert(**values):
        people.append({"cpf": None, "endereco": None, "outros_dados": None, "lgpd_consent": False, "assigned_to": None} | values)
    for c in sorted(tables["funnel_changes"], key=lambda c: c.seq):
        if not c.telefone or not c.cliente_nome:
            continue
        same = [p for p in people if p["whatsapp"] == c.telefone]
        if not same:
            insert(origin="funnel", ref=c.seq, nome_completo=c.cliente_nome, whatsapp=c.telefone, assigned_to=c.username)
        elif same[0]["assigned_to"] is None:
            for p in same:
                p["assigned_to"] = c.username
    for s in sorted(tables["accepted"], key=lambda s: s.seq):
        fields = {f: s[f] for f in ("nome_completo", "cpf", "whatsapp", "endereco", "outros_dados")} | {"lgpd_consent": True}
        found = [p for p in people if p["cpf"] == s.cpf] or [p for p in people if p["whatsapp"] == s.whatsapp]
        if found:
            found[0].update(fields)
        else:
            insert(origin="signup", ref=s.seq, **fields)
    known = {p["whatsapp"] for p in people}
    for f in tables["firsts"]:
        if f.telefone not in known:
            insert(origin="sheet", ref=f.row_id, nome_completo=f.nome.strip(), whatsapp=f.telefone)
    return people


def test_contents_tell_any_change_of_rows(spark):
    from arflow.operators.upkeep import contents

    def digest(rows, columns="a string, b string"):
        (found,) = contents({"t": spark.createDataFrame(rows, columns).repartition(3)}).collect()
        return found.columns, found.digest
    base = [("x", None), ("x", None), (None, "x"), ("", "y")]
    assert digest(base) == digest(base[::-1])
    changed = [base[:-1], base + base[:1], [("x", None), (None, "x"), (None, "x"), ("", "y")],
               [*base[:-1], (None, "y")], [*base[:-1], ("", "z")], [("x", ""), *base[1:]], []]
    assert len({digest(base), *map(digest, changed), digest(base, "a string, c string")}) == len(changed) + 2
