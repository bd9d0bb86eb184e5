"""Export readers against plain-Python readings of the same files.

The HTML report and the workbook here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pandas as pd
import pytest
from arflow.plans import jobs


def _python_csv_rows(path: str, content: bytes):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    lines = [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]
    lines = [line for line in lines if line != ""]
    if not lines:
        return []
    header = next(csv.reader([lines[0]], delimiter=";"))
    if len(header) < 2:
        return []
    up = [h.strip().upper() for h in header]

    def first(pred):
        return next((i for i, h in enumerate(up) if pred(h)), None)

    last_atual = max((i for i, h in enumerate(up) if "VALOR ATUAL" in h), default=None)
    pos = {"Nome": first(lambda h: "NOME CLIENTE" in h),
           "Telefone": first(lambda h: h in ("TELEFONE 1", "TELEFONE")),
           "Vencimento": first(lambda h: "DATA DE VENCIMENTO" in h and "ANTERIOR" not in h),
           "Valor": last_atual if last_atual is not None else first(lambda h: "VALOR R$" in h)}
    if any(v is None for v in pos.values()):
        return []
    out = []
    for n, line in enumerate(lines[1:], start=1):
        fields = next(csv.reader([line], delimiter=";"))
        if len(fields) > len(header):
            continue
        vals = {k: (fields[i] if i < len(fields) and fields[i] != "" else None) for k, i in pos.items()}
        out.append((path, n, vals["Nome"], vals["Telefone"], vals["Valor"], vals["Vencimento"]))
    return out


def test_csv_scan_matches_python_csv(spark, sf001):
    files = pd.read_parquet(os.path.join(sf001, "export_files.parquet"))
    expected = []
    for r in files.itertuples():
        name = r.path.rsplit("/", 1)[-1]
        if name.lower().endswith(".csv") and not name.startswith("CRM_"):
            expected += _python_csv_rows(r.path, bytes(r.content))
    got = [tuple(r) for r in jobs.scan_csv_exports(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


HTML = """<html><body><table><tr><td>Relatório</td></tr></table>
<table><thead><tr><th>Nome Cliente</th><th>Telefone</th><th>Dt. Vencto Ant.</th><th>Dt. Vencto</th>
<th>Valor R$</th><th>Valor Atual</th></tr></thead>
<tbody><tr><td> Ana </td><td>119</td><td>01/12/2023</td><td>01/01/2024</td><td>5,00</td><td>6,00</td></tr>
<tr><td>Bia</td><td>118</td><td></td><td>02/01/2024</td><td></td><td>7,00</td></tr>
<tr><td>Total</td><td>2</td></tr></tbody></table></body></html>"""


def _xlsx() -> bytes:
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
             '<c r="D1" t="s"><v>3</v></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t>Ana</t></is></c><c r="B2"><v>5511987654321</v></c>'
             '<c r="C2"><v>1234.5</v></c><c r="D2" s="1"><v>45311</v></c></row>'
             '<row r="3"><c r="A3" t="inlineStr"><is><t>Bia</t></is></c><c r="D3" s="1"><v>45312</v></c></row>'
             '</sheetData></worksheet>')
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>Nome</t></si><si><t>Telefone</t></si><si><t>Valor</t></si><si><t>Vencimento</t></si></sst>')
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><cellXfs>'
              '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    workbook = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_every_upload_is_read_or_reported(spark, sf001):
    files = pd.read_parquet(os.path.join(sf001, "export_files.parquet"))
    receivable = {p for p in files.path if not p.rsplit("/", 1)[-1].startswith("CRM_")}
    checks = {r.path: r.status for r in jobs.check_export_columns(spark, sf001).collect()}
    assert set(checks) == receivable
    found = jobs.scan_exports(spark, sf001).select("path", "status").distinct().collect()
    assert {r.path for r in found if r.status is None} == {p for p, s in checks.items() if s == "ok"}
    assert {r.path: r.status for r in found if r.status} == {p: s for p, s in checks.items() if s != "ok"}


FILES = "path string, modification_time timestamp_ntz, length long, content binary"


def _files(spark, contents: dict[str, bytes]):
    """Made-up uploads, each a minute newer than the one before."""
    start = dt.datetime(2024, 1, 20)
    return spark.createDataFrame([(path, start + dt.timedelta(minutes=n), len(data), data)
                                  for n, (path, data) in enumerate(contents.items())], FILES)


CSV = b"Nome Cliente;Telefone;Data de Vencimento;Valor R$\nAna;11987654321;21/01/2024;5,00\nBia;;21/01/2024;1\n"
UNUSABLE = {"up/empty.csv": (b"", "empty"), "up/short.csv": (b"Nome Cliente;Telefone\nAna;1\n", "missing column Valor"),
            "up/none.xls": (b"<p>no table</p>", "unreadable workbook"), "up/bad.xlsx": (b"PK", "unreadable workbook")}


def test_uploads_are_parsed_once(spark, sf001):
    plan = jobs.scan_exports(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1


def test_latest_upload(spark, sf001):
    files = pd.read_parquet(os.path.join(sf001, "export_files.parquet"))
    files["kind"] = ["contatos" if p.rsplit("/", 1)[-1].startswith("CRM_") else "receber" for p in files.path]
    expected = {k: g.sort_values(["modification_time", "path"]).path.iloc[-1] for k, g in files.groupby("kind")}
    got = {r.kind: r.path for r in jobs.latest_upload(spark, sf001).collect()}
    assert got == expected
