"""Packages with other member names and usual indexes. Their pages are made up for the tests."""

from __future__ import annotations

import gzip
import json
import zipfile

from arflow.llm.warc_zip import write_archives
from arflow.llm.web_packages import read_web_packages


def record(name: str, payload: bytes) -> bytes:
    body = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n" + payload
    head = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nwarc-target-uri: http://a.org/{name}\r\n"
            f"WARC-Date: 2020-01-02T03:04:05Z\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: {len(body)}")
    return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_packages_of_other_tools_are_read(spark, tmp_path):
    names = {"first": ["a", "b", "c"], "second": ["d", "e"], "third": ["f", "g"], "plain": ["h"]}
    texts = {n: (n * 50_000 + "\r\n\r\n é").encode() for own in names.values() for n in own}
    path, places = str(tmp_path / "other.zip"), {}
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
        for file, own in names.items():
            data = b""
            for n in own:
                packed = record(n, texts[n]) if file == "plain" else gzip.compress(record(n, texts[n]), 0)
                places[n] = (len(data), len(packed))
                data += packed
            package.writestr(f"archive/{file}.warc" + ("" if file == "plain" else ".gz"), data)
        lines = [f"org,a)/{n} 20200102030405 " + json.dumps({"url": f"http://a.org/{n}", "filename": f"{file}.warc{end}",
                 "offset": str(places[n][0]), "length": places[n][1]})
                 for file, end in (("first", ".gz"), ("plain", "")) for n in names[file]]
        package.writestr("indexes/index.cdxj", "\n".join(['!meta 0 {"format": "cdxj"}', *lines, lines[0], ""]))
        table = [f"org,a)/{n} 20200102030405 {places[n][1]} {places[n][0]} archive/second.warc.gz" for n in names["second"]]
        package.writestr("indexes/second.cdx.gz", gzip.compress("\n".join([" CDX N b S V g", *table]).encode()))
        package.writestr("datapackage.json", "{}")
    with zipfile.ZipFile(tmp_path / "empty.zip", "w"):
        pass
    found = read_web_packages(spark.createDataFrame([(path,), (str(tmp_path / "empty.zip"),), (None,)], "path string")).collect()
    assert sorted((r.url, bytes(r.payload)) for r in found) == [(f"http://a.org/{n}", texts[n]) for n in sorted(texts)]
    assert {(r.record_type, r.date) for r in found} == {("response", "2020-01-02T03:04:05Z")}
    assert {r.member for r in found} == {"archive/first.warc.gz", "archive/second.warc.gz", "archive/third.warc.gz", "archive/plain.warc"}


def test_own_packages_are_read_too(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://b.org/{i}", f"<p>{i}</p>") for i in range(20)],
                                  "page_id bigint, url string, html string")
    found = read_web_packages(write_archives(pages, str(tmp_path / "own"))).collect()
    assert sorted(bytes(r.payload).decode() for r in found) == sorted(f"<p>{i}</p>" for i in range(20))
