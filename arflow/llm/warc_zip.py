"""Web archives in ZIP packages: written by every task, read by byte ranges.

A package holds one WARC file of separately compressed records and an index of
their places, both stored without further compression, so a reader can find any
record from the package's directory and fetch it alone. The reader here parses
the directory itself, ZIP64 fields included, and never extracts a member.

Pages with equal payloads are written once; the others become revisit records
that name it. Packages lie in the cluster's shared folder and are opened with
Arrow's file systems, which know local paths, HDFS and object stores.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.llm.staging import staged
from arflow.sources.tables import fresh_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
_RECORD = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPLIT = 32 << 20
_TAIL = 1 << 16


# ---------------------------------------------------------------------- writing

def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; that of a revisit keeps the HTTP header, which tells the payload's length, but no payload."""
    revisit = refers_to is not None
    body = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            .encode() + (b"" if revisit else payload))
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to ZIP packages under ``folder``.

    The payload is ``html`` in UTF-8 (null: empty). Of equal payloads of at least
    ``min_bytes`` bytes, that with the smallest ``page_id`` is a response and the
    others revisit it; rows that repeat this id, and all smaller payloads, are
    responses. Returns the packages written: ``path``, ``records``. A task that is
    run again writes a new package, and only those returned count.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"))
    firsts = staged(hashed.where(F.octet_length("html") >= min_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "first"),
        "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, count, places, at = f"{folder}/{uuid.uuid4().hex}.zip", 0, [], 0
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rsplit("/", 1)[0], recursive=True)
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                while batch is not None:
                    for row in batch.itertuples(index=False):
                        page_id, other = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                        digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
                        pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                        record = pack.compress(warc_record(page_id, row.url, row.html.encode(), digest, other))
                        record += pack.flush()
                        member.write(record)
                        places.append(f"{at} {len(record)}\n")
                        at += len(record)
                        count += 1
                    batch = next(batches, None)
            with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                member.write("".join(places).encode())
        yield pd.DataFrame({"path": [path], "records": [count]})

    rows = hashed.join(firsts, "sha1", "left").select("page_id", "url", "html", "sha1", refers.alias("refers_to"))
    return staged(rows.mapInPandas(write, "path string, records bigint"), "packages")


# ---------------------------------------------------------------------- reading

@dataclass(frozen=True)
class Member:
    """A member of a package: where its local header lies, its stored size and compression method."""

    header: int
    size: int
    method: int


def read_directory(file, size: int) -> dict[str, Member]:
    """Members of a ZIP package from its central directory; ``file`` reads ranges with ``read_at``."""
    tail_at = max(0, size - _TAIL - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    length, begin = struct.unpack_from("<II", tail, end + 12)
    if 0xFFFFFFFF in (length, begin) or struct.unpack_from("<H", tail, end + 10)[0] == 0xFFFF:
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("ZIP64 package without its locator")
        length, begin = struct.unpack_from("<QQ", file.read_at(56, struct.unpack_from("<Q", locator, 8)[0]), 40)
    directory, members, at = file.read_at(length, begin), {}, 0
    while at + 46 <= len(directory) and directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        stored, full = struct.unpack_from("<II", directory, at + 20)
        name_size, extra_size, note_size = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, place = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while place + 4 <= len(extra):
            kind, own = struct.unpack_from("<HH", extra, place)
            if kind == 1:  # ZIP64: 64-bit values of the fields above that are full, in this order
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, place + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            place += 4 + own
        members[name] = Member(header, stored, method)
        at += 46 + name_size + extra_size + note_size
    return members


def member_start(file, member: Member) -> int:
    """Place of a stored member's first byte."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("only stored members can be read by ranges")
    name_size, extra_size = struct.unpack_from("<HH", file.read_at(30, member.header), 26)
    return member.header + 30 + name_size + extra_size


def parse_record(record: bytes) -> dict:
    """A record's page, type and payload; a revisit's length and digest come from its headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    number = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    found = {"page_id": int(number) if number else None, "url": fields.get("WARC-Target-URI"),
             "record_type": fields["WARC-Type"], "refers_to": None}
    if found["record_type"] == "revisit":
        length = next(line for line in http.decode().split("\r\n") if line.lower().startswith("content-length:"))
        return found | {"payload": None, "payload_bytes": int(length.split(":")[1]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "refers_to": int(fields["WARC-Refers-To"][len("<urn:page:"):-1])}
    return found | {"payload": payload, "payload_bytes": len(payload),
                    "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the ZIP packages at ``path``, fetched by its range.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to``. Large packages
    are read by several tasks.
    """
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = read_directory(file, file.size())
                index = file.read_at(members[INDEX].size, member_start(file, members[INDEX]))
                start = member_start(file, members[RECORDS])
            rows = pd.read_csv(io.BytesIO(index), sep=" ", names=["at", "size"], dtype="int64")
            rows["at"] += start
            for (part,), own in rows.groupby([rows["at"] // _SPLIT]):
                yield pd.DataFrame({"path": [path], "part": [part], "at": [own["at"].tolist()],
                                    "size": [own["size"].tolist()]})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples(index=False)):
            store, name = fs.FileSystem.from_uri(row.path)
            with store.open_input_file(name) as file:
                for i in range(0, len(row.at), 256):
                    yield pd.DataFrame([parse_record(zlib.decompress(file.read_at(int(size), int(at)), 31))
                                        for at, size in zip(row.at[i:i + 256], row.size[i:i + 256])]).astype(
                        {"page_id": "Int64", "refers_to": "Int64"})

    ranges = packages.select("path").mapInPandas(
        places, "path string, part bigint, at array<bigint>, size array<bigint>")
    return ranges.repartition("path", "part").mapInPandas(records, _RECORD)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to packages in the shared work folder and read their records back."""
    return read_archives(write_archives(pages, fresh_path(pages.sparkSession, "warc"), min_bytes))
