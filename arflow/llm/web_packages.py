"""Records of web-archive packages made by other tools, fetched by range.

Such a ZIP package holds any number of WARC files under ``archive/`` and indexes of
their records under ``indexes/``, as CDXJ lines or as a CDX table. A WARC file that
no index names is walked record by record instead.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from arflow.llm.warc_zip import Member, member_start, read_directory

RECORD = ("path string, member string, at bigint, record_id string, record_type string, url string, date string, "
          "payload binary")
_SPLIT = 32 << 20
_CHUNK = 1 << 20


def indexed_places(index: bytes) -> Iterator[tuple[str, int, int]]:
    """File name, place and size of every record that a CDXJ or CDX index names."""
    text = (gzip.decompress(index) if index[:2] == b"\x1f\x8b" else index).decode()
    columns: list[str] = []
    for line in text.split("\n"):
        if line.lstrip().startswith("CDX "):
            columns = line.split()[1:]
        elif columns and line.strip():
            # The legend's letters: g file name, V place in the compressed file, S compressed size.
            row = dict(zip(columns, line.split()))
            yield row["g"], int(row["V"]), int(row["S"])
        elif line.count(" ") >= 2 and not line.startswith("!"):
            row = json.loads(line.split(" ", 2)[2])
            yield row["filename"], int(row["offset"]), int(row["length"])


def walked_places(file, start: int, size: int) -> Iterator[tuple[int, int]]:
    """Place and size of every separately compressed record of a WARC file, found by unpacking it."""
    at, begin, unpack, rest = 0, 0, zlib.decompressobj(31), b""
    while at < size or rest:
        if not rest:
            rest = file.read_at(min(_CHUNK, size - at), start + at)
            at += len(rest)
        unpack.decompress(rest)
        rest = unpack.unused_data
        if unpack.eof:
            end = at - len(rest)
            yield begin, end - begin
            begin, unpack = end, zlib.decompressobj(31)
    if begin < size:
        raise ValueError(f"the record at {begin} is cut off")


def record_places(file, members: dict[str, Member]) -> Iterator[tuple[str, int, int]]:
    """Member name, place in its WARC file and size of every record of a package, each once."""
    archives = {n.rsplit("/", 1)[1]: n for n in members if n.startswith("archive/") and n.endswith((".warc.gz", ".warc"))}
    places = set()
    for name, member in members.items():
        if name.startswith("indexes/") and name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            for own, at, size in indexed_places(file.read_at(member.size, member_start(file, member))):
                places.add((archives[own.rsplit("/", 1)[-1]], at, size))
    yield from sorted(places)
    for name in sorted(set(archives.values()) - {p[0] for p in places}):
        if name.endswith(".warc"):
            raise ValueError(f"{name} is neither compressed nor indexed")
        for at, size in walked_places(file, member_start(file, members[name]), members[name].size):
            yield name, at, size


def record_fields(record: bytes) -> dict:
    """Id, type, address, date and payload of a record; an HTTP message's payload is what follows its header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    body = rest[:int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "payload": body}


def read_web_packages(packages: DataFrame) -> DataFrame:
    """Records of the ZIP packages at ``path``, whatever tool made them.

    Returns ``path``, ``member`` (the WARC file), ``at`` (the record's place in it), ``record_id``,
    ``record_type``, ``url``, ``date`` and ``payload``, which is as stored: transfer and content
    encodings are not undone, and a revisit has none. Of an indexed WARC file, the records
    that the index names are read. Large packages are read by several tasks. A package
    without WARC files gives no rows, nor does a null path; a path given twice is read twice. A
    WARC file that ends within a record is an error.
    """
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = read_directory(file, file.size())
                rows = pd.DataFrame(record_places(file, members), columns=["member", "at", "size"])
                for (member, part), own in rows.groupby(["member", rows["at"] // _SPLIT]):
                    yield pd.DataFrame({"path": [path], "member": [member], "part": [part],
                                        "start": [member_start(file, members[member])],
                                        "at": [own["at"].tolist()], "size": [own["size"].tolist()]})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples(index=False)):
            store, name = fs.FileSystem.from_uri(row.path)
            with store.open_input_file(name) as file:
                for i in range(0, len(row.at), 256):
                    found = []
                    for at, size in zip(row.at[i:i + 256], row.size[i:i + 256]):
                        data = file.read_at(int(size), int(row.start + at))
                        data = zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data
                        found.append({"path": row.path, "member": row.member, "at": int(at), **record_fields(data)})
                    yield pd.DataFrame(found)

    ranges = packages.select("path").where("path IS NOT NULL").mapInPandas(
        places, "path string, member string, part bigint, start bigint, at array<bigint>, size array<bigint>")
    return ranges.repartition("path", "member", "part").mapInPandas(records, RECORD)
