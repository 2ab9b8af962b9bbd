"""Web archives in ZIP packages: writing pages as WARC records, and reading records by range without unpacking.

A package holds its records in ``archive/data.warc.gz`` and their places in ``indexes/index.jsonl``, both stored
without further compression.  Each record is a gzip member of its own, so any of them can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.llm.tables import kept, small_side, table
from tillstream.llm.words import pieces
from tillstream.llm.zip_members import members
from tillstream.session import work_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads from this size on are stored once and referred to by their repeats.
LEAST_SHARED = 100
PACKAGE_BYTES = 1 << 30
READ_BYTES = 4 << 20
_ID = "urn:page:"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~-._")
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{_ID}{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to packages in ``folder`` and returns a table of their paths.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest page_id is stored and the others
    refer to it.  Rows repeated with that same page_id are stored as well.  A null html is an empty payload.  A package
    has a name of its own, so a task that is run again leaves only a file that no table names.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    groups = rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("stored"), F.count("*").alias("pages"))
    groups = kept(groups.filter("pages > 1 and stored is not null").select("digest", "stored"), "repeats")
    rows = rows.join(small_side(groups), "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        records = (row for batch in batches for piece in pieces(batch, "payload") for row in piece.to_pylist())
        row = next(records, None)
        while row is not None:
            path, index, size = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            store, name = FileSystem.from_uri(path)
            with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and size < PACKAGE_BYTES:
                        packed = gzip.compress(_record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date), 5, mtime=0)
                        data.write(packed)
                        index.append(json.dumps({"offset": size, "length": len(packed)}))
                        size += len(packed)
                        row = next(records, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.record_batch([pa.array([path])], ["path"])

    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(folder)
    store.create_dir(name)
    return kept(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string"), "packages")


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts each package's records into runs to be read at once."""
    from pyarrow.fs import FileSystem

    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                found = {m.name: m for m in members(file)}
                data, index = found[DATA], found[INDEX]
                if not (data.stored and index.stored):
                    raise ValueError(f"{path} holds compressed members")
                file.seek(index.offset)
                places = [json.loads(line) for line in file.read(index.size).splitlines()]
            runs: list[tuple[int, list[int]]] = []
            for place in places:
                if not runs or sum(runs[-1][1]) > READ_BYTES or runs[-1][0] + sum(runs[-1][1]) != data.offset + place["offset"]:
                    runs.append((data.offset + place["offset"], []))
                runs[-1][1].append(place["length"])
            yield pa.record_batch([pa.array([path] * len(runs), pa.string()), pa.array([r[0] for r in runs], pa.int64()), pa.array([r[1] for r in runs], pa.list_(pa.int64()))], ["path", "offset", "lengths"])


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][1 + len(_ID):-1]) if len(fields.get(name, "")) > len(_ID) + 2 else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload": payload if fields["WARC-Type"] == "response" else None,
            "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Reads all records of the packages that a table of paths names.

    Returns page_id, url, payload (null for a revisit), payload_bytes, payload_digest, record_type and refers_to.
    Only the directories, the indexes and the records themselves are read.  A damaged payload is an error.
    """
    wanted = pa.schema([f for f in _RECORD if with_payload or f.name != "payload"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for batch in batches:
            for row in batch.to_pylist():
                store, name = FileSystem.from_uri(row["path"])
                with store.open_input_file(name) as file:
                    data = file.read_at(sum(row["lengths"]), row["offset"])
                records, at = [], 0
                for length in row["lengths"]:
                    records.append(_parsed(zlib.decompress(data[at:at + length], 31)))
                    at += length
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in wanted.names} for r in records], wanted)

    runs = packages.repartition("path").mapInArrow(_places, "path string, offset long, lengths array<long>")
    kinds = {"string": "string", "int64": "long", "binary": "binary"}
    return runs.repartition("path", "offset").mapInArrow(read, ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in wanted))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all ``pages`` to packages and describes the records read back from them."""
    packages = write_packages(table(spark, tables_dir, "pages"), work_folder(spark, "web-archives"))
    return read_packages(packages, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
