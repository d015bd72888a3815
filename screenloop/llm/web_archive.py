"""WARC records in ZIP packages: written by Spark tasks, read back by range.

A package holds ``archive/data.warc.gz`` (each record compressed on its own) and an index with every
record's place, both stored in the ZIP without further compression. A reader therefore needs the
ZIP's directory, the index, and then only the bytes of the records it wants; nothing is extracted.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenloop.llm.staging import fresh_folder, text_blocks, written

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
BLOCK_BYTES = 4 << 20
#: Records in a package at most, as its index is held in memory.
MAX_RECORDS = 100_000
#: Names the reason of a revisit: its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# ZIP structures: signatures, and the layouts of their fixed parts.
END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
MASK32 = 0xFFFFFFFF


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a folder that tasks can reach: a URI, or a plain shared path."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    if path.startswith(("s3a:", "s3n:")):  # Hadoop's names for S3
        path = "s3" + path[3:]
    return fs.FileSystem.from_uri(path)


# ---------------------------------------------------------------- writing


@dataclass(frozen=True)
class Crawl:
    """What the records of one run share: their date, and the namespace of their ids."""

    date: str
    namespace: uuid.UUID

    @classmethod
    def now(cls) -> Crawl:
        return cls(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), uuid.uuid4())

    def response_id(self, page: str | None, digest: str) -> str:
        """Id of a page's response, which a revisit can name without having seen the record."""
        return f"<urn:uuid:{uuid.uuid5(self.namespace, f'{page} {digest}')}>"


def warc_record(crawl: Crawl, page: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record; with ``refers_to``, a page_id, a revisit without payload."""
    digest, revisit = payload_digest(payload), refers_to is not None
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if revisit else crawl.response_id(page, digest),
        "WARC-Date": crawl.date,
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": crawl.response_id(refers_to, digest) if revisit else None,
        "Refers-To-Page": refers_to,
        "Page-ID": page,
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in head.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def _compressed(batches: Iterator[pa.RecordBatch], crawl: Crawl) -> Iterator[tuple[int | None, bytes]]:
    """page_id and compressed WARC record of every page."""
    for batch in batches:
        ids, urls, refers = (batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
        for start, payloads in text_blocks(batch, "html", BLOCK_BYTES):
            for i, payload in enumerate(payloads, start):
                text = [None if x is None else str(x) for x in (ids[i], refers[i])]
                yield ids[i], gzip.compress(warc_record(crawl, text[0], urls[i], payload, text[1]), 3, mtime=0)


def write_packages(pages: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Write every page as a WARC record; returns the packages' paths and sizes.

    A task starts a new package after ``max_records`` records.

    Pages with equal html share one ``response`` (that of the smallest page_id); the others are
    ``revisit`` records that refer to it. Repeated rows of a page are repeated records under one id. A repeated attempt of a task writes a package of its own;
    only the paths of successful attempts are returned, so a lost executor leaves no double records.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    # Read from files, this side of the join lets Spark split a digest that very many pages share.
    first = written(named.groupBy("digest").agg(F.min("page_id").alias("first")), "first-copies")
    joined = named.join(first, "digest").select(
        "page_id", "url", "html", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to")
    )
    folder, crawl = fresh_folder(pages, "packages"), Crawl.now()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        store.create_dir(root)
        pending = _compressed(batches, crawl)
        for record in pending:
            path, index, at = f"{root}/{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as records:
                    for page, data in chain([record], islice(pending, max_records - 1)):
                        records.write(data)
                        index.append(json.dumps({"page_id": page, "offset": at, "length": len(data)}))
                        at += len(data)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "n_records"])

    return written(joined.mapInArrow(write, "path string, n_records long"), "packages")


# ---------------------------------------------------------------- reading


@dataclass(frozen=True)
class Member:
    """A stored ZIP member: where its bytes lie in the package."""

    name: str
    start: int
    size: int


def _read(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the package ends before byte {start + size}")
    return data


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """Members of a ZIP package, from its central directory (ZIP64 included)."""
    size = file.size()
    tail_size = min(size, 22 + 0xFFFF + 20)
    tail = _read(file, size - tail_size, tail_size)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack_from("<H2I", tail, end + 10)
    if tail[max(0, end - 20) : end].startswith(LOCATOR64):
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        end64 = _read(file, at, 56)
        if not end64.startswith(END64):
            raise ValueError("damaged ZIP64 end record")
        count, length, start = struct.unpack_from("<3Q", end64, 32)
    directory, members, at = _read(file, start, length), {}, 0
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP directory")
        method, packed, full = struct.unpack_from("<H8x2I", directory, at + 10)
        n_name, n_extra, n_comment = struct.unpack_from("<3H", directory, at + 28)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        packed, offset = _wide(extra, full, packed, offset)
        if method == 0:
            local = _read(file, offset, 30)
            if not local.startswith(LOCAL):
                raise ValueError(f"damaged ZIP member {name}")
            members[name] = Member(name, offset + 30 + sum(struct.unpack_from("<2H", local, 26)), packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def _wide(extra: bytes, full: int, packed: int, offset: int) -> tuple[int, int]:
    """Size and offset of a member; values that need 64 bits stand in extra field 1, in this order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            if full == MASK32:
                next(values)
            packed = next(values) if packed == MASK32 else packed
            offset = next(values) if offset == MASK32 else offset
        at += 4 + size
    return packed, offset


def read_index(packages: DataFrame) -> DataFrame:
    """Place of every record in the packages: path, page_id, start and length in bytes."""
    spark = packages.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _open_store(path)
                with store.open_input_file(name) as file:
                    members = zip_members(file)
                    index = _read(file, members[INDEX].start, members[INDEX].size).decode().splitlines()
                rows = [json.loads(line) for line in index]
                columns = [
                    pa.array([path] * len(rows)),
                    pa.array([r["page_id"] for r in rows], pa.int64()),
                    pa.array([members[RECORDS].start + r["offset"] for r in rows], pa.int64()),
                    pa.array([r["length"] for r in rows], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "page_id", "start", "length"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartition(parts).mapInArrow(read, "path string, page_id long, start long, length long")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records of ``index`` by range, in tasks of neighbouring records.

    Returns one row per record: page_id, record_type, refers_to, payload (NULL for revisits),
    payload_bytes and payload_digest of the full payload. Digests of payloads read are verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            out: list[tuple] = []
            size = 0
            for row in batch.to_pylist():
                if row["path"] != path:
                    path = row["path"]
                    store, name = _open_store(path)
                    file = store.open_input_file(name)
                fields, payload = parse_record(gzip.decompress(_read(file, row["start"], row["length"])))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                response = fields["WARC-Type"] == "response"
                if response and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record of page {row['page_id']}")
                page, refers = fields.get("Page-ID"), fields.get("Refers-To-Page")
                out.append(
                    (
                        None if page is None else int(page), fields["WARC-Type"], None if refers is None else int(refers),
                        payload if response else None, int(fields["Payload-Length"]), digest,
                    )
                )
                size += len(payload)
                if size > BLOCK_BYTES:
                    yield _batch(out)
                    out, size = [], 0
            yield _batch(out)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartitionByRange(parts, "path", "start").sortWithinPartitions("path", "start").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {
        "page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(),
        "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    }
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))
