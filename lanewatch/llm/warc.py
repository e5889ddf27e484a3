"""Web archives (WARC) of pages: written by the tasks, read back record by record."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.texts import utf8
from lanewatch.session import materialize, work_folder

CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "<urn:page:{}>"
PAGE = re.compile(r"<urn:page:(-?\d+)>")


def write_archives(pages: DataFrame, folder: str, least_shared: int = 100, archive_bytes: int = 1 << 26) -> DataFrame:
    """Write a record per page to compressed archives below ``folder``; returns their ``path`` and ``records``.

    Of the pages whose HTML is the same and at least ``least_shared`` bytes long, the one with
    the smallest id is written in full and the others refer to it. A NULL page is empty, a
    NULL id or address is left blank, and pages that share the smallest id are all written in
    full. Every attempt of a task writes files of its own, and only those of attempts that
    succeeded are listed. ``folder`` must be shared by all executors.
    """
    body = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        utf8("html").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (body.where(F.length("payload") >= least_shared).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = body.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        path = out = None
        size = records = 0
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path = posixpath.join(folder, name)
                    out, size, records = store.open_output_stream(posixpath.join(root, name), compression=None), 0, 0
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = member.compress(record(*row)) + member.flush()
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return materialize(rows.mapInArrow(run, "path string, records long"))


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record: the page as an HTTP response, or a revisit without its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {RECORD.format('' if page_id is None else page_id)}",
            f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            f"WARC-Target-URI: {' '.join(url.split())}", "Content-Type: application/http; msgtype=response",
            f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {RECORD.format(refers_to)}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_archive(raw: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record, in order.

    The file is read a piece at a time and each gzip member is unpacked on its own. A record
    whose length or digests do not fit what it says raises ``ValueError``.
    """
    data = raw.read(CHUNK)
    while data:
        member, unpacked = zlib.decompressobj(31), []
        while not member.eof:
            data = data or raw.read(CHUNK)
            if not data:
                raise ValueError("the archive ends within a record")
            unpacked.append(member.decompress(data))
            data = member.unused_data
        head, _, rest = b"".join(unpacked).partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"badly framed record {headers.get('warc-record-id')}")
        block = rest[:length]
        _verify(headers, "warc-block-digest", block)
        if headers.get("warc-type") == "response":
            _verify(headers, "warc-payload-digest", block.partition(b"\r\n\r\n")[2])
        yield headers, block
        data = data or raw.read(CHUNK)


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of all archives in ``path``, of any kind and from any writer: ``record_id``, ``page_id``,
    ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``payload`` (NULL
    for a revisit).

    ``page_id`` and ``refers_to`` are NULL where a record is not named after a page. The payload of an
    HTTP response is its body, that of other records their whole block. ``payload_digest`` is the SHA-256
    in hexadecimal digits; the size and digest of a revisit are those that it gives for the page it stands
    for, and NULL where it gives none of that kind. Other columns of ``archives`` are ignored; without
    archives there are no records.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path in b.column(0).to_pylist():
                rows, size = [], 0
                with _store(path)[0].open_input_stream(_store(path)[1], compression=None) as raw:
                    for headers, block in read_archive(raw):
                        rows.append(_row(headers, block))
                        size += len(block)
                        if size >= 16 * CHUNK:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    # One archive per partition: they are large, and their list is short.
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, "record_id string, page_id long, url string, record_type string, payload_bytes long, "
                                  "payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), work_folder(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, also for ``file:/x`` and plain paths."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _verify(headers: dict[str, str], name: str, data: bytes) -> None:
    """Check a digest, written as ``algorithm:value`` in hexadecimal or base-32 digits.

    A digest by an algorithm that Python does not know cannot be checked and passes.
    """
    kind, _, digest = headers.get(name, "").partition(":")
    kind = kind.strip().lower().replace("sha-", "sha")
    if digest and kind in hashlib.algorithms_guaranteed and not kind.startswith("shake"):
        own = hashlib.new(kind, data).digest()
        if digest.strip().lower() != own.hex() and digest.strip().upper().rstrip("=") != base64.b32encode(own).decode().rstrip("="):
            raise ValueError(f"{name} of record {headers.get('warc-record-id')} does not fit")


def _page(urn: str | None) -> int | None:
    found = PAGE.fullmatch(urn or "")
    return int(found[1]) if found else None


def _row(headers: dict[str, str], block: bytes) -> tuple:
    kind, payload, size = headers.get("warc-type"), block, None
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:").lower()
    if headers.get("content-type", "").replace(" ", "").startswith("application/http") and kind in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = next((int(v) for k, _, v in (line.partition(b":") for line in http.split(b"\r\n"))
                     if k.strip().lower() == b"content-length" and v.strip().isdigit()), None)
    if kind != "revisit":
        size = len(payload)
    if not re.fullmatch("[0-9a-f]{64}", digest):
        digest = None if kind == "revisit" else hashlib.sha256(payload).hexdigest()
    return (headers.get("warc-record-id"), _page(headers.get("warc-record-id")), headers.get("warc-target-uri"), kind, size, digest,
            _page(headers.get("warc-refers-to")), None if kind == "revisit" else payload)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["record_id", "page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
