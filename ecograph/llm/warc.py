"""Write web pages to WARC archives, and read archives back even where parts of them are damaged.

Each record is a gzip member of its own. The reader checks every record: the gzip checksum, the version line, the
lengths and the payload digest. Where a check fails, it looks for the next place at which a valid record starts, goes
on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecograph.llm.storage import open_folder, written

VERSION = b"WARC/1.1\r\n"
STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK = 1 << 20
FOUND = ("file string, start long, end long, gap string, record_type string, record_id string, refers_to string, "
         "uri string, payload_digest string, payload_bytes long, payload binary")


class Damage(Exception):
    """A record that fails a check."""


class Record(NamedTuple):
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def _lines(fields: dict[str, str | None]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()


def record_bytes(record_id: str, uri: str | None, date: str, payload: bytes, digest: str,
                 refers_to: str | None = None) -> bytes:
    """One compressed record: a response, or a revisit without payload if ``refers_to`` names another record."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html", "Content-Length": str(len(payload))}) + b"\r\n"
    body = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": date, "WARC-Target-URI": None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": refers_to and f"<urn:{refers_to}>",
        "WARC-Profile": PROFILE if refers_to else None, "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body))}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + _lines(fields) + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 100, file_bytes: int = 64 << 20) -> DataFrame:
    """Write one record per row to archives in ``folder`` and return their names (``file``).

    The payload is the html in UTF-8, empty for null. Of rows with equal payloads of at least ``min_revisit_bytes``,
    the one with the smallest id is stored as a response and the others as revisits of it; shorter payloads are always
    stored. Repeated ids give a record each, and of repeated smallest ids each is a response. Rows with null ids are
    responses. ``date`` is the crawl time that the records state.

    Payloads are compared by digest only, and the html itself is never gathered by payload, so one page that a third
    of all rows share is no burden. A retried task writes new files; the returned names are those that count.
    """
    data = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), data.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = rows.where((F.octet_length("html") >= min_revisit_bytes) & F.col("id").isNotNull())
    shared = shared.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared.select("digest", "first"), "digest", "left")
    rows = rows.select("id", "url", "html", "digest", F.when(F.col("first") < F.col("id"), F.col("first")).alias("first"))

    def write(batches):
        system, path = open_folder(folder)
        out = None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page, url, html, digest, first = (v.as_py() for v in row)
                if out is None or out.tell() >= file_bytes:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                    yield pa.RecordBatch.from_pydict({"file": [name]})
                out.write(record_bytes(f"page:{page}", url, date, html, digest, None if first is None else f"page:{first}"))
        if out:
            out.close()

    return written(rows.mapInArrow(write, "file string"), "warc-files")


class _Window:
    """Random access to a file through blocks, so that a scan holds little of it."""

    def __init__(self, file):
        self.file, self.size, self.at, self.block = file, file.size(), 0, b""

    def read(self, start: int, size: int = BLOCK) -> bytes:
        if not (self.at <= start and start + size <= self.at + len(self.block)):
            self.file.seek(start)
            self.at, self.block = start, self.file.read(max(size, BLOCK))
        return self.block[start - self.at:start - self.at + size]


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parse(head: bytes, read_body) -> Record:
    """A record from its header text (without the blank line) and a function that returns its block."""
    version, *lines = head.split(b"\r\n")
    if not re.fullmatch(rb"WARC/1\.[01]", version):
        raise Damage("no version line")
    headers = _headers(lines)
    if not headers.get("content-length", "").isdecimal():
        raise Damage("no content length")
    body = read_body(int(headers["content-length"]))
    http = {}
    if headers.get("content-type", "").startswith("application/http"):
        top, blank, body = body.partition(b"\r\n\r\n")
        if not blank:
            raise Damage("unfinished HTTP headers")
        http = _headers(top.split(b"\r\n")[1:])
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha256" and headers.get("warc-type") != "revisit" and hashlib.sha256(body).hexdigest() != digest.lower():
        raise Damage("payload differs from its digest")
    return Record(headers, http, body)


def _member(window: _Window, start: int) -> tuple[Record, int]:
    """The record in the gzip member at ``start``, and where the member ends."""
    unpacker, at, parts = zlib.decompressobj(31), start, []
    try:
        while not unpacker.eof:
            data = window.read(at, 1 << 16)
            if not data:
                raise Damage("cut off")
            parts.append(unpacker.decompress(data))
            at += len(data)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."[:len(parts[0])]):
                raise Damage("no version line")
    except zlib.error as e:
        raise Damage("broken gzip member") from e
    head, blank, rest = b"".join(parts).partition(b"\r\n\r\n")

    def body(size):
        if rest[size:] != b"\r\n\r\n":
            raise Damage("length differs from the header")
        return rest[:size]

    if not blank:
        raise Damage("unfinished headers")
    return _parse(head, body), at - len(unpacker.unused_data)


def _plain(window: _Window, start: int) -> tuple[Record, int]:
    """The uncompressed record at ``start``, and where it ends."""
    head, blank, _ = window.read(start).partition(b"\r\n\r\n")
    end = start + len(head) + 4

    def body(size):
        nonlocal end
        data = window.read(end, size + 4) if end + size + 4 <= window.size else b""
        if data[size:] != b"\r\n\r\n":
            raise Damage("length differs from the header")
        end += size + 4
        return data[:size]

    if not blank:
        raise Damage("unfinished headers")
    return _parse(head, body), end


def salvage(file) -> Iterator[tuple[int, int, Record | str]]:
    """All valid records of an open archive as (start, end, record), and its gaps as (start, end, reason)."""
    window, at, gap, reason = _Window(file), 0, None, ""
    while at < window.size:
        try:
            compressed = window.read(at, 2) == b"\x1f\x8b"
            record, end = (_member if compressed else _plain)(window, at)
            if gap is not None:
                yield gap, at, reason
                gap = None
            yield at, end, record
            at = end
        except Damage as e:
            if gap is None:
                gap, reason = at, str(e)
            at += 1
            while at < window.size and not (found := STARTS.search(data := window.read(at))):
                at = window.size if at + len(data) >= window.size else at + len(data) - 9  # a start may span two blocks
            if at < window.size:
                at += found.start()
    if gap is not None:
        yield gap, window.size, reason


def read_warc(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Every record and every gap of the archives that ``files`` names (column ``file``) in ``folder``.

    Columns: ``file``, ``start`` and ``end`` (byte range), ``gap`` (why the range holds no valid record, else null),
    ``record_type``, ``record_id``, ``refers_to``, ``uri``, ``payload_digest`` (bare hex), ``payload_bytes`` (of the full
    payload, also for revisits) and ``payload`` (null for revisits and gaps).
    """
    names = [c.split()[0] for c in FOUND.split(", ")]
    arrow = pa.schema([(n, pa.int64() if n in ("start", "end", "payload_bytes") else
                        pa.binary() if n == "payload" else pa.string()) for n in names])

    def urn(value):
        return value and value.removeprefix("<urn:").removesuffix(">")

    def row(name, start, end, found):
        if isinstance(found, str):
            return (name, start, end, found, *[None] * 7)
        h, revisit = found.headers, found.headers.get("warc-type") == "revisit"
        size = int(found.http_headers.get("content-length", 0)) if revisit else len(found.payload)
        return (name, start, end, None, h.get("warc-type"), urn(h.get("warc-record-id")), urn(h.get("warc-refers-to")),
                h.get("warc-target-uri"), h.get("warc-payload-digest", "").partition(":")[2] or None, size,
                None if revisit else found.payload)

    def batch_of(rows):
        return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], arrow)

    def read(batches):
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_file(f"{path}/{name}") as file:
                    for found in salvage(file):
                        rows.append(row(name, *found))
                        size += len(rows[-1][-1] or b"")
                        if len(rows) == 256 or size > 4 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.select("file").repartition("file").mapInArrow(read, FOUND)
