"""Conversion of legacy ARC archives to WARC.

An ARC file starts with a version block, and each record with one header line
whose fields depend on that version; the last field declares how many bytes
follow.  Each record becomes a WARC record with the identifier, timestamp, type
and digests that ARC lacks.  Of records with equal payloads one keeps it, and the
others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.tables import read_table, saved
from lossrun.operators.common import bounded_broadcast
from lossrun.session import work_folder

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length".split(),
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}
#: Uncompressed bytes after which an archive file is closed.
ARCHIVE_BYTES = 16 << 20
#: Archive date of pages without one of their own.
UNDATED = "19700101000000"

_END = b"\r\n\r\n"


@dataclass
class ArcRecord:
    """One record of an ARC file: header fields by name, and its content."""

    fields: dict[str, str]
    content: bytes


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of an uncompressed ARC file after its version block."""
    line_end = data.index(b"\n")
    length = int(data[:line_end].split()[-1])
    version = int(data[line_end + 1 : line_end + 1 + length].split(None, 1)[0])
    names, at = ARC_FIELDS[version], line_end + 1 + length
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        line_end = data.index(b"\n", at)
        values = data[at:line_end].decode().split(" ")
        if len(values) != len(names):
            raise ValueError(f"ARC {version} header with {len(values)} fields: {values[:3]}")
        at = line_end + 1 + int(values[-1])
        if at > len(data):
            raise ValueError(f"ARC record cut short: {values[0]}")
        yield ArcRecord(dict(zip(names, values, strict=True)), data[line_end + 1 : at])


def arc_header(version: int, name: str) -> bytes:
    """The version block that starts an ARC file."""
    block = f"{version} 0 lossrun\n{' '.join(ARC_FIELDS[version])}\n".encode()
    fields = {"URL": f"filedesc://{name}", "IP-address": "0.0.0.0", "Archive-date": UNDATED, "Content-type": "text/plain", "Archive-length": str(len(block))}
    return " ".join(fields.get(f, "-") for f in ARC_FIELDS[version]).encode() + b"\n" + block


def arc_record(version: int, url: str, page_id: int | None, payload: bytes) -> bytes:
    """An ARC record that holds a page as an HTTP response."""
    named = "" if page_id is None else f"X-Page-Id: {page_id}\r\n"
    content = f"HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{named}Content-Length: {len(payload)}\r\n\r\n".encode() + payload
    fields = {"URL": "%20".join(url.split()) or "-", "IP-address": "0.0.0.0", "Archive-date": UNDATED, "Content-type": "text/html", "Result-code": "200", "Archive-length": str(len(content))}
    return " ".join(fields.get(f, "-") for f in ARC_FIELDS[version]).encode() + b"\n" + content


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _http(content: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Header, header fields and payload of an HTTP response."""
    head, _, payload = content.partition(_END)
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return head + _END, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, payload


def _identifier(url: str, page_id: str, digest: str) -> str:
    """The same record gets the same identifier in every conversion."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}')}>"


def to_warc(record: ArcRecord, original: int | None) -> bytes:
    """The WARC record for an ARC record; ``original`` is the page it revisits, if any."""
    head, fields, payload = _http(record.content)
    digest, url, date = payload_digest(payload), record.fields["URL"], record.fields["Archive-date"].ljust(14, "0")
    kind, block = ("response", head + payload) if original is None else ("revisit", head)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {_identifier(url, fields.get('x-page-id', ''), digest)}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Target-URI: {url}",
        f"WARC-IP-Address: {record.fields['IP-address']}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-Id: {original}"]
    return "\r\n".join(lines).encode() + _END + block


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        head_end = data.index(_END, at)
        lines = data[at:head_end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"Not a WARC record: {lines[0][:40]}")
        fields = {k: v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = head_end + len(_END)
        at = start + int(fields["Content-Length"])
        if data[at : at + len(_END)] != _END:
            raise ValueError(f"WARC record cut short: {fields.get('WARC-Record-ID')}")
        yield fields, data[start:at]
        at += len(_END)


def _packed(records: Iterator[bytes], first: bytes, between: bytes) -> Iterator[pa.RecordBatch]:
    """Whole archives of about ``ARCHIVE_BYTES``, one a row."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= ARCHIVE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array([first + between.join(held)], pa.binary()).cast(pa.string())], names=["value"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([first + between.join(held)], pa.binary()).cast(pa.string())], names=["value"])


def _write(archives: DataFrame, path: str, end: str) -> None:
    """Each row becomes a gzip file that ends with ``end``."""
    archives.write.option("lineSep", end).option("maxRecordsPerFile", 1).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for value in batch.column("content"):
            if data := zlib.decompress(value.as_py(), 31):  # a task without rows leaves an empty file
                yield data


def write_arc(pages: DataFrame, path: str, version: int = 1) -> None:
    """Write ``pages`` (page_id, url, html) as ARC files of about ``ARCHIVE_BYTES`` before compression.

    A NULL html is an empty payload, a NULL url is written as "-".
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True))
        return _packed((arc_record(version, url or "", i, (html or "").encode()) for i, url, html in rows), arc_header(version, "pages.arc"), b"\n")

    _write(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(pack, "value string"), path, "\n")


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data in _contents(batches):
        rows = []
        for record in parse_arc(data):
            _, fields, payload = _http(record.content)
            rows.append((int(fields["x-page-id"]) if "x-page-id" in fields else None, payload_digest(payload), len(payload)))
        if rows:
            ids, digests, sizes = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests), pa.array(sizes, pa.int64())], names=["page_id", "digest", "size"])


def _revisits(arcs: DataFrame, least: int) -> DataFrame:
    """(page_id, original) of the pages whose payload a page with a larger id has too."""
    payloads = saved(arcs.mapInArrow(_payloads, "page_id long, digest string, size long"), "payloads").filter((F.col("size") >= least) & F.col("page_id").isNotNull())
    originals = payloads.groupBy(F.col("digest").alias("_digest")).agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return payloads.join(originals, F.col("digest") == F.col("_digest")).filter("page_id < original").select("page_id", "original").distinct()


def arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str, revisit_bytes: int = 0) -> None:
    """Convert the ARC files under ``arc_path`` to WARC files under ``warc_path``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest page id keeps the payload.  Records without a page id keep theirs.
    """
    arcs = _files(spark, arc_path)
    revisits = _revisits(arcs, revisit_bytes)

    records = arcs.mapInArrow(_records, "page_id long, url string, ip string, date string, content binary")
    joined = records.join(bounded_broadcast(revisits.withColumnRenamed("page_id", "_page")), F.col("page_id") == F.col("_page"), "left")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("url", "ip", "date", "content", "original")), strict=True))
        return _packed((to_warc(ArcRecord({"URL": url, "IP-address": ip, "Archive-date": date}, content), original) for url, ip, date, content, original in rows), b"", _END)

    _write(joined.mapInArrow(convert, "value string"), warc_path, _END.decode())


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data in _contents(batches):
        held, size = [], 0
        for record in parse_arc(data):
            page_id = _http(record.content)[1].get("x-page-id")
            held.append((int(page_id) if page_id else None, *(record.fields[f] for f in ("URL", "IP-address", "Archive-date")), record.content))
            size += len(record.content)
            if size > ARCHIVE_BYTES // 8:
                yield _record_batch(held)
                held, size = [], 0
        if held:
            yield _record_batch(held)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["page_id", "url", "ip", "date", "content"])


def _warc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data in _contents(batches):
        rows = []
        for fields, block in parse_warc(data):
            http = _http(block)[1]
            rows.append(
                (
                    int(http["x-page-id"]) if "x-page-id" in http else None,
                    int(http["content-length"]),
                    fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    fields["WARC-Type"],
                    int(fields["X-Refers-To-Page-Id"]) if "X-Refers-To-Page-Id" in fields else None,
                    fields["WARC-Record-ID"],
                )
            )
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, record_id) of every record under ``path``.

    For a revisit, size and digest are those of the payload it stands for, and
    ``refers_to`` is the page whose record holds it.
    """
    return _files(spark, path).mapInArrow(_warc_rows, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string")


def archived_pages(pages: DataFrame, version: int = 1) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) as ARC, convert to WARC, and list the WARC records read back.

    Every row gives one record.  Repeated rows with one page_id are responses
    with equal ids, unless a larger page_id has their payload.
    """
    spark = pages.sparkSession
    folder = work_folder(spark, "llm", f"archives-{uuid.uuid4().hex}")
    write_arc(pages, f"{folder}/arc", version)
    arc_to_warc(spark, f"{folder}/arc", f"{folder}/warc")
    return read_warc(spark, f"{folder}/warc")


def archive_table(spark: SparkSession, root: str) -> DataFrame:
    """WARC records of the whole ``pages`` table."""
    return archived_pages(read_table(spark, root, "pages"))
