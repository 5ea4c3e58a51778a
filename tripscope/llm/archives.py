"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file is a version block and then records, each a header line, as many
bytes as the line declares, and a line break. Version 1 lines have five fields,
version 2 lines ten. Every record becomes a WARC record with an identifier
derived from its place in the archive, the same time and digests of its bytes.
Archives are read as whole files, up to 2 GB each as compressed, and
parsed record by record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import materialize

#: Fields of a header line by version; the last is the length of what follows.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "mime", "length"],
    "2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_SCHEMA = "record_id string, url string, ip string, date string, mime string, http binary, payload binary, digest string, payload_bytes long"
WARC_SCHEMA = "record_id string, type string, url string, date string, digest string, payload_bytes long, refers_to string, payload binary"


class _Inflated(io.RawIOBase):
    """The bytes of a plain or gzip file, however many gzip members it has."""

    def __init__(self, content: bytes):
        self.rest, self.plain, self.inflate = memoryview(content), content[:2] != b"\x1f\x8b", None

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        out = b""
        while not out and (len(self.rest) or self.inflate and not self.inflate.eof):
            if self.plain:
                out, self.rest = self.rest[:len(into)], self.rest[len(into):]
                break
            self.inflate = self.inflate if self.inflate and not self.inflate.eof else zlib.decompressobj(31)
            piece, later = self.rest[:1 << 16], self.rest[1 << 16:]
            out = self.inflate.decompress(self.inflate.unconsumed_tail + bytes(piece), len(into))
            self.rest = later
            if self.inflate.eof:
                self.rest = memoryview(self.inflate.unused_data + bytes(later)) if self.inflate.unused_data else later
            elif not out and not len(later) and not self.inflate.unconsumed_tail:
                raise ValueError("archive ends within a gzip member")
        into[:len(out)] = out
        return len(out)


#: The second and third field of an ARC header line.
_IP_AND_DATE = re.compile(r" ([0-9A-Fa-f.:]+) (\d{8,14}) ")


def open_archive(content: bytes) -> io.BufferedReader:
    return io.BufferedReader(_Inflated(content), 1 << 18)


def sha1_digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Number, header fields and content of each record of an ARC file."""
    archive = open_archive(content)
    fields, number = None, 0
    while line := archive.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        values = text.split(" ")
        if line.startswith(b"filedesc://"):
            block = archive.read(int(values[-1])).decode("utf-8", "replace")
            version = block.split(" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        names = fields or ARC_FIELDS["2" if len(values) >= 10 else "1"]
        if len(values) > len(names) and (found := _IP_AND_DATE.search(text)):
            # Old crawlers wrote URLs as they found them, blanks included; the address and date follow.
            values = [text[:found.start()], *found.groups(), *text[found.end():].split(" ")]
        if len(values) != len(names):
            raise ValueError(f"ARC header line has {len(values)} fields instead of {len(names)}: {line[:200]!r}")
        header = dict(zip(names, values, strict=True))
        size = int(header["length"])
        data = archive.read(size)
        if len(data) != size:
            raise ValueError(f"ARC record is cut off: {line[:200]!r}")
        yield number, header, data
        number += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if size > BATCH_BYTES or len(held) >= 10_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("name"), "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder, plain or gzip.

    ``http`` holds the HTTP headers if the content is an HTTP response, and
    ``payload`` what follows them, or else the whole content.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, content in zip(batch["name"].to_pylist(), batch["content"], strict=True):
                    for number, h, data in arc_records(content.as_py()):
                        head, blank, payload = data.partition(b"\r\n\r\n") if data.startswith(b"HTTP/") else (b"", b"", data)
                        record = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{number}")
                        yield (f"urn:uuid:{record}", h["url"], h["ip"], h["date"], h["mime"], head + blank, payload,
                               sha1_digest(payload), len(payload))
        yield from _batches(rows(), _schema(ARC_SCHEMA))

    return _archives(spark, path).mapInArrow(parse, ARC_SCHEMA)


def mark_revisits(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """Add ``original``: of records with one payload, the first by ``order`` to the others, null to itself.

    Payloads of fewer than ``min_bytes`` are never revisits. Only payloads that
    occur more than once meet the records in a join.
    """
    first = (records.where(F.col("payload_bytes") >= min_bytes)
             .groupBy("digest").agg(F.min(F.struct(order.alias("place"), "record_id", "url", "date")).alias("original"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    joined = records.join(materialize(first, "repeated-payloads"), "digest", "left")
    other = (F.col("original.record_id") != F.col("record_id")) & (F.col("payload_bytes") >= min_bytes)
    return joined.withColumn("original", F.when(other, F.col("original")))


def _warc_record(kind: str, record_id: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", *(f"{k}: {v}" for k, v in headers),
             f"WARC-Block-Digest: sha1:{sha1_digest(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def warc_date(date: str) -> str:
    """ISO 8601 from up to 14 digits of year to second; missing ones are the earliest possible."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def write_warc(records: DataFrame, path: str) -> None:
    """Write records of ``read_arc`` with their ``original`` as gzip WARC files, one a partition.

    A revisit keeps its HTTP headers and the digest and size of the payload it leaves out.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            part = TaskContext.get().partitionId()
            info = b"software: tripscope\r\nformat: WARC File Format 1.1\r\n"
            started = False
            for batch in batches:
                for r in (r for i in range(0, batch.num_rows, 100) for r in batch.slice(i, 100).to_pylist()):
                    if not started:
                        started = True
                        yield (_warc_record("warcinfo", f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{part}')}",
                                            [("WARC-Date", warc_date(r["date"])), ("Content-Type", "application/warc-fields")], info),)
                    headers = [("WARC-Date", warc_date(r["date"])), ("WARC-Target-URI", r["url"]), ("WARC-IP-Address", r["ip"]),
                               ("WARC-Payload-Digest", f"sha1:{r['digest']}"), ("X-Payload-Length", str(r["payload_bytes"])),
                               ("Content-Type", "application/http;msgtype=response" if r["http"] else r["mime"])]
                    if first := r["original"]:
                        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{first['record_id']}>"),
                                    ("WARC-Refers-To-Target-URI", first["url"]), ("WARC-Refers-To-Date", warc_date(first["date"]))]
                        yield (_warc_record("revisit", r["record_id"], headers, r["http"]),)
                    else:
                        yield (_warc_record("response" if r["http"] else "resource", r["record_id"], headers, r["http"] + r["payload"]),)
        yield from _batches(rows(), _schema("record binary"))

    # Records end with two line breaks, so a file of such lines is a WARC file.
    (records.mapInArrow(convert, "record binary").select(F.col("record").cast("string"))
     .write.mode("errorifexists").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of a WARC file."""
    archive = open_archive(content)
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:200]!r}")
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = archive.read(size)
        if len(block) != size:
            raise ValueError(f"WARC record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder but ``warcinfo``; the digest of each full payload is checked.

    ``refers_to`` is the URL of the record that holds a revisit's payload.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch["content"]:
                    for h, block in warc_records(content.as_py()):
                        kind = h["warc-type"]
                        if kind == "warcinfo":
                            continue
                        payload = block.partition(b"\r\n\r\n")[2] if h["content-type"].startswith("application/http") else block
                        digest = h.get("warc-payload-digest", "").removeprefix("sha1:")
                        if kind == "revisit":
                            payload = None
                        elif digest and sha1_digest(payload) != digest:
                            raise ValueError(f"payload of {h['warc-record-id']} doesn't match its digest")
                        size = int(h.get("x-payload-length", 0)) if payload is None else len(payload)
                        yield (h["warc-record-id"].strip("<>"), kind, h.get("warc-target-uri"), h.get("warc-date"),
                               digest, size, h.get("warc-refers-to-target-uri"), payload)
        yield from _batches(rows(), _schema(WARC_SCHEMA))

    return _archives(spark, path).mapInArrow(parse, WARC_SCHEMA)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None,
                     min_revisit_bytes: int = 0) -> DataFrame:
    """Convert the ARC files in one folder to WARC files in a new one, and return those records.

    ``order`` decides which of equal payloads is kept; by default the earliest date.
    """
    place = F.struct("date", "record_id") if order is None else order
    write_warc(mark_revisits(read_arc(spark, arc_path), place, min_revisit_bytes), warc_path)
    return read_warc(spark, warc_path)
