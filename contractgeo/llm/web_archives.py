"""Convert legacy ARC web archives to WARC, with repeated payloads stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractgeo.llm.files import read_files, write_files

# Fields of an ARC header line by format version; the first may hold blanks, the last is the length.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
# A WARC file is closed with the record that reaches this many compressed bytes.
FILE_BYTES = 32 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"

RECORD = "record_id string, uri string, date string, ip string, type string, digest string, http_header string"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def timestamp(arc_date: str) -> str:
    """``yyyyMMddHHmmss``, or a leading part of it, as an ISO time in UTC."""
    digits = arc_date + "00000101000000"[len(arc_date):]
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[k:k + 2] for k in range(4, 14, 2)))


def _plain(content: bytes) -> bytes:
    """The bytes of a file, with all its gzip members unpacked in one pass."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)).read() if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an ARC file, plain or gzipped.

    The version block at the start says which header line follows. Blocks are cut by their
    declared lengths, never by their content. A header line that doesn't fit the version, or a
    block that ends early, raises ``ValueError``.
    """
    data = _plain(content)
    fields, at = ARC_FIELDS[b"1"], 0
    while at < len(data):
        if data[at:at + 1] in b"\r\n\0":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].rstrip(b"\r")
        first = at == 0 and line.startswith(b"filedesc:")
        values = line.rsplit(b" ", 9 if first and line.count(b" ") >= 9 else len(fields) - 1)
        if end < 0 or len(values) < 5 or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}")
        block = data[end + 1:end + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError(f"the record at byte {at} is cut short")
        if first:
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
        else:
            yield at, dict(zip(fields, (v.decode("utf-8", "replace") for v in values))), block
        at = end + 1 + len(block)


def read_arc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of ARC files: ``record_id, uri, date, ip, type, digest, http_header`` and ``payload``.

    ``archives`` has a name and the bytes of a file per row, as ``binaryFile`` reads them. Record
    ids derive from the file's name and the record's offset, so a second conversion gives the same
    ones. ``http_header`` is empty for records that hold no HTTP response.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for at, fields, block in arc_records(content or b""):
                    header, found, payload = block.partition(END) if block.startswith(b"HTTP/") else (b"", b"", block)
                    rows.append((
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {at}')}", fields["url"],
                        timestamp(fields["date"]), fields["ip"], fields["type"], digest_of(payload),
                        (header + found).decode("latin-1"), payload if payloads else None))
                if rows:
                    yield pa.record_batch([*map(pa.array, list(zip(*rows))[:-1]), pa.array([r[-1] for r in rows], pa.binary())],
                                          [*(x.split()[0] for x in RECORD.split(", ")), "payload"])

    rows = archives.select(*archives.columns[:2]).mapInArrow(parse, RECORD + ", payload binary")
    return rows if payloads else rows.drop("payload")


def warc_record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items() if v), f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode("utf-8", "replace") + END + block + END, 4, mtime=0)


def convert_archives(archives: DataFrame, path: str, first_by: Column | None = None) -> None:
    """Write the records of ARC files as gzipped WARC files below ``path``.

    Among records with equal payloads, empty ones included, the first by ``first_by`` (by default
    the oldest) keeps the payload as a response; the others become revisits that name it. Nulls come
    last and ties go to the smaller record id. ``first_by`` may use the columns of :func:`read_arc` but the payload.
    No archives give no WARC file.

    Equal payloads are found by their digests alone; payloads move once, to meet the verdict.
    """
    key = F.col("date") if first_by is None else first_by
    order = F.struct(key.isNull().alias("unknown"), key.alias("key"), "record_id", "uri", "date")
    brief = read_arc(archives, payloads=False).select("digest", order.alias("first"))
    firsts = brief.groupBy("digest").agg(F.min("first").alias("first"), F.count("*").alias("n")).where("n > 1")
    records = read_arc(archives).join(firsts.select("digest", "first.record_id", "first.uri", "first.date").toDF(
        "digest", "first_id", "first_uri", "first_date"), "digest", "left")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                revisit = row["first_id"] is not None and row["first_id"] != row["record_id"]
                http = bool(row["http_header"])
                headers = {
                    "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Target-URI": row["uri"], "WARC-Date": row["date"],
                    "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": f"sha1:{row['digest']}",
                    "Content-Type": "application/http; msgtype=response" if http else row["type"]}
                if revisit:
                    headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{row['first_id']}>",
                                "WARC-Refers-To-Target-URI": row["first_uri"], "WARC-Refers-To-Date": row["first_date"]}
                block = row["http_header"].encode("latin-1") + (b"" if revisit else row["payload"])
                members.append(warc_record("revisit" if revisit else "response" if http else "resource", headers, block))
                size += len(members[-1])
                if size >= FILE_BYTES:
                    yield pa.record_batch([pa.array([b"".join(members)], pa.binary())], ["content"])
                    members, size = [], 0
        if members:
            yield pa.record_batch([pa.array([b"".join(members)], pa.binary())], ["content"])

    write_files(records.mapInArrow(files, "content binary"), path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file, plain or gzipped."""
    data = _plain(content)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(END, at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {"version": lines[0], **dict(line.split(": ", 1) for line in lines[1:])}
        at = end + len(END) + int(headers["Content-Length"])
        yield headers, data[end + len(END):at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, uri, http_header, payload_bytes, payload_digest, refers_to`` of every record.

    Digest and size are taken from the stored payload; a revisit has none, so its digest is the
    stated one and its size null. A payload that doesn't match its stated digest raises an error.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in warc_records(content.as_py()):
                    stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    header, found, payload = block.partition(END) if re.match(rb"HTTP/", block) else (b"", b"", block)
                    revisit = headers["WARC-Type"] == "revisit"
                    if not revisit and digest_of(payload) != stated:
                        raise ValueError(f"{headers['WARC-Record-ID']} is damaged")
                    rows.append((
                        headers["WARC-Record-ID"].strip("<>"), headers["WARC-Type"], headers.get("WARC-Target-URI"),
                        header.decode("latin-1"), None if revisit else len(payload), stated,
                        headers.get("WARC-Refers-To", "").strip("<>") or None))
                kinds = [pa.string()] * 4 + [pa.int64()] + [pa.string()] * 2
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = ("record_id string, record_type string, uri string, http_header string, payload_bytes long, "
              "payload_digest string, refers_to string")
    names = [x.split()[0] for x in schema.split(", ")]
    return read_files(spark, path).mapInArrow(parse, schema)
