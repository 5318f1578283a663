"""Conversion of legacy ARC web archives to WARC, and a reader for WARC.

An ARC file starts with a version block that names its fields: five in version 1, ten in version 2.
Every record has one header line with these fields, of which the last is the length of what
follows. The converter makes the WARC fields that ARC lacks: an identifier from the record's file
and offset, so that a repeated conversion gives the same, the timestamp, the record type, and the
digest of the payload. Of records with equal payloads one keeps it, the others refer to that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
BATCH_BYTES = 8 << 20
CRLF = "\r\n"
LENGTH_FIELD = "WARC-X-Payload-Length"
ARC_SCHEMA = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("ip", pa.string()),
                        ("date", pa.string()), ("mime", pa.string()), ("head", pa.binary()), ("payload", pa.binary()),
                        ("payload_digest", pa.string())])
WARC_SCHEMA = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()),
                         ("url", pa.string()), ("date", pa.string()), ("payload_digest", pa.string()),
                         ("payload_bytes", pa.int64()), ("head", pa.binary()), ("payload", pa.binary())])


def opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its closing empty line, and the payload; a block without a head is all payload."""
    m = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[:m.end()], block[m.end():]) if m else (b"", block)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(date: str) -> str:
    """ISO time of a date of 4 to 14 digits; missing parts are the earliest."""
    d = (date if date.isdigit() else "") or "1970"
    d += "00000101000000"[len(d):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, the version block included."""
    file, fields = opened(content), FIELDS[1]
    while line := file.readline():
        if not line.strip():
            continue
        offset = file.tell() - len(line)
        # Only the URL can hold spaces, so the other fields are counted from the end.
        values = line.decode("utf-8", "replace").strip().rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):
            values = line.decode("utf-8", "replace").split()
            length = int(values[-1])
            block = file.read(length)
            fields = FIELDS[int(block.split(None, 1)[0])]
            record = dict(zip(FIELDS[1], values)) | {"type": "warcinfo"}
        else:
            if len(values) != len(fields) or not values[-1].isdigit():
                raise ValueError(f"{name}: no ARC header line at offset {offset}: {line[:200]!r}")
            record = dict(zip(fields, values))
            block = file.read(int(record["length"]))
            if len(block) != int(record["length"]):
                raise ValueError(f"{name}: the record at offset {offset} is cut short")
            record["type"] = "response" if block.startswith(b"HTTP/") else "resource"
        head, payload = http_parts(block)
        yield {"record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{offset}")), "type": record["type"],
               "url": record["url"], "ip": record["ip"], "date": warc_date(record["date"]), "mime": record["mime"],
               "head": head, "payload": payload, "payload_digest": sha1_base32(payload)}


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file. A revisit has the digest and size of the payload it leaves out."""
    file = opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record at {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) != length:
            raise ValueError(f"{name}: record {fields.get('warc-record-id')} is cut short")
        head, payload = http_parts(block)
        bare = lambda field: fields[field].strip("<>").removeprefix("urn:uuid:") if field in fields else None
        yield {"record_id": bare("warc-record-id"), "type": fields["warc-type"], "refers_to": bare("warc-refers-to"),
               "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload_bytes": int(fields.get(LENGTH_FIELD.lower(), len(payload))), "head": head, "payload": payload}


def read_archives(spark: SparkSession, path: str, records, schema: pa.Schema) -> DataFrame:
    """Every record of the files below ``path``; a file is read by one task, record by record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b["path"], b["content"]):
                rows, size = [], 0
                for r in records(name.as_py(), content.as_buffer().to_pybytes()):
                    rows.append(r)
                    size += len(r["payload"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long"}
    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    return read_archives(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    return read_archives(spark, path, warc_records, WARC_SCHEMA)


def http_field(name: str) -> Column:
    """The value of an HTTP header field of a record, NULL if there is none."""
    found = F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None,
            min_payload: int = 0) -> None:
    """Write the records of the ARC files below ``arc_path`` as WARC files to the new folder ``warc_path``.

    Of response records with equal payloads of at least ``min_payload`` bytes, the first by
    ``order`` (by default by date and URL) stays a response; the others become revisits that refer to
    it. A header line that does not fit its version, or a record that is cut short, is an error.
    Empty payloads are payloads like others.
    """
    records = read_arc(spark, arc_path)
    order = F.struct("date", "url") if order is None else order
    shared = (records.filter((F.col("type") == "response") & (F.length("payload") >= min_payload))
              .groupBy("payload_digest").agg(F.min(F.struct(order.alias("order"), "record_id")).alias("first"),
                                             F.count("*").alias("copies"))
              .filter("copies > 1").select("payload_digest", F.col("first.record_id").alias("first_id")))
    joined = records.join(shared, "payload_digest", "left")
    revisit = (F.col("type") == "response") & (F.col("first_id") != F.col("record_id")) & (F.length("payload") >= min_payload)
    revisit = F.coalesce(revisit, F.lit(False))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    content = (F.when(F.col("type") == "response", "application/http; msgtype=response")
               .when(F.col("type") == "warcinfo", "text/plain").otherwise(F.col("mime")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    fields = F.concat(
        F.lit(f"WARC/1.0{CRLF}"), field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        field("WARC-Record-ID", F.format_string("<urn:uuid:%s>", "record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", F.format_string("<urn:uuid:%s>", "first_id")),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            field(LENGTH_FIELD, F.length("payload").cast("string")))).otherwise(""),
        field("Content-Type", content), field("Content-Length", F.length(block).cast("string")), F.lit(CRLF))
    # A record ends with two line breaks, the second of which is the line end of the text writer.
    record = F.concat(fields.cast("binary"), block, F.lit(CRLF).cast("binary")).cast("string")
    joined.select(record.alias("value")).write.option("lineSep", CRLF).option(
        "compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(warc_path)
