"""Convert legacy ARC web archives to WARC, write them and read them back.

An ARC file begins with a version block that names the fields of every record's
header line; the last field is the length of the record. The converter reads
both versions of the format and gives each record what WARC asks for: an
identifier, a timestamp, a type and a payload digest.
"""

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

#: Field names of the two versions, as their version blocks list them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_RECORDS = ("url string, ip string, date string, media_type string, type string, record_id string, "
            "http string, payload binary, digest string, truncated boolean")
_WARC = ("type string, record_id string, refers_to string, record_key string, refers_to_key string, date string, "
         "url string, payload_digest string, payload_bytes long, payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing empty line, and payload; a block without a header is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def read_arc(data: bytes) -> Iterator[dict]:
    """The records of one ARC file, after its version block.

    Lines that are no header line of the file's version are skipped. A record
    whose declared length goes past the end is kept as far as it is there and
    marked as truncated.
    """
    stream = io.BytesIO(data)
    head = stream.readline().split()
    block = stream.read(int(head[-1])) if head and head[-1].isdigit() else b""
    version = block[:1].decode("ascii", "replace")
    names = ARC_FIELDS.get(version, ARC_FIELDS["1"]).split()
    while line := stream.readline():
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if len(values) != len(names) or not values[-1].isdigit():
            continue
        field, at = dict(zip(names, values)), stream.tell()
        block = stream.read(int(values[-1]))
        http, payload = _split_http(block)
        stamp = (re.sub(r"\D", "", field["Archive-date"]) + "0" * 14)[:14]
        day = "-".join((stamp[:4], stamp[4:6], stamp[6:8]))
        digest = sha1_base32(payload)
        yield {
            "url": field["URL"], "ip": field["IP-address"], "media_type": field["Content-type"],
            "date": f"{day}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
            "type": "response" if http else "resource",
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join((field['URL'], stamp, str(at), digest)))}>",
            "http": http.decode("utf-8", "replace"), "payload": payload, "digest": digest,
            "truncated": len(block) < int(values[-1]),
        }


def _batches(rows: Iterator[dict], schema: pa.Schema, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"")
        if size >= limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _schema(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(","))])


def convert_arc(files: DataFrame, content: str = "content") -> DataFrame:
    """The records of ARC files, one file (perhaps gzipped) per row of ``content``.

    Null and empty files have no records. Reads whole files, so keep them at
    the usual size of some hundred MB or less.
    """
    def convert(batches):
        schema = _schema(_RECORDS)
        for batch in batches:
            for value in batch.column(0):
                data = value.as_py() or b""
                yield from _batches(read_arc(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data), schema)

    return files.select(content).mapInArrow(convert, _RECORDS)


def mark_revisits(records: DataFrame, key: str, least: int = 0) -> DataFrame:
    """Make records revisits of the one with the same payload and the greatest ``key``.

    Payloads below ``least`` bytes stay responses. Repeated rows of the greatest
    key all stay responses. Adds ``refers_to`` (record id) and ``refers_to_key``.
    """
    kept = records.where(F.length("payload") >= least).groupBy("digest").agg(
        F.max(F.struct(F.col(key), F.col("record_id"))).alias("kept"))
    other = (F.col("kept").isNotNull()) & ~F.col(key).eqNullSafe(F.col(f"kept.{key}")) & (F.length("payload") >= least)
    return records.join(kept, "digest", "left").withColumns({
        "type": F.when(other, "revisit").otherwise(F.col("type")),
        "refers_to": F.when(other, F.col("kept.record_id")),
        "refers_to_key": F.when(other, F.col(f"kept.{key}"))}).drop("kept")


def _headers(*lines: tuple[str, Column]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines])


def warc_text(key: str) -> Column:
    """A record of ``mark_revisits`` as WARC, but for its last line feed."""
    revisit = F.col("type") == "revisit"
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    block = F.concat("http", payload)
    return F.concat(F.lit("WARC/1.0\r\n"), _headers(
        ("WARC-Type", F.col("type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("url")), ("WARC-IP-Address", F.nullif("ip", F.lit("0.0.0.0"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.col("refers_to")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        ("X-Record-Key", F.col(key).cast("string")), ("X-Refers-To-Key", F.col("refers_to_key").cast("string")),
        ("X-Payload-Length", F.length("payload").cast("string")),
        ("Content-Type", F.when(F.col("http") == "", F.col("media_type")).otherwise("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string"))), F.lit("\r\n"), block, F.lit("\r\n\r"))


def write_warc(records: DataFrame, folder: str, key: str, per_file: int = 5000) -> None:
    """Write gzipped WARC files of at most ``per_file`` records, for payloads of text in UTF-8."""
    (records.select(warc_text(key).alias("value")).write.option("compression", "gzip")
     .option("lineSep", "\n").option("maxRecordsPerFile", per_file).text(folder))


def parse_warc(stream: io.BufferedIOBase, keep_payload: bool) -> Iterator[dict]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            head[name] = value
        http, payload = _split_http(stream.read(int(head["Content-Length"])))
        revisit = head["WARC-Type"] == "revisit"
        yield {
            "type": head["WARC-Type"], "record_id": head["WARC-Record-ID"], "refers_to": head.get("WARC-Refers-To"),
            "record_key": head.get("X-Record-Key"), "refers_to_key": head.get("X-Refers-To-Key"),
            "date": head["WARC-Date"], "url": head.get("WARC-Target-URI"),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
            "payload_bytes": int(head["X-Payload-Length"]) if revisit else len(payload),
            "payload": payload if keep_payload and not revisit else None,
        }


def read_warc(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """The records of the WARC files in ``folder``; digests and lengths are those of the payloads read."""
    def parse(batches):
        schema = _schema(_WARC)
        for batch in batches:
            for value in batch.column(0):
                with gzip.open(io.BytesIO(value.as_buffer())) as stream:
                    yield from _batches(parse_warc(stream, keep_payload), schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _WARC)
