"""Convert ARC web archives, the format before WARC, into WARC files.

An ARC file opens with a version block, which says how to read the one-line
header of each record: version 1 has five fields, version 2 ten.  The last
field is the record's length.  The converter gives every record what WARC
asks for and ARC lacks: an identifier, an ISO timestamp, a record type and a
payload digest.  A payload captured before is not stored again: the record
becomes a revisit of the first capture.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import job_dir

FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2000
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for URLs


class Capture(NamedTuple):
    record_id: str
    url: str
    date: str
    content_type: str
    head: bytes  # protocol header, with its closing blank line
    payload: bytes


def read_arc(path: str, content: bytes) -> Iterator[Capture]:
    """Captures of one ARC file, plain or gzipped; the version block is not one.

    Raises ``ValueError`` for a header that does not fit the file's version
    or a length beyond the file's end.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, version = 0, 1
    while at < len(content):
        end = content.find(b"\n", at)
        if end == at:
            at += 1
            continue
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace")
        if line.startswith("filedesc://"):
            fields = line.rsplit(" ", 4)
            version = int(content[end + 1 : content.index(b" ", end)])
        else:
            fields = line.rsplit(" ", len(FIELDS[version]) - 1)
        if end < 0 or version not in FIELDS or not fields[-1].isdigit():
            raise ValueError(f"{path}: no ARC header at byte {at}")
        body = content[end + 1 : end + 1 + int(fields[-1])]
        if len(body) < int(fields[-1]):
            raise ValueError(f"{path}: record at byte {at} is cut short")
        if not line.startswith("filedesc://"):
            named = dict(zip(FIELDS[version], fields))
            cut = body.find(b"\r\n\r\n") + 4 if body.startswith(b"HTTP/") and b"\r\n\r\n" in body else 0
            yield Capture(
                f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{path}#{at}')}>", named["url"], iso_date(named["date"]),
                named["content_type"], body[:cut], body[cut:],
            )
        at = end + 1 + int(fields[-1])


def iso_date(date: str) -> str:
    """``YYYYMMDDhhmmss`` as WARC writes it; missing digits are the earliest they can be."""
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(capture: Capture, original: dict | None) -> bytes:
    """The capture as a WARC record; ``original`` is the capture it repeats, if any."""
    kind = "revisit" if original else "response" if capture.head else "resource"
    body = capture.head if original else capture.head + capture.payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(capture.payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response" if capture.head else capture.content_type,
        "Payload-Length": len(capture.payload),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    fields["Content-Length"] = len(body)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def convert_archives(archives: DataFrame, out: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Convert ARC files to gzipped WARC files below ``out``.

    ``archives`` has ``path`` and ``content``, as Spark's ``binaryFile``
    source returns them, and must give the same rows when read again.  Of
    equal payloads with ``min_revisit_bytes`` or more, the earliest capture
    (the first id among equal dates) keeps its content and the others refer
    to it.  Only digests are compared across files.
    """
    spark = archives.sparkSession

    schema = pa.schema([(name, pa.string()) for name in ("path", "record_id", "url", "date")] + [("digest", pa.binary())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = [
                    {"path": file["path"], "record_id": c.record_id, "url": c.url, "date": c.date, "digest": hashlib.sha256(c.payload).digest()}
                    for c in read_arc(file["path"], file["content"])
                    if len(c.payload) >= min_revisit_bytes
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    folder = job_dir(spark, "web_archives")
    files = archives.select("path", "content")
    files.mapInArrow(digests, "path string, record_id string, url string, date string, digest binary").write.parquet(f"{folder}/digests")
    captures = spark.read.parquet(f"{folder}/digests")
    first = captures.groupBy("digest").agg(F.min(F.struct("date", "record_id", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = captures.join(first.filter("n > 1"), "digest").filter("record_id <> first.record_id")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                originals = {r["record_id"]: r["first"] for r in file["repeats"] or ()}
                made = [warc_record(c, originals.get(c.record_id)) for c in read_arc(file["path"], file["content"])]
                # The writer ends each row with the record's own last byte.
                yield pa.RecordBatch.from_pydict({"record": pa.array([m[:-1] for m in made], pa.binary())})

    per_file = repeats.groupBy("path").agg(F.collect_list(F.struct("record_id", "first")).alias("repeats"))
    (
        files.join(per_file, "path", "left").select("path", "content", "repeats")
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(out)
    )


def read_warc(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields and body of every record of one WARC file, plain or gzipped."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield fields, content[end + 4 : end + 4 + size]
        at = end + 8 + size


def read_archives(spark, path: str) -> DataFrame:
    """Records of all WARC files below ``path``.

    ``payload`` is NULL for revisits; ``payload_bytes`` and ``payload_digest``
    are those of the full payload, recomputed from it where it is stored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                out = []
                for fields, body in read_warc(content.as_py()):
                    revisit = fields["WARC-Type"] == "revisit"
                    http = body.startswith(b"HTTP/") and b"\r\n\r\n" in body
                    payload = None if revisit else body[body.index(b"\r\n\r\n") + 4 :] if http else body
                    out.append({
                        "url": fields["WARC-Target-URI"],
                        "date": fields["WARC-Date"],
                        "record_type": fields["WARC-Type"],
                        "payload": payload,
                        "payload_bytes": int(fields["Payload-Length"]) if revisit else len(payload),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
                    })
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([
        ("url", pa.string()), ("date", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to_url", pa.string()),
    ])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        rows,
        "url string, date string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to_url string",
    )
