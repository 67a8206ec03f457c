"""Converts old web archives (ARC) to WARC archives, and reads those.

An ARC archive opens with a record that names its version and the fields of the header lines
that follow.  Each header line ends with the length of the document behind it.  WARC wants more:
an identifier, a type, a timestamp in ISO form and a digest for every record.  These are derived
from the old header, the archive's name and the document, so a repeated run gives the same ones.

A document that was archived several times is written once.  The other records say that it is
unchanged and refer to the first (``revisit``).

Archives are read as rows of ``path`` and ``content``, as Spark's ``binaryFile`` source gives them.
They are written by Spark's text sink: every WARC record ends with the same four bytes, which serve
as its line separator.  So both work on any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import saved, slices
from churnkit.sources.tables import new_output_dir

#: Payloads below so many bytes are always written again, as a reference would hardly be shorter.
REVISIT_BYTES = 1000
#: Bytes of records that are written as one row, and rows per file: archives of some 64 MB before compression.
CHUNK_BYTES, FILE_CHUNKS = 4_000_000, 16

RECORD_END = "\r\n\r\n"
HEAD_END = re.compile(rb"\r?\n\r?\n")
ARC_SCHEMA = (
    "archive string, offset long, version string, url string, ip string, date string, content_type string, "
    "head binary, payload binary, payload_bytes long, payload_digest string, record_id string, problem string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, url string, date string, ip string, content_type string, "
    "refers_to string, head string, payload binary, payload_bytes long, payload_digest string"
)


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def timestamp(digits: str) -> str | None:
    """An ARC date, 14 digits or fewer from the left, in ISO form; None if it is no date."""
    filled = digits + "00000101000000"[len(digits):] if len(digits) >= 4 else ""
    try:
        return datetime.strptime(filled, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """An HTTP response's head, with the empty line behind it, and its payload; other documents have no head."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = HEAD_END.search(block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(archive: str, content: bytes) -> Iterator[dict]:
    """The records of one archive, the one that describes it included.

    A document that is shorter than its header line says is kept with the ``problem``
    'truncated'.  A header line that doesn't fit the version ends the archive: what is left
    is one record with the problem 'unreadable'.
    """
    fields, version, at = 5, "", 0
    while at < len(content):
        if content[at] in b"\r\n":  # between records
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else None].rstrip(b"\r").decode("utf-8", "replace")
        first = line.startswith("filedesc:")
        parts = line.split(" ") if first else line.rsplit(" ", fields - 1)  # an old url may hold spaces
        record = {"archive": archive, "offset": at, "version": version}
        if end < 0 or not first and len(parts) != fields or len(parts) < 5 or not parts[-1].isdecimal():
            yield record | {"payload": content[at:], "problem": "unreadable"}
            return
        start, at = end + 1, end + 1 + int(parts[-1])
        block = content[start:at]
        if first:
            # '<version> <reserved> <origin>', then the names of the fields.
            lines = block.decode("utf-8", "replace").splitlines()
            version = lines[0].split(" ")[0] if lines else ""
            fields = len(lines[1].split(" ")) if len(lines) > 1 else len(parts)
            record["version"] = version
        head, payload = split_http(block)
        yield record | {
            "url": parts[0], "ip": parts[1], "date": timestamp(parts[2]), "content_type": parts[3],
            "head": head, "payload": payload, "problem": "truncated" if at > len(content) else None,
        }


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives`` (``path``, ``content``), packed with gzip or not.

    ``payload`` is the document without the HTTP head, ``payload_digest`` its SHA-1 in hex, and
    ``record_id`` an identifier that follows from the archive's name and the record's place in it.
    Damaged records carry a ``problem`` (see ``arc_records``).  Null or empty content has no records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in slices(batches, 1):
            path, content = batch["path"][0].as_py(), batch["content"][0].as_py()
            rows = []
            for row in arc_records(path, unpacked(content or b"")):
                digest = hashlib.sha1(row["payload"]).hexdigest()
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{row['offset']}:{digest}")
                rows.append(row | {"payload_bytes": len(row["payload"]), "payload_digest": digest, "record_id": name.urn})
            schema = schema or pa.schema([
                (name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
                for name, kind in (field.split(" ") for field in ARC_SCHEMA.split(", "))
            ])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(read, ARC_SCHEMA)


def link_revisits(records: DataFrame, preferred: Column, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``, ``refers_to_url`` and ``refers_to_date`` where another record holds the same payload.

    Of records with equal payloads of at least ``least_bytes``, the one with the greatest
    ``preferred`` is the original, and ties go to the greatest ``record_id``.  The others refer to it.
    """
    original = F.struct(preferred.alias("preferred"), "record_id", "url", "date")
    documents = records.where((F.col("payload_bytes") >= least_bytes) & ~F.startswith(F.col("url"), F.lit("filedesc:")))
    # One row per payload that occurs more than once, written first, so that Spark can split the rows of a frequent one.
    originals = saved(
        documents.groupBy("payload_digest", "payload_bytes").agg(F.max(original).alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", "payload_bytes", "original"),
        "archive-originals",
    )
    other = F.col("original.record_id") != F.col("record_id")
    return records.join(originals, ["payload_digest", "payload_bytes"], "left").select(
        *records.columns,
        *[F.when(other, F.col(f"original.{field}")).alias(name)
          for field, name in (("record_id", "refers_to"), ("url", "refers_to_url"), ("date", "refers_to_date"))],
    )


def warc_record(row: dict) -> bytes:
    """One WARC record, without the separator behind it."""
    head, payload = row["head"] or b"", row["payload"]
    if row["url"].startswith("filedesc:"):
        kind, content_type = "warcinfo", "text/plain"
    elif row["refers_to"]:
        kind, content_type, payload = "revisit", "application/http; msgtype=response", b""
    elif row["head"] is not None:
        kind, content_type = "response", "application/http; msgtype=response"
    else:
        kind, content_type = "resource", row["content_type"]
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"] or "1970-01-01T00:00:00Z",
        "WARC-Filename" if kind == "warcinfo" else "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"] if kind != "warcinfo" else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Truncated": "unspecified" if row["problem"] else None,
        "Payload-Length": row["payload_bytes"],  # an extension, as a revisit does not hold its payload
    }
    if kind == "revisit":
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{row['refers_to']}>",
            "WARC-Refers-To-Target-URI": row["refers_to_url"],
            "WARC-Refers-To-Date": row["refers_to_date"],
        }
    fields |= {"Content-Type": content_type, "Content-Length": len(head) + len(payload)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.0\r\n{lines}\r\n".encode() + head + payload


def write_warc(records: DataFrame, path: str) -> None:
    """Write the rows of ``link_revisits`` as WARC archives packed with gzip; unreadable rests of archives are left out."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            for row in batch.to_pylist():
                held.append(warc_record(row))
                size += len(held[-1])
                if size >= CHUNK_BYTES:
                    yield pa.record_batch({"records": pa.array([RECORD_END.encode().join(held)], pa.binary())})
                    held, size = [], 0
        if held:
            yield pa.record_batch({"records": pa.array([RECORD_END.encode().join(held)], pa.binary())})

    readable = records.where("problem is null or problem <> 'unreadable'")
    (
        readable.mapInArrow(write, "records binary").select(F.col("records").cast("string"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_CHUNKS).text(path)
    )


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one unpacked archive.  Raises ``ValueError`` where it is damaged."""
    at = 0
    while at < len(content):
        start = content.find(b"\r\n\r\n", at) + 4
        version, *lines = content[at : start - 4].decode("utf-8", "replace").split("\r\n")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        if start < 4 or not version.startswith("WARC/") or not fields.get("content-length", "").isdecimal():
            raise ValueError(f"no WARC record at byte {at}")
        at = start + int(fields["content-length"])
        head, payload = split_http(content[start:at])
        if content[at : at + 4] != b"\r\n\r\n":
            raise ValueError(f"the WARC record before byte {at} is not as long as it says")
        at += 4
        kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
        length = fields.get("payload-length") if kind == "revisit" else len(payload)
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind,
            "url": fields.get("warc-target-uri"), "date": fields["warc-date"], "ip": fields.get("warc-ip-address"),
            "content_type": fields.get("content-type"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "head": None if head is None else head.decode("utf-8", "replace"), "payload": None if kind == "revisit" else payload,
            "payload_bytes": None if length is None else int(length),
            "payload_digest": base64.b32decode(digest).hex() if digest else None,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC archives in the folder ``path``.

    A revisit has no ``payload``; its length and SHA-1 digest are those of the full payload,
    which the record ``refers_to`` holds.
    """
    schema = pa.schema([
        (name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
        for name, kind in (field.split(" ") for field in WARC_SCHEMA.split(", "))
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            held, size = [], 0
            for row in warc_records(unpacked(batch["content"][0].as_py())):
                held.append(row)
                size += len(row["payload"] or b"")
                if size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, WARC_SCHEMA)


def convert_archives(archives: DataFrame, preferred: Column | None = None, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Convert ARC ``archives`` to WARC archives in a new folder, and return the records read back from there.

    ``preferred`` says which of several equal documents keeps its payload (see ``link_revisits``):
    by default the latest.  An empty table gives an empty result.  Columns other than ``path``
    and ``content`` are not read.  Two archives need different paths.
    """
    path = new_output_dir(archives.sparkSession, "warc")
    write_warc(link_revisits(read_arc(archives), F.col("date") if preferred is None else preferred, least_bytes), path)
    return read_warc(archives.sparkSession, path)
