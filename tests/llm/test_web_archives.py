import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from churnkit.llm import web_archives as wa

SCHEMA = "path string, content binary, date string, refers_to int"
HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LONG = b"\xff\x00 WARC/1.0\r\n\r\n" * 100  # no valid text, and full of separators


def archive(version, *documents, origin=b"Made up"):
    """An archive made up for the test, of documents (url, date, bytes)."""
    names = b"URL IP-address Archive-date Content-type Archive-length"
    if version == 2:
        names = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    more = b"200 abc - 0 x.arc " if version == 2 else b""
    about = b"%d 0 %s\n%s\n\n" % (version, origin, names)
    parts = [b"filedesc://x.arc 0.0.0.0 19960923142103 text/plain " + more + b"%d\n" % len(about) + about]
    parts += [b"%s 192.0.2.7 %s text/html %s%d\n" % (url, date, more, len(doc)) + doc for url, date, doc in documents]
    return b"\n".join(parts)


@pytest.fixture(scope="module")
def archives(spark):
    first = archive(1, (b"http://a.example/", b"19961104142103", HTTP + LONG), (b"http://b.example/a b", b"1997", b"plain\n\n"), (b"dns:c", b"x", b""))
    second = archive(2, (b"http://a.example/", b"20010203040506", HTTP + LONG), (b"http://d.example/", b"20010203", HTTP + b"short"),
                     (b"http://e.example/", b"20010203", HTTP + b"short"))
    return spark.createDataFrame(
        [("1.arc", first, "x", 1), ("2.arc.gz", gzip.compress(second), "x", 1), ("3.arc", None, "x", 1), ("4.arc", b"", "x", 1)], SCHEMA
    )


def test_converted_records_hold_every_document(archives):
    rows = wa.convert_archives(archives).collect()
    records = {row.url: [] for row in rows}
    for row in rows:
        records[row.url].append(row)
    old, new = sorted(records.pop("http://a.example/"), key=lambda row: row.date)
    digest = hashlib.sha1(LONG).hexdigest()
    assert (new.record_type, bytes(new.payload), new.payload_digest, new.date) == ("response", LONG, digest, "2001-02-03T04:05:06Z")
    assert (old.record_type, old.payload, old.payload_digest, old.payload_bytes) == ("revisit", None, digest, len(LONG))
    assert old.refers_to == new.record_id and old.head == HTTP.decode() and old.ip == "192.0.2.7"
    found = sorted((url or "", row.record_type, bytes(row.payload), row.date) for url, group in records.items() for row in group)
    assert [row for row in found if row[1] != "warcinfo"] == [
        ("dns:c", "resource", b"", "1970-01-01T00:00:00Z"),
        ("http://b.example/a b", "resource", b"plain\n\n", "1997-01-01T00:00:00Z"),
        ("http://d.example/", "response", b"short", "2001-02-03T00:00:00Z"),
        ("http://e.example/", "response", b"short", "2001-02-03T00:00:00Z"),
    ]
    assert len({row.record_id for row in rows}) == len(rows) == 8


def test_the_preferred_record_keeps_its_payload(archives):
    oldest = wa.link_revisits(wa.read_arc(archives), -F.unix_timestamp(F.to_timestamp("date")), least_bytes=1)
    assert sorted((row.url, row.refers_to_date) for row in oldest.where("refers_to is not null").collect())[0] == (
        "http://a.example/", "1996-11-04T14:21:03Z")


def test_damaged_archives(spark):
    whole = archive(1, (b"http://a.example/", b"1996", b"12345"), (b"http://b.example/", b"1996", b"67890"))
    rows = [("cut.arc", whole[:-2], "", 0), ("line.arc", whole.replace(b"b.example/ 192.0.2.7", b"b.example/"), "", 0), ("none.arc", b"no archive", "", 0)]
    records = wa.read_arc(spark.createDataFrame(rows, SCHEMA))
    assert sorted((row.archive, row.problem, bytes(row.payload)[:5]) for row in records.where("problem is not null").collect()) == [
        ("cut.arc", "truncated", b"678"), ("line.arc", "unreadable", b"http:"), ("none.arc", "unreadable", b"no ar")]
    kept = wa.convert_archives(spark.createDataFrame(rows, SCHEMA)).where("record_type = 'resource'")
    assert sorted(bytes(row.payload) for row in kept.collect()) == [b"12345", b"12345", b"678"]
    with pytest.raises(ValueError):
        list(wa.warc_records(b"WARC/1.0\r\nContent-Length: 3\r\n\r\nab\r\n\r\n"))


def test_empty_table(spark):
    assert wa.convert_archives(spark.createDataFrame([], SCHEMA)).count() == 0
