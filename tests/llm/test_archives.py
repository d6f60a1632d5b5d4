"""ARC archives made up for the test, converted to WARC and read back."""

import gzip
import hashlib

import pytest

from eodlake.llm import archives

V1 = b"1 0 Crawl\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Crawl\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
LONG = b"a page of more than a hundred bytes, " * 5


def record(version, url, block, length=None, date=b"19970102030405"):
    more = b" 200 - - 17 a.arc" if version == 2 else b""
    return b"%s 10.0.0.1 %s text/html%s %d\n%s\n" % (url, date, more, len(block) if length is None else length, block)


def archive(version, *records, packed=False):
    start = record(version, b"filedesc://a.arc", V2 if version == 2 else V1)
    parts = [start, *records]
    return b"".join(gzip.compress(part) for part in parts) if packed else b"".join(parts)


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("version", [1, 2])
def test_records_of_both_versions(version, packed):
    tricky = HTTP + b"http://in.page/ 10.0.0.1 19970102030405 text/html 3\nabc"
    content = archive(version, record(version, b"http://x.org/a b", tricky), b"\nno header line\n",
                      record(version, b"dns:x.org", b"x.org. A 10.0.0.1"), record(version, b"http://x.org/cut", HTTP, 99), packed=packed)
    found = list(archives.arc_records(content))
    assert [(x.url, x.type, x.missing > 0) for x in found] == [
        ("filedesc://a.arc", "warcinfo", False), ("http://x.org/a b", "response", False), ("dns:x.org", "resource", False),
        ("http://x.org/cut", "response", True)]
    assert found[1].block == tricky and found[1].payload == tricky[len(HTTP):]


def test_a_damaged_end_keeps_what_came_before():
    content = archive(1, record(1, b"http://x.org/", HTTP + LONG), packed=True)
    assert len(list(archives.arc_records(content[:-30]))) == 2
    assert list(archives.arc_records(b"")) == []


def test_round_trip(spark, tmp_path):
    inner = archives.BETWEEN_RECORDS * 3  # looks like the end of a record
    rows = [
        ("b", archive(1, record(1, b"http://x.org/1", HTTP + LONG), record(1, b"http://x.org/2", HTTP + b"short")), 1),
        ("a/ä b", archive(2, record(2, b"http://x.org/3", HTTP + b"short"), record(2, b"http://x.org/4", HTTP + LONG),
                       record(2, b"http://x.org/5", HTTP + LONG, date=b"1997")), 2),
        ("c", archive(1, record(1, b"http://x.org/6", HTTP + inner), record(1, b"ftp://x.org/7", LONG), record(1, b"http://x.org/8", HTTP)), 3),
        ("d", None, 4), ("e", b"", 5)]
    frame = spark.createDataFrame(rows, "archive string, content binary, place int")
    archives.convert(frame, str(tmp_path / "warc"))
    found = {(r.archive, r.place): r for r in archives.read_records(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == 11
    first = found["a/ä b", 2]
    assert (first.type, bytes(first.payload), first.date) == ("response", LONG, "1997-01-02T03:04:05Z")
    for key in (("a/ä b", 3), ("b", 1)):
        assert (found[key].type, found[key].refers_to, found[key].payload) == ("revisit", "a/ä b", None)
        assert (found[key].payload_digest, found[key].payload_bytes) == (hashlib.sha256(LONG).hexdigest(), len(LONG))
    assert found["a/ä b", 3].date == "1997-01-01T00:00:00Z"
    assert found["b", 2].type == found["a/ä b", 1].type == "response"  # too short for a revisit
    assert bytes(found["c", 1].payload) == inner and found["c", 3].payload_bytes == 0
    assert (found["c", 2].type, bytes(found["c", 2].payload)) == ("resource", LONG)
    for path in (tmp_path / "warc").glob("part-*"):  # any reader of compressed files gets plain WARC records
        data = gzip.decompress(path.read_bytes())
        while data:
            header, rest = data.split(b"\r\n\r\n", 1)
            length = int(header.rsplit(b"Content-Length: ", 1)[1])
            assert header.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
            data = rest[length + 4:]


def test_no_archives(spark, tmp_path):
    archives.convert(spark.createDataFrame([], "archive long, content binary"), str(tmp_path / "warc"))
    assert archives.read_records(spark, str(tmp_path / "warc")).count() == 0
