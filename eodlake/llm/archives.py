"""Converts ARC archives, the crawl format before WARC, to WARC archives, and reads WARC archives back.

An ARC archive starts with a block that names its version. That decides which fields the header line of each
record has; the last field is the length of what follows. WARC archives are written compressed, each record as a
gzip member of its own. The two line breaks that end a record are a member too, always of the same bytes, so
Spark's text source can split a file between records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eodlake.llm.storage import materialize
from eodlake.llm.texts import blocks

#: Fields of a record's header line: URL, IP address, date, content type, length.
FIELDS = 5
#: Version 2 has result code, checksum, location, offset and file name before the length.
FIELDS_OF_VERSION_2 = 10
#: Payloads of fewer bytes are always stored.
LEAST_REVISIT = 100
BETWEEN_RECORDS = gzip.compress(b"\r\n\r\n", mtime=0)
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # that of URLs, as RFC 4122 lists it
TEXT_OPTIONS = {"lineSep": BETWEEN_RECORDS.decode("latin-1"), "encoding": "ISO-8859-1"}
RECORD_SCHEMA = ("record_id string, type string, url string, date string, refers_to string, archive string, place int, "
                 "payload_digest string, payload_bytes long, payload binary")


class ArcRecord(NamedTuple):
    url: str
    address: str
    date: str
    content_type: str
    block: bytes
    missing: int

    @property
    def type(self) -> str:
        """The WARC type: the version block describes the archive, answers to HTTP requests are responses."""
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.url.lower().startswith("http") and self.block.startswith(b"HTTP/") else "resource"

    @property
    def payload(self) -> bytes:
        """What an HTTP answer carries, without its header; of other records everything."""
        if self.type != "response":
            return self.block
        ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := self.block.find(mark)) >= 0]
        at, size = min(ends, default=(len(self.block), 0))
        return self.block[at + size:]


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC archive, plain or compressed, its version block first.

    Lines that are no header line of the archive's version are skipped. A record that is cut off by the end of the
    archive has what is left of it, and the number of missing bytes.
    """
    data = _unzipped(content)
    fields = at = 0
    while at < len(data):
        end = data.find(b"\n", at)
        line, at = (data[at:], len(data)) if end < 0 else (data[at:end], end + 1)
        describes = line.startswith(b"filedesc:")
        if describes:
            fields = FIELDS_OF_VERSION_2 if len(line.split()) == FIELDS_OF_VERSION_2 else FIELDS
        header = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", (fields or FIELDS) - 1)
        if len(header) < (fields or FIELDS) or not (header[-1].isdecimal() and header[2].isdecimal()):
            continue
        length = int(header[-1])
        block = data[at:at + length]
        at += length
        if describes:
            fields = FIELDS_OF_VERSION_2 if block.split(b" ", 1)[0] == b"2" else FIELDS
        yield ArcRecord(*header[:4], block, length - len(block))


def _unzipped(content: bytes) -> bytes:
    if not content.startswith(b"\x1f\x8b"):
        return content
    parts = []
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        try:
            while part := file.read1(1 << 20):
                parts.append(part)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            pass  # what came before the damage is kept
    return b"".join(parts)


def _warc_date(date: str) -> str:
    """An ARC date of up to 14 digits as WARC writes it; what is missing is the earliest possible."""
    date = date[:14] + "00000101000000"[len(date[:14]):]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"


def _record_id(archive: str, place: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{archive}#{place}')}>"


def _warc_member(archive: str, place: int, record: ArcRecord, first: dict | None) -> bytes:
    """A record as a gzip member. With first, the place of an earlier record of the same payload, it is a revisit."""
    kind, block, payload = record.type, record.block, record.payload
    header = {"WARC-Type": kind, "WARC-Record-ID": _record_id(archive, place), "WARC-Date": _warc_date(record.date)}
    if kind == "warcinfo":
        header |= {"WARC-Filename": quote(archive), "Content-Type": "text/plain"}
    else:
        header |= {"WARC-Target-URI": record.url, "WARC-IP-Address": record.address,
                   "Content-Type": "application/http; msgtype=response" if kind == "response" else record.content_type}
    if first is not None:
        block = block[:len(block) - len(payload)]  # the HTTP header stays
        header |= {"WARC-Type": "revisit", "WARC-Refers-To": _record_id(str(first["archive"]), first["place"]),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "Refers-To-Source": f"{quote(str(first['archive']))} {first['place']}"}
    if record.missing:
        header["WARC-Truncated"] = "unspecified"
    header |= {"WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
               "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
               "Source": f"{quote(archive)} {place}", "Payload-Length": len(payload), "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    data = f"WARC/1.1\r\n{lines}\r\n".encode() + block
    member = gzip.compress(data, 6, mtime=0)
    if BETWEEN_RECORDS in member:  # a payload may hold such an archive; other codes give other bytes
        packer = zlib.compressobj(6, zlib.DEFLATED, 31, strategy=zlib.Z_HUFFMAN_ONLY)
        member = packer.compress(data) + packer.flush()
    return member


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    for batch in blocks(batches, "content"):
        for row in batch.to_pylist():
            yield row, row["content"] or b""


def _payloads(batches: Iterator[pa.RecordBatch], archive_type: pa.DataType, least: int) -> Iterator[pa.RecordBatch]:
    """Archive, place and payload digest of every record that may be a revisit or have one."""
    for batch in blocks(batches, "content"):
        rows = [(row["archive"], place, hashlib.sha256(record.payload).digest())
                for row in batch.to_pylist() for place, record in enumerate(arc_records(row["content"] or b""))
                if record.type == "response" and len(record.payload) >= least]
        archives, places, digests = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(archives, archive_type), pa.array(places, pa.int32()),
                                          pa.array(digests, pa.binary())], ["archive", "place", "digest"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, content in _contents(batches):
        firsts = {x["place"]: x["first"] for x in row["revisits"] or ()}
        members = [_warc_member(str(row["archive"]), place, record, firsts.get(place))
                   for place, record in enumerate(arc_records(content))]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def convert(archives: DataFrame, folder: str, least: int = LEAST_REVISIT) -> None:
    """Writes the records of ARC archives as WARC archives to a new folder, from where read_records() reads them.

    archives has the columns archive (its name or number, each once) and content (binary). Of HTTP answers with equal
    payloads of at least `least` bytes, the first by archive and place becomes a response and the others revisits of
    it, which leave out the payload. Version blocks become warcinfo records and all others resources. Identifiers
    follow from archive and place, so that a task that runs again writes the same ones. Null or empty contents give
    no records; other columns are ignored.
    """
    archives = archives.select("archive", "content")
    archive_type = archives.schema["archive"].dataType.simpleString()
    arrow_type = pa.int64() if archive_type == "bigint" else pa.string()
    if archive_type != "bigint":
        archives = archives.withColumn("archive", F.col("archive").cast("string"))
        archive_type = "string"
    payloads = materialize(archives.mapInArrow(lambda batches: _payloads(batches, arrow_type, least),
                                               f"archive {archive_type}, place int, digest binary"))
    firsts = payloads.groupBy("digest").agg(
        F.min(F.struct("archive", "place")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = payloads.join(firsts, "digest").where("first != struct(archive, place)").groupBy("archive").agg(
        F.collect_list(F.struct("place", "first")).alias("revisits"))
    members = archives.join(revisits, "archive", "left").mapInArrow(_members, "member binary")
    members.select(F.col("member").cast("string")).write.options(**TEXT_OPTIONS).text(folder)


def _parsed(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "member"):
        rows = []
        for member in batch["member"].to_pylist():
            header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
            archive, place = fields["Source"].split(" ")
            kind, digest, size = fields["WARC-Type"], fields["WARC-Payload-Digest"].partition(":")[2], int(fields["Payload-Length"])
            payload = None if kind == "revisit" else block[len(block) - size:]
            if payload is not None:
                digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
            refers_to = fields.get("Refers-To-Source", " ").split(" ")[0]
            rows.append((fields["WARC-Record-ID"], kind, fields.get("WARC-Target-URI"), fields["WARC-Date"],
                         unquote(refers_to) or None, unquote(archive), int(place), digest, size,
                         payload if with_payload else None))
        types = [pa.string()] * 6 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]
        columns = zip(*rows) if rows else [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                         [field.split()[0] for field in RECORD_SCHEMA.split(", ")])


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of the WARC archives that convert() wrote to a folder.

    archive and place tell where a record stood in its ARC archive, refers_to is the archive that holds the payload
    of a revisit. Digest (SHA-256) and size are those of the stored payload; a revisit has none and repeats what it
    declares.
    """
    members = spark.read.options(**TEXT_OPTIONS).text(folder).select(F.col("value").cast("binary").alias("member"))
    return members.mapInArrow(lambda batches: _parsed(batches, with_payload), RECORD_SCHEMA)
