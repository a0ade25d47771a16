"""Conversion of legacy ARC archives to WARC, with revisit records for repeated payloads.

An ARC file starts with a version block, whose third line names the fields of the header line
that opens each record: five in version 1, ten in version 2.  The last field is the length of what
follows.  Records are found by these declared lengths alone, so nothing inside a payload can
pass for a record.  A WARC record's identifier, timestamp, type and digests are derived from the ARC record.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
_RECORD = "url string, ip string, date string, content_type string, headers string, payload binary"
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


class Unpacked:
    """Reads a plain or gzip-compressed archive (one or many members) piece by piece."""

    def __init__(self, data: bytes, step: int = 1 << 20):
        self.data, self.at, self.step, self.rest = memoryview(data), 0, step, bytearray()
        self.packed, self.inflate = data[:2] == b"\x1f\x8b", None

    def _more(self) -> bool:
        part = self.data[self.at : self.at + self.step]
        self.at += len(part)
        while self.packed and len(part):
            self.inflate = self.inflate or zlib.decompressobj(31)
            self.rest += self.inflate.decompress(part)
            if not self.inflate.eof:
                return True
            part, self.inflate = self.inflate.unused_data, None
        self.rest += part
        return self.at < len(self.data)

    def take(self, size: int) -> bytes:
        while len(self.rest) < size and self._more():
            pass
        out = bytes(self.rest[:size])
        del self.rest[:size]
        return out

    def until(self, end: bytes) -> bytes:
        """Up to and with ``end``, or what is left."""
        start = 0
        while (found := self.rest.find(end, start)) < 0:
            start = max(0, len(self.rest) - len(end) + 1)
            if not self._more() and self.rest.find(end, start) < 0:
                return self.take(len(self.rest))
        return self.take(found + len(end))


def arc_records(data: bytes) -> Iterator[tuple]:
    """URL, IP address, date, type, HTTP headers and payload of each record of an ARC file."""
    file, fields = Unpacked(data), None
    while line := file.until(b"\n"):
        if not line.strip():
            continue  # the line end between records
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if line.startswith(b"filedesc://"):
            block = file.take(int(values[-1]))
            fields = ARC_FIELDS[block.decode("ascii", "replace").split(" ", 1)[0]]
            continue
        if fields is None or len(values) < len(fields):
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        extra = len(values) - len(fields)  # spaces inside the URL
        record = dict(zip(fields, [" ".join(values[: extra + 1]), *values[extra + 1 :]]))
        headers, blank, payload = file.take(int(record["length"])).partition(b"\r\n\r\n")
        if not blank:
            headers, payload = b"", headers
        yield record["url"], record["ip"], record["date"], record["content_type"], headers.decode("utf-8", "replace"), payload


def _records(files: DataFrame, parse, schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[f.split()[1]] for f in schema.split(", ")]
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in parse(content.as_buffer().to_pybytes()):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 8_000_000:
                        yield make(rows)
                        rows, size = [], 0
                if rows:
                    yield make(rows)

    return files.select("content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC files in a folder, of either version, plain or gzip-compressed.

    A file is read by one task; such archives hold 100 MB by convention.
    """
    return _records(spark.read.format("binaryFile").load(path), arc_records, _RECORD)


def _identifier(key: Column) -> Column:
    """A UUID (version 8) that holds the record's number."""
    digits = F.lpad(F.hex(key), 16, "0")
    return F.concat(F.lit("<urn:uuid:"), F.substr(digits, F.lit(1), F.lit(8)), F.lit("-0000-8000-8000-0000"), F.substr(digits, F.lit(9)), F.lit(">"))


def _number(identifier: Column) -> Column:
    digits = F.regexp_extract(identifier, "^<urn:uuid:([0-9A-F]{8})-0000-8000-8000-0000([0-9A-F]{8})>$", 1), F.regexp_extract(identifier, "([0-9A-F]{8})>$", 1)
    return F.when(digits[0] != "", F.conv(F.concat(*digits), 16, -10).cast("long"))


def to_warc(records: DataFrame, key: Column, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """One column, ``warc``: the WARC record of each ARC record, as bytes.

    ``key`` numbers the records.  Of records with equal payloads of at least ``least_bytes`` bytes, that
    with the smallest number is the response.  The others become revisits: they refer to it and
    keep its HTTP headers, length and digest, but not its payload.  A record without a number is always a response.
    """
    named = records.select(
        "url", "ip", "date", "headers", F.coalesce("payload", F.lit(b"")).alias("payload"), key.cast("long").alias("number")
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    repeated = (
        named.where(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first < last").select("digest", "first")
    )
    first = F.when(F.col("first") < F.col("number"), F.col("first"))
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    http = F.concat("headers", F.lit("\r\n\r\n")).cast("binary")
    block = F.when(first.isNull(), F.concat(http, "payload")).otherwise(http)
    date = F.try_to_timestamp(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss"))
    unnumbered = F.concat(F.lit("<urn:sha256:"), F.sha2(F.concat_ws(" ", "url", "date", "digest"), 256), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(first.isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", F.coalesce(_identifier(F.col("number")), unnumbered)),
        line("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Payload-Length", F.col("size").cast("string")),
        line("WARC-Refers-To", _identifier(first)),
        line("WARC-Profile", F.when(first.isNotNull(), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return named.join(repeated, "digest", "left").select(F.concat(head.cast("binary"), block).alias("warc"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes ``warc`` records as gzip-compressed archives, one for each partition."""
    # Two line ends close a record; the text writer adds the last character itself.
    records.select(F.concat("warc", F.lit(b"\r\n\r")).cast("string")).write.text(path, compression="gzip", lineSep="\n")


def warc_records(data: bytes) -> Iterator[tuple]:
    """Type, identifier, referred identifier, digest, full payload length, URL, date and payload (null for revisits)."""
    file = Unpacked(data)
    while head := file.until(b"\r\n\r\n"):
        if not head.strip():
            continue
        fields = {name.decode().lower(): value.decode("utf-8", "replace") for name, value in _HEADER.findall(head)}
        payload = file.take(int(fields["content-length"])).partition(b"\r\n\r\n")[2]
        file.take(4)
        yield (
            fields["warc-type"], fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
            int(fields.get("warc-payload-length", len(payload))), fields.get("warc-target-uri"), fields.get("warc-date"),
            None if fields["warc-type"] == "revisit" else payload,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC archives in a folder, with ``number`` and ``refers_to`` as ``to_warc`` was given them."""
    schema = "record_type string, record_id string, refers string, digest string, payload_bytes long, url string, date string, payload binary"
    records = _records(spark.read.format("binaryFile").load(path), warc_records, schema)
    return records.withColumns({"number": _number(F.col("record_id")), "refers_to": _number(F.col("refers")), "payload_digest": F.regexp_replace("digest", "^sha256:", "")}).drop("refers", "digest")
