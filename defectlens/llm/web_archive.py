"""Legacy ARC archives as WARC archives, and both as tables.

An ARC file opens with a record that names its version, and the version says which fields
the header line of a record has: 5 in version 1, 10 in version 2. The last field is the
length of what follows. Neither identifiers nor digests exist in ARC, so the converter makes
them up: a UUID named after the record's place, and the SHA-1 of the payload. Copies of a
payload become revisits of its first record.

Archives are gzip files, as usual. Spark reads one as lines in the order of the file, so a
task holds one record at a time, however large the archive is. Written files are each one
gzip stream; tools that seek single records want them compressed record by record.
"""

from __future__ import annotations

import datetime as dt
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha1
from itertools import groupby
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line, by version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
#: A revisit has the payload of another record.
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
#: Bytes of records that a task hands on at a time, or one longer record.
BATCH_SIZE = 1 << 22

RECORD = pa.schema([(x, pa.string()) for x in ("id", "type", "url", "date", "ip", "content_type", "digest", "refers_to")] + [("http", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64())])
RECORD_SQL = "id string, type string, url string, date string, ip string, content_type string, digest string, refers_to string, http binary, payload binary, payload_bytes long"


class Archive:
    """The bytes of one file, given as its lines without the line feeds."""

    def __init__(self, lines: Iterable[bytes]) -> None:
        self.lines, self.rest, self.offset = iter(lines), b"", 0

    def line(self) -> bytes | None:
        """The next line, with its line feed; None at the end."""
        found = self.rest or next((x + b"\n" for x in self.lines), None)
        self.rest = b""
        self.offset += len(found or b"")
        return found

    def read(self, size: int) -> bytes:
        """As many bytes, or what the file still has."""
        parts, left = [], size
        while left > 0 and (part := self.line()) is not None:
            parts.append(part)
            left -= len(part)
        if left < 0:
            self.rest, parts[-1] = parts[-1][left:], parts[-1][:left]
            self.offset += left
        return b"".join(parts)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return b32encode(sha1(payload).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The status line and headers of an HTTP response, with the blank line, and its payload."""
    ends = [at + len(x) for x in (b"\r\n\r\n", b"\n\n") if (at := block.find(x)) >= 0]
    end = min(ends, default=len(block))
    return block[:end], block[end:]


def warc_date(digits: str) -> str:
    """ISO 8601 from a date of 14 digits; missing ones at the end are the least possible."""
    full = digits[:14] + "00000101000000"[len(digits[:14]) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def arc_header(line: bytes, fields: tuple[str, ...]) -> dict[str, str] | None:
    """The fields of a header line; None if it isn't one. Only the URL may contain spaces."""
    values = line.decode("utf-8", "replace").strip("\r\n").rsplit(" ", len(fields) - 1)
    header = dict(zip(fields, values, strict=False))
    return header if len(values) == len(fields) and header["date"].isdigit() and header["length"].isdigit() else None


def arc_records(name: str, archive: Archive) -> Iterator[dict]:
    """All records of an ARC file. Lines between records that are no header are passed over."""
    start = archive.line() or b""
    length = start.split()[-1] if start.startswith(b"filedesc:") else b""
    version = archive.read(int(length)).split(b" ", 1)[0].decode() if length.isdigit() else ""
    if version not in ARC_FIELDS:
        raise ValueError(f"{name} is no ARC file of version 1 or 2")
    place = archive.offset
    while (line := archive.line()) is not None:
        if header := arc_header(line, ARC_FIELDS[version]):
            block = archive.read(int(header["length"]))
            web = block.startswith(b"HTTP/")
            http, payload = http_parts(block) if web else (b"", block)
            kind = "response" if web or header["url"].startswith("dns:") else "resource"
            content = "application/http; msgtype=response" if web else header["type"]
            yield {"id": f"urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{place}')}", "type": kind, "url": header["url"], "date": warc_date(header["date"]), "ip": header["ip"], "content_type": content, "digest": payload_digest(payload), "http": http, "payload": payload, "payload_bytes": len(payload)}
        place = archive.offset


def warc_records(name: str, archive: Archive) -> Iterator[dict]:
    """All records of a WARC file but its own description. A revisit's payload has no bytes of its own."""
    while (line := archive.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := archive.line()) and line.strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            header[key.lower()] = value.strip()
        block = archive.read(int(header["content-length"]))
        if header["warc-type"] == "warcinfo":
            continue
        http, payload = http_parts(block) if header.get("content-type", "").startswith("application/http") else (b"", block)
        bare = lambda key: header.get(key, "").strip("<>") or None
        digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(payload)
        yield {"id": bare("warc-record-id"), "type": header["warc-type"], "url": header.get("warc-target-uri"), "date": header["warc-date"], "ip": header.get("warc-ip-address"), "content_type": header.get("content-type"), "digest": digest, "refers_to": bare("warc-refers-to"), "http": http, "payload": payload, "payload_bytes": len(payload)}


def _read(spark: SparkSession, paths: str | list[str], records: Callable[[str, Archive], Iterator[dict]]) -> DataFrame:
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["file"].to_pylist(), batch["line"].to_pylist(), strict=True))
        found, size = [], 0
        for name, lines in groupby(rows, lambda row: row[0]):
            for record in records(name, Archive(x[1] for x in lines)):
                found.append(record)
                size += len(record["payload"])
                if size >= BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(found, RECORD)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, RECORD)

    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")).mapInArrow(parsed, RECORD_SQL)


def read_arc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of gzipped ARC files of either version, as they will be in WARC: id, type
    (response or resource), url, date, ip, content_type, digest, refers_to (null), http
    (status line and headers), payload, payload_bytes."""
    return _read(spark, paths, arc_records)


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of gzipped WARC files, with the columns of :func:`read_arc`."""
    return _read(spark, paths, warc_records)


def revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """The records whose payload, of ``least_bytes`` or more, an earlier one by ``order`` has: id, refers_to, refers_url, refers_date.

    Ties go by id. Equal payloads may be a large part of all; Spark splits their side of the join.
    """
    narrow = records.where(F.col("payload_bytes") >= least_bytes).select("id", "digest", "url", "date", order.alias("order"))
    first = narrow.groupBy("digest").agg(F.min(F.struct("order", "id", "url", "date")).alias("first"))
    found = narrow.select("id", "digest").join(first, "digest").where("id != first.id")
    return found.select("id", F.col("first.id").alias("refers_to"), F.col("first.url").alias("refers_url"), F.col("first.date").alias("refers_date"))


def _rendered(made: str, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def record(fields: dict[str, str | None], block: bytes) -> bytes:
        lines = ["WARC/1.1", *(f"{key}: {value}" for key, value in fields.items() if value), f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + RECORD_END.encode() + block

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        described = False
        for batch in batches:
            records = []
            if not described and len(batch):
                own = uuid5(NAMESPACE_URL, f"{name}#{TaskContext.get().partitionId()}")
                records.append(record({"WARC-Type": "warcinfo", "WARC-Date": made, "WARC-Record-ID": f"<urn:uuid:{own}>", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                described = True
            for row in batch.to_pylist():
                again = row["refers_to"]
                fields = {"WARC-Type": "revisit" if again else row["type"], "WARC-Target-URI": row["url"], "WARC-Date": row["date"], "WARC-Record-ID": f"<{row['id']}>", "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": f"sha1:{row['digest']}", "Content-Type": row["content_type"]}
                if again:
                    fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{again}>", "WARC-Refers-To-Target-URI": row["refers_url"], "WARC-Refers-To-Date": row["refers_date"]}
                records.append(record(fields, row["http"] if again else row["http"] + row["payload"]))
            yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    return rendered


def convert_arc(spark: SparkSession, arc_paths: str | list[str], warc_path: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Write the records of ARC files as WARC files to the new folder ``warc_path``.

    Of records with equal payloads of ``least_bytes`` or more, the first by ``order`` (an
    expression over the columns of :func:`read_arc`; the date by default) keeps the payload
    and the others refer to it. Files without records give none.
    """
    records = read_arc(spark, arc_paths)
    again = revisits(records, F.col("date") if order is None else order, least_bytes)
    judged = records.drop("refers_to").join(again, "id", "left")
    made = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = judged.mapInArrow(_rendered(made, warc_path), "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path)


def with_originals(records: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``original`` to the records of :func:`read_warc`: the given columns of the record that a revisit refers to, null for others."""
    first = records.where("type != 'revisit'").select(F.col("id").alias("refers_to"), F.struct(*columns).alias("original"))
    whole = records.where("refers_to is null").withColumn("original", F.lit(None).cast(first.schema["original"].dataType))
    return whole.unionByName(records.where("refers_to is not null").join(first, "refers_to", "left"))
