"""Legacy archives made up for the test, converted and read back."""

from __future__ import annotations

import gzip
import re
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from defectlens.llm import web_archive

HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
BYTES = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nURL 1.2.3.4 20200101000000 text/html 5\n"


def opening(version: int) -> bytes:
    block = f"{version} 0 made-up\nfields\n".encode()
    return f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain{' 200 - - 0 x' if version == 2 else ''} {len(block)}\n".encode() + block


@pytest.fixture(scope="module")
def archives():
    """Two files of version 1 and 2, compressed record by record, and one without records."""
    folder = Path(tempfile.mkdtemp(prefix="arc-", dir="/tmp"))
    first = [("http://a/one page", "20010101000000", HEAD + b"<p>same</p>"), ("http://a/2", "200101010000", HEAD + BYTES), ("dns:a", "20010101000000", b"a. 1 IN A 1.2.3.4"), ("http://a/empty", "20010101000001", HEAD)]
    second = [("http://b/1", "20000101000000", HEAD + b"<p>same</p>"), ("ftp://b/x", "20020101000000", b"<p>same</p>"), ("http://b/old", "20020101000000", b"HTTP/1.0 200 OK\n\nold"), ("http://b/empty", "20030101000000", b"")]
    line = lambda url, date, block, more: f"{url} 1.2.3.4 {date} text/html{more} {len(block)}\n".encode() + block
    for name, version, records, more in (("a", 1, first, ""), ("b", 2, second, " 200 - - 0 x")):
        parts = [opening(version), *(b"\n" + line(*x, more) for x in records)]
        if version == 2:  # its declared length goes beyond the end of the file
            parts.append(b"\nno header line\nhttp://b/cut 1.2.3.4 20040101000000 text/html 200 - - 0 x 99\n" + HEAD + b"cut")
        (folder / f"{name}.arc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (folder / "c.arc.gz").write_bytes(gzip.compress(opening(1)))
    return str(folder)


def test_records_of_both_versions(spark, archives):
    got = {r.url: r for r in web_archive.read_arc(spark, archives).collect()}
    assert len(got) == 9 and len({r.id for r in got.values()}) == 9
    assert got["http://a/2"].payload == BYTES and got["http://a/2"].date == "2001-01-01T00:00:00Z"
    assert (got["http://a/one page"].type, got["dns:a"].type, got["ftp://b/x"].type) == ("response", "response", "resource")
    assert got["http://b/old"].payload == b"old" and got["http://b/cut"].payload.strip() == b"cut"
    assert got["http://b/empty"].payload_bytes == 0 and got["http://b/1"].http == HEAD
    # The digest of a known text.
    assert web_archive.payload_digest(b"abc") == "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


@pytest.mark.parametrize("least, expected", [(0, {"http://a/one page": "http://b/1", "ftp://b/x": "http://b/1", "http://b/empty": "http://a/empty"}), (1, {"http://a/one page": "http://b/1", "ftp://b/x": "http://b/1"}), (99, {})])
def test_copies_become_revisits_of_the_first(spark, archives, least, expected):
    path = tempfile.mkdtemp(prefix="warc-", dir="/tmp") + "/new"
    web_archive.convert_arc(spark, archives, path, least_bytes=least)
    before = {r.id: r for r in web_archive.read_arc(spark, archives).collect()}
    after = web_archive.with_originals(web_archive.read_warc(spark, path), ["url", "payload"]).collect()
    assert {r.id for r in after} == set(before)
    assert {r.url: r.original.url for r in after if r.type == "revisit"} == expected
    for r in after:
        old = before[r.id]
        assert (r.url, r.date, r.ip, r.content_type, r.digest, r.http) == (old.url, old.date, old.ip, old.content_type, old.digest, old.http)
        assert old.payload == (r.original.payload if r.type == "revisit" else r.payload)


def test_written_files_keep_to_the_format(spark, archives):
    """Read by declared lengths, every file is a series of records, each followed by two line ends."""
    path = tempfile.mkdtemp(prefix="warc-", dir="/tmp") + "/new"
    web_archive.convert_arc(spark, archives, path, F.col("url"))
    kinds = []
    for file in Path(path).glob("*.gz"):
        rest, own = gzip.decompress(file.read_bytes()), []
        while rest:
            header, _, rest = rest.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and b"WARC-Record-ID: <urn:uuid:" in header and b"WARC-Date: " in header
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert rest[size : size + 4] == b"\r\n\r\n"
            own.append(re.search(rb"WARC-Type: (\w+)", header)[1].decode())
            rest = rest[size + 4 :]
        assert not own or own[0] == "warcinfo"
        kinds += own[1:]
    assert len(kinds) == 9 and kinds.count("revisit") == 3


def test_other_files_are_refused(spark):
    folder = Path(tempfile.mkdtemp(prefix="arc-", dir="/tmp"))
    (folder / "x.gz").write_bytes(gzip.compress(b"something else\n"))
    with pytest.raises(Exception, match="no ARC file of version 1 or 2"):
        web_archive.read_arc(spark, str(folder)).count()
