from __future__ import annotations

import datetime as dt
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from clinstar.llm.warc_archive import archive_pages, read_archive


def test_pages_come_back_from_the_archive(spark):
    long, other = "<p>équal</p>" * 20, "y" * 300_000
    rows = [
        (5, "http://a.example/5", long),
        (3, "http://a.example/3", long),
        (9, "http://b.example/9\r\nInjected: 1", long),
        (1, None, None),
        (2, "http://a.example/2", ""),
        (4, "http://a.example/4", "short"),
        (6, "http://a.example/6", "short"),
        (7, "http://a.example/7", other),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    index = archive_pages(pages)
    assert index.count() == len(rows)
    found = {r.page_id: r for r in read_archive(index).collect()}
    assert set(found) == {r[0] for r in rows}
    for page_id, _, html in rows:
        row, payload = found[page_id], (html or "").encode()
        repeats = html == long and page_id != 3
        assert (row.record_type, row.refers_to) == (("revisit", 3) if repeats else ("response", None))
        assert (row.payload_digest, row.payload_bytes) == (hashlib.sha256(payload).hexdigest(), len(payload))
        assert bytes(row.payload) == (b"" if repeats else payload)
    assert found[9].url == "http://b.example/9%0D%0AInjected: 1"
    chosen = read_archive(index.where("page_id in (4, 7)")).collect()
    assert {r.page_id for r in chosen} == {4, 7}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(archive_pages(pages)).count() == 0


def test_headers_that_the_format_requires(spark):
    rows = [(i, f"http://a.example/{i}", "same " * 40) for i in (1, 2, 2, 1)]
    index = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    heads = []
    for row in index.collect():
        with open(row.file, "rb") as archive:
            archive.seek(row.offset)
            head = gzip.decompress(archive.read(row.length)).split(b"\r\n\r\n")[0].decode()
        heads.append(dict(line.split(": ", 1) for line in head.split("\r\n")[1:]))
    assert len({h["WARC-Record-ID"] for h in heads}) == 4
    assert all(dt.datetime.strptime(h["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ") for h in heads)
    assert sorted((h["WARC-Type"], h.get("WARC-Refers-To-Target-URI")) for h in heads) == [
        ("response", None), ("response", None), ("revisit", "http://a.example/1"), ("revisit", "http://a.example/1")
    ]
    assert read_archive(index).count() == 4


def test_revisits_alone_and_damaged_payloads(spark):
    text = "same " * 40
    index = archive_pages(spark.createDataFrame([(1, "u", text), (2, "u", text)], "page_id long, url string, html string"))
    alone = read_archive(index.where("page_id = 2")).first()
    assert (alone.payload_digest, alone.payload_bytes) == (hashlib.sha256(text.encode()).hexdigest(), len(text))
    row = index.where("page_id = 1").first()
    with open(row.file, "rb") as archive:
        archive.seek(row.offset)
        record = gzip.decompress(archive.read(row.length))
    # Deliberately corrupted for this test: one word of the payload differs from what the header says.
    damaged = gzip.compress(record.replace(b"same", b"lame", 1))
    path = f"{row.file}.damaged"
    with open(path, "wb") as archive:
        archive.write(damaged)
    changed = index.where("page_id = 1").withColumns({"file": F.lit(path), "offset": F.lit(0).cast("long"), "length": F.lit(len(damaged)).cast("long")})
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(changed).collect()
