"""Web pages in WARC archives with an index, read back by byte ranges.

Pages are written as one gzip member per record. While writing, each task notes
where every record lies; that index is stored first. A read picks records from
the index, sorts them by file and offset, and fetches neighbouring records with
one request.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path
from clinstar.llm.storage import join_by_size, staged

MIN_SHARED_BYTES = 100
"""Smallest payload that is stored once for all pages that have it."""

MAX_GAP = 64 << 10
MAX_READ = 8 << 20
FILE_BYTES = 1 << 30
SLICE_BYTES = 16 << 20
"""Stretch of an archive file that one task reads as a whole."""

TASK_BYTES = 128 << 20
"""Most bytes that a reading task gets on average, however large the archive."""

_INDEX = "page_id long, url string, digest string, payload_bytes long, record_type string, refers_to long, file string, offset long, length long"
_CRLF = "\r\n"


def _header(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return (_CRLF.join(lines) + _CRLF * 2).encode()


def write_record(row: dict, place: str, date: str) -> bytes:
    """One compressed WARC record: a response with its payload, or a revisit that names one.

    ``place`` is unique to the record; its identifier is made from it.
    """
    revisit = row["refers_to"] is not None
    block = b"" if revisit else row["html"].encode("utf-8", "replace")
    header = _header(
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}>",
            "WARC-Date": date,
            "WARC-Target-URI": _one_line(row["url"]),
            "WARC-Payload-Digest": f"sha256:{row['digest']}",
            "WARC-Refers-To-Target-URI": _one_line(row["first_url"]) if revisit else None,
            "WARC-Refers-To-Date": date if revisit else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "Page-ID": row["page_id"],
            "Refers-To-Page-ID": row["refers_to"],
            "Full-Payload-Length": row["payload_bytes"],
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(block),
        }
    )
    return gzip.compress(header + block + (_CRLF * 2).encode(), 5, mtime=0)


def _one_line(url: str | None) -> str | None:
    return (url or "").translate({10: "%0A", 13: "%0D"}) or None


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a compressed record."""
    head, _, rest = gzip.decompress(data).partition((_CRLF * 2).encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split(_CRLF)[1:])
    return fields, rest[: int(fields["Content-Length"])]


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every page to WARC files in ``folder`` and return their stored index.

    ``pages`` needs ``page_id``, ``url`` and ``html`` (null: empty); other
    columns are ignored. Of pages with equal payloads of at least
    ``MIN_SHARED_BYTES`` bytes, the one with the smallest ``page_id`` is a
    response and the others are revisits of it. ``folder`` must be a path that
    all executors share; the default is a new one in the session's shared
    folder. Each attempt of a task writes files of its own and only files of
    attempts that ended are in the index. Repeated rows give one record each;
    repeats of a response are responses too.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = (folder or new_path(pages.sparkSession, "archive")).rstrip("/")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").alias("url"),
        html.alias("html"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
    )
    shared = (
        pages.where(F.col("payload_bytes") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.min_by("url", F.struct("page_id", "url")).alias("first_url"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    pages = join_by_size(pages, staged(shared, "shared-payloads"), ["digest"], "left").withColumn(
        "refers_to", F.when(F.col("first_page") != F.col("page_id"), F.col("first_page"))
    )
    names = [field.split()[0] for field in _INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder) if ":/" in folder else (pyarrow.fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None or offset > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    record = write_record(row, f"{name}/{offset}", date)
                    out.write(record)
                    rows.append({**row, "record_type": "response" if row["refers_to"] is None else "revisit", "file": f"{folder}/{name}", "offset": offset, "length": len(record)})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in rows], schema=_schema(_INDEX))
        finally:
            if out is not None:
                out.close()

    columns = ["page_id", "url", "digest", "payload_bytes", "refers_to", "first_url", "html"]
    return staged(pages.select(columns).mapInArrow(write, _INDEX), "archive-index")


def _schema(fields: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(f.split()[0], types[f.split()[1]]) for f in fields.split(", ")])


def _ranges(rows: Iterator[dict]) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Neighbouring records of sorted index rows that one request can fetch."""
    group: list[dict] = []
    for row in rows:
        if group:
            end = group[-1]["offset"] + group[-1]["length"]
            near = row["file"] == group[-1]["file"] and row["offset"] - end <= MAX_GAP
            if not near or row["offset"] + row["length"] - group[0]["offset"] > MAX_READ:
                yield group[0]["file"], group[0]["offset"], end, group
                group = []
        group.append(row)
    if group:
        yield group[0]["file"], group[0]["offset"], group[-1]["offset"] + group[-1]["length"], group


_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def read_archive(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page
    whose response a revisit repeats), ``payload_digest``, ``payload_bytes``
    (both of the full payload) and ``payload`` (empty for revisits). Digest and
    size are taken from the payload that is read. Revisits have those of their
    response, or what their header says if the index lacks the response. A
    payload that does not agree with its header stops the read.
    """
    repeated = index.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    responses = join_by_size(index.where("refers_to is null"), staged(repeated, "repeated-pages"), ["page_id"], "left_semi")
    found = _read_records(responses).select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes")
    found = found.dropDuplicates(["refers_to"]).select("refers_to", F.struct("payload_digest", "payload_bytes").alias("full"))
    records = join_by_size(_read_records(index), staged(found, "repeated-payloads"), ["refers_to"], "left")
    full = {n: F.coalesce(f"full.{n}", n).alias(n) for n in ("payload_digest", "payload_bytes")}
    return records.select(*(full.get(n, n) for n in (f.split()[0] for f in _RECORD.split(", "))))


def _read_records(index: DataFrame) -> DataFrame:
    """The records as they are stored, read by tasks that share the archive's bytes evenly."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, end, rows in _ranges(row for b in batches for row in b.to_pylist()):
            store, path = pyarrow.fs.FileSystem.from_uri(file) if ":/" in file else (pyarrow.fs.LocalFileSystem(), file)
            with store.open_input_file(path) as source:
                data = source.read_at(end - start, start)
            found = []
            for row in rows:
                head, block = read_record(data[row["offset"] - start : row["offset"] - start + row["length"]])
                page, refers_to = head.get("Page-ID"), head.get("Refers-To-Page-ID")
                digest, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["Full-Payload-Length"])
                if refers_to is None and (hashlib.sha256(block).hexdigest(), len(block)) != (digest, size):
                    raise ValueError(f"damaged payload at byte {row['offset']} of {file}")
                found.append(
                    {
                        "page_id": None if page is None else int(page),
                        "url": head.get("WARC-Target-URI"),
                        "record_type": head["WARC-Type"],
                        "refers_to": None if refers_to is None else int(refers_to),
                        "payload_digest": digest,
                        "payload_bytes": size,
                        "payload": block,
                    }
                )
            yield pa.RecordBatch.from_pylist(found, schema=_schema(_RECORD))

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(size // TASK_BYTES, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part = F.floor(F.col("offset") / SLICE_BYTES)
    wanted = index.select("file", "offset", "length").repartition(min(tasks, size // SLICE_BYTES + 1), "file", part)
    return wanted.sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)
