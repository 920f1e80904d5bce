"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own, so an archive can be read from any
member on.  The reader cuts archives into byte ranges.  A task looks for the
gzip magic number in its range, and accepts a place only if what follows
unpacks to a WARC header.  From there on it reads member after member.  It owns
the records that start in its range, and reads the last one past the range's end.

Files are reached through ``pyarrow.fs``, so the folder may be a local path or a
URI such as ``hdfs://`` or ``s3://``; it must be shared by all executors.

Defined results: a null payload is empty.  A null page id is kept as null.  Rows
that repeat the first id of a payload are written as responses.  A member that
doesn't unpack is skipped, and the search goes on behind it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.session import work_dir

MAGIC = b"\x1f\x8b\x08"
GZIP = 31  # zlib's window setting for gzip members
CHUNK = 1 << 18
MIN_SHARED_BYTES = 100
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _headers(lines: list[tuple[str, object]]) -> bytes:
    clean = ((name, str(value).replace("\r", "").replace("\n", "")) for name, value in lines if value is not None)
    return "".join(f"{name}: {value}\r\n" for name, value in clean).encode()


def _record(page, date: str) -> bytes:
    payload = page.payload if page.refers_to is None else b""
    block = b"HTTP/1.1 200 OK\r\n" + _headers([
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", page.payload_bytes)]) + b"\r\n" + payload
    revisit = page.refers_to is not None
    return b"WARC/1.1\r\n" + _headers([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page.page_id or ''}>"),
        ("WARC-Target-URI", page.url), ("WARC-Date", date),
        ("WARC-Refers-To", f"<urn:page:{page.refers_to}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Payload-Digest", f"sha256:{page.payload_digest}"),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block)),
    ]) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` under ``folder``; returns ``(path, bytes)`` of the archives.

    Of the pages with an equal payload of at least 100 bytes, the one with the
    smallest id is a response, and the others are revisits of it.
    """
    spark = pages.sparkSession
    rows = (pages.select(F.col("page_id").cast("string"), F.col("page_id").cast("long").alias("nth"), "url",
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
            .withColumn("payload_digest", F.sha2("payload", 256))
            .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    # Few payloads repeat.  Their list is stored, so that Spark knows its size.
    shared = f"{folder}/shared"
    (rows.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest")
     .agg(F.min("nth").alias("first"), F.max("nth").alias("last")).where("first < last")
     .select("payload_digest", "first").write.parquet(shared))
    rows = (rows.join(spark.read.parquet(shared), "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("first") < F.col("nth"), F.col("first").cast("string")))
            .drop("first", "nth"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, base = _filesystem(folder)
        target.create_dir(f"{base}/archives", recursive=True)
        # A repeated task writes another file.  Only the files of tasks that
        # succeeded are in the list that is returned.
        name, size = f"archives/{uuid.uuid4().hex}.warc.gz", 0
        with target.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    size += out.write(packer.compress(_record(page, date)) + packer.flush())
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    rows.mapInPandas(write, "path string, bytes long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _member(source, start: int) -> tuple[bytes, int] | None:
    """The unpacked WARC record whose gzip member starts at ``start``, and the member's end."""
    source.seek(start)
    unpacker, parts, at, checked = zlib.decompressobj(GZIP), [], start, False
    while not unpacker.eof:
        chunk = source.read(CHUNK)
        if not chunk:
            return None
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        at += len(chunk)
        if not checked and sum(map(len, parts)) >= 5:
            if not b"".join(parts).startswith(b"WARC/"):
                return None
            checked = True
    return (b"".join(parts), at - len(unpacker.unused_data)) if checked else None


def members_in(source, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip members start from ``start`` on and before ``end``."""
    at = start
    while at < end:
        source.seek(at)
        chunk = source.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = chunk.find(MAGIC)
        if found < 0:
            at += max(len(chunk) - len(MAGIC) + 1, 1)
            continue
        at += found
        if at >= end:
            return
        while at < end and (member := _member(source, at)):
            record, at = member
            yield record
        at += 1  # no record starts here: search on


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", len(rest)))]
    size, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    revisit = fields.get("warc-type") == "revisit"
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
            int(size) if revisit and size else len(payload), None if revisit else payload)


def read_archives(archives: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """The records of ``archives(path, bytes)``, read in ranges of ``split_bytes``."""
    ranges = archives.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for path, start in batch.itertuples(index=False):
                target, name = _filesystem(path)
                with target.open_input_file(name) as source:
                    rows, size = [], 0
                    for record in members_in(source, start, min(start + split_bytes, source.size())):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size > 1 << 24:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names)

    # A range is a short row but much work, so each gets a task of its own.
    return ranges.repartition(max(ranges.count(), 1)).mapInPandas(read, RECORDS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and read them back: one row for each page, from its record."""
    folder = work_dir(pages.sparkSession, "warc", fresh=True)
    records = read_archives(write_archives(pages, folder))

    def page(name: str):
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
