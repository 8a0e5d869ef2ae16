"""WARC archives of web pages: a writer with revisit records and a splittable reader.

Each record is a gzip member of its own. To read an archive in parallel, tasks
take byte ranges: a task looks for the gzip magic from its range's start,
takes a place for a member only if a WARC header can be decoded there, and
reads all records that start inside its range, the last one past its end.
Archives lie in any store that ``pyarrow.fs`` opens by URI.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch, text_of

MAGIC, HEADER, CHUNK = b"\x1f\x8b\x08", b"WARC/1.", 1 << 20
#: Prefix of record identifiers; the page's identifier follows.
PAGE = "urn:page:"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str, level: int) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{PAGE}{'' if page is None else quote(page)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to:
        lines.append(f"WARC-Refers-To: <{PAGE}{quote(refers_to)}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def pyarrow_uri(uri: str) -> str:
    """``uri`` as pyarrow knows it; Hadoop has schemes of its own for S3."""
    return re.sub("^s3[an]:", "s3:", uri)


def write_archives(pages: DataFrame, folder: str, level: int = 5) -> DataFrame:
    """Writes pages (``id``, ``url``, ``payload``, ``refers_to``) as one archive for each partition.

    Returns a plan whose rows are the archives (``path``, ``bytes``). Every
    attempt of a task writes a file with a name of its own, so only those in
    the result count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, root = FileSystem.from_uri(pyarrow_uri(folder))
        path, size, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                page, url, payload, refers_to = (batch.column(c)[row].as_py() for c in ("id", "url", "payload", "refers_to"))
                out = out or store.open_output_stream(f"{root}/{path}", compression=None)
                size += out.write(data := record(page, url, payload.encode(), refers_to, date, level)) or len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "bytes": [size]})

    return pages.select("id", "url", "payload", "refers_to").mapInArrow(write, "path string, bytes long")


def first_member(file, start: int, end: int) -> int | None:
    """Where the first record of a byte range starts: at a magic behind which a WARC header can be decoded."""
    at = start
    while at < end:
        data = file.read_at(CHUNK, at)
        place = data.find(MAGIC)
        while place >= 0 and at + place < end:
            try:
                if zlib.decompressobj(31).decompress(file.read_at(4096, at + place), len(HEADER)) == HEADER:
                    return at + place
            except zlib.error:
                pass
            place = data.find(MAGIC, place + 1)
        if len(data) < CHUNK:
            return None
        at += CHUNK - len(MAGIC) + 1
    return None


def read_range(file, start: int, end: int):
    """The decoded records that start in a byte range."""
    at = first_member(file, start, end)
    if at is None:
        return
    file.seek(at)
    data = file.read(CHUNK)
    while data and at < end:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := file.read(CHUNK)):
                raise EOFError("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
            data = unpacker.unused_data
        yield b"".join(parts)
        data = data or file.read(CHUNK)


def parse_record(data: bytes) -> dict:
    """Header fields and payload facts of a record; a response's payload must match its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"record_type": fields["WARC-Type"], "id": fields["WARC-Record-ID"], "refers_to": fields.get("WARC-Refers-To"),
            "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest}


def read_archives(archives: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """Reads archives (``path``, ``bytes``) by byte ranges, in tasks of their own; a row for each record."""
    names = {"record_type": "string", "id": "string", "refers_to": "string", "url": "string", "payload_bytes": "long", "payload_digest": "string"}

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(pyarrow_uri(row["path"]))
                with store.open_input_file(path) as file:
                    records = []
                    for data in read_range(file, row["start"], min(row["start"] + split_bytes, row["bytes"])):
                        records.append(parse_record(data))
                        if len(records) == 10_000:
                            yield pa.RecordBatch.from_pylist(records, schema)
                            records = []
                    yield pa.RecordBatch.from_pylist(records, schema)

    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in names.items()])
    ranges = archives.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))
    dealt = ranges.repartition(max(1, ranges.count()))
    return dealt.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in names.items()))


def archive_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 0, split_bytes: int = 64 << 20
) -> DataFrame:
    """Writes a record for each page and reads the archives back.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest identifier is a response and the others revisit it.
    Returns ``id_col``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1 of
    the full payload), ``record_type`` and ``refers_to``. A null page text is
    an empty payload, and a null address is left out. Rows that repeat the
    smallest identifier are all responses; a page without identifier revisits
    one that has one.
    """
    spark, kind = pages.sparkSession, pages.schema[id_col].dataType
    scratch, payload = Scratch(spark, "warc"), text_of(html_col)
    digests = pages.select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    copied = (
        digests.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    copied = scratch.store(copied, "copied")
    rows = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .join(copied, "digest", "left")
        .withColumn("refers_to", F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")), F.col("first").cast("string")))
        .withColumn("id", F.col("id").cast("string"))
    )
    archives = scratch.store(write_archives(rows, scratch.root), "archives")

    def page(column):
        name = F.url_decode(F.replace(F.regexp_replace(column, f"^<{PAGE}|>$", ""), F.lit("+"), F.lit("%2B")))
        return F.when(name != "", name).cast(kind)

    return read_archives(archives, split_bytes).select(
        page("id").alias(id_col), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
