"""Web archives: a writer that stores equal payloads once, and a splittable reader.

Archives hold one gzip member per record. A reading task gets a byte range of a
file, looks there for the gzip magic number, accepts a place only if it decodes to a
record header, and then owns every record that starts inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import shared_folder, stored, text_bytes, type_of

SPLIT_BYTES = 32 << 20
_READ_BYTES = 256 << 10
_MAGIC = b"\x1f\x8b\x08"
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(page, url: str | None, date: str, payload: bytes, original) -> bytes:
    """A compressed record; a revisit of page ``original`` unless that is None."""
    head = [f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{'' if page is None else page}>", f"WARC-Date: {date}"]
    head.append(f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}")
    head.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if original is None:
        body += payload
    else:
        head.append(f"WARC-Refers-To: <{_ID}{original}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(wbits=31)
    member = packer.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + body + b"\r\n\r\n") + packer.flush()
    if member[-1]:  # a record of 16 MB or more; an empty member ends in the 0 that write_archive needs
        packer = zlib.compressobj(wbits=31)
        member += packer.compress(b"") + packer.flush()
    return member


def write_archive(
    pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Write a record for every page into compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is a response and the others are revisits that refer to it.
    Rows that repeat that id with the same payload are responses as well. A null
    payload is empty; a null id is the smallest. ``date`` is the records' time in
    ISO form. Other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_bytes(html_col).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    originals = pages.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("pages")).where("pages > 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for page, url, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                first = original is None or page == original or len(payload) < min_revisit_bytes
                members.append(_member(page, url, date, payload, None if first else original)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = pages.join(originals, "digest", "left").select("id", "url", "payload", "original").mapInArrow(run, "member binary")
    # A gzip member ends in its length modulo 2^32, highest byte last. That byte is 0
    # here, and the text writer adds it to each row as the line separator.
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _open(path: str):
    """Open a file of any store that pyarrow reads, from Spark's form of its address."""
    path = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))
    store, name = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return store.open_input_file(name)


def _next_record(file, at: int, end: int) -> int | None:
    """The first place from ``at`` and before ``end`` where a member with a record starts."""
    while at < end:
        block = file.read_at(min(_READ_BYTES, end - at + len(_MAGIC) - 1), at)
        found = block.find(_MAGIC)
        if found < 0:
            at += max(1, len(block) - len(_MAGIC) + 1)
            continue
        at += found
        try:
            if zlib.decompressobj(wbits=31).decompress(file.read_at(4096, at), 7) == b"WARC/1.":
                return at
        except zlib.error:
            pass
        at += 1
    return None


def _content(file, at: int) -> tuple[bytes, int]:
    """The decompressed member at ``at``, and where it ends."""
    unpack, parts = zlib.decompressobj(wbits=31), []
    while not unpack.eof:
        block = file.read_at(_READ_BYTES, at)
        if not block:
            raise zlib.error("the file ends inside a member")
        parts.append(unpack.decompress(block))
        at += len(block)
    return b"".join(parts), at - len(unpack.unused_data)


def _parsed(content: bytes) -> Iterator[dict]:
    while content.startswith(b"WARC/"):
        head, _, rest = content.partition(b"\r\n\r\n")
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        field = {name.strip().lower(): value.strip() for name, _, value in lines}
        length = int(field.get("content-length", 0))
        body, content = rest[:length], rest[length:].lstrip(b"\r\n")
        if field.get("content-type", "").startswith("application/http"):
            body = body.partition(b"\r\n\r\n")[2]
        yield {
            "record_id": field.get("warc-record-id", "").strip("<>"),
            "record_type": field.get("warc-type"),
            "url": field.get("warc-target-uri"),
            "refers_to": field["warc-refers-to"].strip("<>") if "warc-refers-to" in field else None,
            "digest": field.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload": body,
        }


_RECORD = pa.schema(
    [("path", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("payload", pa.binary()), ("damage", pa.string())]
)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            rows, held = [], 0
            with _open(path) as file:
                at = _next_record(file, start, end)
                while at is not None:
                    try:
                        content, after = _content(file, at)
                        found = [{"path": path, "offset": at, **record} for record in _parsed(content)]
                    except (zlib.error, ValueError) as error:
                        found, after = [{"path": path, "offset": at, "damage": str(error)}], at + 1
                    rows += found
                    held += sum(len(row.get("payload") or b"") for row in found)
                    if held > _READ_BYTES * 32:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                        rows, held = [], 0
                    at = _next_record(file, after, end)
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


def read_archive(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read all records of the compressed archives in the folder or file pattern ``path``.

    Files must be gzip-compressed record by record. Returns ``path``, ``offset``,
    ``record_id``, ``record_type``, ``url``, ``refers_to``, ``digest`` (as recorded),
    ``payload`` (without HTTP headers) and ``damage``, which is null unless the record could not be decoded;
    reading then goes on at the next one. A payload that itself stores such an
    archive uncompressed may be taken for records if a range starts inside it.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least("length", F.col("start") + split_bytes).alias("end"))
    fields = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in _RECORD)
    return ranges.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(_read_ranges, fields)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace payloads by their sizes, and digests by those of the payloads that are there."""
    for batch in batches:
        *fields, kinds, digests, payloads = (c.to_pylist() for c in batch.columns)
        digests = [payload_digest(p) if kind == "response" else digest for kind, digest, p in zip(kinds, digests, payloads)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(digests, pa.string()), pa.array([len(p) for p in payloads], pa.int64())],
            ["page", "original", "record_type", "digest", "size"],
        )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and list the records read back with each full payload's size and digest."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    path, kind = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}", type_of(pages, "page_id")
    write_archive(pages, path, date="2025-01-01T00:00:00Z")

    def page(column: str):
        return F.expr(f"nullif(substring({column}, {len(_ID) + 1}), '')").cast(kind)

    records = read_archive(spark, path).where("damage IS NULL")
    records = records.select(page("record_id").alias("page"), page("refers_to").alias("original"), "record_type", "digest", "payload")
    records = stored(records.mapInArrow(_measure, f"page {kind}, original {kind}, record_type string, digest string, size long"), "records")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("size")
    sizes = responses.select(F.col("page").alias("original"), "digest", "size").distinct()
    both = responses.unionByName(revisits.join(sizes, ["original", "digest"], "left"))
    return both.select(
        F.col("page").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", F.col("original").alias("refers_to")
    )
