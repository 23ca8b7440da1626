"""Exact deduplication of whole texts by Grace hashing.

Each input task first collapses its own equal texts, so a text that fills a third
of the corpus leaves a task as one record. The remaining records are partitioned
by hash into buckets, which Spark's shuffle keeps as spill files; buckets whose
distinct texts exceed the memory limit are partitioned again with another hash.
Every bucket then fits a table in memory. That table is a Python dictionary: open
addressing, with complete content compared on every hash match.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import stored, text_bytes, type_of

#: Bytes of distinct text that one table holds.
BUCKET_BYTES = 32 << 20
#: Parts into which an overfull bucket is split.
FAN_OUT = 16


def _largest(rows: list[tuple]) -> tuple:
    """The row with the largest id, then the largest row number; null ids come first."""
    return max(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))


def _collapse(limit: int):
    """Give each row of a task the number of the row that stands for its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list[tuple]] = {}
        held = 0

        def emit():
            ids, rows, heads, digests, contents, sizes = [], [], [], [], [], []
            for content, members in table.items():
                digest, head = hashlib.sha256(content).digest(), _largest(members)
                for member in members:
                    ids.append(member[0])
                    rows.append(member[1])
                    heads.append(head[1])
                    digests.append(digest)
                    contents.append(content if member is head else None)
                    sizes.append(len(members) if member is head else None)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, id_type),
                    pa.array(rows, pa.int64()),
                    pa.array(heads, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(contents, pa.binary()),
                    pa.array(sizes, pa.int64()),
                ],
                ["id", "row", "head", "digest", "content", "members"],
            )

        for batch in batches:
            id_type = batch.column(0).type
            for doc, row, text in zip(*(c.to_pylist() for c in batch.columns)):
                content = text.lower()  # of bytes: A-Z only
                members = table.get(content)
                if members is None:
                    members = table[content] = []
                    held += len(content) + 200
                members.append((doc, row))
                held += 100
                if held > limit:
                    yield emit()
                    table, held = {}, 0
        if table:
            yield emit()

    return run


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join equal contents within each bucket; buckets arrive one after another."""
    bucket, table, kinds = None, {}, None

    def emit():
        heads, keep, keep_row, size = [], [], [], []
        for members in table.values():
            best, total = _largest(members), sum(m[2] for m in members)
            for member in members:
                heads.append(member[1])
                keep.append(best[0])
                keep_row.append(best[1])
                size.append(total)
        return pa.RecordBatch.from_arrays(
            [pa.array(heads, pa.int64()), pa.array(keep, kinds), pa.array(keep_row, pa.int64()), pa.array(size, pa.int64())],
            ["head", "keep_id", "keep_row", "group_size"],
        )

    for batch in batches:
        kinds = batch.column(1).type
        for at, doc, row, members, content in zip(*(c.to_pylist() for c in batch.columns)):
            if at != bucket and table:
                yield emit()
                table = {}
            bucket = at
            table.setdefault(content, []).append((doc, row, members))
    if table:
        yield emit()


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: the id, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). A null
    text counts as empty and a null id as the smallest. Of rows that repeat the
    largest id with the same text, exactly one is kept. Other columns are ignored;
    an empty table gives an empty result.
    """
    kind = type_of(docs, id_col)
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text_bytes(text_col).alias("text"))
    rows = stored(
        rows.mapInArrow(_collapse(bucket_bytes), f"id {kind}, row long, head long, digest binary, content binary, members long"),
        "texts",
    )
    heads = rows.where("content IS NOT NULL")
    contents = heads.groupBy("digest").agg(F.max(F.octet_length("content")).alias("bytes"))
    contents = stored(contents, "contents")
    total = contents.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(1, math.ceil(2 * total / bucket_bytes))
    first = F.pmod(F.xxhash64("digest"), F.lit(buckets))
    heads, contents = heads.withColumn("bucket", first), contents.withColumn("bucket", first)
    level = 0
    while True:
        overfull = contents.groupBy("bucket").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("texts"))
        overfull = stored(overfull.where((F.col("bytes") > bucket_bytes) & (F.col("texts") > 1)).select("bucket"), "overfull")
        split = overfull.count()
        if not split:
            break
        level, buckets = level + 1, buckets + split * FAN_OUT
        part = F.xxhash64(F.lit(level), "bucket", F.pmod(F.xxhash64(F.lit(level), "digest"), F.lit(FAN_OUT)))
        marked = overfull.withColumn("overfull", F.lit(True))
        heads, contents = (
            t.join(marked, "bucket", "left").withColumn("bucket", F.when(F.col("overfull"), part).otherwise(F.col("bucket"))).drop("overfull")
            for t in (heads, contents)
        )
    groups = (
        heads.select("bucket", "id", "row", "members", "content")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_match, f"head long, keep_id {kind}, keep_row long, group_size long")
    )
    return rows.select("id", "row", "head", "digest").join(groups, "head").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
