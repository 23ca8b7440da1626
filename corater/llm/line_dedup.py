"""Removal of lines that many documents share, with levelled runs of line hashes.

``LineRuns`` keeps, for each line seen so far, the number of documents that hold
it, as sorted tables ("runs") on shared storage. Documents arrive in batches. A
batch's lines are merge-joined against the runs; lines already known to be common
need no further counting, and the others become a run of their own. When a level
holds ``fan_out`` runs they are compacted into one run of the next level, so a line
is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm.common import stored, text_bytes, type_of

#: Batches into which a one-off job over a whole table splits it.
BATCHES = 4


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer white space and upper case; None if too short.

    Methods of bytes treat exactly ``[ \\t-\\r]`` as white space and A-Z as letters.
    """
    line = line.strip().lower()
    if len(line) < min_chars or (min_chars > 1 and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class LineRuns:
    """Document counts of lines, kept as levels of sorted runs."""

    def __init__(self, common_at: int, fan_out: int = 4):
        self.common_at, self.fan_out = common_at, fan_out
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("line").agg(F.sum("documents").alias("documents"))

    def _write(self, lines: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stored(lines.sortWithinPartitions("line"), f"lines-{level}"))
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (``line``) for each line and document that holds it."""
        counts = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for run in [run for level in self.levels for run in level]:
            counts = counts.join(run.where(F.col("documents") >= self.common_at), "line", "left_anti")
        self._write(counts, 0)

    def common(self) -> DataFrame:
        """Lines found in at least ``common_at`` documents."""
        runs = [run for level in self.levels for run in level]
        merged = self._merged(runs) if len(runs) > 1 else runs[0]
        return merged.where(F.col("documents") >= self.common_at).select("line")


def _keys_of(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, turns, lines = [], [], []
            for doc, turn, text in zip(*(c.to_pylist() for c in batch.columns)):
                keys = {_line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                docs.extend([doc] * len(keys))
                turns.extend([turn] * len(keys))
                lines.extend(keys)
                if len(lines) > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(turns, pa.int32()), pa.array(lines, pa.binary())], ["doc", "batch", "line"])
                    docs, turns, lines = [], [], []
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(turns, pa.int32()), pa.array(lines, pa.binary())], ["doc", "batch", "line"])

    return run


def _drop(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, dropped = [], [], []
            for text, common in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = text.split(b"\n")
                before.append(len(lines))
                if common:
                    common = set(common)
                    lines = [line for line in lines if _line_key(line, min_chars) not in common]
                    text = b"\n".join(lines)
                kept.append(text)
                dropped.append(before[-1] - len(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["id", "text", "n_lines", "n_dropped"],
            )

    return run


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    batches: int = BATCHES,
    fan_out: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop every line that ``min_documents`` or more documents hold.

    Lines are compared without outer ASCII white space and with A-Z lower-cased;
    those shorter than ``min_chars`` characters always stay. Returns one row per
    input row: the id, ``text`` (the other lines, in order), ``n_lines`` (before)
    and ``n_dropped``. A null or empty text is one empty line. Repeated rows count
    as separate documents and each gets a result. Other columns are ignored; an
    empty table gives an empty result.
    """
    kind = type_of(docs, id_col)
    # Rows are matched by a hash of their id. Should two share it, each also looks
    # for the other's common lines, which are to go wherever they stand.
    doc = F.xxhash64(F.col(id_col))
    source = docs.select(doc.alias("doc"), F.pmod(doc, F.lit(batches)).cast("int").alias("batch"), text_bytes(text_col).alias("text"))
    lines = stored(source.mapInArrow(_keys_of(min_chars), "doc long, batch int, line binary"), "line-keys", partition_by="batch")
    runs = LineRuns(min_documents, fan_out)
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    marks = lines.join(runs.common(), "line").groupBy("doc").agg(F.collect_set("line").alias("common"))
    return (
        docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"), doc.alias("doc"))
        .join(marks, "doc", "left")
        .select("id", "text", "common")
        .mapInArrow(_drop(min_chars), f"id {kind}, text binary, n_lines long, n_dropped long")
        .select(F.col("id").alias(id_col), F.col("text").cast("string").alias("text"), "n_lines", "n_dropped")
    )


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document, as a digest, with its line counts."""
    kept = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
