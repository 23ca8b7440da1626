"""Shared storage for intermediate tables, and small helpers of the text operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.session import checkpoint_dir, ensure_checkpoint_dir, has_checkpoint_dir

#: Bytes of an Arrow batch that goes to a Python worker.
ARROW_BYTES = 4 << 20


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    A session in local mode without one gets a new temporary folder; on a cluster
    a missing setting is an error.
    """
    if not has_checkpoint_dir(spark) and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="corater-"))
    return checkpoint_dir(spark)


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage at files that outlive any executor, and later plans know
    the table's real size. Like Spark's own checkpoints, the files stay in the
    checkpoint folder until that is cleared.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """End the Arrow batches of this session at ``ARROW_BYTES``, unless it has a limit of its own.

    By default only their rows are limited, so that a task's memory would grow with the
    length of the texts.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(ARROW_BYTES))


def text_bytes(text: str):
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
