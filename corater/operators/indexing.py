"""Dense 0..n-1 numbering of keys in ascending order, without a global window.

An unpartitioned ``row_number()`` runs in a single task. Instead the distinct
keys are range-partitioned and sorted within partitions; the position inside a
partition comes from ``monotonically_increasing_id`` (consecutive within a
partition), and each partition's offset is the running total of the sizes of
the partitions before it. The per-partition table has one row per partition, so
broadcasting it is bounded by the partition count. The numbered keys are
checkpointed first so that a recomputed task cannot shift any position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corater.session import materialize


def ordered_positions(
    df: DataFrame, order_cols: list[str], pos: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Attach each row's 0-based position in the global order of ``order_cols``.

    The order columns must identify rows uniquely for positions to be
    deterministic.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    numbered = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .select(
            *cols,
            "_part",
            (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)).alias("_local"),
        )
    )
    numbered = materialize(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return numbered.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + F.col("_local")).cast("long").alias(pos)
    )


def dense_index(df: DataFrame, key: str, idx: str = "idx", partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` 0..n-1 in ascending order."""
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return ordered_positions(keys, [key], idx, partitions)
