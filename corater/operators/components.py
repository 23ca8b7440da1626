"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.session import materialize


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``) by component.

    Returns ``node`` and ``label``; two nodes have equal labels exactly if a path joins
    them. In every step each node moves to the neighbour that comes first in a new
    random order, and edges are redrawn between the places reached. Long paths and
    large stars alike shrink by a constant factor, so steps grow with the logarithm
    of the graph. ``keep`` stores the tables of a step, which cuts their lineage.
    """
    edges = keep(edges.where("a <> b").distinct())
    labels, step = None, 0
    while True:
        ranked = {end: F.struct(F.xxhash64(F.lit(step), end), F.col(end).alias("node")) for end in ("a", "b")}
        both = edges.select("a", "b").unionAll(edges.select("b", "a"))
        moves = both.groupBy("a").agg(F.min(ranked["b"]).alias("first"))
        moves = keep(moves.select(F.col("a").alias("at"), F.least("first", ranked["a"])["node"].alias("to")))
        if labels is None:
            labels = moves.select(F.col("at").alias("node"), F.col("to").alias("label"))
        else:
            labels = labels.join(moves, labels["label"] == moves["at"], "left").select("node", F.coalesce("to", "label").alias("label"))
            labels = keep(labels)
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("at", end), end).drop(end).withColumnRenamed("to", end)
        edges = keep(edges.where("a <> b").select("a", "b").distinct())
        if edges.isEmpty():
            return labels
        step += 1


def linked_groups(links: DataFrame) -> DataFrame:
    """Groups joined by chains of links ``video_a, video_b``: ``video_id, group_id, videos``.

    ``group_id`` is the smallest id of the group. Self links and nulls are ignored.
    """
    labels = connected_components(links.select(F.col("video_a").alias("a"), F.col("video_b").alias("b")))
    groups = labels.groupBy("label").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("videos"))
    return labels.join(groups, "label").select(F.col("node").alias("video_id"), "group_id", "videos")
