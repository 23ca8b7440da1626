"""Near-duplicate embeddings, found by a forest of random-projection trees.

First, vectors that lie close together become one ball: a centre, and a radius of at
most half the angle at which vectors are linked, so that all members of a ball are
linked with each other. A large group of copies is then one point of the index, and its
links are a number, not pairs.

Every tree halves the points again and again by their place along a random direction;
points near a cut go to both sides. Tasks compare the points of a leaf. Balls that are
close or far enough are decided by their centres and radii. Members are compared one by
one, in double precision, only where that leaves doubt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corater.llm.common import stored, type_of
from corater.llm.components import connected_components

#: Points that a leaf may hold, and points compared at once in a task.
LEAF = 1024
#: Most vectors in a ball, so that no later step meets a key with too many rows.
BALL = 100_000
#: Points from which a node's cuts are learned, and how often it is halved at most in one pass.
FIT_ROWS, LEVELS = 8192, 5
#: A node's number holds its tree above these bits, and below them a 1 and its path.
PATH_BITS = 44
#: Share of a node's points on each side of a cut that go to both halves.
OVERLAP = 0.05
#: Chance that a pair exactly at the limit is missed by all trees.
MISSED = 0.001
#: Room for rounding in comparisons of centres.
SLACK = 1e-7

_POINT = "id long, size long, radius double, vector binary"


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _directions(node: int, dims: int) -> np.ndarray:
    """The random directions along which the levels below a node are cut."""
    return np.random.default_rng([node, dims]).standard_normal((dims, LEVELS))


def _fitted(table: pa.Table) -> pa.Table:
    """Cuts of one node, learned from a sample: lower edge, middle and upper edge of each overlap."""
    node, levels = table["node"][0].as_py(), table["levels"][0].as_py()
    vectors = _matrix(table["vector"].to_pylist())
    heights = vectors @ _directions(node, vectors.shape[1])
    cuts, parts = np.zeros((2**levels, 3)), [np.arange(len(vectors))]
    for level in range(levels):
        halves = []
        for number, part in enumerate(parts):
            if len(part):
                cuts[2**level + number] = np.quantile(heights[part, level], [0.5 - OVERLAP, 0.5, 0.5 + OVERLAP])
            above = heights[part, level] > cuts[2**level + number, 1]
            halves += [part[~above], part[above]]
        parts = halves
    return pa.table({"node": [node], "levels": pa.array([levels], pa.int32()), "cuts": pa.array([cuts.tobytes()], pa.binary())})


def _routed(overlap: bool):
    """Moves points down the levels for which their node has cuts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            cuts = batch.column("cuts").to_pylist()
            for node in np.unique(nodes):
                rows = np.flatnonzero(nodes == node)
                vectors = _matrix(batch.column("vector").take(pa.array(rows)).to_pylist())
                heights, edges = vectors @ _directions(int(node), vectors.shape[1]), np.frombuffer(cuts[rows[0]]).reshape(-1, 3)
                at, place = np.arange(len(rows)), np.ones(len(rows), np.int64)
                ties = (batch.column("id").to_numpy()[rows] ^ node).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
                for level in range(len(edges).bit_length() - 1):
                    height, (low, middle, high) = heights[at, level], edges[place].T
                    # Points on the very edge are dealt at random, so equal ones split too.
                    above = (height > middle) | ((height == middle) & ((ties[at] >> np.uint64(level)) & np.uint64(1) == 1))
                    both = np.flatnonzero((height > low) & (height < high)) if overlap else np.zeros(0, np.int64)
                    at, place = np.concatenate([at, at[both]]), np.concatenate([2 * place + above, 2 * place[both] + ~above[both]])
                path = int(node) & (1 << PATH_BITS) - 1
                below = int(node) - path + (path - 1) * len(edges) + place
                points = batch.take(pa.array(rows[at]))
                yield pa.RecordBatch.from_arrays([pa.array(below), *(points.column(c) for c in ("id", "size", "radius", "vector"))], ["node", "id", "size", "radius", "vector"])

    return run


def _leaves(points: DataFrame, trees: range, overlap: bool) -> DataFrame:
    """Points with the leaf (``node``) they fall into in each tree."""
    nodes = points.select(F.explode(F.array(*(F.lit((tree << PATH_BITS) + 1) for tree in trees))).alias("node"), "*")
    leaves = None
    share = 0.5 + OVERLAP * overlap
    for _ in range(PATH_BITS // LEVELS):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("points")).where(F.col("points") > 1.25 * LEAF)
        levels = F.least(F.lit(LEVELS), F.ceil(F.log(F.col("points") / LEAF) / -math.log(share))).cast("int")
        large = stored(sizes.withColumn("levels", levels), "nodes")
        if large.isEmpty():
            break
        sample = nodes.join(large, "node").where(F.rand(1) < FIT_ROWS / F.col("points"))
        cuts = sample.select("node", "levels", "vector").groupBy("node").applyInArrow(_fitted, "node long, levels int, cuts binary")
        cuts = stored(cuts, "cuts")
        small = nodes.join(large, "node", "left_anti")
        leaves = small if leaves is None else leaves.unionByName(small)
        nodes = stored(nodes.join(cuts, "node").mapInArrow(_routed(overlap), f"node long, {_POINT}"), "points")
    return nodes if leaves is None else leaves.unionByName(nodes)


def _balls(limit: float):
    """Groups the points of a leaf into balls of at most half the limiting angle."""

    def run(table: pa.Table) -> pa.Table:
        ids, sizes, radii = (table[c].to_numpy() for c in ("id", "size", "radius"))
        vectors, ball = _matrix(table["vector"].to_pylist()), ids.copy()
        centres, around, members = vectors.copy(), radii.copy(), sizes.copy()
        for start in range(0, len(ids), LEAF):  # a leaf is larger only if its points cannot be told apart
            part = np.arange(start, min(start + LEAF, len(ids)))
            near = _angles(vectors[part] @ vectors[part].T) + radii[part] <= limit / 2 - SLACK
            free = np.ones(len(part), bool)
            for pivot in np.argsort(-near.sum(1), kind="stable"):
                chosen = np.flatnonzero(near[pivot] & free)
                if not free[pivot] or len(chosen) < 2:
                    continue
                centre = sizes[part[chosen]] @ vectors[part[chosen]]
                centre /= np.linalg.norm(centre)
                reach = _angles(vectors[part] @ centre) + radii[part]
                inside = np.flatnonzero(free & (reach <= limit / 2 - SLACK))
                inside = inside[np.cumsum(sizes[part[inside]]) <= BALL]
                if len(inside) < 2:
                    continue
                free[inside] = False
                rows = part[inside]
                first = rows[np.argmin(ids[rows])]
                ball[rows], centres[first], around[first], members[first] = ids[first], centre, reach[inside].max(), sizes[rows].sum()
        return pa.table({
            "id": ids, "ball": ball, "size": members, "radius": around,
            "vector": pa.array([c.tobytes() for c in centres], pa.binary()),
        })

    return run


def _gathered(points: DataFrame, limit: float) -> tuple[DataFrame, DataFrame]:
    """Gather points into balls until hardly any are left to gather: balls, and the ball of each point."""
    members, count, round_ = points.select("id", F.col("id").alias("ball")), points.count(), 0
    while True:
        found = _leaves(points, range(round_ + 1, round_ + 2), overlap=False)
        found = stored(found.groupBy("node").applyInArrow(_balls(limit), "id long, ball long, size long, radius double, vector binary"), "balls")
        points = found.where("id = ball").select("id", "size", "radius", "vector")
        moves = found.where("id <> ball").select(F.col("id").alias("ball"), F.col("ball").alias("into"))
        members = stored(members.join(moves, "ball", "left").select("id", F.coalesce("into", "ball").alias("ball")), "members")
        left, round_ = points.count(), round_ + 1
        if left >= 0.98 * count:
            return points, members
        count = left


def _compared(limit: float):
    """Pairs of balls of a leaf that are linked wholly, or perhaps in part."""

    def run(table: pa.Table) -> pa.Table:
        ids, radii, sizes = (table[c].to_numpy() for c in ("id", "radius", "size"))
        vectors, found = _matrix(table["vector"].to_pylist()), []
        for at in range(0, len(ids), LEAF):
            for to in range(at, len(ids), LEAF):
                cosines = vectors[at : at + LEAF] @ vectors[to : to + LEAF].T
                a, b = np.nonzero(cosines >= math.cos(min(math.pi, limit + 2 * radii.max() + SLACK)))
                angle, a, b = _angles(cosines[a, b]), a + at, b + to
                reach = radii[a] + radii[b]
                keep = (ids[a] != ids[b]) & ((a < b) | (to > at)) & (angle - reach <= limit + SLACK)
                a, b, whole = a[keep], b[keep], (angle + reach <= limit - SLACK)[keep]
                swap = ids[a] > ids[b]
                a, b = np.where(swap, b, a), np.where(swap, a, b)
                found.append((ids[a], ids[b], sizes[a], sizes[b], whole))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(("a", "b", "size_a", "size_b", "whole"), columns)))

    return run


def _checked(cosine: float):
    """Counts links between members of a ball (side 1) and vectors of others (side 0)."""

    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        ids = table["id"].to_numpy()
        vectors = _matrix(table["vector"].to_pylist())
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        linked = vectors[left] @ vectors[right].T >= cosine
        counts = np.concatenate([linked.sum(1), linked.sum(0)])
        rows = np.concatenate([left, right])[counts > 0]
        return pa.table({"id": ids[rows], "host": table["host"].to_numpy()[rows], "links": counts[counts > 0].astype(np.int64)})

    return run


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them by chains of links.

    Returns for each row the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id of the group) and ``kept``, true for one row of each
    group. Vectors that are null, empty, zero or hold null or non-finite components are
    linked with nothing. A shorter vector counts as one with zeros at its end. Repeated
    rows are vectors of their own; null ids come after all others. An empty table gives
    an empty result. Other columns are ignored.

    No pair below the limit is linked. The forest grows with the table so that it misses
    about one pair in a thousand among those exactly at the limit, and fewer above it.
    """
    limit = math.acos(cosine)
    value = F.col("value").cast(T.ArrayType(T.DoubleType()))
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0), F.lit(False))
    numbered = stored(rows.select(F.col(id_col).alias("key"), F.monotonically_increasing_id().alias("id"), F.col(vector_col).alias("value")), "vectors")
    dims = numbered.agg(F.max(F.size("value"))).first()[0] or 1

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for value in batch.column(1).to_pylist():
                vector = np.zeros(dims)
                vector[: len(value)] = value
                vector /= np.abs(vector).max()
                vectors.append((vector / np.linalg.norm(vector)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["id", "vector"])

    vectors = stored(numbered.where(usable).select("id", value.alias("value")).mapInArrow(unit, "id long, vector binary"), "unit-vectors")
    points = vectors.select("id", F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("radius"), "vector")
    balls, members = _gathered(points, limit)

    # A random cut parts vectors at the limit with a chance of limit / pi, and the overlap saves about half of them.
    depth = max(0.0, math.log(max(1, balls.count()) / LEAF) / -math.log(0.5 + OVERLAP))
    together = (1 - 0.5 * limit / math.pi) ** math.ceil(depth)
    trees = 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))
    pairs = _leaves(balls, range(1, trees + 1), overlap=True).groupBy("node").applyInArrow(_compared(limit), "a long, b long, size_a long, size_b long, whole boolean")
    pairs = stored(pairs.groupBy("a", "b", "size_a", "size_b").agg(F.max("whole").alias("whole")), "pairs")

    whole = pairs.where("whole")
    by_ball = whole.select(F.col("a").alias("ball"), F.col("size_b").alias("more")).unionAll(whole.select("b", "size_a")).groupBy("ball").agg(F.sum("more").alias("more"))

    # Where in doubt, the vectors of the smaller ball visit the larger one. Both are cut into tiles.
    larger = F.col("size_a") >= F.col("size_b")
    doubtful = pairs.where("not whole").select(
        F.when(larger, F.col("a")).otherwise(F.col("b")).alias("host"), F.when(larger, F.col("b")).otherwise(F.col("a")).alias("ball"), F.greatest("size_a", "size_b").alias("size")
    )
    guests = stored(doubtful.join(members, "ball").select("host", "size", "id"), "guests")
    hosts = guests.groupBy("host").agg(F.ceil(F.count("*") / LEAF).cast("int").alias("columns"), F.ceil(F.max("size") / LEAF).cast("int").alias("lines"))

    def dealt(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def each(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    first = guests.join(hosts, "host").select("host", "id", F.lit(0).alias("side"), each("lines").alias("line"), dealt("columns").alias("column"))
    second = hosts.join(members.withColumnRenamed("ball", "host"), "host").select("host", "id", F.lit(1).alias("side"), dealt("lines").alias("line"), each("columns").alias("column"))
    checked = first.unionByName(second).join(vectors, "id").groupBy("host", "line", "column").applyInArrow(_checked(cosine), "id long, host long, links long")
    checked = stored(checked, "checked")

    edges = whole.select("a", "b").unionAll(checked.join(members, "id").select(F.col("ball").alias("a"), F.col("host").alias("b")))
    labels = connected_components(edges).select(F.col("node").alias("ball"), "label")
    first = members.join(numbered, "id").groupBy("ball").agg(F.min(F.struct(F.col("key").isNull(), "key", "id")).alias("first"))
    groups = balls.select(F.col("id").alias("ball"), "size").join(by_ball, "ball", "left").join(labels, "ball", "left").join(first, "ball")
    groups = stored(groups.select("ball", (F.col("size") - 1 + F.coalesce("more", F.lit(0))).alias("linked"), F.coalesce("label", "ball").alias("label"), "first"), "groups")
    groups = groups.drop("first").join(groups.groupBy("label").agg(F.min("first").alias("first")), "label")
    some = checked.groupBy("id").agg(F.sum("links").alias("some"))
    found = members.join(groups, "ball").join(some, "id", "left").select("id", (F.col("linked") + F.coalesce("some", F.lit(0))).alias("n_links"), "first")
    found = numbered.select("key", "id").join(found, "id", "left")
    return found.select(
        F.col("key").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("first").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("component_id"),
        F.coalesce(F.col("id") == F.col("first.id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its links and its group of near-duplicates."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
