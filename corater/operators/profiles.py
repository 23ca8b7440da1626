"""Sums over the common ratings of very many pairs, read from whole rating profiles.

Viewers are compared because they rated the same video, and videos because the same
viewer rated them. So the profiles of a video's raters are sent to that video, where a
task sums up all of its pairs at once. A profile moves once for each video in it, however
many pairs it takes part in, and no pair has rows of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.numeric import WEIGHT_DECIMALS, ZERO_TOLERANCE
from corater.operators.indexing import dense_index
from corater.session import materialize

#: Ratings in the profiles, and targets, that meet in one task. More are dealt to several.
TASK_RATINGS, TASK_TARGETS = 1_000_000, 5_000
#: Pairs of a video with others that are summed up in one task.
TASK_PAIRS = 200_000
#: Rows of a batch that a task returns.
BATCH_ROWS = 500_000


def numbered_ratings(train: DataFrame) -> DataFrame:
    """Rows of ``train`` with small video numbers ``number``, and the viewer's ``length`` and ``total`` of ratings."""
    train = train.where(F.col("user_id").isNotNull()).select("user_id", "video_id", F.col("rating").cast("double").alias("rating"))
    sums = train.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("length"), F.sum("rating").alias("total"))
    numbers = dense_index(train, "video_id", "number").withColumn("number", F.col("number").cast("int"))
    return materialize(train.join(numbers, "video_id").join(sums, "user_id"))


def _profiles(rows: DataFrame) -> DataFrame:
    rated = rows.groupBy("user_id").agg(F.collect_list(F.struct("number", "rating")).alias("rated"))
    return rated.select("user_id", F.col("rated.number").alias("videos"), F.col("rated.rating").alias("ratings"))


def _meet(raters: DataFrame, aims: DataFrame, rows: DataFrame, run: Callable, schema: str, task_ratings: int, task_aims: int) -> DataFrame:
    """Run a function on each video's raters, with their profiles, and aims.

    ``raters`` has ``video_id, user_id, value, length``; ``aims`` has ``video_id``, an id by
    which they are dealt, and what else the function reads. Large groups are dealt to a
    grid of tasks.
    """
    parts = raters.groupBy("video_id").agg(F.ceil(F.sum("length") / F.lit(task_ratings)).cast("int").alias("parts"))
    blocks = aims.groupBy("video_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(task_aims)).cast("int").alias("blocks"))
    grid = parts.join(blocks, "video_id")

    def dealt(by: str, count: str):
        return F.pmod(F.xxhash64(by), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = raters.join(grid, "video_id").select("video_id", dealt("user_id", "parts").alias("part"), every("blocks").alias("block"), "user_id", "value")
    left = left.join(_profiles(rows), "user_id").withColumn("aim", F.lit(False))
    right = aims.join(grid, "video_id").select(*aims.columns, every("parts").alias("part"), dealt(aims.columns[1], "blocks").alias("block"), F.lit(True).alias("aim"))
    keys = ["video_id", "part", "block"]
    # The work of a group exceeds its size by far, so small partitions are not to be merged.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = left.unionByName(right, allowMissingColumns=True).repartition(tasks, *keys)
    return met.groupBy(*keys).applyInArrow(run, schema)


def _split(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    table = pa.Table.from_batches(batches)
    return table.filter(pc.invert(table["aim"])).combine_chunks(), table.filter(table["aim"]).combine_chunks()


def list_values(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and where each list begins and ends."""
    lists = table[column].combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))


def _by_video(raters: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Video, row of the rater, and rating of everything in the profiles, sorted by video."""
    (videos, ends), (ratings, _) = list_values(raters, "videos"), list_values(raters, "ratings")
    order = np.argsort(videos, kind="stable")
    return videos[order], np.repeat(np.arange(len(ends) - 1), np.diff(ends))[order], ratings[order]


def spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions from each ``first`` to before its ``last``, in one array."""
    lengths = last - first
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)


def _viewer_weights(n, sa, sb, sab, saa, sbb, weight: str) -> np.ndarray:
    """Weights from the sums over common videos; 0 where a viewer's ratings do not vary."""
    cov, var_a, var_b = n * sab - sa * sb, n * saa - sa * sa, n * sbb - sb * sb
    usable = (np.abs(var_a) > np.abs(n * saa) * ZERO_TOLERANCE) & (np.abs(var_b) > np.abs(n * sbb) * ZERO_TOLERANCE)
    with np.errstate(all="ignore"):
        raw = cov / np.sqrt(var_a * var_b) if weight == "pearson" else cov / n * np.sqrt(var_a / var_b)
    return np.where(usable, np.round(raw, WEIGHT_DECIMALS), 0.0) + 0.0  # no negative zeros


def _sum(ids, deviations, weights, n, at):
    return [[(deviations * weights)[at].sum()], [np.abs(weights[at]).sum()]]


def _highest(k: int):
    def run(ids, deviations, weights, n, at):
        if len(at) > k:
            at = at[weights[at] >= np.partition(weights[at], len(at) - k)[len(at) - k]]
        at = at[np.lexsort((ids[at], -weights[at]))[:k]]
        return [ids[at], deviations[at], weights[at]]

    return run


def _all(ids, deviations, weights, n, at):
    return [ids[at], n[at].astype(np.int64), weights[at]]


def compare_viewers(
    rows: DataFrame,
    targets: DataFrame,
    weight: str = "pearson",
    k: int | None = None,
    pairs: bool = False,
    longest: int | None = None,
    task_ratings: int = TASK_RATINGS,
    task_targets: int = TASK_TARGETS,
) -> DataFrame:
    """Compare the viewer of each target with all other raters of its video.

    ``rows`` come from :func:`numbered_ratings`, ``targets`` are distinct ``user_id,
    video_id``. Raters with more than ``longest`` ratings are left to the caller. Returns
    for each target ``num`` and ``den``, the sums of weighted deviations and of absolute
    weights, in one row per task; with ``k``, rows ``neighbor_id, dev, weight`` that
    include the k highest weights; with ``pairs``, each pair of viewers once, as
    ``user_id, neighbor_id, n, weight``.
    """
    others = F.when(F.col("length") > 1, F.col("rating") - (F.col("total") - F.col("rating")) / (F.col("length") - 1))
    raters = rows.select("video_id", "user_id", others.alias("value"), "length")
    if longest is not None:
        raters = raters.where(F.col("length") <= longest)
    # Viewers without ratings get no prediction, but their pairs count.
    aims = targets.select("user_id", "video_id").join(_profiles(rows), "user_id", "left" if pairs else "inner")
    if pairs:
        # A pair belongs to the first of the viewer's targets that the other one rated.
        wanted = targets.join(rows.select("video_id", "number").distinct(), "video_id")
        every = wanted.groupBy("user_id").agg(F.collect_list("number").alias("every"))
        earlier = F.filter("every", lambda x: x < F.col("number")).alias("earlier")
        aims = aims.join(wanted.join(every, "user_id").select("user_id", "video_id", earlier), ["user_id", "video_id"])
    pick, values = (_all, "neighbor_id long, n long, weight double") if pairs else (_sum, "num double, den double") if k is None else (_highest(k), "neighbor_id long, dev double, weight double")
    names = ["user_id", "video_id", *(x.split()[0] for x in values.split(", "))]

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, wanted = _split(batches)
        ids, size = near["user_id"].to_numpy(), len(near)
        deviations = near["value"].to_numpy()
        alone, deviations = np.isnan(deviations), np.nan_to_num(deviations)
        videos, raters, ratings = _by_video(near)
        (own, ends), (stars, _) = list_values(wanted, "videos"), list_values(wanted, "ratings")
        first, last = np.searchsorted(videos, own), np.searchsorted(videos, own, "right")
        before, marks = list_values(wanted, "earlier") if pairs else (None, None)
        found, count = [], 0
        for row, user in enumerate(wanted["user_id"].to_numpy()):
            mine = slice(ends[row], ends[row + 1])
            at = spans(first[mine], last[mine])
            who, b, a = raters[at], ratings[at], np.repeat(stars[mine], last[mine] - first[mine])
            n = np.bincount(who, minlength=size)
            sums = (np.bincount(who, x, size) for x in (a, b, a * b, a * a, b * b))
            weights = _viewer_weights(n, *sums, weight)
            if not pairs:
                weights[alone] = 0
            kept = ids != user
            if pairs:
                done = before[marks[row] : marks[row + 1]]
                kept[raters[spans(np.searchsorted(videos, done), np.searchsorted(videos, done, "right"))]] = False
            columns = pick(ids, deviations, weights, n, np.flatnonzero(kept))
            found.append([np.full(len(columns[0]), user), np.full(len(columns[0]), key[0].as_py()), *columns])
            count += len(columns[0])
            if count >= BATCH_ROWS or row == len(wanted) - 1:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                found, count = [], 0

    return _meet(raters, aims, rows, run, f"user_id long, video_id long, {values}", task_ratings, task_targets)


def compare_videos(
    rows: DataFrame, pairs: DataFrame, means: DataFrame, longest: int | None = None, task_ratings: int = TASK_RATINGS, task_pairs: int = TASK_PAIRS
) -> DataFrame:
    """Sums over the common raters of given video pairs ``a, b``, in one row per task.

    ``rows`` come from :func:`numbered_ratings`; ``means`` has ``n`` and ``total`` of each
    ``video_id``. Ratings count as deviations ``n * rating - total``. Returns ``a, b, n,
    sab, saa, sbb`` of pairs with common raters. Raters with more than ``longest`` ratings
    are left to the caller.
    """
    means = means.select("video_id", F.col("n").cast("double").alias("n"), "total")
    raters = rows if longest is None else rows.where(F.col("length") <= longest)
    deviation = (F.col("n") * F.col("rating") - F.col("m.total")).alias("value")
    raters = raters.join(means.alias("m"), "video_id").select("video_id", "user_id", deviation, "length")
    others = rows.select("video_id", "number").distinct().join(means, "video_id").withColumnRenamed("video_id", "other")
    aims = pairs.select(F.col("a").alias("video_id"), F.col("b").alias("other")).join(others, "other").select("video_id", "other", "number", "n", "total")

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, wanted = _split(batches)
        videos, raters, ratings = _by_video(near)
        number, n, total = (wanted[c].to_numpy() for c in ("number", "n", "total"))
        first, last = np.searchsorted(videos, number), np.searchsorted(videos, number, "right")
        at, pair = spans(first, last), np.repeat(np.arange(len(number)), last - first)
        x, y = near["value"].to_numpy()[raters[at]], n[pair] * ratings[at] - total[pair]
        met = np.flatnonzero(last > first)
        if not len(met):
            return
        sums = [np.bincount(pair, values, len(number))[met] for values in (x * y, x * x, y * y)]
        columns = [np.full(len(met), key[0].as_py()), wanted["other"].to_numpy()[met], (last - first)[met], *sums]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n", "sab", "saa", "sbb"])

    return _meet(raters, aims, rows, run, "a long, b long, n long, sab double, saa double, sbb double", task_ratings, task_pairs)


def correlate_videos(rows: DataFrame, task_ratings: int = TASK_RATINGS) -> DataFrame:
    """Sums over the common raters of every pair of videos ``a < b`` that has any, each pair in one row.

    ``rows`` has ``user_id, video_id``, a deviation ``d`` and the video's count ``n``. Each
    rating is sent to its video together with the viewer's ratings of videos with larger
    ids. Where those are too many for a task, the other videos are dealt to several, so
    that no pair is split and no sums are merged.
    """
    rated = F.sort_array(F.collect_list(F.struct("video_id", "d", F.col("n").cast("int").alias("n"))))
    met = rows.groupBy("user_id").agg(rated.alias("rated")).select("rated", F.posexplode("rated").alias("at", "own"))
    later = F.size("rated") - F.col("at") - 1
    met = met.where(later > 0).select(F.col("own.video_id").alias("a"), F.col("own.d").alias("d"), F.col("own.n").alias("n"), later.alias("later"), "at", "rated")
    blocks = met.groupBy("a").agg(F.ceil(F.sum("later") / F.lit(task_ratings)).cast("int").alias("blocks")).where("blocks > 1")
    met = met.join(blocks, "a", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    met = met.withColumn("others", F.slice("rated", F.col("at") + 2, F.col("later"))).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    own = F.filter("others", lambda x: F.pmod(F.xxhash64(x["video_id"]), F.col("blocks")) == F.col("block"))
    met = met.select("a", "block", "d", "n", F.when(F.col("blocks") == 1, F.col("others")).otherwise(own).alias("others"))
    met = met.select("a", "block", "d", "n", *(F.col(f"others.{x}").alias(f"{x}_b") for x in ("video_id", "d", "n")))
    names = ["a", "b", "n", "n_target", "n_other", "sab", "saa", "sbb"]

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        (videos, ends), (y, _), (counts, _) = (list_values(table, f"{x}_b") for x in ("video_id", "d", "n"))
        if not len(videos):
            return
        others, first, pair = np.unique(videos, return_index=True, return_inverse=True)
        x = np.repeat(table["d"].to_numpy(), np.diff(ends))
        sums = [np.bincount(pair, values) for values in (x * y, x * x, y * y)]
        same = (np.full(len(others), value.as_py()) for value in (key[0], table["n"][0]))
        columns = [next(same), others, np.bincount(pair), next(same), counts[first].astype(np.int64), *sums]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    types = "a long, b long, n long, n_target long, n_other long, sab double, saa double, sbb double"
    return met.groupBy("a", "block").applyInArrow(run, types)
