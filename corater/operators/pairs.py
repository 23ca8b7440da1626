"""Pair operators: skew-safe pairing within groups, co-rating counts, verification.

Pairing rows that share a group key (a viewer's videos, an LSH bucket) is a
self equi-join. A single hot group would put all of its pairs in one task, so
:func:`pairs_within_groups` finds groups above ``hot_rows`` rows and spreads
each of them over a grid of ``chunks x chunks`` join keys: the left side is cut
into chunks by a hash of the item, the right side likewise, and every row is
copied once per partner chunk. Each unordered pair then meets in exactly one
cell, and no task handles more than about ``hot_rows`` rows from each side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.numeric import ratio
from corater.operators.profiles import BATCH_ROWS, list_values, spans
from corater.session import materialize

# Groups larger than this are salted over a grid of chunks.
DEFAULT_HOT_ROWS = 5000
#: Slack for limits that are products of rounded numbers.
ROUNDING = 1 - 1e-9
# The hot-group table is broadcast only up to this many rows; there are at most
# total_rows / hot_rows hot groups, so the bound holds for any data size.
BROADCAST_ROWS_LIMIT = 200_000
#: Interactions in a group of items, two of which meet in a task; and groups at least.
GROUP_ROWS, LEAST_GROUPS = 4_000_000, 6


def canonical_pairs(df: DataFrame, a: str = "video_a", b: str = "video_b") -> DataFrame:
    """Put the smaller id first in each pair."""
    others = [c for c in df.columns if c not in (a, b)]
    return df.select(
        F.least(F.col(a), F.col(b)).alias(a), F.greatest(F.col(a), F.col(b)).alias(b), *others
    )


def _sides(df: DataFrame, group_cols: Sequence[str], item: str, carry: Sequence[str]):
    left = df.select(
        *group_cols, F.col(item).alias("item_a"), *[F.col(c).alias(f"{c}_a") for c in carry]
    )
    right = df.select(
        *group_cols, F.col(item).alias("item_b"), *[F.col(c).alias(f"{c}_b") for c in carry]
    )
    return left, right


def _plain_pairs(df: DataFrame, group_cols: Sequence[str], item: str, carry: Sequence[str]) -> DataFrame:
    left, right = _sides(df, group_cols, item, carry)
    return left.join(right, list(group_cols)).filter(F.col("item_a") < F.col("item_b"))


def pairs_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    item: str,
    carry: Sequence[str] = (),
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every pair ``item_a < item_b`` of rows that share ``group_cols``.

    Returns ``group_cols, item_a, item_b`` and each carried column with ``_a``
    and ``_b`` suffixes. A pair sharing several groups appears once per group.
    """
    group_cols = list(group_cols)
    if hot_rows is None:
        return _plain_pairs(df, group_cols, item, carry)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.filter(F.col("_rows") > hot_rows).select(
        *group_cols, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_chunks")
    )
    n_hot = hot.count()
    if n_hot == 0:
        return _plain_pairs(df, group_cols, item, carry)
    hot_side = F.broadcast(hot) if n_hot <= BROADCAST_ROWS_LIMIT else hot
    tagged = df.join(hot_side, group_cols, "left")
    cold = _plain_pairs(
        tagged.filter(F.col("_chunks").isNull()).drop("_chunks"), group_cols, item, carry
    )
    hot_rows_df = tagged.filter(F.col("_chunks").isNotNull())
    chunk = F.pmod(F.xxhash64(F.col(item)), F.col("_chunks").cast("long")).cast("int")
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    left = hot_rows_df.select(
        *group_cols,
        chunk.alias("_c1"),
        every_chunk.alias("_c2"),
        F.col(item).alias("item_a"),
        *[F.col(c).alias(f"{c}_a") for c in carry],
    )
    right = hot_rows_df.select(
        *group_cols,
        every_chunk.alias("_c1"),
        chunk.alias("_c2"),
        F.col(item).alias("item_b"),
        *[F.col(c).alias(f"{c}_b") for c in carry],
    )
    salted = (
        left.join(right, group_cols + ["_c1", "_c2"])
        .filter(F.col("item_a") < F.col("item_b"))
        .drop("_c1", "_c2")
    )
    return cold.unionByName(salted)


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Inner join of two tables whose keys may each hold many rows on both sides.

    Keys with more than ``hot_rows`` rows on a side are spread over a grid of tasks: the
    rows of each side are dealt to chunks, and copied once for every chunk of the other
    side, so that each pair of rows meets in exactly one cell.
    """
    keys = list(keys)
    if hot_rows is None:
        return left.join(right, keys)
    counts = [df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(hot_rows)).cast("int").alias(name)) for df, name in ((left, "_lines"), (right, "_columns"))]
    hot = counts[0].join(counts[1], keys).filter((F.col("_lines") > 1) | (F.col("_columns") > 1))
    n_hot = hot.count()
    if n_hot == 0:
        return left.join(right, keys)
    hot_side = F.broadcast(hot) if n_hot <= BROADCAST_ROWS_LIMIT else hot
    sides = []
    for df, own, other in ((left, "_lines", "_columns"), (right, "_columns", "_lines")):
        tagged = df.join(hot_side, keys, "left").withColumns({c: F.coalesce(c, F.lit(1)) for c in (own, other)})
        chunk = F.pmod(F.xxhash64(*df.columns), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        sides.append(tagged.select(*df.columns, chunk.alias(f"{own}_at"), every.alias(f"{other}_at")))
    return sides[0].join(sides[1], [*keys, "_lines_at", "_columns_at"]).drop("_lines_at", "_columns_at")


def item_sizes(interactions: DataFrame, item: str = "video_id") -> DataFrame:
    """Number of distinct users per item (interactions are distinct rows)."""
    return interactions.groupBy(item).agg(F.count(F.lit(1)).alias("n"))


def distinct_interactions(df: DataFrame, item: str = "video_id", user: str = "user_id") -> DataFrame:
    """Distinct (item, user) rows: the 0/1 matrix, whatever the ratings were."""
    return df.select(item, user).filter(F.col(item).isNotNull() & F.col(user).isNotNull()).distinct()


def co_rating_counts(
    interactions: DataFrame,
    min_size_ratio: float | None = None,
    item: str = "video_id",
    user: str = "user_id",
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Common users of every item pair with at least one, plus both item sizes.

    ``interactions`` must be distinct (item, user) rows. ``min_size_ratio``
    keeps only pairs whose smaller size is at least that fraction of the larger;
    it is exact for thresholded similarity (Jaccard >= t needs a ratio >= t,
    cosine >= t needs a ratio >= t * t). With a ratio, items are put in size
    bands ``floor(log2(n) / k)``, the smallest ``k`` with ``2^k * ratio >= 1``;
    two items can only qualify when their bands are equal or adjacent, so a
    user's items are paired only within a band and with the next band, never
    across the whole size range.
    """
    sizes = item_sizes(interactions, item)
    rows = interactions.join(sizes, item)
    if min_size_ratio is None or not 0 < min_size_ratio < 1:
        pairs = pairs_within_groups(rows, [user], item, carry=["n"], hot_rows=hot_rows)
        if min_size_ratio is not None:
            pairs = pairs.filter(sizes_qualify("n_a", "n_b", min_size_ratio))
    else:
        # Bands are powers of 2^k with 2^k * ratio >= 1, computed from the bit
        # length of n, so qualifying sizes differ by at most one band exactly.
        k = 1
        while (2**k) * min_size_ratio * ROUNDING < 1:
            k += 1
        bit_length = F.length(F.bin(F.col("n").cast("long")))
        banded = rows.withColumn("_band", F.floor((bit_length - 1) / F.lit(k)).cast("int"))
        same = pairs_within_groups(banded, [user, "_band"], item, carry=["n"], hot_rows=hot_rows)
        lower = banded.select(user, "_band", F.col(item).alias("_i1"), F.col("n").alias("_n1"))
        upper = banded.select(
            user, (F.col("_band") - 1).alias("_band"), F.col(item).alias("_i2"), F.col("n").alias("_n2")
        )
        first = F.col("_i1") < F.col("_i2")
        adjacent = join_groups(lower, upper, [user, "_band"], hot_rows).select(
            F.when(first, F.col("_i1")).otherwise(F.col("_i2")).alias("item_a"),
            F.when(first, F.col("_i2")).otherwise(F.col("_i1")).alias("item_b"),
            F.when(first, F.col("_n1")).otherwise(F.col("_n2")).alias("n_a"),
            F.when(first, F.col("_n2")).otherwise(F.col("_n1")).alias("n_b"),
        )
        pairs = (
            same.select("item_a", "item_b", "n_a", "n_b")
            .unionByName(adjacent)
            .filter(sizes_qualify("n_a", "n_b", min_size_ratio))
        )
    return pairs.groupBy(
        F.col("item_a").alias("video_a"),
        F.col("item_b").alias("video_b"),
        F.col("n_a").alias("raters_a"),
        F.col("n_b").alias("raters_b"),
    ).agg(F.count(F.lit(1)).alias("common"))


def sizes_qualify(n_a: str, n_b: str, min_size_ratio: float) -> Column:
    """Whether the smaller size reaches its share of the larger one.

    A little slack keeps pairs exactly at the limit, which a rounded product may
    miss; the similarity itself is tested exactly later.
    """
    return F.least(n_a, n_b) >= F.greatest(n_a, n_b) * F.lit(min_size_ratio * ROUNDING)


def jaccard_of(common: Column, n_a: Column, n_b: Column) -> Column:
    return common.cast("double") / (n_a + n_b - common).cast("double")


def cosine_of(common: Column, n_a: Column, n_b: Column) -> Column:
    return common.cast("double") / F.sqrt(n_a.cast("double") * n_b.cast("double"))


def common_users(
    pairs: DataFrame,
    interactions: DataFrame,
    item: str = "video_id",
    user: str = "user_id",
    min_size_ratio: float | None = None,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Common users and sizes of given item pairs ``video_a, video_b``.

    Items are dealt to groups of about ``group_rows`` interactions. The user lists of any
    two groups meet in one task, which counts the common users of all pairs between them,
    so a pair moves once and has no rows for its users. Pairs with no common user get 0.
    With ``min_size_ratio`` they are left out, like pairs whose sizes differ by more.
    """
    groups = max(LEAST_GROUPS, -(-interactions.count() // group_rows))

    def cell(a: Column, b: Column) -> Column:
        return (F.least(a, b) * groups + F.greatest(a, b)).cast("int").alias("_cell")

    def group(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(groups))

    lists = interactions.groupBy(F.col(item).alias("video_a")).agg(F.collect_list(user).alias("_users"))
    lists = lists.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    lists = lists.select(cell(group("video_a"), F.col("_other")), "video_a", "_users")
    wanted = pairs.select(cell(group("video_a"), group("video_b")), "video_a", "video_b")

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        for found in _count_common(table.filter(pc.is_valid(table["_users"])), table.filter(pc.is_null(table["_users"])), min_size_ratio):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["video_a", "video_b", "raters_a", "raters_b", "common"])

    # The work of a cell exceeds its size by far, so small partitions are not to be merged.
    tasks = int(interactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = wanted.unionByName(lists, allowMissingColumns=True).repartition(tasks, "_cell")
    return met.groupBy("_cell").applyInArrow(count, "video_a long, video_b long, raters_a long, raters_b long, common long")


def thresholded_common_users(
    pairs: DataFrame, interactions: DataFrame, min_size_ratio: float, item: str = "video_id", user: str = "user_id"
) -> DataFrame:
    """Common users of given pairs whose size ratio reaches ``min_size_ratio``, if they have any."""
    return common_users(pairs, interactions, item, user, min_size_ratio)


def _count_common(lists: pa.Table, wanted: pa.Table, min_size_ratio: float | None) -> Iterator[list[np.ndarray]]:
    """Both ids, both sizes and the number of common users of the wanted pairs, in batches."""
    if not len(lists) or not len(wanted):
        return
    lists = lists.sort_by("video_a")
    ids, (users, ends) = lists["video_a"].to_numpy(), list_values(lists, "_users")
    pairs = [wanted[c].to_numpy() for c in ("video_a", "video_b")]
    a, b = (np.minimum(np.searchsorted(ids, side), len(ids) - 1) for side in pairs)
    sizes = np.diff(ends)
    kept = (ids[a] == pairs[0]) & (ids[b] == pairs[1])
    if min_size_ratio is not None:
        kept &= np.minimum(sizes[a], sizes[b]) >= np.maximum(sizes[a], sizes[b]) * (min_size_ratio * ROUNDING)
    a, b = a[kept], b[kept]
    a_large = sizes[a] >= sizes[b]
    large, small = np.where(a_large, a, b), np.where(a_large, b, a)
    order = np.argsort(large, kind="stable")
    a, b, large, small = a[order], b[order], large[order], small[order]
    numbers = np.unique(users, return_inverse=True)[1].astype(np.int32)
    marked, common = np.zeros(len(numbers), bool), np.zeros(len(a), np.int64)
    starts = np.flatnonzero(np.diff(large, prepend=-1))
    for first, last in zip(starts, np.append(starts[1:], len(large))):
        own = numbers[ends[large[first]] : ends[large[first] + 1]]
        marked[own] = True
        others = small[first:last]
        hits = marked[numbers[spans(ends[others], ends[others + 1])]]
        common[first:last] = np.add.reduceat(hits, np.append(0, np.cumsum(sizes[others])[:-1]), dtype=np.int64)
        marked[own] = False
    at = np.arange(len(common)) if min_size_ratio is None else np.flatnonzero(common)
    for first in range(0, len(at), BATCH_ROWS):
        rows = at[first : first + BATCH_ROWS]
        yield [ids[a[rows]], ids[b[rows]], sizes[a[rows]], sizes[b[rows]], common[rows]]


def one_row(scalars: dict[str, DataFrame]) -> DataFrame:
    """Side-by-side one-row aggregates as one row, without a join.

    Each value is a single-row, single-column DataFrame; they are stacked with a
    label and folded back into columns by one aggregation.
    """
    stacked = None
    for name, part in scalars.items():
        row = part.select(F.lit(name).alias("_name"), F.col(part.columns[0]).cast("double").alias("_value"))
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.agg(*[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in scalars])


def pair_precision_recall(found: DataFrame, truth: DataFrame) -> DataFrame:
    """Compare unordered pairs: found, truth, true positives, precision, recall."""
    f = canonical_pairs(found.select("video_a", "video_b")).distinct()
    t = canonical_pairs(truth.select("video_a", "video_b")).distinct()
    tp = f.join(t, ["video_a", "video_b"], "left_semi")
    counts = one_row(
        {
            "found": f.agg(F.count(F.lit(1))),
            "truth": t.agg(F.count(F.lit(1))),
            "tp": tp.agg(F.count(F.lit(1))),
        }
    )
    return counts.select(
        F.col("found").cast("long"),
        F.col("truth").cast("long"),
        F.col("tp").cast("long"),
        ratio(F.col("tp"), F.col("found")).alias("precision"),
        ratio(F.col("tp"), F.col("truth")).alias("recall"),
    )


def audit_pairs(found: DataFrame, truth: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every pair that is found, true or both, with its Jaccard similarity and ``outcome``.

    ``found`` has ``video_a, video_b, similarity``; both inputs hold distinct pairs,
    smaller id first. True pairs that were not found are scored here, with 0 for
    videos without common users.
    """
    found, keys = materialize(found), ["video_a", "video_b"]
    marked = found.join(truth.select(*keys, F.lit("true_positive").alias("outcome")), keys, "left")
    hits = marked.select(*keys, "similarity", F.coalesce("outcome", F.lit("false_positive")).alias("outcome"))
    missed = truth.select(*keys).join(found, keys, "left_anti")
    scored = common_users(missed, interactions).select(
        *keys, jaccard_of(F.col("common"), F.col("raters_a"), F.col("raters_b")).alias("similarity")
    )
    misses = missed.join(scored, keys, "left").select(
        *keys, F.coalesce("similarity", F.lit(0.0)).alias("similarity"), F.lit("false_negative").alias("outcome")
    )
    return hits.unionByName(misses)


def neighbor_edges(pairs: DataFrame, symmetric: bool = True) -> DataFrame:
    """Turn similar pairs into neighbour lists ``video_id -> neighbor_id``.

    Symmetric edges run both ways. One-way edges give each pair only to the
    video whose id is smaller as a decimal string (a variant kept so that
    figures computed that way can be reproduced).
    """
    a, b, s = F.col("video_a"), F.col("video_b"), F.col("similarity")
    if symmetric:
        return pairs.select(a.alias("video_id"), b.alias("neighbor_id"), s).unionByName(
            pairs.select(b.alias("video_id"), a.alias("neighbor_id"), s)
        )
    a_first = a.cast("string") < b.cast("string")
    return pairs.select(
        F.when(a_first, a).otherwise(b).alias("video_id"),
        F.when(a_first, b).otherwise(a).alias("neighbor_id"),
        s,
    )


def editor_pairs_distinct(editor_pairs: DataFrame) -> DataFrame:
    """Curated pairs as distinct unordered pairs with their listing count."""
    return (
        editor_pairs.filter(F.col("video_a") != F.col("video_b"))
        .select(
            F.least("video_a", "video_b").alias("video_a"),
            F.greatest("video_a", "video_b").alias("video_b"),
        )
        .groupBy("video_a", "video_b")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
