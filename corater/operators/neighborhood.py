"""Neighbourhood collaborative filtering: user-based and item-based prediction.

User-based prediction compares each target's viewer with all raters of its video,
where their profiles meet (:mod:`corater.operators.profiles`); so do the weights of
video pairs. Item-based prediction is written as joins and grouped sums:

1. neighbour rows: each target joined to the training rows it can use;
2. weights: computed once per distinct pair that some target needs;
3. one grouped sum per target, then fallbacks by a left join.

Weights of given viewer pairs walk the co-rated rows from the side with fewer ratings, so the
cost of a pair is the smaller of its two rating counts. Weights are rounded to
nine decimals before they are ranked or used.

Weight kinds:

* ``"pearson"``: ``sum(xy) / (|x| * |y|)``, symmetric and within [-1, 1];
* ``"scaled"``: ``(sum(xy) / |y|) * |x|``, the unparenthesised variant, i.e.
  the correlation times ``|x|^2`` of the target side (asymmetric, unbounded),
  kept so that figures computed that way can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.functions.numeric import WEIGHT_DECIMALS, near_zero
from corater.operators import profiles
from corater.operators.pairs import DEFAULT_HOT_ROWS, join_groups, pairs_within_groups
from corater.operators.ratings import rating_means
from corater.session import materialize

WEIGHTS = ("pearson", "scaled")
#: Viewers with more ratings than this do not send their profile to every video they rated.
LONGEST_PROFILE = 5_000


def _check_weight(weight: str) -> None:
    if weight not in WEIGHTS:
        raise ValueError(f"weight must be one of {WEIGHTS}, got {weight!r}")


def _computed_once(train: DataFrame) -> DataFrame:
    """The ratings that many steps of a prediction read, so that none reads and merges the log again."""
    return materialize(train.select("user_id", "video_id", "rating"))


def _oriented_walk(
    needed: DataFrame,
    train: DataFrame,
    entity: str,
    shared: str,
    counts: DataFrame,
    value: str,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Rows ``(a, b, value_a, value_b)`` for every ``shared`` key both rated.

    ``needed`` holds distinct ``a, b`` pairs of ``entity`` ids; ``train`` holds
    ``entity, shared, value``; ``counts`` holds ``entity, n``. The walk starts
    from the member of each pair with fewer rows.
    """
    p = (
        needed.join(counts.select(F.col(entity).alias("a"), F.col("n").alias("_na")), "a")
        .join(counts.select(F.col(entity).alias("b"), F.col("n").alias("_nb")), "b")
    )
    a_small = F.col("_na") <= F.col("_nb")
    p = p.select(
        "a",
        "b",
        F.when(a_small, F.col("a")).otherwise(F.col("b")).alias("_small"),
        F.when(a_small, F.col("b")).otherwise(F.col("a")).alias("_large"),
    )
    small_rows = train.select(
        F.col(entity).alias("_small"), F.col(shared).alias("_s"), F.col(value).alias("_vs")
    )
    large_rows = train.select(
        F.col(entity).alias("_large"), F.col(shared).alias("_s"), F.col(value).alias("_vl")
    )
    walk = join_groups(p, small_rows, ["_small"], hot_rows).join(large_rows, ["_large", "_s"])
    from_a = F.col("_small") == F.col("a")
    return walk.select(
        "a",
        "b",
        F.when(from_a, F.col("_vs")).otherwise(F.col("_vl")).alias("va"),
        F.when(from_a, F.col("_vl")).otherwise(F.col("_vs")).alias("vb"),
    )


def _finish_weight(raw: Column) -> Column:
    return F.round(raw, WEIGHT_DECIMALS)


def user_pair_weights(train: DataFrame, needed: DataFrame, weight: str = "pearson") -> DataFrame:
    """Weights of viewer pairs ``user_a, user_b``, centred on co-rated means.

    Over the n videos both rated, with a and b the two viewers' ratings, the
    centred sums are ``n*sum(ab) - sum(a)*sum(b)`` and ``n*sum(a^2) - sum(a)^2``,
    which are exact for whole and half stars. A pair with nothing in common or a
    zero norm weighs 0.
    """
    _check_weight(weight)
    pairs = needed.select(F.col("user_a").alias("a"), F.col("user_b").alias("b")).distinct()
    counts = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    walk = _oriented_walk(pairs, train, "user_id", "video_id", counts, "rating")
    sums = walk.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("va").alias("sa"),
        F.sum("vb").alias("sb"),
        F.sum(F.col("va") * F.col("vb")).alias("sab"),
        F.sum(F.col("va") * F.col("va")).alias("saa"),
        F.sum(F.col("vb") * F.col("vb")).alias("sbb"),
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    degenerate = near_zero(var_a, n * F.col("saa")) | near_zero(var_b, n * F.col("sbb"))
    if weight == "pearson":
        raw = cov / F.sqrt(var_a * var_b)
    else:
        raw = (cov / n) * F.sqrt(var_a / var_b)
    weights = sums.select(
        "a", "b", "n", F.when(degenerate, F.lit(0.0)).otherwise(_finish_weight(raw)).alias("weight")
    )
    return (
        pairs.join(weights, ["a", "b"], "left")
        .select(
            F.col("a").alias("user_a"),
            F.col("b").alias("user_b"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
        )
    )


def _video_deviations(train: DataFrame, stats: DataFrame) -> DataFrame:
    """Each rating as ``d = n_v * r - total_v``, with its video's count ``n``."""
    return train.join(stats, "video_id").select(
        "video_id", "user_id", "n", (F.col("n") * F.col("rating") - F.col("total")).alias("d")
    )


def _centred_video_weights(sums: DataFrame, weight: str) -> DataFrame:
    """Weights ``a, b, n, weight`` from the sums of products of deviations and both videos' counts."""
    # A deviation below 1e-6 stars per rating is rounding noise of averaged keys.
    tiny = F.lit(1e-12)
    degenerate = (F.col("saa") <= tiny * F.col("n_target") * F.col("n_target")) | (
        F.col("sbb") <= tiny * F.col("n_other") * F.col("n_other")
    )
    if weight == "pearson":
        raw = F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb"))
    else:
        nt = F.col("n_target").cast("double")
        raw = F.col("sab") * F.sqrt(F.col("saa")) / (nt * nt * F.sqrt(F.col("sbb")))
    return sums.select("a", "b", "n", F.when(degenerate, F.lit(0.0)).otherwise(_finish_weight(raw)).alias("weight"))


def co_rated_video_weights(train: DataFrame, longest: int = LONGEST_PROFILE) -> DataFrame:
    """Correlation of every pair of videos with a common viewer, found and weighed where profiles meet.

    Viewers with more than ``longest`` ratings pair their videos by a join instead.
    """
    train = _computed_once(train.where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull()))
    deviations = _video_deviations(train, rating_means(train, "video_id").select("video_id", "n", "total"))
    busy = materialize(train.groupBy("user_id").agg(F.count(F.lit(1)).alias("length")).where(F.col("length") > longest).select("user_id"))
    if busy.isEmpty():
        sums = profiles.correlate_videos(deviations)
    else:
        rows = pairs_within_groups(deviations.join(busy, "user_id", "left_semi"), ["user_id"], "video_id", carry=["d", "n"])
        a, b = F.col("d_a"), F.col("d_b")
        others = rows.select(
            F.col("item_a").alias("a"), F.col("item_b").alias("b"), F.lit(1).cast("long").alias("n"), F.col("n_a").alias("n_target"),
            F.col("n_b").alias("n_other"), (a * b).alias("sab"), (a * a).alias("saa"), (b * b).alias("sbb"),
        )
        sums = profiles.correlate_videos(deviations.join(busy, "user_id", "left_anti")).unionByName(others)
        sums = sums.groupBy("a", "b", "n_target", "n_other").agg(*(F.sum(c).alias(c) for c in ("n", "sab", "saa", "sbb")))
    return _centred_video_weights(sums, "pearson").withColumnsRenamed({"a": "video_a", "b": "video_b"})


def video_pair_weights(
    train: DataFrame, needed: DataFrame, weight: str = "pearson", longest: int = LONGEST_PROFILE
) -> DataFrame:
    """Weights of video pairs ``video_a, video_b``, centred on overall means.

    Each rating is turned into ``n_v * r - total_v`` (its deviation from the
    video's mean, times the video's count), which is exact for whole and half
    stars; the correlation is unchanged by that scale. ``video_a`` is the target
    side ``x`` of the scaled weight. Common viewers with more than ``longest`` ratings
    are found by joins.
    """
    _check_weight(weight)
    pairs = needed.select(F.col("video_a").alias("a"), F.col("video_b").alias("b")).distinct()
    stats = rating_means(train, "video_id").select("video_id", "n", "total")
    rows = profiles.numbered_ratings(train)
    sums = profiles.compare_videos(rows, pairs, stats, longest)
    busy = rows.where(F.col("length") > longest)
    if not busy.isEmpty():
        walk = _oriented_walk(pairs, _video_deviations(busy.drop("total"), stats), "video_id", "user_id", stats.select("video_id", "n"), "d")
        products = {"sab": F.col("va") * F.col("vb"), "saa": F.col("va") * F.col("va"), "sbb": F.col("vb") * F.col("vb")}
        others = walk.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), *(F.sum(x).alias(name) for name, x in products.items()))
        sums = sums.unionByName(others)
    sums = sums.groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("n", "sab", "saa", "sbb")))
    sums = sums.join(
        stats.select(F.col("video_id").alias("a"), F.col("n").alias("n_target")), "a"
    ).join(stats.select(F.col("video_id").alias("b"), F.col("n").alias("n_other")), "b")
    weights = _centred_video_weights(sums, weight)
    return (
        pairs.join(weights, ["a", "b"], "left")
        .select(
            F.col("a").alias("video_a"),
            F.col("b").alias("video_b"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
        )
    )


def user_neighbors(train: DataFrame, targets: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """For each target (u, i): the other viewers v who rated i, with r(v, i)."""
    raters = train.select(F.col("user_id").alias("neighbor_id"), "video_id", F.col("rating").alias("r"))
    return join_groups(targets.select("user_id", "video_id"), raters, ["video_id"], hot_rows).filter(
        F.col("neighbor_id") != F.col("user_id")
    )


def item_neighbors(train: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target (u, i): the other videos j that u rated, with r(u, j)."""
    return (
        targets.select("user_id", "video_id")
        .join(
            train.select("user_id", F.col("video_id").alias("neighbor_id"), F.col("rating").alias("r")),
            "user_id",
        )
        .filter(F.col("neighbor_id") != F.col("video_id"))
    )


def lsh_item_neighbors(train: DataFrame, targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Item neighbours limited to the target video's LSH neighbours, if it has any.

    Targets whose video has edges use only those neighbours that the viewer
    rated (possibly none); the rest fall back to all the viewer's other videos.
    """
    t = targets.select("user_id", "video_id")
    has_edges = edges.select("video_id").distinct()
    pruned_targets = t.join(has_edges, "video_id", "left_semi")
    open_targets = t.join(has_edges, "video_id", "left_anti")
    pruned = (
        pruned_targets.join(edges.select("video_id", "neighbor_id"), "video_id")
        .filter(F.col("neighbor_id") != F.col("video_id"))
        .join(
            train.select("user_id", F.col("video_id").alias("neighbor_id"), F.col("rating").alias("r")),
            ["user_id", "neighbor_id"],
        )
        .select("user_id", "video_id", "neighbor_id", "r")
    )
    return pruned.unionByName(item_neighbors(train, open_targets))


def top_k_by_weight(rows: DataFrame, k: int | None, partition: list[str], order_id: str) -> DataFrame:
    """Keep the ``k`` rows with the highest signed weight per partition.

    Ties go to the smaller ``order_id``. ``row_number() <= k`` is planned as a
    group limit before and after the shuffle, so a target with a very large
    neighbourhood never holds more than ``k`` rows per task.
    """
    if k is None:
        return rows
    w = Window.partitionBy(*partition).orderBy(F.desc("weight"), F.asc(order_id))
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _with_fallback(targets: DataFrame, sums: DataFrame, user_means: DataFrame, centred: bool) -> DataFrame:
    mean = F.col("mean")
    den = F.col("den")
    if centred:
        value = mean + F.col("num") / den
    else:
        value = F.col("num") / den
    prediction = F.when(mean.isNull(), F.lit(None).cast("double")).when(
        den.isNull() | (den == 0), mean
    ).otherwise(value)
    return (
        targets.select("user_id", "video_id")
        .join(user_means.select("user_id", "mean"), "user_id", "left")
        .join(sums, ["user_id", "video_id"], "left")
        .select("user_id", "video_id", prediction.alias("prediction"))
    )


def user_based_predict(
    train: DataFrame,
    targets: DataFrame,
    k: int | None = None,
    weight: str = "pearson",
    longest: int = LONGEST_PROFILE,
) -> DataFrame:
    """User-based prediction: viewer mean plus weighted neighbour deviations.

    For target (u, i), each viewer v who rated i contributes its deviation
    ``r(v, i) - mean of v's other ratings`` weighted by ``w(u, v)``; the sum is
    divided by ``sum |w|``. With ``k`` only the k highest weights count. The
    viewer's mean is the fallback; a viewer without training ratings gets NULL.
    Neighbours with more than ``longest`` ratings are weighed by joins.
    """
    _check_weight(weight)
    targets = targets.select("user_id", "video_id").distinct()
    train = _computed_once(train)
    rows = profiles.numbered_ratings(train)
    found = profiles.compare_viewers(rows, targets, weight, k, longest=longest)
    busy = rows.where(F.col("length") > longest)
    if not busy.isEmpty():
        others = _busy_neighbors(train, busy, targets, weight)
        found = found.unionByName(_weighted_sums(others) if k is None else others.select(found.columns))
    if k is None:
        sums = found.groupBy("user_id", "video_id").agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
    else:
        sums = _weighted_sums(top_k_by_weight(found, k, ["user_id", "video_id"], "neighbor_id"))
    return _with_fallback(targets, sums, rating_means(train, "user_id"), centred=True)


def _weighted_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "video_id").agg(
        F.sum(F.col("dev") * F.col("weight")).alias("num"), F.sum(F.abs("weight")).alias("den")
    )


def _busy_neighbors(train: DataFrame, busy: DataFrame, targets: DataFrame, weight: str) -> DataFrame:
    """Deviation and weight of each target's neighbours among viewers with very many ratings."""
    nb = user_neighbors(busy, targets)
    needed = nb.select(F.col("user_id").alias("user_a"), F.col("neighbor_id").alias("user_b"))
    weights = user_pair_weights(train, needed, weight).withColumnsRenamed({"user_a": "user_id", "user_b": "neighbor_id"})
    stats = busy.select(F.col("user_id").alias("neighbor_id"), "length", "total").distinct()
    dev = F.when(F.col("length") > 1, F.col("r") - (F.col("total") - F.col("r")) / (F.col("length") - 1))
    rows = nb.join(stats, "neighbor_id").join(weights, ["user_id", "neighbor_id"])
    return rows.select(
        "user_id",
        "video_id",
        "neighbor_id",
        F.coalesce(dev, F.lit(0.0)).alias("dev"),
        F.when(dev.isNull(), F.lit(0.0)).otherwise(F.col("weight")).alias("weight"),
    )


def neighbor_pair_weights(train: DataFrame, targets: DataFrame, longest: int = LONGEST_PROFILE) -> DataFrame:
    """Correlation weights of all viewer pairs that the targets need, each pair once."""
    targets = targets.select("user_id", "video_id").distinct()
    train = _computed_once(train)
    rows = profiles.numbered_ratings(train)
    found = profiles.compare_viewers(rows, targets, pairs=True, longest=longest).select(
        F.col("user_id").alias("user_a"), F.col("neighbor_id").alias("user_b"), "n", "weight"
    )
    busy = rows.where(F.col("length") > longest)
    if busy.isEmpty():
        return found
    needed = user_neighbors(busy, targets).select(F.col("user_id").alias("user_a"), F.col("neighbor_id").alias("user_b"))
    return found.unionByName(user_pair_weights(train, needed))


def item_neighbor_weights(
    train: DataFrame, neighbours: DataFrame, weight: str = "pearson"
) -> DataFrame:
    """Attach ``w(i, j)`` to item-neighbour rows; pairs without co-raters weigh 0."""
    needed = neighbours.select(F.col("video_id").alias("video_a"), F.col("neighbor_id").alias("video_b"))
    weights = video_pair_weights(train, needed, weight)
    return neighbours.join(
        weights.select(F.col("video_a").alias("video_id"), F.col("video_b").alias("neighbor_id"), "weight"),
        ["video_id", "neighbor_id"],
        "left",
    ).withColumn("weight", F.coalesce("weight", F.lit(0.0)))


def item_based_predict(
    train: DataFrame,
    targets: DataFrame,
    k: int = 3,
    weight: str = "pearson",
    edges: DataFrame | None = None,
) -> DataFrame:
    """Item-based prediction from the viewer's ratings of the top-k videos.

    ``prediction = sum r(u, j) * w(i, j) / sum |w(i, j)|`` over the k videos j
    with the highest signed weight (zero weights included, ties to the smaller
    id). With ``edges``, neighbours are limited to the target video's LSH
    neighbours when it has any. Falls back to the viewer's mean; a viewer
    without training ratings gets NULL.
    """
    targets = targets.select("user_id", "video_id").distinct()
    train = _computed_once(train)
    user_stats = rating_means(train, "user_id")
    nb = item_neighbors(train, targets) if edges is None else lsh_item_neighbors(train, targets, edges)
    rows = top_k_by_weight(item_neighbor_weights(train, nb, weight), k, ["user_id", "video_id"], "neighbor_id")
    sums = rows.groupBy("user_id", "video_id").agg(
        F.sum(F.col("r") * F.col("weight")).alias("num"),
        F.sum(F.abs("weight")).alias("den"),
    )
    return _with_fallback(targets, sums, user_stats, centred=False)


def item_top_neighbors(train: DataFrame, targets: DataFrame, k: int = 3, weight: str = "pearson") -> DataFrame:
    """The top-k neighbour videos used for each target, with weight, rank, rating."""
    targets = targets.select("user_id", "video_id").distinct()
    train = _computed_once(train)
    nb = item_neighbors(train, targets)
    rows = top_k_by_weight(item_neighbor_weights(train, nb, weight), k, ["user_id", "video_id"], "neighbor_id")
    return rows.select(
        "user_id",
        "video_id",
        "neighbor_id",
        "weight",
        F.col("rank").cast("int"),
        F.col("r").alias("rating"),
    )


def limit_predictions(predictions: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Predictions moved into the range from ``lo`` to ``hi``; null stays null."""
    limited = F.when(F.col("prediction") < lo, lo).when(F.col("prediction") > hi, hi).otherwise(F.col("prediction"))
    return predictions.withColumn("prediction", limited)


def user_mean_predict(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Baseline: each target predicted by the viewer's mean training rating."""
    means = rating_means(train, "user_id")
    return (
        targets.select("user_id", "video_id")
        .distinct()
        .join(means.select("user_id", F.col("mean").alias("prediction")), "user_id", "left")
    )
