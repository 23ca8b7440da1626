"""Rating-table operators: cleaning, hold-out splits, means and profiles.

Every operator takes and returns DataFrames with explicit column names. The
canonical forms are:

* rating log: ``user_id, video_id, rating, rated_at, ...`` (one row per event)
* ratings:    ``user_id, video_id, rating`` with one row per key
* targets:    ``user_id, video_id, rating`` distinct held-out keys

Aggregations are sums, counts and minima, which Spark combines map-side, so a
hot video or viewer never has to be gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.functions.numeric import not_nan

KEY = ["user_id", "video_id"]


def valid_ratings(log: DataFrame) -> DataFrame:
    """Rows of the rating log whose rating is neither NULL nor NaN."""
    return log.filter(not_nan(F.col("rating")))


def clean_ratings(log: DataFrame) -> DataFrame:
    """One typed rating per (viewer, video).

    Missing ratings are dropped; the remaining rows of a key are averaged, exact
    copies counting each time. Out-of-range values are kept, and reported by
    :func:`rating_quality_report`.
    """
    return (
        valid_ratings(log)
        .groupBy(*KEY)
        .agg(
            F.avg("rating").alias("rating"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def heldout_targets(heldout: DataFrame) -> DataFrame:
    """Distinct held-out keys, their true rating (mean of the rows) and copies."""
    return heldout.groupBy(*KEY).agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("copies")
    )


def holdout_by_key(ratings: DataFrame, heldout: DataFrame) -> DataFrame:
    """Training set: ratings whose (viewer, video) key is not held out.

    The held-out rating values play no part; an anti join on the key keeps the
    plan a single shuffle (or a broadcast when the held-out side is small).
    """
    return ratings.join(heldout.select(*KEY), KEY, "left_anti")


def training_ratings_by_key(log: DataFrame, heldout: DataFrame) -> DataFrame:
    """Clean ratings minus held-out keys: the neighbourhood models' training set."""
    return holdout_by_key(clean_ratings(log).select(*KEY, "rating"), heldout)


def holdout_by_row(log: DataFrame, heldout: DataFrame) -> DataFrame:
    """Valid log rows minus every row equal to a held-out row.

    Rows compare on viewer, video and the numeric rating (5 equals 5.0). Every
    copy of a matching row goes, which is why this is an anti join and not
    ``exceptAll``.
    """
    cols = KEY + ["rating"]
    return valid_ratings(log).join(heldout.select(*cols), cols, "left_anti")


def training_ratings_by_row(log: DataFrame, heldout: DataFrame) -> DataFrame:
    """The factor model's training set: row-based hold-out, averaged per key."""
    return holdout_by_row(log, heldout).groupBy(*KEY).agg(F.avg("rating").alias("rating"))


def holdout_leaks(log: DataFrame, heldout: DataFrame) -> DataFrame:
    """Targets whose key survives the row-based hold-out with another rating."""
    targets = heldout_targets(heldout).select(*KEY, F.col("rating").alias("heldout_rating"))
    train = training_ratings_by_row(log, heldout).select(
        *KEY, F.col("rating").alias("training_rating")
    )
    return targets.join(train, KEY, "inner")


def rating_means(ratings: DataFrame, by: str) -> DataFrame:
    """Count, total and mean rating per viewer (``by="user_id"``) or video."""
    return ratings.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("total"),
        (F.sum("rating") / F.count(F.lit(1))).alias("mean"),
    )


def heldout_coverage(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """Cold-start classification of each target by its training coverage."""
    users = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_ratings"))
    videos = train.groupBy("video_id").agg(F.count(F.lit(1)).alias("video_ratings"))
    return (
        heldout.select(*KEY)
        .distinct()
        .join(users, "user_id", "left")
        .join(videos, "video_id", "left")
        .select(
            *KEY,
            F.col("user_ratings").isNotNull().alias("user_seen"),
            F.col("video_ratings").isNotNull().alias("video_seen"),
            F.coalesce("user_ratings", F.lit(0)).cast("long").alias("user_ratings"),
            F.coalesce("video_ratings", F.lit(0)).cast("long").alias("video_ratings"),
        )
    )


def leave_one_out_means(train: DataFrame) -> DataFrame:
    """Per training rating, the viewer's mean over all their other ratings."""
    stats = rating_means(train, "user_id").select("user_id", "n", "total")
    return train.join(stats, "user_id").select(
        *KEY,
        "rating",
        F.when(F.col("n") > 1, (F.col("total") - F.col("rating")) / (F.col("n") - 1)).alias(
            "loo_mean"
        ),
    )


def rater_sets(interactions: DataFrame, item: str = "video_id", user: str = "user_id") -> DataFrame:
    """Each item's distinct raters in ascending order, with their count."""
    return interactions.groupBy(item).agg(
        F.array_sort(F.collect_set(user)).alias("raters")
    ).withColumn("n_raters", F.size("raters").cast("long"))


def rating_profiles(ratings: DataFrame, by: str) -> DataFrame:
    """Each viewer's (or video's) ratings as one sorted array of structs."""
    other = "video_id" if by == "user_id" else "user_id"
    return ratings.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(other), F.col("rating")))).alias("ratings")
    )


def rating_quality_report(log: DataFrame, viewers: DataFrame, videos: DataFrame) -> DataFrame:
    """How many log rows (or keys) break each data rule; every rule is listed."""
    valid = not_nan(F.col("rating"))
    late = F.col("rated_at").isNotNull() & (
        F.col("ingested_at") > F.col("rated_at") + F.expr("INTERVAL 24 HOURS")
    )
    row_rules = log.agg(
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.isnan("rating")).alias("nan_rating"),
        F.count_if(valid & ((F.col("rating") < 1) | (F.col("rating") > 5))).alias("out_of_range"),
        F.count_if(F.col("rated_at").isNull()).alias("null_rated_at"),
        F.count_if(late).alias("late"),
    )
    stacked = row_rules.selectExpr(
        "stack(5, 'null_rating', null_rating, 'nan_rating', nan_rating, 'out_of_range', out_of_range, "
        "'null_rated_at', null_rated_at, 'late', late) AS (rule, count)"
    )
    key_rules = {
        "exact_copy": log.groupBy(*log.columns).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))),
        "repeated_key": log.groupBy(*KEY).count().agg(F.count_if(F.col("count") > 1)),
        "unknown_user": log.join(viewers.select("user_id"), "user_id", "left_anti").agg(F.count(F.lit(1))),
        "unknown_video": log.join(videos.select("video_id"), "video_id", "left_anti").agg(F.count(F.lit(1))),
    }
    for rule, part in key_rules.items():
        row = part.select(F.lit(rule).alias("rule"), F.col(part.columns[0]).alias("count"))
        stacked = stacked.unionByName(row)
    return stacked.select("rule", F.col("count").cast("long"))
