"""Comparisons where rating profiles meet, against the joins that weigh given pairs.

The ratings are made up for the test.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corater.operators import neighborhood, profiles, ratings


def _ratings(spark):
    rng = random.Random(5)
    keys = [(u, v) for u in range(40) for v in range(15) if u == 3 or v == 2 or rng.random() < 0.3]
    targets = [*rng.sample(keys, 30), (3, 2), (3, 4), (90, 2), (91, 4), (5, 99)]
    train = [(u, v, rng.choice([1.0, 2.5, 3.0, 4.0, 5.0])) for u, v in keys if (u, v) not in targets]
    return (
        spark.createDataFrame(train, "user_id bigint, video_id bigint, rating double"),
        spark.createDataFrame(targets, "user_id bigint, video_id bigint"),
    )


@pytest.mark.parametrize("longest", [10, 1000])
def test_each_needed_viewer_pair_is_weighed_once(spark, longest):
    """Also for viewers without ratings, and for neighbours with very many."""
    train, targets = _ratings(spark)
    needed = neighborhood.user_neighbors(train, targets).select(F.col("user_id").alias("user_a"), F.col("neighbor_id").alias("user_b"))
    want = sorted(neighborhood.user_pair_weights(train, needed).collect())
    assert sorted(neighborhood.neighbor_pair_weights(train, targets, longest).collect()) == [pytest.approx(tuple(r), abs=1e-8) for r in want]


@pytest.mark.parametrize("k", [None, 4])
def test_predictions_do_not_depend_on_how_work_is_dealt(spark, k):
    train, targets = _ratings(spark)
    whole = sorted(neighborhood.user_based_predict(train, targets, k).collect())
    assert sorted(neighborhood.user_based_predict(train, targets, k, longest=7).collect()) == [pytest.approx(tuple(r)) for r in whole]
    rows = profiles.numbered_ratings(train)
    sizes = [(profiles.TASK_RATINGS, profiles.TASK_TARGETS), (20, 2)]
    one, many = (profiles.compare_viewers(rows, targets, task_ratings=r, task_targets=t) for r, t in sizes)
    sums = [sorted(df.groupBy("user_id", "video_id").agg(F.sum("num"), F.sum("den")).collect()) for df in (one, many)]
    assert sums[1] == [pytest.approx(tuple(r)) for r in sums[0]] and many.count() > one.count()


@pytest.mark.parametrize("predict", [neighborhood.user_based_predict, neighborhood.item_based_predict, neighborhood.item_top_neighbors])
def test_ratings_are_computed_once_for_a_prediction(spark, predict):
    """However many steps read them, the rows behind the ratings are read a single time."""
    train, targets = _ratings(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    predict(train.mapInArrow(counted, train.schema), targets).collect()
    assert read.value == train.count()


def test_profiles_move_once_for_each_video(spark):
    """Neighbour rows of pairs are not shuffled: a popular video with many targets returns one row for each."""
    train = spark.range(300).select(F.col("id").alias("user_id"), F.explode(F.expr("array(1L, 2L)")).alias("video_id"), (F.col("id") % 5 + 1.0).alias("rating"))
    targets = spark.range(200).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("video_id"))
    assert profiles.compare_viewers(profiles.numbered_ratings(train), targets).count() == 200


def test_video_weights_do_not_depend_on_how_work_is_dealt(spark):
    """Pairs in both directions, without common viewers, and with a viewer of very many ratings."""
    train, _ = _ratings(spark)
    needed = spark.createDataFrame([(a, b) for a in range(15) for b in range(16) if a != b], "video_a bigint, video_b bigint")
    pairs = needed.toDF("a", "b")
    whole = sorted(neighborhood.video_pair_weights(train, needed).collect())
    assert len(whole) == 210 + 15 and whole[14].n == 0
    assert sorted(neighborhood.video_pair_weights(train, needed, longest=6).collect()) == [pytest.approx(tuple(r), abs=1e-8) for r in whole]
    both = {(r.video_a, r.video_b): (r.n, r.weight) for r in whole}
    for r in neighborhood.co_rated_video_weights(train).collect():
        assert both[r.video_a, r.video_b] == both[r.video_b, r.video_a] == pytest.approx((r.n, r.weight), abs=1e-8)
    rows, means = profiles.numbered_ratings(train), ratings.rating_means(train, "video_id")
    sizes = [(profiles.TASK_RATINGS, profiles.TASK_PAIRS), (20, 2)]
    one, many = (profiles.compare_videos(rows, pairs, means, task_ratings=r, task_pairs=p) for r, p in sizes)
    sums = [sorted(df.groupBy("a", "b").agg(*map(F.sum, ("n", "sab", "saa", "sbb"))).collect()) for df in (one, many)]
    assert sums[1] == [pytest.approx(tuple(r)) for r in sums[0]] and many.count() > one.count() == len(sums[0])


def test_each_video_pair_is_summed_up_in_one_task(spark):
    """Also where a video's pairs are dealt to several tasks; viewers of very many ratings join."""
    train, _ = _ratings(spark)
    whole = sorted(neighborhood.co_rated_video_weights(train).collect())
    assert sorted(neighborhood.co_rated_video_weights(train, longest=6).collect()) == [pytest.approx(tuple(r), abs=1e-8) for r in whole]
    rows = train.join(ratings.rating_means(train, "video_id"), "video_id").withColumn("d", F.col("n") * F.col("rating") - F.col("total"))
    one, many = (sorted(profiles.correlate_videos(rows, task_ratings=n).collect()) for n in (profiles.TASK_RATINGS, 20))
    assert one == many and [(r.a, r.b) for r in many] == [(r.video_a, r.video_b) for r in whole]


def test_uncorrelated_viewers_weigh_plain_zero():
    """Rounding a tiny negative correlation leaves no sign."""
    sums = (np.array([x]) for x in (4.0, 10.0, 10.0, 25.0 - 1e-12, 30.0, 30.0))
    weight = profiles._viewer_weights(*sums, "pearson")
    assert weight == [0] and not np.signbit(weight[0])
