"""Brute-force and property checks on small made-up inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from corater.operators import indexing, minhash, neighborhood, pairs


def _random_interactions(seed, users=40, items=25, density=0.25, hot_user=True):
    rng = random.Random(seed)
    rows = {(i, u) for u in range(users) for i in range(items) if rng.random() < density}
    if hot_user:
        rows |= {(i, 999) for i in range(items)}  # one viewer who rated everything
    return sorted(rows)


def _brute_common(rows):
    by_item = {}
    for i, u in rows:
        by_item.setdefault(i, set()).add(u)
    out = {}
    for a, b in itertools.combinations(sorted(by_item), 2):
        c = len(by_item[a] & by_item[b])
        if c:
            out[(a, b)] = (c, len(by_item[a]), len(by_item[b]))
    return out


@pytest.mark.parametrize("hot_rows", [None, 3, 10_000])
def test_co_rating_counts_match_brute_force_with_and_without_salting(spark, hot_rows):
    rows = _random_interactions(1)
    df = spark.createDataFrame(rows, "video_id bigint, user_id bigint")
    got = {
        (r.video_a, r.video_b): (r.common, r.raters_a, r.raters_b)
        for r in pairs.co_rating_counts(df, hot_rows=hot_rows).collect()
    }
    assert got == _brute_common(rows)


def test_salted_pairs_emit_each_pair_once(spark):
    rows = [(0, i) for i in range(30)] + [(1, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g bigint, item bigint")
    got = [(r.g, r.item_a, r.item_b) for r in pairs.pairs_within_groups(df, ["g"], "item", hot_rows=4).collect()]
    expected = [(g, a, b) for g in (0, 1) for a, b in itertools.combinations(range(30 if g == 0 else 5), 2)]
    assert sorted(got) == sorted(expected)


def test_lsh_pairs_are_a_subset_of_exact(spark):
    rows = _random_interactions(2, density=0.5, hot_user=False)
    df = spark.createDataFrame([(u, i) for i, u in rows], "user_id bigint, video_id bigint")
    for family in ("small", "seeded"):
        lsh = {(r.video_a, r.video_b, round(r.similarity, 9)) for r in minhash.jaccard_similar_items(df, 0.3, family=family).collect()}
        exact = {(r.video_a, r.video_b, round(r.similarity, 9)) for r in minhash.jaccard_similar_exact(df, 0.3).collect()}
        assert lsh <= exact


def test_dense_index_is_gapless_and_ordered(spark):
    ids = random.Random(3).sample(range(10**12, 10**12 + 10**6), 500)
    df = spark.createDataFrame([(i,) for i in ids], "video_id bigint")
    got = sorted((r.idx, r.video_id) for r in indexing.dense_index(df, "video_id", partitions=7).collect())
    assert [i for i, _ in got] == list(range(500))
    assert [v for _, v in got] == sorted(ids)


def test_no_self_pairs_when_bands_repeat(spark):
    # One video rated only by user 2776: every hash of the small family is 2775.
    df = spark.createDataFrame([(2776, 5), (1, 6), (2, 6)], "user_id bigint, video_id bigint")
    cands = minhash.lsh_candidate_pairs(minhash.lsh_bands(minhash.minhash_signatures(df), 10))
    assert cands.filter(F.col("video_a") == F.col("video_b")).count() == 0


def test_minhash_handles_large_ids(spark):
    df = spark.createDataFrame([(9_000_000_000_000_000_000, 1), (100_000_000, 1)], "user_id bigint, video_id bigint")
    sig = minhash.minhash_signatures(df).first().signature
    expected = [min(((22 - p) * u + (20 - p)) % 2777 for u in (9_000_000_000_000_000_000, 100_000_000)) for p in range(20)]
    assert sig == expected


@pytest.mark.parametrize("ratio,hot_rows", [(0.5, None), (0.25, 3), (0.8, 10_000)])
def test_size_banded_counts_match_brute_force(spark, ratio, hot_rows):
    rng = random.Random(11)
    rows = set(_random_interactions(4, users=50, items=30, density=0.3))
    rows |= {(i, u) for i in range(30, 34) for u in range(50) if rng.random() < 0.9}  # popular videos
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "video_id bigint, user_id bigint")
    got = {
        (r.video_a, r.video_b): (r.common, r.raters_a, r.raters_b)
        for r in pairs.co_rating_counts(df, min_size_ratio=ratio, hot_rows=hot_rows).collect()
    }
    expected = {k: v for k, v in _brute_common(rows).items() if min(v[1], v[2]) >= max(v[1], v[2]) * ratio}
    assert got == expected


def test_size_bands_keep_exact_ratio_boundaries(spark):
    # Sizes 4 and 8, 8 and 16: ratio exactly 0.5, on power-of-two band edges.
    rows = [(1, u) for u in range(4)] + [(2, u) for u in range(8)] + [(3, u) for u in range(16)]
    df = spark.createDataFrame(rows, "video_id bigint, user_id bigint")
    got = {(r.video_a, r.video_b) for r in pairs.co_rating_counts(df, min_size_ratio=0.5).collect()}
    assert got == {(1, 2), (2, 3)}


def test_lsh_candidates_same_with_salted_hot_buckets(spark, sf001):
    from corater.sources.tables import read_table

    log = read_table(spark, sf001, "video_ratings")
    bands = minhash.lsh_bands(minhash.minhash_signatures(pairs.distinct_interactions(log)), 10).cache()
    plain = {tuple(r) for r in minhash.lsh_candidate_pairs(bands, hot_rows=None).collect()}
    salted = {tuple(r) for r in minhash.lsh_candidate_pairs(bands, hot_rows=3).collect()}
    assert plain == salted and len(plain) > 0


def test_join_of_hot_keys_equals_a_plain_join(spark):
    """A key that is frequent on both sides, or on one, keeps all its pairs."""
    left = spark.createDataFrame([(n % 3 if n < 40 else 7, n, None) for n in range(60)], "k int, a int, x string")
    right = spark.createDataFrame([(0 if n < 25 else n % 9, n) for n in range(50)] + [(0, 1)], "k int, b int")
    want = sorted(left.join(right, ["k"]).select("k", "a", "b").collect())
    for hot_rows in (1, 4, 1000, None):
        assert sorted(pairs.join_groups(left, right, ["k"], hot_rows).select("k", "a", "b").collect()) == want
    train = left.select(F.col("a").cast("long").alias("user_id"), F.col("k").cast("long").alias("video_id"), F.lit(3.0).alias("rating"))
    few, plain = (neighborhood.user_neighbors(train, train, hot_rows=n) for n in (3, None))
    assert sorted(map(str, few.collect())) == sorted(map(str, plain.collect())) and plain.count() > 100
