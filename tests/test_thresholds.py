"""Similar pairs at several thresholds, pairs exactly at the limit included; and failing table reads."""

import itertools
import math
import random

import pytest
from pyspark.sql import types as T
from corater.operators import pairs


@pytest.fixture(scope="module")
def raters():
    """Sets of users; those of 1 and 2 have a Jaccard similarity of exactly 0.55."""
    sets = {1: range(55), 2: range(100), 3: range(50, 150), 4: range(0, 100, 2), 5: range(10), 6: range(0, 100, 10)}
    return {video: set(users) for video, users in sets.items()}


@pytest.fixture(scope="module")
def interactions(spark, raters):
    return spark.createDataFrame([(u, v, 5.0) for v, users in raters.items() for u in users], "user_id long, video_id long, rating double")


@pytest.fixture(scope="module")
def taste():
    """Videos in families with mostly the same raters, and one viewer who rated every video."""
    rng = random.Random(5)
    family = [rng.sample(range(400), rng.choice([1, 2, 5, 12, 40])) for _ in range(12)]
    return {v: {u for u in family[v % 12] if rng.random() < 0.85} | {1000} for v in range(72)}


@pytest.mark.parametrize("group_rows", [5, 1000])
def test_common_users_do_not_depend_on_how_items_are_dealt(spark, taste, group_rows):
    """Pairs in either order, without common users, and with an unknown item."""
    sets = taste | {100: {5000}}
    rows = spark.createDataFrame([(u, v) for v, users in sets.items() for u in users], "user_id long, video_id long")
    wanted = [(b, a) if a % 2 else (a, b) for a, b in itertools.combinations(sets, 2)]
    given = spark.createDataFrame([*wanted, (1, 999)], "video_a long, video_b long")
    got = sorted(tuple(r) for r in pairs.common_users(given, rows, group_rows=group_rows).collect())
    assert got == sorted((a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a, b in wanted)
