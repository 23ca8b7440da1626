"""User- and item-based prediction against a direct Python implementation.

The ratings are made up for the test: random half stars, one viewer who rated
every video and one video that every viewer rated (hot keys).
"""

import math
import random

import pytest

from corater.operators import neighborhood

N_USERS, N_VIDEOS = 18, 12


def _data(seed):
    rng = random.Random(seed)
    train = {}
    for u in range(N_USERS):
        for v in range(N_VIDEOS):
            if u == 0 or v == 0 or rng.random() < 0.35:
                train[(u, v)] = rng.choice([1, 1.5, 2, 3, 3.5, 4, 5])
    targets = rng.sample(sorted(train), 15) + [(N_USERS + 1, 1), (2, N_VIDEOS + 1)]
    for key in targets:
        train.pop(key, None)
    return train, targets


def _round(x):
    return float(f"{x:.9f}") if x is not None else None


def _user_weight(train, a, b):
    common = [v for (u, v) in train if u == a and (b, v) in train]
    if not common:
        return 0.0
    xa = [train[(a, v)] for v in common]
    xb = [train[(b, v)] for v in common]
    ma, mb = sum(xa) / len(xa), sum(xb) / len(xb)
    x = [p - ma for p in xa]
    y = [q - mb for q in xb]
    nx, ny = math.sqrt(sum(p * p for p in x)), math.sqrt(sum(q * q for q in y))
    if nx < 1e-9 or ny < 1e-9:
        return 0.0
    return round(sum(p * q for p, q in zip(x, y)) / (nx * ny), 9)


def _user_cf(train, u, i):
    mine = [r for (uu, _), r in train.items() if uu == u]
    if not mine:
        return None
    mean = sum(mine) / len(mine)
    num = den = 0.0
    for (v, vid), r in train.items():
        if vid != i or v == u:
            continue
        others = [rr for (vv, jj), rr in train.items() if vv == v and jj != i]
        if not others:
            continue
        w = _user_weight(train, u, v)
        num += (r - sum(others) / len(others)) * w
        den += abs(w)
    return mean if den == 0 else mean + num / den


def _item_cf(train, u, i):
    mine = {j: r for (uu, j), r in train.items() if uu == u}
    if not mine:
        return None
    mean = sum(mine.values()) / len(mine)
    vmean = {}
    for (_, j), r in train.items():
        vmean.setdefault(j, []).append(r)
    vmean = {j: sum(rs) / len(rs) for j, rs in vmean.items()}
    weights = []
    for j in mine:
        if j == i:
            continue
        users = [uu for (uu, jj) in train if jj == i and (uu, j) in train]
        if not users:
            w = 0.0
        else:
            x = [train[(uu, i)] - vmean[i] for uu in users]
            y = [train[(uu, j)] - vmean[j] for uu in users]
            nx, ny = math.sqrt(sum(p * p for p in x)), math.sqrt(sum(q * q for q in y))
            w = 0.0 if nx < 1e-9 or ny < 1e-9 else round(sum(p * q for p, q in zip(x, y)) / (nx * ny), 9)
        weights.append((-w, j, w))
    top = sorted(weights)[:3]
    den = sum(abs(w) for _, _, w in top)
    if den == 0:
        return mean
    return sum(mine[j] * w for _, j, w in top) / den


@pytest.mark.parametrize("seed", [1, 2])
def test_cf_matches_direct_computation(spark, seed):
    train, targets = _data(seed)
    train_df = spark.createDataFrame(
        [(u, v, float(r)) for (u, v), r in train.items()], "user_id bigint, video_id bigint, rating double"
    )
    targets_df = spark.createDataFrame(targets, "user_id bigint, video_id bigint")
    user = {(r.user_id, r.video_id): r.prediction for r in neighborhood.user_based_predict(train_df, targets_df).collect()}
    item = {(r.user_id, r.video_id): r.prediction for r in neighborhood.item_based_predict(train_df, targets_df).collect()}
    for u, i in targets:
        expected_user, expected_item = _user_cf(train, u, i), _item_cf(train, u, i)
        assert (user[(u, i)] is None) == (expected_user is None)
        assert (item[(u, i)] is None) == (expected_item is None)
        if expected_user is not None:
            assert user[(u, i)] == pytest.approx(expected_user, abs=1e-6)
            assert item[(u, i)] == pytest.approx(expected_item, abs=1e-6)
