"""Hand-computed values on a 30-rating fixture (made-up ratings for the test).

Six ratings are held out. Users 1-7 rate items 2, 9, 10, 11, 30, 40, 50; the
expected predictions were worked out by hand from the model definitions.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corater.operators import minhash, neighborhood, pairs, ratings

TRAIN = {
    1: {2: 5, 9: 3, 10: 4, 11: 4},
    2: {2: 3, 9: 1, 10: 2, 11: 3, 30: 3},
    3: {2: 4, 9: 3, 11: 3, 30: 5, 40: 2},
    4: {2: 3, 9: 3, 10: 1, 30: 4, 40: 5},
    5: {9: 5, 10: 5, 11: 2, 40: 1},
    6: {40: 4},
}
HELDOUT = [(1, 30, 2.0), (2, 50, 4.0), (3, 10, 4.0), (5, 2, 1.0), (6, 9, 2.0), (7, 2, 3.0)]
KEYS = [(u, i) for u, i, _ in HELDOUT]

EXPECTED = {
    ("user", "pearson"): [5.379808, 2.4, 4.393176, 3.051859, 4.0, None],
    ("user", "scaled"): [5.379808, 2.4, 4.716633, 3.203898, 4.0, None],
    ("item", "pearson"): [3.967712, 2.4, 3.887614, 3.831058, -4.0, None],
    ("item", "scaled"): [3.963142, 2.4, 3.684481, 3.979506, -4.0, None],
    ("lsh_symmetric", "pearson"): [3.967712, 2.4, 2.530091, 3.831058, 4.0, None],
    ("lsh_one_way", "scaled"): [3.963142, 2.4, 2.622330, 5.0, -4.0, None],
}


def _log(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(u, i, float(r), t, t, "web") for u, items in TRAIN.items() for i, r in items.items()]
    rows += [(u, i, r, t, t, "web") for u, i, r in HELDOUT]
    return spark.createDataFrame(
        rows, "user_id bigint, video_id bigint, rating double, rated_at timestamp, ingested_at timestamp, source string"
    )


def _heldout(spark):
    return spark.createDataFrame(HELDOUT, "user_id bigint, video_id bigint, rating double")


def _predictions(df):
    got = {(r.user_id, r.video_id): r.prediction for r in df.collect()}
    return [None if got[k] is None else round(got[k], 6) for k in KEYS]


@pytest.mark.parametrize("kind,weight", list(EXPECTED))
def test_golden_predictions(spark, kind, weight):
    log, heldout = _log(spark), _heldout(spark)
    train = ratings.training_ratings_by_key(log, heldout)
    targets = heldout.select("user_id", "video_id")
    if kind == "user":
        preds = neighborhood.user_based_predict(train, targets, weight=weight)
    elif kind == "item":
        preds = neighborhood.item_based_predict(train, targets, weight=weight)
    else:
        train_rows = ratings.valid_ratings(log).join(heldout.select("user_id", "video_id"), ["user_id", "video_id"], "left_anti")
        similar = minhash.jaccard_similar_items(train_rows, family="small")
        edges = pairs.neighbor_edges(similar, symmetric=(kind == "lsh_symmetric"))
        preds = neighborhood.item_based_predict(train, targets, weight=weight, edges=edges)
    assert _predictions(preds) == pytest.approx(EXPECTED[(kind, weight)], abs=1e-6)


def test_golden_user_weights(spark):
    train = ratings.training_ratings_by_key(_log(spark), _heldout(spark))
    needed = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "user_a bigint, user_b bigint")
    pearson = {r.user_b: r.weight for r in neighborhood.user_pair_weights(train, needed, "pearson").collect()}
    scaled = {r.user_b: r.weight for r in neighborhood.user_pair_weights(train, needed, "scaled").collect()}
    assert [pearson[v] for v in (2, 3, 4)] == pytest.approx([0.852803, 0.866025, 0.0], abs=1e-6)
    assert [scaled[v] for v in (2, 3, 4)] == pytest.approx([1.705606, 1.732051, 0.0], abs=1e-6)


def test_golden_jaccard_lsh_and_exact(spark):
    log = _log(spark)
    lsh = {(r.video_a, r.video_b): round(r.similarity, 6) for r in minhash.jaccard_similar_items(log).collect()}
    assert lsh == {
        (2, 9): round(5 / 7, 6),
        (2, 10): round(5 / 6, 6),
        (9, 10): round(5 / 6, 6),
        (2, 11): round(2 / 3, 6),
        (2, 30): round(2 / 3, 6),
        (9, 11): round(2 / 3, 6),
        (9, 30): round(2 / 3, 6),
        (10, 11): 0.8,
        (10, 30): 0.8,
        (11, 30): 0.6,
    }
    exact = {(r.video_a, r.video_b) for r in minhash.jaccard_similar_exact(log).collect()}
    assert exact == set(lsh) | {(9, 40), (10, 40)}
    report = pairs.pair_precision_recall(minhash.jaccard_similar_items(log), minhash.jaccard_similar_exact(log)).first()
    assert (report.found, report.truth, report.tp, report.precision) == (10, 12, 10, 1.0)


def test_duplicate_keys_are_averaged(spark):
    t = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame(
        [(1, 2, 2.0, t, t, "web"), (1, 2, 4.0, t, t, "web"), (1, 3, float("nan"), t, t, "web"), (1, 4, None, None, t, None)],
        "user_id bigint, video_id bigint, rating double, rated_at timestamp, ingested_at timestamp, source string",
    )
    rows = ratings.clean_ratings(log).collect()
    assert [(r.user_id, r.video_id, r.rating, r.n_rows) for r in rows] == [(1, 2, 3.0, 2)]


def test_row_holdout_compares_numbers(spark):
    t = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame(
        [(1, 2, 5.0, t, t, "web"), (1, 3, 4.0, t, t, "web")],
        "user_id bigint, video_id bigint, rating double, rated_at timestamp, ingested_at timestamp, source string",
    )
    heldout = spark.createDataFrame([(1, 2, 5.0), (1, 3, 5.0)], "user_id bigint, video_id bigint, rating double")
    by_row = {(r.user_id, r.video_id) for r in ratings.training_ratings_by_row(log, heldout).collect()}
    by_key = ratings.training_ratings_by_key(log, heldout).count()
    assert by_row == {(1, 3)} and by_key == 0
