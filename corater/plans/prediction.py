"""Rating-prediction queries: neighbourhood models, their weights and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators import evaluation, minhash, neighborhood, pairs, ratings
from corater.plans import sql_common
from corater.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    log = read_table(spark, root, "video_ratings")
    heldout = read_table(spark, root, "heldout_ratings")
    train = ratings.training_ratings_by_key(log, heldout)
    targets = heldout.select("user_id", "video_id").distinct()
    return log, heldout, train, targets


SEEDED_FAMILY_SEED = 7


def lsh_edges_on_training(
    log: DataFrame, heldout: DataFrame, symmetric: bool, family: str = "small", seed: int = SEEDED_FAMILY_SEED
) -> DataFrame:
    """MinHash LSH neighbour edges computed on the training rows only."""
    train_rows = ratings.valid_ratings(log).join(
        heldout.select("user_id", "video_id"), ["user_id", "video_id"], "left_anti"
    )
    similar = minhash.jaccard_similar_items(train_rows, threshold=0.5, family=family, seed=seed)
    return pairs.neighbor_edges(similar, symmetric=symmetric)


def user_cf_predictions(spark: SparkSession, root: str) -> DataFrame:
    """User-based predictions with correlation weights over all neighbours."""
    _, _, train, targets = _inputs(spark, root)
    return neighborhood.user_based_predict(train, targets, weight="pearson")


def user_cf_predictions_scaled(spark: SparkSession, root: str) -> DataFrame:
    """User-based predictions with the unparenthesised (scaled) weight."""
    _, _, train, targets = _inputs(spark, root)
    return neighborhood.user_based_predict(train, targets, weight="scaled")


def user_cf_predictions_clipped(spark: SparkSession, root: str) -> DataFrame:
    """User-based predictions limited to the range of 1 to 5 stars."""
    return neighborhood.limit_predictions(user_cf_predictions(spark, root))


def user_cf_predictions_top20(spark: SparkSession, root: str) -> DataFrame:
    """User-based predictions from each target's 20 highest-weighted neighbours."""
    _, _, train, targets = _inputs(spark, root)
    return neighborhood.user_based_predict(train, targets, k=20, weight="pearson")


def user_mean_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Baseline predictions: the viewer's mean training rating."""
    _, _, train, targets = _inputs(spark, root)
    return neighborhood.user_mean_predict(train, targets)


def item_cf_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Item-based predictions from the top three correlated videos."""
    _, _, train, targets = _inputs(spark, root)
    return neighborhood.item_based_predict(train, targets, k=3, weight="pearson")


def item_cf_lsh_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Item-based predictions with neighbours pruned by symmetric LSH edges."""
    log, heldout, train, targets = _inputs(spark, root)
    edges = lsh_edges_on_training(log, heldout, symmetric=True)
    return neighborhood.item_based_predict(train, targets, k=3, weight="pearson", edges=edges)


def item_cf_lsh_seeded_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Item-based predictions pruned by LSH edges from independently seeded MinHash.

    The same job as :func:`item_cf_lsh_predictions` with the seeded hash family
    in place of the small correlated one, to tell the effect of the hashes from
    the effect of pruning.
    """
    log, heldout, train, targets = _inputs(spark, root)
    edges = lsh_edges_on_training(log, heldout, symmetric=True, family="seeded")
    return neighborhood.item_based_predict(train, targets, k=3, weight="pearson", edges=edges)


def item_cf_lsh_predictions_reference(spark: SparkSession, root: str) -> DataFrame:
    """Item-based LSH predictions with one-way edges and the scaled weight."""
    log, heldout, train, targets = _inputs(spark, root)
    edges = lsh_edges_on_training(log, heldout, symmetric=False)
    return neighborhood.item_based_predict(train, targets, k=3, weight="scaled", edges=edges)


def item_cf_top_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """The three neighbour videos behind each item-based prediction."""
    _, _, train, targets = _inputs(spark, root)
    return neighborhood.item_top_neighbors(train, targets, k=3)


def user_pair_weights(spark: SparkSession, root: str) -> DataFrame:
    """Viewer-pair weights needed by user-based prediction."""
    _, _, train, targets = _inputs(spark, root)
    return neighborhood.neighbor_pair_weights(train, targets)


def video_pair_weights(spark: SparkSession, root: str) -> DataFrame:
    """Video-pair weights needed by item-based prediction."""
    _, _, train, targets = _inputs(spark, root)
    nb = neighborhood.item_neighbors(train, targets)
    needed = nb.select(F.col("video_id").alias("video_a"), F.col("neighbor_id").alias("video_b"))
    return neighborhood.video_pair_weights(train, needed, "pearson")


def video_pair_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Centred correlation of every co-rated video pair over clean ratings."""
    clean = ratings.clean_ratings(read_table(spark, root, "video_ratings")).select(
        "user_id", "video_id", "rating"
    )
    return neighborhood.co_rated_video_weights(clean)


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per-target errors of user-based predictions."""
    heldout = read_table(spark, root, "heldout_ratings")
    return evaluation.prediction_errors(user_cf_predictions(spark, root), heldout)


def user_cf_report(spark: SparkSession, root: str) -> DataFrame:
    """Error buckets and RMSE of user-based predictions."""
    heldout = read_table(spark, root, "heldout_ratings")
    return evaluation.evaluation_report(user_cf_predictions(spark, root), heldout)


def item_cf_report(spark: SparkSession, root: str) -> DataFrame:
    """Error buckets and RMSE of item-based predictions without LSH pruning."""
    heldout = read_table(spark, root, "heldout_ratings")
    return evaluation.evaluation_report(item_cf_predictions(spark, root), heldout)


def item_cf_lsh_report(spark: SparkSession, root: str) -> DataFrame:
    """Error buckets and RMSE of LSH-pruned item-based predictions."""
    heldout = read_table(spark, root, "heldout_ratings")
    return evaluation.evaluation_report(item_cf_lsh_predictions(spark, root), heldout)


def cf_method_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Reports of all exact predictors side by side on the same targets."""
    heldout = read_table(spark, root, "heldout_ratings")
    methods = {
        "user_mean": user_mean_predictions(spark, root),
        "user_cf": user_cf_predictions(spark, root),
        "user_cf_scaled": user_cf_predictions_scaled(spark, root),
        "item_cf": item_cf_predictions(spark, root),
        "item_cf_lsh": item_cf_lsh_predictions(spark, root),
        "item_cf_lsh_reference": item_cf_lsh_predictions_reference(spark, root),
    }
    return evaluation.method_comparison(methods, heldout)


# Plain-SQL statements of what the prediction queries return (run by the tests
# in DuckDB over the same tables; see corater.plans.sql_common).


def _user_cf_sql(weight: str, k: int | None) -> str:
    if weight == "pearson":
        raw = "(n * sab - sa * sb) / sqrt((n * saa - sa * sa) * (n * sbb - sb * sb))"
    else:
        raw = "((n * sab - sa * sb) / n) * sqrt((n * saa - sa * sa) / (n * sbb - sb * sb))"
    limit = "" if k is None else f"WHERE rk <= {k}"
    return f"""
WITH {sql_common.TRAIN_CTE},
nb AS (
  SELECT t.user_id, t.video_id, r.user_id AS v, r.rating AS r
  FROM targets t JOIN train r ON r.video_id = t.video_id AND r.user_id <> t.user_id
),
needed AS (SELECT DISTINCT user_id AS a, v AS b FROM nb),
co AS (
  SELECT p.a, p.b, x.rating AS ra, y.rating AS rb
  FROM needed p JOIN train x ON x.user_id = p.a
  JOIN train y ON y.user_id = p.b AND y.video_id = x.video_id
),
s AS (
  SELECT a, b, count(*) AS n, sum(ra) AS sa, sum(rb) AS sb, sum(ra * rb) AS sab,
         sum(ra * ra) AS saa, sum(rb * rb) AS sbb
  FROM co GROUP BY a, b
),
w AS (
  SELECT a, b, n,
         CASE WHEN n * saa - sa * sa <= 1e-10 * abs(n * saa)
                OR n * sbb - sb * sb <= 1e-10 * abs(n * sbb) THEN 0.0
              ELSE round({raw}, 9) END AS w
  FROM s
),
weighted AS (
  SELECT nb.user_id, nb.video_id, nb.v,
         CASE WHEN vs.n > 1 THEN nb.r - (vs.total - nb.r) / (vs.n - 1) END AS dev,
         CASE WHEN vs.n > 1 THEN coalesce(w.w, 0.0) ELSE 0.0 END AS w
  FROM nb JOIN ustats vs ON vs.user_id = nb.v
  LEFT JOIN w ON w.a = nb.user_id AND w.b = nb.v
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, video_id ORDER BY w DESC, v ASC) AS rk
  FROM weighted
),
agg AS (
  SELECT user_id, video_id, sum(coalesce(dev * w, 0.0)) AS num, sum(abs(w)) AS den
  FROM ranked {limit} GROUP BY user_id, video_id
),
preds AS (
  SELECT t.user_id, t.video_id,
         CASE WHEN u.mean IS NULL THEN NULL
              WHEN agg.den IS NULL OR agg.den = 0 THEN u.mean
              ELSE u.mean + agg.num / agg.den END AS prediction
  FROM targets t LEFT JOIN ustats u USING (user_id) LEFT JOIN agg USING (user_id, video_id)
)"""


def _item_cf_sql(weight: str, edges: str | None, coefficients=None) -> str:
    if weight == "pearson":
        raw = "sab / sqrt(saa * sbb)"
    else:
        raw = "sab / sqrt(sbb) * sqrt(saa)"
    if edges is None:
        nb = """
nb AS (
  SELECT t.user_id, t.video_id, r.video_id AS j, r.rating AS r
  FROM targets t JOIN train r ON r.user_id = t.user_id AND r.video_id <> t.video_id
)"""
        lsh = ""
    else:
        if edges == "symmetric":
            edge_rows = """SELECT video_a AS src, video_b AS dst FROM lsh_pairs
  UNION ALL SELECT video_b, video_a FROM lsh_pairs"""
        else:
            edge_rows = """SELECT CASE WHEN video_a::VARCHAR < video_b::VARCHAR THEN video_a ELSE video_b END AS src,
         CASE WHEN video_a::VARCHAR < video_b::VARCHAR THEN video_b ELSE video_a END AS dst
  FROM lsh_pairs"""
        source = """SELECT DISTINCT v.video_id, v.user_id FROM video_ratings v
  WHERE v.rating IS NOT NULL AND NOT isnan(v.rating)
    AND NOT EXISTS (SELECT 1 FROM heldout_ratings h
                    WHERE h.user_id = v.user_id AND h.video_id = v.video_id)"""
        lsh = "," + sql_common.minhash_bands_cte(source, coefficients)
        nb = f"""
edges AS ({edge_rows}),
nb AS (
  SELECT t.user_id, t.video_id, r.video_id AS j, r.rating AS r
  FROM targets t JOIN train r ON r.user_id = t.user_id AND r.video_id <> t.video_id
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = t.video_id)
     OR EXISTS (SELECT 1 FROM edges e WHERE e.src = t.video_id AND e.dst = r.video_id)
)"""
    return f"""
WITH {sql_common.TRAIN_CTE}{lsh},
{nb},
needed AS (SELECT DISTINCT video_id AS a, j AS b FROM nb),
dev AS (
  SELECT t.user_id, t.video_id, t.rating - v.mean AS d
  FROM train t JOIN vstats v USING (video_id)
),
co AS (
  SELECT p.a, p.b, x.d AS da, y.d AS db
  FROM needed p JOIN dev x ON x.video_id = p.a
  JOIN dev y ON y.video_id = p.b AND y.user_id = x.user_id
),
s AS (
  SELECT a, b, count(*) AS n, sum(da * db) AS sab, sum(da * da) AS saa, sum(db * db) AS sbb
  FROM co GROUP BY a, b
),
w AS (
  SELECT a, b, n,
         CASE WHEN saa <= 1e-12 OR sbb <= 1e-12 THEN 0.0 ELSE round({raw}, 9) END AS w
  FROM s
),
ranked AS (
  SELECT nb.*, coalesce(w.w, 0.0) AS w,
         row_number() OVER (PARTITION BY nb.user_id, nb.video_id
                            ORDER BY coalesce(w.w, 0.0) DESC, nb.j ASC) AS rk
  FROM nb LEFT JOIN w ON w.a = nb.video_id AND w.b = nb.j
),
agg AS (
  SELECT user_id, video_id, sum(r * w) AS num, sum(abs(w)) AS den
  FROM ranked WHERE rk <= 3 GROUP BY user_id, video_id
),
preds AS (
  SELECT t.user_id, t.video_id,
         CASE WHEN u.mean IS NULL THEN NULL
              WHEN agg.den IS NULL OR agg.den = 0 THEN u.mean
              ELSE agg.num / agg.den END AS prediction
  FROM targets t LEFT JOIN ustats u USING (user_id) LEFT JOIN agg USING (user_id, video_id)
)"""


_PREDS = "\nSELECT user_id, video_id, prediction FROM preds"

USER_MEAN_PREDICTIONS_SQL = f"""
WITH {sql_common.TRAIN_CTE}
SELECT t.user_id, t.video_id, u.mean AS prediction
FROM targets t LEFT JOIN ustats u USING (user_id)"""

USER_CF_PREDICTIONS_SQL = _user_cf_sql("pearson", None) + _PREDS
USER_CF_PREDICTIONS_CLIPPED_SQL = (
    _user_cf_sql("pearson", None)
    + """
SELECT user_id, video_id, CASE WHEN prediction < 1 THEN 1 WHEN prediction > 5 THEN 5 ELSE prediction END AS prediction
FROM preds"""
)
USER_CF_PREDICTIONS_SCALED_SQL = _user_cf_sql("scaled", None) + _PREDS
USER_CF_PREDICTIONS_TOP20_SQL = _user_cf_sql("pearson", 20) + _PREDS
USER_CF_REPORT_SQL = _user_cf_sql("pearson", None) + sql_common.REPORT_SELECT
PREDICTION_ERRORS_SQL = (
    _user_cf_sql("pearson", None)
    + """
SELECT p.user_id, p.video_id, t.rating, p.prediction, abs(p.prediction - t.rating) AS abs_error
FROM preds p JOIN truth t USING (user_id, video_id)
WHERE p.prediction IS NOT NULL AND NOT isnan(p.prediction)"""
)
USER_PAIR_WEIGHTS_SQL = (
    _user_cf_sql("pearson", None)
    + """
SELECT p.a AS user_a, p.b AS user_b, coalesce(w.n, 0) AS n, coalesce(w.w, 0.0) AS weight
FROM needed p LEFT JOIN w USING (a, b)"""
)
ITEM_CF_PREDICTIONS_SQL = _item_cf_sql("pearson", None) + _PREDS
ITEM_CF_REPORT_SQL = _item_cf_sql("pearson", None) + sql_common.REPORT_SELECT
ITEM_CF_LSH_PREDICTIONS_SQL = _item_cf_sql("pearson", "symmetric") + _PREDS
ITEM_CF_LSH_REPORT_SQL = _item_cf_sql("pearson", "symmetric") + sql_common.REPORT_SELECT
ITEM_CF_LSH_PREDICTIONS_REFERENCE_SQL = _item_cf_sql("scaled", "one_way") + _PREDS
ITEM_CF_LSH_SEEDED_PREDICTIONS_SQL = (
    _item_cf_sql("pearson", "symmetric", minhash.minhash_coefficients("seeded", 20, SEEDED_FAMILY_SEED)) + _PREDS
)
ITEM_CF_TOP_NEIGHBORS_SQL = (
    _item_cf_sql("pearson", None)
    + """
SELECT user_id, video_id, j AS neighbor_id, w AS weight, rk::INTEGER AS rank, r AS rating
FROM ranked WHERE rk <= 3"""
)
VIDEO_PAIR_WEIGHTS_SQL = (
    _item_cf_sql("pearson", None)
    + """
SELECT p.a AS video_a, p.b AS video_b, coalesce(w.n, 0) AS n, coalesce(w.w, 0.0) AS weight
FROM needed p LEFT JOIN w USING (a, b)"""
)
VIDEO_PAIR_CORRELATIONS_SQL = f"""
WITH {sql_common.CLEAN_CTE},
vm AS (SELECT video_id, avg(rating) AS mean FROM clean GROUP BY video_id),
dev AS (SELECT c.user_id, c.video_id, c.rating - vm.mean AS d FROM clean c JOIN vm USING (video_id)),
s AS (
  SELECT x.video_id AS video_a, y.video_id AS video_b, count(*) AS n,
         sum(x.d * y.d) AS sab, sum(x.d * x.d) AS saa, sum(y.d * y.d) AS sbb
  FROM dev x JOIN dev y ON x.user_id = y.user_id AND x.video_id < y.video_id
  GROUP BY 1, 2
)
SELECT video_a, video_b, n,
       CASE WHEN saa <= 1e-12 OR sbb <= 1e-12 THEN 0.0 ELSE round(sab / sqrt(saa * sbb), 9) END AS weight
FROM s"""
