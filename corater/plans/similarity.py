"""Similar-video queries over a warehouse folder of the service's tables.

Each function takes ``(spark, root)``, reads the tables it needs from ``root``
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.operators import components, cosine, minhash, pairs, ratings
from corater.plans import sql_common
from corater.sources.tables import read_table


# Seed of the independently seeded MinHash family used by the seeded queries.
SEEDED_FAMILY_SEED = 7


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_ratings")


def _training_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid log rows whose key is not held out (for LSH on the training set)."""
    log = ratings.valid_ratings(_log(spark, root))
    heldout = read_table(spark, root, "heldout_ratings")
    return log.join(heldout.select("user_id", "video_id"), ["user_id", "video_id"], "left_anti")


def video_rater_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each video's ascending set of distinct raters and its size."""
    return ratings.rater_sets(_log(spark, root).select("video_id", "user_id"))


def minhash_signatures(spark: SparkSession, root: str) -> DataFrame:
    """20-value MinHash signature of each video's rater set (small correlated family)."""
    return minhash.minhash_signatures(_log(spark, root), family="small")


def lsh_band_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ten two-value bands per video, numbered by position."""
    return minhash.band_keys(minhash.minhash_signatures(_log(spark, root)), bands=10)


def lsh_bucket_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy of every LSH bucket that holds two or more videos."""
    return minhash.lsh_bucket_sizes(lsh_band_keys(spark, root))


def lsh_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct video pairs sharing a bucket, with the number of matching bands."""
    sigs = minhash.minhash_signatures(_log(spark, root))
    return minhash.lsh_candidate_pairs(minhash.lsh_bands(sigs, 10))


def jaccard_candidate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exact Jaccard of every LSH candidate pair, unthresholded."""
    log = _log(spark, root)
    interactions = pairs.distinct_interactions(log)
    sigs = minhash.minhash_signatures(interactions)
    cands = minhash.lsh_candidate_pairs(minhash.lsh_bands(sigs, 10))
    return minhash.jaccard_scores(cands, interactions)


def jaccard_lsh_similar_videos(spark: SparkSession, root: str) -> DataFrame:
    """MinHash LSH pairs with Jaccard >= 0.5 (small correlated family, 10 x 2 bands)."""
    return minhash.jaccard_similar_items(_log(spark, root), threshold=0.5, family="small")


def jaccard_lsh_seeded_similar_videos(spark: SparkSession, root: str) -> DataFrame:
    """MinHash LSH pairs with Jaccard >= 0.5 using independent seeded hashes."""
    return minhash.jaccard_similar_items(_log(spark, root), threshold=0.5, family="seeded", seed=SEEDED_FAMILY_SEED)


def jaccard_similar_videos_exact(spark: SparkSession, root: str) -> DataFrame:
    """Ground truth: every pair with Jaccard >= 0.5."""
    return minhash.jaccard_similar_exact(_log(spark, root), threshold=0.5)


def lsh_recall_vs_exact(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the MinHash job against the exact pairs."""
    return pairs.pair_precision_recall(
        jaccard_lsh_similar_videos(spark, root), jaccard_similar_videos_exact(spark, root)
    )


def lsh_band_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Recall and candidate cost of five band layouts of 20 hash values."""
    return minhash.lsh_band_sweep(_log(spark, root))


def editor_pairs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Curated related-video pairs as distinct unordered pairs."""
    return pairs.editor_pairs_distinct(read_table(spark, root, "editor_pairs"))


def editor_pair_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """MinHash similar pairs judged against the editors' curated pairs."""
    return pairs.pair_precision_recall(
        jaccard_lsh_similar_videos(spark, root), editor_pairs_distinct(spark, root)
    )


def similar_videos_truth_audit(spark: SparkSession, root: str) -> DataFrame:
    """MinHash similar pairs beside the editors' curated pairs: hits, extras and misses."""
    interactions = pairs.distinct_interactions(_log(spark, root))
    return pairs.audit_pairs(jaccard_lsh_similar_videos(spark, root), editor_pairs_distinct(spark, root), interactions)


def related_video_groups(spark: SparkSession, root: str) -> DataFrame:
    """Families of videos joined by chains of links from raters, content or editors."""
    sources = (jaccard_similar_videos_exact, vector_similar_videos_exact, editor_pairs_distinct)
    raters, content, editors = (source(spark, root).select("video_a", "video_b") for source in sources)
    return components.linked_groups(raters.unionByName(content).unionByName(editors))


def lsh_neighbor_edges(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric neighbour lists from MinHash pairs found on the training set."""
    similar = minhash.jaccard_similar_items(_training_log(spark, root), threshold=0.5)
    return pairs.neighbor_edges(similar, symmetric=True)


def video_pair_corating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Common raters of every co-rated video pair, with both rater counts."""
    counts = pairs.co_rating_counts(pairs.distinct_interactions(_log(spark, root)))
    return counts.select("video_a", "video_b", "common", "raters_a", "raters_b")


def top10_similar_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each video's ten most Jaccard-similar co-rated videos."""
    return minhash.top_k_similar(minhash.jaccard_all_corated(_log(spark, root)), 10)


def videos_like_most_rated(spark: SparkSession, root: str) -> DataFrame:
    """The 20 videos closest in raters to the most-rated video."""
    return minhash.most_similar_to_most_rated(_log(spark, root), 20)


# Plain-SQL statements of what the similarity queries return (run by the tests
# in DuckDB over the same tables; see corater.plans.sql_common).

_ALL_RATERS = "SELECT DISTINCT video_id, user_id FROM video_ratings"

VIDEO_RATER_SETS_SQL = """
SELECT video_id, list_sort(list(DISTINCT user_id)) AS raters, count(DISTINCT user_id) AS n_raters
FROM video_ratings GROUP BY video_id"""

MINHASH_SIGNATURES_SQL = f"""
WITH {sql_common.minhash_bands_cte(_ALL_RATERS)}
SELECT video_id, [{", ".join(f"h{p}" for p in range(20))}] AS signature FROM sigs"""

LSH_BAND_KEYS_SQL = f"""
WITH {sql_common.minhash_bands_cte(_ALL_RATERS)}
SELECT video_id, band::INTEGER AS band, value_1, value_2 FROM bands"""

LSH_BUCKET_SIZES_SQL = f"""
WITH {sql_common.minhash_bands_cte(_ALL_RATERS)}
SELECT band::INTEGER AS band, value_1, value_2, count(DISTINCT video_id) AS videos,
       (count(DISTINCT video_id) * (count(DISTINCT video_id) - 1) / 2)::BIGINT AS pairs
FROM bands GROUP BY 1, 2, 3 HAVING count(DISTINCT video_id) >= 2"""

LSH_CANDIDATE_PAIRS_SQL = f"""
WITH {sql_common.minhash_bands_cte(_ALL_RATERS)}
SELECT video_a, video_b, bands::INTEGER AS bands FROM candidates"""

JACCARD_CANDIDATE_SCORES_SQL = f"""
WITH {sql_common.minhash_bands_cte(_ALL_RATERS)}
SELECT video_a, video_b, common, n_a + n_b - common AS union_size,
       common / (n_a + n_b - common) AS similarity
FROM lsh_scored"""

JACCARD_LSH_SIMILAR_VIDEOS_SQL = f"""
WITH {sql_common.minhash_bands_cte(_ALL_RATERS)}
SELECT video_a, video_b, similarity FROM lsh_pairs"""

JACCARD_SIMILAR_VIDEOS_EXACT_SQL = f"""
WITH {sql_common.CORATED_CTE}
SELECT video_a, video_b, jaccard AS similarity FROM scored WHERE jaccard >= 0.5"""

LSH_RECALL_VS_EXACT_SQL = f"""
WITH {sql_common.CORATED_CTE}, {sql_common.minhash_bands_cte(_ALL_RATERS)},
truth AS (SELECT video_a, video_b FROM scored WHERE jaccard >= 0.5),
c AS (
  SELECT (SELECT count(*) FROM lsh_pairs) AS found, (SELECT count(*) FROM truth) AS truth,
         (SELECT count(*) FROM lsh_pairs JOIN truth USING (video_a, video_b)) AS tp
)
SELECT found, truth, tp, CASE WHEN found > 0 THEN tp / found END AS precision,
       CASE WHEN truth > 0 THEN tp / truth END AS recall
FROM c"""

EDITOR_PAIRS_DISTINCT_SQL = """
SELECT least(video_a, video_b) AS video_a, greatest(video_a, video_b) AS video_b, count(*) AS listings
FROM editor_pairs WHERE video_a <> video_b GROUP BY 1, 2"""

EDITOR_PAIR_PRECISION_RECALL_SQL = f"""
WITH {sql_common.minhash_bands_cte(_ALL_RATERS)},
truth AS ({EDITOR_PAIRS_DISTINCT_SQL}),
c AS (
  SELECT (SELECT count(*) FROM lsh_pairs) AS found, (SELECT count(*) FROM truth) AS truth,
         (SELECT count(*) FROM lsh_pairs JOIN truth USING (video_a, video_b)) AS tp
)
SELECT found, truth, tp, CASE WHEN found > 0 THEN tp / found END AS precision,
       CASE WHEN truth > 0 THEN tp / truth END AS recall
FROM c"""

SIMILAR_VIDEOS_TRUTH_AUDIT_SQL = f"""
WITH {sql_common.CORATED_CTE}, {sql_common.minhash_bands_cte(_ALL_RATERS)},
truth AS (
  SELECT DISTINCT least(video_a, video_b) AS video_a, greatest(video_a, video_b) AS video_b
  FROM editor_pairs WHERE video_a <> video_b
),
judged AS (
  SELECT video_a, video_b,
         CASE WHEN t.video_a IS NULL THEN 'false_positive' WHEN f.video_a IS NULL THEN 'false_negative'
              ELSE 'true_positive' END AS outcome
  FROM lsh_pairs f FULL JOIN truth t USING (video_a, video_b)
)
SELECT video_a, video_b, coalesce(s.jaccard, 0.0) AS similarity, outcome
FROM judged LEFT JOIN scored s USING (video_a, video_b)"""

LSH_NEIGHBOR_EDGES_SQL = f"""
WITH {sql_common.minhash_bands_cte('''SELECT DISTINCT v.video_id, v.user_id FROM video_ratings v
  WHERE v.rating IS NOT NULL AND NOT isnan(v.rating)
    AND NOT EXISTS (SELECT 1 FROM heldout_ratings h
                    WHERE h.user_id = v.user_id AND h.video_id = v.video_id)''')}
SELECT video_a AS video_id, video_b AS neighbor_id, similarity FROM lsh_pairs
UNION ALL SELECT video_b, video_a, similarity FROM lsh_pairs"""

VIDEO_PAIR_CORATING_COUNTS_SQL = f"""
WITH {sql_common.CORATED_CTE}
SELECT video_a, video_b, common, raters_a, raters_b FROM scored"""

TOP10_SIMILAR_VIDEOS_SQL = f"""
WITH {sql_common.CORATED_CTE},
both_ways AS (
  SELECT video_a AS video_id, video_b AS neighbor_id, jaccard AS similarity FROM scored
  UNION ALL SELECT video_b, video_a, jaccard FROM scored
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY similarity DESC, neighbor_id) AS rank
  FROM both_ways
)
SELECT video_id, neighbor_id, similarity, rank::INTEGER AS rank FROM ranked WHERE rank <= 10"""

VIDEOS_LIKE_MOST_RATED_SQL = f"""
WITH {sql_common.CORATED_CTE},
q AS (SELECT video_id FROM sizes ORDER BY n DESC, video_id LIMIT 1),
both_ways AS (
  SELECT video_a AS video_id, video_b AS neighbor_id, jaccard AS similarity FROM scored
  UNION ALL SELECT video_b, video_a, jaccard FROM scored
),
ranked AS (
  SELECT b.*, row_number() OVER (ORDER BY similarity DESC, neighbor_id) AS rank
  FROM both_ways b JOIN q USING (video_id)
)
SELECT video_id, neighbor_id, similarity, rank::INTEGER AS rank FROM ranked WHERE rank <= 20"""

LSH_BAND_SWEEP_SQL = f"""
WITH {sql_common.CORATED_CTE}, {sql_common.minhash_bands_cte(_ALL_RATERS)},
truth AS (SELECT video_a, video_b FROM scored WHERE jaccard >= 0.5),
settings AS (SELECT * FROM (VALUES (20, 1), (10, 2), (5, 4), (4, 5), (2, 10)) s(bands, rows_per_band)),
sig_arrays AS (SELECT video_id, [{", ".join(f"h{p}" for p in range(20))}] AS sig FROM sigs),
keyed AS (
  SELECT s.bands, s.rows_per_band, g.video_id, j.band,
         g.sig[j.band * s.rows_per_band + 1 : (j.band + 1) * s.rows_per_band] AS key
  FROM settings s CROSS JOIN sig_arrays g CROSS JOIN range(0, 20) j(band)
  WHERE j.band < s.bands
),
cands AS (
  SELECT DISTINCT a.bands, a.rows_per_band, a.video_id AS video_a, b.video_id AS video_b
  FROM keyed a JOIN keyed b
    ON a.bands = b.bands AND a.band = b.band AND a.key = b.key AND a.video_id < b.video_id
)
SELECT s.bands::INTEGER AS bands, s.rows_per_band::INTEGER AS rows_per_band,
       (SELECT count(*) FROM cands c WHERE c.bands = s.bands) AS candidates,
       (SELECT count(*) FROM cands c JOIN truth t USING (video_a, video_b) WHERE c.bands = s.bands) AS found,
       (SELECT count(*) FROM truth) AS truth,
       CASE WHEN (SELECT count(*) FROM truth) > 0 THEN
         (SELECT count(*) FROM cands c JOIN truth t USING (video_a, video_b) WHERE c.bands = s.bands)
         / (SELECT count(*) FROM truth) END AS recall
FROM settings s"""


def video_vectors_validated(spark: SparkSession, root: str) -> DataFrame:
    """Status and norm of every content embedding."""
    vectors = read_table(spark, root, "video_vectors")
    return cosine.validate_vectors(vectors).select("video_id", "status", "norm")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watch_events")


def hyperplane_signatures(spark: SparkSession, root: str) -> DataFrame:
    """50-bit random-hyperplane signature of each video's 0/1 rater vector."""
    return cosine.binary_hyperplane_signatures(pairs.distinct_interactions(_log(spark, root)))


def cosine_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs from 9 sorted bit permutations, 200 neighbours each."""
    sigs = cosine.binary_hyperplane_signatures(pairs.distinct_interactions(_log(spark, root)))
    return cosine.cosine_candidate_pairs(sigs)


def cosine_lsh_similar_videos(spark: SparkSession, root: str) -> DataFrame:
    """Cosine LSH pairs of 0/1 rater vectors with cosine >= 0.5."""
    return cosine.cosine_similar_items(_log(spark, root), threshold=0.5)


def cosine_similar_videos_exact(spark: SparkSession, root: str) -> DataFrame:
    """Ground truth: every pair of 0/1 rater vectors with cosine >= 0.5."""
    return cosine.cosine_similar_exact(_log(spark, root), threshold=0.5)


def cosine_lsh_recall_vs_exact(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of cosine LSH against the exact pairs."""
    return pairs.pair_precision_recall(
        cosine_lsh_similar_videos(spark, root), cosine_similar_videos_exact(spark, root)
    )


def cosine_lsh_similar_videos_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Cosine LSH pairs of 0/1 viewer vectors built from playback events."""
    return cosine.cosine_similar_items(_events(spark, root), threshold=0.5)


def vector_lsh_similar_videos(spark: SparkSession, root: str) -> DataFrame:
    """Cosine LSH pairs of usable content embeddings with cosine >= 0.5."""
    return cosine.vector_similar_items(read_table(spark, root, "video_vectors"), threshold=0.5)


def vector_similar_videos_exact(spark: SparkSession, root: str) -> DataFrame:
    """Ground truth: every pair of usable embeddings with cosine >= 0.5."""
    return cosine.vector_similar_exact(read_table(spark, root, "video_vectors"), threshold=0.5)


COSINE_SIMILAR_VIDEOS_EXACT_SQL = f"""
WITH {sql_common.CORATED_CTE}
SELECT video_a, video_b, cosine AS similarity FROM scored WHERE cosine >= 0.5"""

VECTOR_SIMILAR_VIDEOS_EXACT_SQL = f"""
WITH {sql_common.USABLE_VECTORS_CTE},
scored AS (
  SELECT a.video_id AS video_a, b.video_id AS video_b,
         list_sum(list_transform(list_zip(a.embedding, b.embedding), lambda p: p[1]::DOUBLE * p[2]::DOUBLE))
           / (a.norm * b.norm) AS similarity
  FROM usable a JOIN usable b ON a.video_id < b.video_id
)
SELECT video_a, video_b, similarity FROM scored WHERE similarity >= 0.5"""

VIDEO_VECTORS_VALIDATED_SQL = """
SELECT video_id,
       CASE WHEN embedding IS NULL THEN 'null'
            WHEN len(embedding) <> 64 THEN 'wrong_length'
            WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
            WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
            ELSE 'ok' END AS status,
       CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
             AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
             AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
            THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
FROM video_vectors"""
