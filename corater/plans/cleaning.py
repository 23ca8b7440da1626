"""Rating-table queries: the clean table, hold-out splits, means and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corater.operators import events, indexing, ratings
from corater.plans import sql_common
from corater.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_ratings")


def _heldout(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "heldout_ratings")


def training_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings whose key is not held out (neighbourhood training set)."""
    return ratings.training_ratings_by_key(_log(spark, root), _heldout(spark, root))


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One averaged rating per viewer and video, with row count and latest time."""
    return ratings.clean_ratings(_log(spark, root))


def heldout_targets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct evaluation keys with their mean true rating and copy count."""
    return ratings.heldout_targets(_heldout(spark, root))


def training_ratings_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Training set of the neighbourhood models."""
    return training_by_key(spark, root)


def training_ratings_by_row(spark: SparkSession, root: str) -> DataFrame:
    """Training set of the factor model (row-based hold-out)."""
    return ratings.training_ratings_by_row(_log(spark, root), _heldout(spark, root))


def holdout_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Targets still present in the row-based training set with another rating."""
    return ratings.holdout_leaks(_log(spark, root), _heldout(spark, root))


def heldout_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether each target's viewer and video have training ratings."""
    return ratings.heldout_coverage(training_by_key(spark, root), _heldout(spark, root))


def viewer_rating_means(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean of each viewer's training ratings."""
    return ratings.rating_means(training_by_key(spark, root), "user_id")


def video_rating_means(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean of each video's training ratings."""
    return ratings.rating_means(training_by_key(spark, root), "video_id")


def leave_one_out_means(spark: SparkSession, root: str) -> DataFrame:
    """Each training rating with the viewer's mean over their other ratings."""
    return ratings.leave_one_out_means(training_by_key(spark, root))


def viewer_rating_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's clean ratings as one sorted array."""
    clean = ratings.clean_ratings(_log(spark, root)).select("user_id", "video_id", "rating")
    return ratings.rating_profiles(clean, "user_id")


def video_rating_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each video's clean ratings as one sorted array."""
    clean = ratings.clean_ratings(_log(spark, root)).select("user_id", "video_id", "rating")
    return ratings.rating_profiles(clean, "video_id")


def video_dense_index(spark: SparkSession, root: str) -> DataFrame:
    """Rated videos numbered 0..n-1 in id order."""
    return indexing.dense_index(_log(spark, root), "video_id")


def viewer_dense_index(spark: SparkSession, root: str) -> DataFrame:
    """Rating viewers numbered 0..n-1 in id order."""
    return indexing.dense_index(_log(spark, root), "user_id")


def rating_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Row and key counts breaking each rule of the rating log."""
    return ratings.rating_quality_report(
        _log(spark, root), read_table(spark, root, "viewers"), read_table(spark, root, "videos")
    )


def watch_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Playback events with redeliveries and copies removed."""
    return events.dedup_events(read_table(spark, root, "watch_events"))


def watch_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Viewer-video interactions from deduplicated playback events."""
    return events.watch_interactions(read_table(spark, root, "watch_events"))



# Plain-SQL statements of what the cleaning queries return (run by the tests in
# DuckDB over the same tables; see corater.plans.sql_common).

CLEAN_RATINGS_SQL = f"""
WITH {sql_common.CLEAN_CTE}
SELECT * FROM clean"""

HELDOUT_TARGETS_SQL = """
SELECT user_id, video_id, avg(rating) AS rating, count(*) AS copies
FROM heldout_ratings GROUP BY user_id, video_id"""

TRAINING_RATINGS_BY_KEY_SQL = f"""
WITH {sql_common.TRAIN_CTE}
SELECT user_id, video_id, rating FROM train"""

_BY_ROW = """
by_row AS (
  SELECT v.user_id, v.video_id, avg(v.rating) AS rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL AND NOT isnan(v.rating)
    AND NOT EXISTS (SELECT 1 FROM heldout_ratings h
                    WHERE h.user_id = v.user_id AND h.video_id = v.video_id AND h.rating = v.rating)
  GROUP BY v.user_id, v.video_id
)"""

TRAINING_RATINGS_BY_ROW_SQL = f"""
WITH {_BY_ROW}
SELECT * FROM by_row"""

HOLDOUT_LEAKS_SQL = f"""
WITH {_BY_ROW},
t AS (SELECT user_id, video_id, avg(rating) AS rating FROM heldout_ratings GROUP BY 1, 2)
SELECT t.user_id, t.video_id, t.rating AS heldout_rating, b.rating AS training_rating
FROM t JOIN by_row b USING (user_id, video_id)"""

HELDOUT_COVERAGE_SQL = f"""
WITH {sql_common.TRAIN_CTE},
uc AS (SELECT user_id, count(*) AS c FROM train GROUP BY 1),
vc AS (SELECT video_id, count(*) AS c FROM train GROUP BY 1)
SELECT t.user_id, t.video_id, uc.c IS NOT NULL AS user_seen, vc.c IS NOT NULL AS video_seen,
       coalesce(uc.c, 0) AS user_ratings, coalesce(vc.c, 0) AS video_ratings
FROM targets t LEFT JOIN uc USING (user_id) LEFT JOIN vc USING (video_id)"""

VIEWER_RATING_MEANS_SQL = f"""
WITH {sql_common.TRAIN_CTE}
SELECT user_id, n, total, mean FROM ustats"""

VIDEO_RATING_MEANS_SQL = f"""
WITH {sql_common.TRAIN_CTE}
SELECT video_id, n, total, mean FROM vstats"""

LEAVE_ONE_OUT_MEANS_SQL = f"""
WITH {sql_common.TRAIN_CTE}
SELECT t.user_id, t.video_id, t.rating,
       CASE WHEN u.n > 1 THEN (u.total - t.rating) / (u.n - 1) END AS loo_mean
FROM train t JOIN ustats u USING (user_id)"""

VIEWER_RATING_PROFILES_SQL = f"""
WITH {sql_common.CLEAN_CTE}
SELECT user_id, list({{'video_id': video_id, 'rating': rating}} ORDER BY video_id) AS ratings
FROM clean GROUP BY user_id"""

VIDEO_RATING_PROFILES_SQL = f"""
WITH {sql_common.CLEAN_CTE}
SELECT video_id, list({{'user_id': user_id, 'rating': rating}} ORDER BY user_id) AS ratings
FROM clean GROUP BY video_id"""

VIDEO_DENSE_INDEX_SQL = """
SELECT video_id, (row_number() OVER (ORDER BY video_id) - 1) AS idx
FROM (SELECT DISTINCT video_id FROM video_ratings WHERE video_id IS NOT NULL)"""

VIEWER_DENSE_INDEX_SQL = """
SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1) AS idx
FROM (SELECT DISTINCT user_id FROM video_ratings WHERE user_id IS NOT NULL)"""

RATING_QUALITY_REPORT_SQL = """
SELECT 'null_rating' AS rule, count(*) FILTER (WHERE rating IS NULL) AS count FROM video_ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM video_ratings
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE NOT isnan(rating) AND (rating < 1 OR rating > 5))
  FROM video_ratings
UNION ALL SELECT 'exact_copy', (SELECT count(*) FROM video_ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM video_ratings))
UNION ALL SELECT 'repeated_key', count(*) FROM (
  SELECT user_id, video_id FROM video_ratings GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'unknown_user', count(*) FROM video_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM viewers v WHERE v.user_id = r.user_id)
UNION ALL SELECT 'unknown_video', count(*) FROM video_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.video_id = r.video_id)
UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM video_ratings
UNION ALL SELECT 'late', count(*) FILTER (WHERE rated_at IS NOT NULL
  AND ingested_at > rated_at + INTERVAL 24 HOURS) FROM video_ratings"""

WATCH_EVENTS_DEDUP_SQL = """
SELECT event_id, user_id, video_id, event_type, event_time, ingest_time, watch_ms, device
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM watch_events)
WHERE rn = 1"""

WATCH_INTERACTIONS_SQL = f"""
WITH d AS ({WATCH_EVENTS_DEDUP_SQL})
SELECT user_id, video_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'play') AS plays,
       min(event_time) AS first_event_time
FROM d GROUP BY user_id, video_id"""
