"""Declared schemas of the service's tables and a reader that applies them.

Reading with a declared schema (rather than inferring it) keeps the column types
fixed across deliveries, and lets the Parquet scan prune columns and push
filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_at", T.TimestampType()),
        T.StructField("birth_year", T.IntegerType()),
    ]
)

VIDEOS = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("language", T.StringType()),
    ]
)

VIDEO_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

HELDOUT_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

WATCH_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("watch_ms", T.LongType()),
        T.StructField("device", T.StringType()),
    ]
)

RATING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

EDITOR_PAIRS = T.StructType(
    [
        T.StructField("video_a", T.LongType()),
        T.StructField("video_b", T.LongType()),
        T.StructField("editor", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

VIDEO_VECTORS = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "viewers": VIEWERS,
    "videos": VIDEOS,
    "video_ratings": VIDEO_RATINGS,
    "heldout_ratings": HELDOUT_RATINGS,
    "watch_events": WATCH_EVENTS,
    "rating_lines": RATING_LINES,
    "editor_pairs": EDITOR_PAIRS,
    "video_vectors": VIDEO_VECTORS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the service's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
