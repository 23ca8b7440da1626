"""Playback-event operators: deduplication and implicit interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "video_id",
    "event_type",
    "event_time",
    "ingest_time",
    "watch_ms",
    "device",
]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event id: the row with the earliest ingest time.

    ``min_by`` over a struct is a hash aggregation with a map-side partial
    step, so an event id delivered many times costs no shuffle of its copies.
    """
    payload = F.struct(*[F.col(c) for c in EVENT_COLUMNS if c != "event_id"])
    first = events.groupBy("event_id").agg(F.min_by(payload, F.col("ingest_time")).alias("_row"))
    return first.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"])


def watch_interactions(events: DataFrame) -> DataFrame:
    """Per (viewer, video): distinct events, plays and the first event time."""
    return (
        dedup_events(events)
        .groupBy("user_id", "video_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "play").alias("plays"),
            F.min("event_time").alias("first_event_time"),
        )
    )
