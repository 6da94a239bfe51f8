"""Streaming session windows per user: a session closes after 30 minutes without
events and is emitted once the event-time watermark passes its end."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.cleanse import normalise_events, valid_event
from strata.streaming.landing import stream_events_source


def session_windows_stream(events: DataFrame, gap: str = "30 minutes", lateness: str = "2 hours") -> DataFrame:
    """Per user and session window: start, end (last event plus the gap), events and
    an approximate count of the given session ids inside."""
    cleaned = (normalise_events(events).filter(valid_event(F.col("event_id"), F.col("user_id"))
                                               & F.col("event_timestamp").isNotNull()))
    return (cleaned.withWatermark("event_timestamp", lateness)
            .groupBy(F.session_window("event_timestamp", gap).alias("w"), "user_id")
            .agg(F.count(F.lit(1)).alias("events"), F.max("event_timestamp").alias("last_event"),
                 F.approx_count_distinct("session_id").alias("source_sessions"))
            .select("user_id", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
                    "last_event", "events", "source_sessions"))


def stream_session_windows(spark: SparkSession, landing_root: str, out_path: str, checkpoint: str,
                           raw_path: str = "landing/events", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append closed user sessions of arriving events to a Parquet table."""
    src = stream_events_source(spark, landing_root, raw_path, max_files_per_trigger=max_files_per_trigger)
    return (session_windows_stream(src).writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(out_path))
