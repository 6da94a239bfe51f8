"""Streaming event counts per UTC hour and type, with a two-hour lateness bound.

Files that landed at one time are one unit of the lateness rule: a row is counted only if
its event time is no earlier than the greatest event time landed before, minus the allowed
lateness. Each micro-batch appends its counts by landing time, each with the greatest event
time that it counts. That time is all the state that the rule needs, since a row dropped as
late never holds a new greatest one. Counts and state are thus one write, and a count that
was written twice, by a batch that was stopped and ran again, is read once.
"""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.calendar import utc_date, utc_hour_start
from strata.operators.cleanse import normalise_events, valid_event
from strata.sources.files import read_table, table_exists
from strata.streaming.landing import BATCH, stream_events_source


def _last_before(times: DataFrame) -> DataFrame:
    """Per ``landed_at`` of ``times`` (landed_at, last_event), the greatest ``last_event`` of
    all earlier ones as ``before``.

    Runs inside each landing day first and then over the days, so that no task gets the
    landing times of the whole history.
    """
    per_time = times.groupBy("landed_at").agg(F.max("last_event").alias("last_event")) \
        .withColumn("day", F.unix_date(utc_date(F.col("landed_at"))))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_time.groupBy("day").agg(F.max("last_event").alias("d")).select("day", F.max("d").over(earlier).alias("days_before"))
    same_day = Window.partitionBy("day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return per_time.withColumn("day_before", F.max("last_event").over(same_day)).join(days, "day") \
        .select("landed_at", F.greatest("days_before", "day_before").alias("before"))


def _in_time(rows: DataFrame, times: DataFrame, lateness_hours: int) -> DataFrame:
    """``rows`` (landed_at, event_timestamp) that aren't too late after what ``times`` landed before."""
    late = F.col("event_timestamp") < F.col("before") - F.expr(f"INTERVAL {lateness_hours} HOURS")
    return rows.join(_last_before(times), "landed_at").where(F.col("before").isNull() | ~late)


def hourly_counts_batch(table_path: str, lateness_hours: int = 2):
    """``foreachBatch`` writer that applies the lateness rule and appends the batch's counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (normalise_events(batch)
                .where(valid_event(F.col("event_id"), F.col("user_id")) & F.col("event_timestamp").isNotNull())
                .select("event_type", "event_timestamp", F.col("_ingestion_timestamp").alias("landed_at"))
                .persist(StorageLevel.MEMORY_AND_DISK))  # the files are parsed once for both uses
        times = rows.groupBy("landed_at").agg(F.max("event_timestamp").alias("last_event"))
        if table_exists(spark, table_path):
            stored = read_table(spark, table_path).where(F.col(BATCH) < batch_id)
            times = times.union(stored.groupBy("landed_at").agg(F.max("last_event").alias("last_event")))
        counts = (_in_time(rows, times, lateness_hours)
                  .groupBy("landed_at", utc_hour_start(F.col("event_timestamp")).alias("window_start"), "event_type")
                  .agg(F.count(F.lit(1)).alias("events"), F.max("event_timestamp").alias("last_event")))
        try:
            counts.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(table_path)
        finally:
            rows.unpersist()
    return write


def stream_hourly_event_counts(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str,
                               raw_path: str = "landing/events", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count arriving events per UTC hour and event type, dropping rows more than two
    hours older than the greatest event time that landed earlier."""
    stream = stream_events_source(spark, landing_root, raw_path, max_files_per_trigger=max_files_per_trigger)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(hourly_counts_batch(table_path)).trigger(availableNow=True).start())


def current_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Events per hour and type that :func:`stream_hourly_event_counts` has stored so far."""
    once = read_table(spark, table_path).dropDuplicates([BATCH, "landed_at", "window_start", "event_type"])
    return once.groupBy("window_start", "event_type").agg(F.sum("events").alias("events"))


def hourly_event_counts_replay(cleaned_events: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """The counts the stream produces, computed in one batch over the landed history
    (``_ingestion_timestamp``, ``event_type``, ``event_timestamp``)."""
    rows = cleaned_events.where("event_timestamp is not null").withColumnRenamed("_ingestion_timestamp", "landed_at")
    times = rows.select("landed_at", F.col("event_timestamp").alias("last_event"))
    return _in_time(rows, times, lateness_hours).groupBy(
        utc_hour_start(F.col("event_timestamp")).alias("window_start"), "event_type").agg(F.count(F.lit(1)).alias("events"))
