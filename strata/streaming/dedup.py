"""Streaming silver events: clean each arriving event and drop repeats of an event id
seen within the previous seven days of landing.

A row is a repeat if another row of its ``event_id`` landed before it by at most the horizon;
of rows of one id that land together one is kept. Each micro-batch stores when it saw its ids,
beside the table, and reads of the earlier batches only what landed within the horizon before
it. Both writes replace what a stopped run of the same batch left, so each batch counts once.
"""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.cleanse import normalise_events, valid_event
from strata.sources.files import read_table, table_exists
from strata.streaming.landing import BATCH, stream_events_source

COLUMNS = ["event_id", "user_id", "event_type", "page_url", "event_timestamp", "session_id", "landed_at"]


def first_arrivals(rows: DataFrame, seen: DataFrame | None = None, horizon_hours: int = 7 * 24) -> DataFrame:
    """The ``rows`` (COLUMNS) that no other row of their id, nor one in ``seen`` (``event_id``,
    ``landed_at``), came before within the horizon."""
    others = [c for c in COLUMNS if c not in ("event_id", "landed_at")]
    sightings = rows.groupBy("event_id", "landed_at").agg(F.max(F.struct(*others)).alias("row"))
    if seen is not None:
        earlier = seen.select("event_id", "landed_at", F.lit(None).cast(sightings.schema["row"].dataType).alias("row"))
        sightings = sightings.unionByName(earlier)
    # A sighting of an earlier batch comes first, so a row that landed at the same time is a repeat.
    in_order = Window.partitionBy("event_id").orderBy("landed_at", F.col("row").isNotNull())
    before = F.lag("landed_at").over(in_order)
    kept = sightings.withColumn("before", before).where(
        F.col("row").isNotNull() & (F.col("before").isNull() | (F.col("landed_at") > F.col("before") + F.expr(f"INTERVAL {horizon_hours} HOURS"))))
    return kept.select("event_id", "landed_at", "row.*").select(*COLUMNS)


def dedup_events_batch(table_path: str, horizon_hours: int = 7 * 24):
    """``foreachBatch`` writer that stores a batch's first arrivals in a table partition of its own."""
    seen_path = table_path.rstrip("/") + "_seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (normalise_events(batch).where(valid_event(F.col("event_id"), F.col("user_id")))
                .withColumnRenamed("_ingestion_timestamp", "landed_at").select(*COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            since = rows.agg(F.min("landed_at") - F.expr(f"INTERVAL {horizon_hours} HOURS")).first()[0]
            seen = None
            if since is not None and table_exists(spark, seen_path):
                seen = read_table(spark, seen_path).where((F.col(BATCH) < batch_id) & (F.col("landed_at") >= F.lit(since)))
            first_arrivals(rows, seen, horizon_hours).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH}={batch_id}")
            last = rows.groupBy("event_id").agg(F.max("landed_at").alias("landed_at"))
            last.write.mode("overwrite").parquet(f"{seen_path}/{BATCH}={batch_id}")
        finally:
            rows.unpersist()
    return write


def stream_dedup_events(spark: SparkSession, landing_root: str, out_path: str, checkpoint: str,
                        raw_path: str = "landing/events", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write first arrivals of arriving events to a Parquet table, exactly once; read it with
    :func:`deduped_events`."""
    src = stream_events_source(spark, landing_root, raw_path, max_files_per_trigger=max_files_per_trigger)
    return (src.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(dedup_events_batch(out_path)).trigger(availableNow=True).start())


def deduped_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The events that :func:`stream_dedup_events` has kept so far."""
    return read_table(spark, table_path).select(*COLUMNS)
