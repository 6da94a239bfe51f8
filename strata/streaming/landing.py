"""Streaming bronze landing and the streaming silver orders upsert."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators import marts
from strata.operators.cleanse import ORDER_COLUMNS, clean_orders
from strata.operators.dedup import latest_per_key
from strata.plans.bronze import EVENT_RECORD_SCHEMA
from strata.sources.files import csv_options, json_records, read_table, text_schema
from strata.sources.workspace import new_work_path

#: Column that tells which micro-batch stored a row.
BATCH = "_batch_id"
#: How much a micro-batch reads by default. Each has a fixed cost, so many small files go into one.
BATCH_BYTES = 1 << 30


def _batch_limit(max_files: int | None) -> dict:
    """Source options that end a micro-batch after ``max_files``, or else after BATCH_BYTES."""
    return {"maxBytesPerTrigger": BATCH_BYTES} if max_files is None else {"maxFilesPerTrigger": max_files}


def _lineage(df: DataFrame, landing_root: str) -> DataFrame:
    base = landing_root.rstrip("/") + "/"
    stripped = base.split(":", 1)[1] if base.startswith("file:") else base
    import re
    rel = F.regexp_extract(F.col("_metadata.file_path"),
                           "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(stripped.lstrip("/")) + "(.*)$", 1)
    return df.withColumns({"_ingestion_timestamp": F.col("_metadata.file_modification_time"),
                           "_source_file": rel, "_layer": F.lit("bronze")})


def stream_events_source(spark: SparkSession, landing_root: str, raw_path: str = "landing/events",
                         schema: StructType = EVENT_RECORD_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of the event JSON files arriving under ``raw_path``, oldest first, with lineage columns.

    The fields of ``schema`` are columns, null in files written before a field existed. Fields
    that it lacks are in the map ``other_fields``, so none is lost when the feed gets a new one.
    """
    folder = landing_root.rstrip("/") + "/" + raw_path.strip("/")
    src = (spark.readStream.format("text").option("wholetext", "true")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
           .options(**_batch_limit(max_files_per_trigger)).load(folder))
    return json_records(_lineage(src, landing_root), schema)


def stream_bronze_events(spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str,
                         raw_path: str = "landing/events") -> StreamingQuery:
    """Land event files into bronze as they arrive, each file exactly once.

    Runs until every available file is processed (``availableNow``); run it again, or
    after a stop, and it resumes from ``checkpoint``.
    """
    stream = stream_events_source(spark, landing_root, raw_path)
    return (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(bronze_path))


def stream_orders_source(spark: SparkSession, landing_root: str, raw_path: str = "landing/orders",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    folder = landing_root.rstrip("/") + "/" + raw_path.strip("/")
    src = (spark.readStream.format("csv").options(**csv_options(True)).schema(text_schema(ORDER_COLUMNS))
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
           .options(**_batch_limit(max_files_per_trigger)).load(folder))
    return _lineage(src, landing_root)


def orders_upsert_batch(table_path: str, daily_path: str | None = None):
    """A ``foreachBatch`` writer that upserts cleaned orders by ``order_id``.

    Each batch only appends its latest version of every order; readers merge them, and the
    version landed last wins. Appending a version again changes nothing, so a batch that was
    stopped at any point can simply run again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_orders(batch.select(*ORDER_COLUMNS, F.col("_ingestion_timestamp").alias("landed_at")))
        latest = latest_per_key(cleaned, ["order_id"], "landed_at")
        latest.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(table_path)
        if daily_path is not None:
            refresh_daily_sales(batch.sparkSession, table_path, daily_path, batch_id)
    return write


def _latest(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions.drop(BATCH), ["order_id"], "landed_at")


def refresh_daily_sales(spark: SparkSession, table_path: str, daily_path: str, batch_id: int) -> None:
    """Recompute the days that a stored batch touched and upsert them into the daily table.

    Touched are the days of all versions, old and new, of the batch's orders. They are
    bounded by the calendar, so they are broadcast to select rows. Of the whole history only ids
    and days are shuffled; whole rows just for those days, and for orders that changed their day,
    since a version elsewhere may be their latest. A day without completed orders left keeps its
    last values.
    """
    versions, day = read_table(spark, table_path), F.col("order_date")
    path = new_work_path(spark, "order_days")
    versions.groupBy("order_id").agg(
        F.bool_or(F.col(BATCH) == batch_id).alias("new"), F.min(day).alias("day"),
        (F.coalesce(F.min(day) != F.max(day), F.lit(False)) | (F.bool_or(day.isNull()) & F.min(day).isNotNull())).alias("moved"),
    ).where("new or moved").write.parquet(path)
    orders = read_table(spark, path)
    seen = orders.where("new").select(F.col("day").alias("order_date")).unionByName(
        versions.join(orders.where("new and moved"), "order_id", "left_semi").select("order_date"))
    days = F.broadcast(seen.where("order_date is not null").distinct())
    elsewhere = versions.join(orders.where("moved"), "order_id", "left_semi").join(days, "order_date", "left_anti")
    rows = versions.join(days, "order_date", "left_semi").unionByName(elsewhere).select(*versions.columns)
    fresh = marts.daily_sales(_latest(rows).join(days, "order_date", "left_semi"))
    fresh.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(daily_path)


def stream_orders_upsert(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str,
                         raw_path: str = "landing/orders", daily_path: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert arriving order files into silver orders by ``order_id`` (latest landed
    wins); with ``daily_path``, also keep daily sales current for the days each batch
    touches."""
    stream = stream_orders_source(spark, landing_root, raw_path, max_files_per_trigger)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(orders_upsert_batch(table_path, daily_path)).trigger(availableNow=True).start())


def current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of every order that :func:`stream_orders_upsert` has stored."""
    return _latest(read_table(spark, table_path))


def current_daily_sales(spark: SparkSession, daily_path: str) -> DataFrame:
    """The latest values of every day that :func:`stream_orders_upsert` has stored."""
    return latest_per_key(read_table(spark, daily_path), ["sales_date"], BATCH).drop(BATCH)
