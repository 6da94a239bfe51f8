"""Diagnostics of the raw feeds: late rows, defects per file, redeliveries, keys that
collide after trimming, and when each field of the event files appeared.

All of them read the raw text columns and aggregate per file, per landing day or per
key, with map-side partial aggregation.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions import parse_iso_date, parse_iso_timestamp, parse_plain_number, trim_spaces, utc_date
from strata.functions.calendar import MICROS_PER_HOUR, date_start_micros


def _late(feed: str, rows: DataFrame, landed: str, delay_micros, late_hours: int) -> DataFrame:
    return (rows.select(F.lit(feed).alias("feed"), utc_date(F.col(landed)).alias("landing_date"),
                        delay_micros.alias("__d"))
            .filter(F.col("__d").isNotNull())
            .groupBy("feed", "landing_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("__d") > F.lit(late_hours * MICROS_PER_HOUR)).alias("late_rows"),
                 F.floor(F.max("__d") / F.lit(MICROS_PER_HOUR)).cast("long").alias("max_delay_hours")))


def late_arrivals(order_feed: DataFrame, event_feed: DataFrame, landed: str = "landed_at",
                  order_late_hours: int = 48, event_late_hours: int = 24) -> DataFrame:
    """Per feed and UTC landing day: rows with a business date or time, rows that landed
    later than the threshold after it, and the largest delay in whole hours."""
    od = parse_iso_date(F.col("order_date"))
    o = _late("orders", order_feed, landed, F.unix_micros(F.col(landed)) - date_start_micros(od), order_late_hours)
    et = parse_iso_timestamp(F.col("event_timestamp"))
    e = _late("events", event_feed, landed, F.unix_micros(F.col(landed)) - F.unix_micros(et), event_late_hours)
    return o.unionByName(e)


def quality_by_file(order_feed: DataFrame, file_col: str = "source_file", landed: str = "landed_at") -> DataFrame:
    """Per landed order file: rows, missing ids, amounts and dates silver would reject,
    and exact copies (rows minus distinct rows)."""
    per_row = order_feed.groupBy(*order_feed.columns).agg(F.count(F.lit(1)).alias("__n"))
    amount = parse_plain_number(F.col("amount"))

    def blank(c: str):
        return F.col(c).isNull() | (trim_spaces(F.col(c)) == F.lit(""))

    bad_amount = amount.isNull() | F.isnan(amount) | (amount <= 0) | (amount >= F.lit(float("inf")))
    n = F.col("__n")
    return per_row.groupBy(file_col).agg(
        F.min(landed).alias("landed_at"),
        F.sum(n).alias("rows"),
        F.sum(F.when(blank("order_id"), n).otherwise(0)).alias("missing_order_id"),
        F.sum(F.when(blank("customer_id"), n).otherwise(0)).alias("missing_customer_id"),
        F.sum(F.when(bad_amount, n).otherwise(0)).alias("bad_amount"),
        F.sum(F.when(parse_iso_date(F.col("order_date")).isNull(), n).otherwise(0)).alias("bad_order_date"),
        (F.sum(n) - F.count(F.lit(1))).alias("exact_copies"),
    ).select(F.col(file_col).alias("source_file"), "landed_at", *[F.col(c).cast("long") for c in
             ["rows", "missing_order_id", "missing_customer_id", "bad_amount", "bad_order_date", "exact_copies"]])


def redelivered_rows(event_feed: DataFrame, file_col: str = "source_file", landed: str = "landed_at") -> DataFrame:
    """Per landed event file: keyed rows, rows whose event id arrived in an earlier file,
    and those that repeat an earlier row exactly (lineage columns aside)."""
    ev = (event_feed.withColumn("event_id", trim_spaces(F.col("event_id")))
          .filter(F.col("event_id").isNotNull() & (F.col("event_id") != F.lit(""))))
    content = [c for c in ev.columns if c not in (file_col, landed)]
    first_id = ev.groupBy("event_id").agg(F.min(landed).alias("__first_id"))
    first_row = ev.groupBy(*content).agg(F.min(landed).alias("__first_row"))
    rows = ev.join(first_id, "event_id").join(first_row, [ev[c].eqNullSafe(first_row[c]) for c in content]) \
        .select(ev[file_col], ev[landed], "__first_id", "__first_row")
    return rows.groupBy(file_col).agg(
        F.min(landed).alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(landed) > F.col("__first_id")).alias("seen_before"),
        F.count_if(F.col(landed) > F.col("__first_row")).alias("exact_repeats"),
    ).withColumnRenamed(file_col, "source_file")


def trim_collisions(order_feed: DataFrame, landed: str = "landed_at") -> DataFrame:
    """Trimmed order ids that come from two or more distinct raw ids: raw variants, rows,
    latest landing time."""
    rows = (order_feed.filter(F.col("order_id").isNotNull())
            .withColumn("__k", trim_spaces(F.col("order_id"))).filter(F.col("__k") != F.lit("")))
    agg = rows.groupBy("__k").agg(F.count_distinct("order_id").alias("raw_variants"),
                                  F.count(F.lit(1)).alias("rows"),
                                  F.max(landed).alias("latest_landed_at"))
    return agg.filter(F.col("raw_variants") >= 2).select(F.col("__k").alias("order_id"), "raw_variants", "rows",
                                                         "latest_landed_at")


def _field_presence(schema: StructType, prefix: str = ""):
    out = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        path = ".".join(f"`{p}`" for p in name.split("."))
        out.append((name, F.col(path).isNotNull()))
        if isinstance(f.dataType, StructType):
            out += _field_presence(f.dataType, prefix=name + ".")
    return out


def field_presence(df: DataFrame, lineage: Sequence[str] = ("source_file", "landed_at"),
                   file_col: str = "source_file", landed: str = "landed_at") -> DataFrame:
    """When each field (nested ones as ``parent.child``) first and last appeared, in how
    many files and how many rows. A field is present in a row when it is not NULL.

    Rows are first counted per file and field in one aggregate, then the per-file counts
    are unpivoted and rolled up per field.
    """
    data_schema = StructType([f for f in df.schema.fields if f.name not in lineage])
    fields = _field_presence(data_schema)
    per_file = df.groupBy(file_col).agg(F.min(landed).alias("__landed"),
                                        *[F.count_if(p).alias(f"__f{i}") for i, (_, p) in enumerate(fields)])
    stacked = per_file.select("__landed", F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"__f{i}").alias("n")) for i, (n, _) in enumerate(fields)
    ])).alias("s")).select("__landed", "s.field", "s.n").filter(F.col("n") > 0)
    return stacked.groupBy("field").agg(F.min("__landed").alias("first_landed"),
                                        F.max("__landed").alias("last_landed"),
                                        F.count(F.lit(1)).alias("files"),
                                        F.sum("n").alias("rows"))
