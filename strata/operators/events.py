"""Reports over cleaned web events: activity per day and hour, pages, versions, referrers.

Every report is a hash aggregate on a small group key with map-side partial
aggregation; distinct counts are exact unless the function name says ``approx``.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import utc_date, utc_hour


def timed(events: DataFrame) -> DataFrame:
    """Events with a parsed event time."""
    return events.filter(F.col("event_timestamp").isNotNull())


def daily_active_users(silver_events: DataFrame) -> DataFrame:
    """Per UTC event date: distinct users, events and distinct sessions."""
    return (timed(silver_events).withColumn("event_date", utc_date(F.col("event_timestamp")))
            .groupBy("event_date")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("session_id").alias("sessions")))


def approx_daily_active_users(silver_events: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per UTC event date: an estimate of distinct users and the exact event count.

    One theta sketch per day, merged map-side, so no user id is shuffled. A sketch holds up
    to ``2 ** log_entries`` users and counts exactly until then; beyond, its standard error
    is below one percent.
    """
    return (timed(silver_events).groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries)).cast("long").alias("approx_users"),
                 F.count(F.lit(1)).alias("events")))


def hourly_traffic(silver_events: DataFrame) -> DataFrame:
    """Per UTC hour of day and event type: events and distinct users."""
    return (timed(silver_events).withColumn("hour_of_day", utc_hour(F.col("event_timestamp")))
            .groupBy("hour_of_day", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def events_by_app_version(silver_events: DataFrame) -> DataFrame:
    """Per UTC date and app version (NULL before the field existed): events, distinct
    users, and events whose context carries a locale."""
    return (timed(silver_events).withColumn("event_date", utc_date(F.col("event_timestamp")))
            .groupBy("event_date", "app_version")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("context.locale").isNotNull()).alias("locale_known")))


def purchases_by_referrer(silver_events: DataFrame) -> DataFrame:
    """Purchase events and distinct buyers per referrer and locale of the nested context."""
    return (silver_events.filter(F.col("event_type") == F.lit("purchase"))
            .select(F.col("context.referrer").alias("referrer"), F.col("context.locale").alias("locale"), "user_id")
            .groupBy("referrer", "locale")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers")))


def product_views(silver_events: DataFrame) -> DataFrame:
    return silver_events.filter((F.col("event_type") == F.lit("product_view")) & F.col("page_url").isNotNull())


def top_product_pages(silver_events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC date, the ``k`` most viewed product pages (ties by URL, byte order):
    views and distinct viewers. Ranking runs over the per-day page counts only."""
    per_page = (timed(product_views(silver_events))
                .withColumn("event_date", utc_date(F.col("event_timestamp")))
                .groupBy("event_date", "page_url")
                .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")))
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("page_url").asc())
    return (per_page.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("event_date", F.col("rank").cast("int").alias("rank"), "page_url", "views", "viewers"))


def heavy_pages(silver_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Product pages drawing at least ``share`` of all product views, with their view
    counts. Counts are exact (partial aggregation keeps the shuffle to one row per page
    per task); the total is a scalar subquery, not a join."""
    views = product_views(silver_events)
    per_page = views.groupBy("page_url").agg(F.count(F.lit(1)).alias("approx_views"))
    total = views.select(F.count(F.lit(1))).scalar()
    return per_page.filter(F.col("approx_views") >= total * F.lit(share))


def top_users_by_events(silver_events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most events (ties by user id): events, distinct sessions and
    share of all events. The top-k is a bounded per-task heap, not a global sort."""
    per_user = silver_events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"),
                                                    F.count_distinct("session_id").alias("sessions"))
    total = silver_events.select(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "events", "sessions",
                      (F.col("events") / total).alias("share"))


def approx_amount_quantiles(silver_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per order day over completed orders: exact count and approximate median and 95th
    percentile of the amount (Greenwald-Khanna summaries merged across tasks)."""
    rows = silver_orders.filter((F.col("status") == F.lit("COMPLETED")) & F.col("order_date").isNotNull())
    q = rows.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"),
                                       F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("q"))
    return q.select("order_date", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
