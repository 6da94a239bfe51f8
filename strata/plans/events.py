"""Event reports over a folder of tables: activity, sessions, pages and sources."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import events as ev
from strata.operators import feeds, marts, sessions
from strata.operators.quality import distinct_values_report
from strata.plans.silver import silver_events
from strata.sources.catalog import Catalog


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return ev.daily_active_users(silver_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return ev.approx_daily_active_users(silver_events(spark, root))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return ev.hourly_traffic(silver_events(spark, root))


def events_by_app_version(spark: SparkSession, root: str) -> DataFrame:
    return ev.events_by_app_version(silver_events(spark, root))


def purchases_by_referrer(spark: SparkSession, root: str) -> DataFrame:
    return ev.purchases_by_referrer(silver_events(spark, root))


def top_product_pages(spark: SparkSession, root: str) -> DataFrame:
    return ev.top_product_pages(silver_events(spark, root))


def approx_heavy_pages(spark: SparkSession, root: str) -> DataFrame:
    return ev.heavy_pages(silver_events(spark, root))


def top_users_by_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.top_users_by_events(silver_events(spark, root))


def top_event_types(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent cleaned event types (ties by type, NULL last)."""
    order = [F.col("event_count").desc(), F.col("event_type").asc_nulls_last()]
    top = marts.event_funnel(silver_events(spark, root)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "event_type", "event_count", "unique_users")


def session_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_length_stats(silver_events(spark, root))


def product_page_conversion(spark: SparkSession, root: str) -> DataFrame:
    return sessions.product_page_conversion(silver_events(spark, root))


def unanswered_searches(spark: SparkSession, root: str) -> DataFrame:
    """Per search term, how often visitors searched for it and then opened no product."""
    return sessions.unanswered_searches(silver_events(spark, root))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return sessions.cart_abandonment(silver_events(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_funnel(silver_events(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.page_transitions(silver_events(spark, root))


def sessionize_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize_by_gap(silver_events(spark, root))


def redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    return feeds.redelivered_rows(Catalog(spark, root).event_feed())


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """When each field of the landed event records first and last appeared."""
    return feeds.field_presence(Catalog(spark, root).event_feed())


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw values (NULL as one value) of the event feed's user, session and type."""
    return distinct_values_report(Catalog(spark, root).event_feed(), ["user_id", "session_id", "event_type"])


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and landing day that arrived late against their business time."""
    cat = Catalog(spark, root)
    return feeds.late_arrivals(cat.order_feed(), cat.event_feed())


def quarantine_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw event rows silver drops or holds back, with the first reason."""
    from strata.operators.cleanse import quarantine_events as _q
    feed = Catalog(spark, root).event_feed()
    return _q(feed).select("event_id", "user_id", "event_type", "page_url", "event_timestamp", "session_id",
                           "source_file", "landed_at", "reason")


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of site pages over observed page-to-page transitions."""
    from strata.operators.graph import pagerank
    return pagerank(sessions.page_transitions(silver_events(spark, root)))
