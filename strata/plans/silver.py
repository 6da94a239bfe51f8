"""Silver rows derived from the raw feeds.

The raw feeds carry their ingestion time as ``landed_at``; silver keeps the latest
cleaned version of each key by that time. These functions return the rows a silver run
produces (before its null gate), for reports that read silver.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from strata.operators.cleanse import silver_events_rows, silver_orders_rows
from strata.sources.catalog import Catalog

INGESTED_AT = "landed_at"


def silver_orders_from_feed(order_feed: DataFrame, run_ts: Column | None = None) -> DataFrame:
    return silver_orders_rows(order_feed, INGESTED_AT, run_ts)


def silver_events_from_feed(event_feed: DataFrame, run_ts: Column | None = None) -> DataFrame:
    return silver_events_rows(event_feed, INGESTED_AT, run_ts)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, typed orders, one row per ``order_id`` (latest landed version)."""
    return silver_orders_from_feed(Catalog(spark, root).order_feed())


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, typed events, one row per ``event_id`` (latest landed version)."""
    return silver_events_from_feed(Catalog(spark, root).event_feed())
