"""Gold marts over the silver rows of a folder of tables."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import marts
from strata.plans.silver import silver_events, silver_orders


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales per order day, sorted by day."""
    return marts.sort_daily_sales(marts.daily_sales(silver_orders(spark, root)))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime summary per customer over all statuses."""
    return marts.customer_summary(silver_orders(spark, root))


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per cleaned event type, most frequent first."""
    return marts.sort_event_funnel(marts.event_funnel(silver_events(spark, root)))
