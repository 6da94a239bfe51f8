"""Order reports over a folder of tables: sales, products, statuses, cohorts, history."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import events as event_ops
from strata.operators import history, marts, retention
from strata.operators.baskets import bought_together
from strata.operators.feeds import quality_by_file as _quality_by_file
from strata.operators.feeds import trim_collisions as _trim_collisions
from strata.plans.silver import INGESTED_AT, silver_orders
from strata.sources.catalog import Catalog

# Default moments for the time-travel reports: the middle of the feed's history and a
# one-week landing window near its end.
DEFAULT_AS_OF = "2025-06-30T23:59:59Z"
DEFAULT_WINDOW = ("2025-12-01T00:00:00Z", "2025-12-08T00:00:00Z")
DEFAULT_NOW = "2025-12-31T00:00:00Z"


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue, orders and customers per product name."""
    return marts.product_revenue(silver_orders(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the five other products that most of its buyers also bought."""
    return bought_together(silver_orders(spark, root).where("status = 'COMPLETED'"))


def status_mix_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per order day and status: orders, share of the day and revenue."""
    return marts.status_mix_by_day(silver_orders(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per order day: completed orders and approximate median and 95th percentile amount."""
    return event_ops.approx_amount_quantiles(silver_orders(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-order cohorts and how many order again in each later month."""
    return retention.customer_cohorts(silver_orders(spark, root))


def repeat_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month: customers ordering, returning and new."""
    return retention.repeat_customers_by_month(silver_orders(spark, root))


def sales_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose completed revenue departs strongly from the previous four weeks."""
    return retention.sales_anomaly_days(marts.daily_sales(silver_orders(spark, root)))


def latest_sales_days(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The ``k`` most recent days of daily sales, newest first."""
    top = marts.daily_sales(silver_orders(spark, root)).orderBy(F.col("sales_date").desc()).limit(k)
    w = Window.orderBy(F.col("sales_date").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sales_date", "total_orders", "total_revenue")


def top_customers_by_value(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the greatest lifetime value (ties by customer id)."""
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc()]
    top = marts.customer_summary(silver_orders(spark, root)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "lifetime_value", "total_orders")


def trim_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Order ids that differ as raw text but are one key after trimming."""
    return _trim_collisions(Catalog(spark, root).order_feed())


def quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows and defects per landed order file."""
    return _quality_by_file(Catalog(spark, root).order_feed())


def snapshot_as_of(spark: SparkSession, root: str, t=DEFAULT_AS_OF) -> DataFrame:
    """Silver orders as known at ``t``."""
    return history.snapshot_as_of(Catalog(spark, root).order_feed(), INGESTED_AT, t)


def daily_sales_as_of(spark: SparkSession, root: str, t=DEFAULT_AS_OF) -> DataFrame:
    """Daily sales as they would have been built from what had landed by ``t``."""
    return marts.daily_sales(snapshot_as_of(spark, root, t)).drop(marts.GOLD_TS)


def revenue_settling(spark: SparkSession, root: str) -> DataFrame:
    """How much of each day's final revenue was known 1 to 28 days later."""
    return history.revenue_settling(Catalog(spark, root).order_feed(), INGESTED_AT)


def order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose cleaned versions changed in status or amount over time."""
    return history.order_corrections(history.cleaned_versions(Catalog(spark, root).order_feed(), INGESTED_AT),
                                     INGESTED_AT)


def pruned_history(spark: SparkSession, root: str, now=DEFAULT_NOW, retention_hours: int = 168) -> DataFrame:
    """Cleaned order versions kept by the retention rule at ``now``."""
    versions = history.cleaned_versions(Catalog(spark, root).order_feed(), INGESTED_AT)
    return history.prune_history(versions, INGESTED_AT, now, retention_hours)


def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows silver drops or holds back, with the first reason."""
    from strata.operators.cleanse import quarantine_orders as _q
    return _q(Catalog(spark, root).order_feed())


def incremental_daily_sales(spark: SparkSession, root: str, t0=DEFAULT_WINDOW[0], t1=DEFAULT_WINDOW[1],
                            run_ts: str = "2026-01-31T01:00:00Z") -> DataFrame:
    """Daily sales refreshed for the landing window ``[t0, t1)``: silver is upserted with
    the window's orders, only the days those orders touch (their old and new order dates)
    are recomputed, and the results are upserted into the earlier daily sales without
    deleting any day."""
    from strata.operators.cleanse import clean_orders, silver_orders_rows
    from strata.operators.serving import upsert_measures
    from strata.operators.upsert import upsert_by_key
    feed = Catalog(spark, root).order_feed()
    lo, hi = F.lit(t0).cast("timestamp"), F.lit(t1).cast("timestamp")
    before_rows = silver_orders_rows(feed.filter(F.col(INGESTED_AT) < lo), INGESTED_AT)
    window = feed.filter((F.col(INGESTED_AT) >= lo) & (F.col(INGESTED_AT) < hi))
    after_rows = upsert_by_key(before_rows, silver_orders_rows(window, INGESTED_AT), ["order_id"])
    ids = clean_orders(window.select(*before_rows.columns[:6], INGESTED_AT)).select("order_id").distinct()
    touched = (before_rows.join(ids, "order_id", "left_semi").select("order_date")
               .union(after_rows.join(ids, "order_id", "left_semi").select("order_date"))
               .filter(F.col("order_date").isNotNull()).distinct())
    # Touched days are bounded by the calendar, so they are broadcast to pick rows.
    recomputed = marts.daily_sales(after_rows.join(F.broadcast(touched), "order_date", "left_semi"))
    measures = ["total_orders", "total_revenue", "avg_order_value", "max_order_value", "unique_customers"]
    return upsert_measures(marts.daily_sales(before_rows), recomputed, "sales_date", measures, marts.GOLD_TS,
                           F.lit(run_ts).cast("timestamp"))
