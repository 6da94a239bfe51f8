"""Operational reports: quality checks, table statistics, serving reconciliation and
the audit log."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import marts, quality, runlog, serving
from strata.plans.silver import silver_events, silver_orders
from strata.sources.catalog import Catalog

ORDER_CRITICAL = ["order_id", "customer_id", "order_date", "amount"]
# Expected top-level columns of the landed event records.
EVENT_EXPECTED = ["event_id", "user_id", "event_type", "page_url", "event_timestamp", "session_id",
                  "device", "Event_Type"]
TABLE_LAYERS = [("order_feed", "raw"), ("event_feed", "raw"), ("customer_ref", "reference"),
                ("source_specs", "reference"), ("served_daily_sales", "serving"), ("run_log", "audit")]
DEFAULT_RUN_TS = "2026-01-31T01:00:00Z"


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per critical column of the silver orders before the gate."""
    return quality.null_report(silver_orders(spark, root), ORDER_CRITICAL)


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per raw key of the order and event feeds."""
    cat = Catalog(spark, root)
    return quality.duplicate_report(cat.order_feed(), "order_id", "order_feed").unionByName(
        quality.duplicate_report(cat.event_feed(), "event_id", "event_feed"))


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Which expected columns the event feed lacks (names only, no rows read)."""
    return quality.schema_report(spark, Catalog(spark, root).event_feed().columns, EVENT_EXPECTED)


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and top-level columns of each given table."""
    cat = Catalog(spark, root)
    return quality.table_stats([(name, layer, cat.table(name)) for name, layer in TABLE_LAYERS])


def serving_contract(spark: SparkSession, root: str) -> DataFrame:
    """Serving-contract violations of the three gold tables."""
    orders, events = silver_orders(spark, root), silver_events(spark, root)
    gold = {"daily_sales": marts.daily_sales(orders), "customer_summary": marts.customer_summary(orders),
            "event_funnel": marts.event_funnel(events)}
    reports = [serving.contract_report(df, serving.SERVING_TABLES[n]) for n, df in gold.items()]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def daily_sales_drift(spark: SparkSession, root: str) -> DataFrame:
    """Days where the serving copy of daily sales and a fresh build disagree."""
    return serving.reconcile_daily_sales(Catalog(spark, root).served_daily_sales(),
                                         marts.daily_sales(silver_orders(spark, root)))


def upsert_daily_sales(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The serving daily sales after upserting a fresh build by date (no deletes)."""
    measures = ["total_orders", "total_revenue", "avg_order_value", "max_order_value", "unique_customers"]
    return serving.upsert_measures(Catalog(spark, root).served_daily_sales(),
                                   marts.daily_sales(silver_orders(spark, root)),
                                   "sales_date", measures, marts.GOLD_TS, F.lit(run_ts).cast("timestamp"))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    return runlog.run_health(Catalog(spark, root).run_log())


def failure_causes(spark: SparkSession, root: str) -> DataFrame:
    return runlog.failure_causes(Catalog(spark, root).run_log())


def resume_from_log(spark: SparkSession, root: str) -> DataFrame:
    return runlog.resume_from_log(Catalog(spark, root).run_log())
