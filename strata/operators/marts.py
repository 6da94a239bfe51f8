"""Gold marts and the sales / customer reports built beside them.

Money is carried as exact integer cents (:mod:`strata.functions.money`) and turned into
``DECIMAL(18,2)`` only at the end. All groupings are single-key hash aggregates with
map-side partial aggregation; exact distinct counts use Spark's distinct-aggregate
rewrite (one extra shuffle on the group and value, no per-group collection).
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import all_cents, avg_cents_half_up, cents_to_decimal, month_start, sum_cents, to_cents
from strata.operators.joins import lookup_join

GOLD_TS = "_gold_timestamp"


def _run_ts(run_ts: Column | None) -> Column:
    return run_ts if run_ts is not None else F.current_timestamp()


def daily_sales(silver_orders: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Per order day, over completed orders: order count, exact revenue, half-up average
    and largest order, and distinct customers. Days without a completed order are absent."""
    completed = (silver_orders
                 .filter((F.col("status") == F.lit("COMPLETED")) & F.col("order_date").isNotNull())
                 .select(F.col("order_date").alias("sales_date"), "customer_id",
                         to_cents(F.col("amount")).alias("cents")))
    agg = completed.groupBy("sales_date").agg(
        F.count(F.lit(1)).alias("n"),
        sum_cents(F.col("cents")).alias("total_cents"),
        all_cents(F.max("cents"), F.col("cents")).alias("max_cents"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "sales_date",
        F.col("n").cast("int").alias("total_orders"),
        cents_to_decimal(F.col("total_cents")).alias("total_revenue"),
        cents_to_decimal(avg_cents_half_up(F.col("total_cents"), F.col("n"))).alias("avg_order_value"),
        cents_to_decimal(F.col("max_cents")).alias("max_order_value"),
        F.col("unique_customers").cast("int").alias("unique_customers"),
        _run_ts(run_ts).alias(GOLD_TS),
    )


def customer_summary(silver_orders: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Per customer over every status (cancelled and returned count too): orders,
    lifetime value, half-up average order, first and last order day."""
    rows = (silver_orders.filter(F.col("order_date").isNotNull())
            .select("customer_id", "order_date", to_cents(F.col("amount")).alias("cents")))
    agg = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        sum_cents(F.col("cents")).alias("total_cents"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
    )
    return agg.select(
        "customer_id",
        F.col("n").cast("int").alias("total_orders"),
        cents_to_decimal(F.col("total_cents")).alias("lifetime_value"),
        cents_to_decimal(avg_cents_half_up(F.col("total_cents"), F.col("n"))).alias("avg_order_value"),
        "last_order_date", "first_order_date",
        _run_ts(run_ts).alias(GOLD_TS),
    )


def event_funnel(silver_events: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Per cleaned event type (NULL its own group): events and distinct users."""
    agg = silver_events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return agg.select("event_type", "event_count", F.col("unique_users").cast("int").alias("unique_users"),
                      _run_ts(run_ts).alias(GOLD_TS))


def sort_daily_sales(df: DataFrame) -> DataFrame:
    """Daily sales in date order (the published order of the table)."""
    return df.orderBy("sales_date")


def sort_event_funnel(df: DataFrame) -> DataFrame:
    """Event counts, most frequent first, ties by type (NULL last)."""
    return df.orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last())


def _revenue_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """orders, exact revenue and distinct customers per ``keys`` of order rows."""
    return (rows.select(*keys, "customer_id", to_cents(F.col("amount")).alias("cents"))
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"),
                                    sum_cents(F.col("cents")).alias("cents"),
                                    F.count_distinct("customer_id").alias("customers"))
                .select(*keys, "orders", cents_to_decimal(F.col("cents")).alias("revenue"),
                        "customers"))


def product_revenue(silver_orders: DataFrame) -> DataFrame:
    """Completed orders, revenue and distinct customers per product name (NULL one group)."""
    return _revenue_groups(silver_orders.filter(F.col("status") == F.lit("COMPLETED")), ["product_name"])


def revenue_by_country(enriched_orders: DataFrame) -> DataFrame:
    """Orders, revenue and customers of every status per customer country."""
    return _revenue_groups(enriched_orders, ["country"])


def sales_by_segment_month(enriched_orders: DataFrame) -> DataFrame:
    """Completed orders, revenue and customers per calendar month and segment."""
    rows = (enriched_orders
            .filter((F.col("status") == F.lit("COMPLETED")) & F.col("order_date").isNotNull())
            .withColumn("month", month_start(F.col("order_date"))))
    return _revenue_groups(rows, ["month", "segment"]).select(
        "month", "segment", "orders", "revenue", "customers")


def status_mix_by_day(silver_orders: DataFrame) -> DataFrame:
    """Per order day and status: orders, share of the day's orders, revenue."""
    per = (silver_orders.filter(F.col("order_date").isNotNull())
           .select("order_date", "status", to_cents(F.col("amount")).alias("cents"))
           .groupBy("order_date", "status").agg(F.count(F.lit(1)).alias("orders"), sum_cents(F.col("cents")).alias("cents")))
    day = Window.partitionBy("order_date")
    return per.select("order_date", "status", "orders",
                      (F.col("orders") / F.sum("orders").over(day)).alias("share"),
                      cents_to_decimal(F.col("cents")).alias("revenue"))


def segment_summary(customer_summary_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer summary rolled up by segment (missing customer or NULL segment: NULL)."""
    seg = customers.select("customer_id", "segment")
    rows = lookup_join(customer_summary_df.select("customer_id", "total_orders", "lifetime_value"),
                       seg, ["customer_id"], "left")
    cents = (F.col("lifetime_value") * F.lit(100)).cast("long")
    agg = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                      F.sum(F.col("total_orders").cast("long")).alias("orders"),
                                      sum_cents(cents).alias("cents"))
    return agg.select("segment", "customers", "orders",
                      cents_to_decimal(F.col("cents")).alias("lifetime_value"),
                      cents_to_decimal(avg_cents_half_up(F.col("cents"), F.col("customers"))).alias("value_per_customer"))
