"""Customer retention: monthly cohorts and returning customers, and revenue anomalies.

Both customer reports reduce orders to distinct (customer, month) activity first, so the
joins that follow carry one row per customer-month instead of one per order.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import month_start


def customer_months(silver_orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with an order, any status."""
    return (silver_orders.filter(F.col("order_date").isNotNull())
            .select("customer_id", month_start(F.col("order_date")).alias("month")).distinct())


def customer_cohorts(silver_orders: DataFrame) -> DataFrame:
    """Per cohort month (month of a customer's first order) and months since it: cohort
    customers ordering that month, cohort size and retention."""
    active = customer_months(silver_orders)
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sized = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    rows = active.join(first, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = rows.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    return (counts.join(sized, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def repeat_customers_by_month(silver_orders: DataFrame) -> DataFrame:
    """Per month: distinct customers ordering, how many had ordered in an earlier month,
    and the new ones."""
    active = customer_months(silver_orders)
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    rows = active.join(first, "customer_id")
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("customers"),
                                    F.count_if(F.col("month") > F.col("first_month")).alias("returning"))
    return agg.withColumn("new_customers", F.col("customers") - F.col("returning"))


def _median(arr):
    """Median of a non-empty sorted array column (mean of the two middle values)."""
    n = F.size(arr)
    lo = F.element_at(arr, ((n + 1) / 2).cast("int"))
    hi = F.element_at(arr, (n / 2).cast("int") + 1)
    return (lo + hi) / 2


def sales_anomaly_days(daily: DataFrame, window_days: int = 28, min_days: int = 14,
                       threshold: float = 3.0) -> DataFrame:
    """Days whose completed revenue departs from the previous ``window_days`` days by
    more than ``threshold`` median absolute deviations.

    Each day's revenue is sent to the ``window_days`` days after it (an explode and an
    equi-join on date), so every day meets its window as a list of at most
    ``window_days`` values; median and deviation come from that bounded list.
    """
    rev = daily.select("sales_date", F.col("total_revenue").alias("revenue"))
    sent = rev.select(F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("k"),
                      F.col("revenue").cast("double").alias("v"), "sales_date") \
              .select(F.date_add("sales_date", F.col("k")).alias("sales_date"), "v")
    windows = sent.groupBy("sales_date").agg(F.sort_array(F.collect_list("v")).alias("w"))
    base = (rev.join(windows, "sales_date")
            .filter(F.size("w") >= min_days)
            .withColumn("baseline", _median(F.col("w"))))
    dev = base.withColumn("mad", _median(F.sort_array(F.transform("w", lambda x: F.abs(x - F.col("baseline"))))))
    r = F.col("revenue").cast("double")
    return (dev.filter((F.col("mad") > 0) & (F.abs(r - F.col("baseline")) > F.lit(threshold) * F.col("mad")))
            .select("sales_date", "revenue", "baseline", "mad",
                    ((r - F.col("baseline")) / F.col("mad")).alias("score")))
