"""Time travel over the append-only, cleaned order history.

The landed history keeps every version of every order with its ingestion time, so a
table "as of" any moment, the retention rule that keeps those snapshots intact, and the
list of corrected orders are all plain aggregates over that history.
"""
from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cents_to_decimal, to_cents, utc_date
from strata.operators.cleanse import ORDER_COLUMNS, clean_orders, silver_orders_rows
from strata.operators.dedup import latest_per_key


def _ts(t) -> Column:
    if isinstance(t, Column):
        return t
    if isinstance(t, str):
        return F.lit(t).cast("timestamp")
    if isinstance(t, dt.datetime) and t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return F.lit(t)


def snapshot_as_of(raw_history: DataFrame, ingested_at: str, t, run_ts: Column | None = None) -> DataFrame:
    """Silver orders as they stood at ``t``: the same cleaning and latest-wins rule over
    only the rows ingested at or before ``t`` (the filter reaches the file scan)."""
    return silver_orders_rows(raw_history.filter(F.col(ingested_at) <= _ts(t)), ingested_at, run_ts)


def cleaned_versions(raw_history: DataFrame, ingested_at: str) -> DataFrame:
    """Every distinct cleaned, filtered order version with its ingestion time."""
    return clean_orders(raw_history.select(*ORDER_COLUMNS, ingested_at)).distinct()


def prune_history(versions: DataFrame, ingested_at: str, now, retention_hours: int = 168) -> DataFrame:
    """Drop versions superseded at or before ``now - retention_hours``.

    A version is superseded at its order's next greater ingestion time. With ``M`` the
    order's latest ingestion time at or before the cutoff, exactly the versions ingested
    before ``M`` are superseded by then, so the rule is one aggregate and one join: keep
    a version when ``M`` is NULL or the version is not older than ``M``. Every snapshot
    at or after the cutoff is unchanged.
    """
    cutoff = _ts(now) - F.expr(f"INTERVAL {int(retention_hours)} HOURS")
    latest_by_cutoff = versions.groupBy("order_id").agg(
        F.max(F.when(F.col(ingested_at) <= cutoff, F.col(ingested_at))).alias("__m"))
    return (versions.join(latest_by_cutoff, "order_id")
            .filter(F.col("__m").isNull() | (F.col(ingested_at) >= F.col("__m")))
            .drop("__m"))


def order_corrections(versions: DataFrame, ingested_at: str) -> DataFrame:
    """Orders whose cleaned versions differ in status or amount: the number of distinct
    versions and the first and final status, amount and ingestion time."""
    packed = F.struct(F.col(ingested_at).alias("t"), "status", "amount")
    agg = versions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("status", "amount")).alias("__kinds"),
        F.min(packed).alias("__first"), F.max(packed).alias("__final"))
    return (agg.filter(F.col("versions") >= 2)
            .filter(F.col("__kinds") >= 2)
            .select("order_id", "versions",
                    F.col("__first.status").alias("first_status"), F.col("__final.status").alias("final_status"),
                    F.col("__first.amount").alias("first_amount"), F.col("__final.amount").alias("final_amount"),
                    F.col("__first.t").alias("first_landed_at"), F.col("__final.t").alias("final_landed_at")))


def _revenue(counts: Column) -> Column:
    """The exact revenue of the rows for which ``counts`` holds: 0 without any, NULL if too large."""
    cents = F.when(counts, F.col("cents"))
    total = F.when(F.count(cents) == F.count_if(counts), F.try_sum(cents))
    return cents_to_decimal(F.when(F.count_if(counts) == 0, F.lit(0).cast("long")).otherwise(total))


def revenue_settling(raw_history: DataFrame, ingested_at: str, lags: Sequence[int] = (1, 2, 3, 7, 14, 28)) -> DataFrame:
    """How much of each order day's final revenue was known ``lags`` days later.

    One row per sales date and lag, as far as the lag is over by the last landing. Only an order's
    last version of each landing day can be current at the end of a day, and it is until the day
    its next one lands. So each version tells by itself at which lags it counts, and no snapshot is
    built; an order that was sent again and again has one row a day at most.
    """
    day = "__day"
    versions = clean_orders(raw_history.select(*ORDER_COLUMNS, ingested_at)).withColumn(day, utc_date(F.col(ingested_at)))
    daily = latest_per_key(versions, ["order_id", day], ingested_at)
    replaced = F.lead(day).over(Window.partitionBy("order_id").orderBy(day))
    sales = (daily.withColumn("__until", replaced).where("status = 'COMPLETED' and order_date is not null")
             .select(F.col("order_date").alias("sales_date"), day, "__until", to_cents(F.col("amount")).alias("cents")))

    def current(lag: int) -> Column:
        end = F.date_add("sales_date", lag)
        return (F.col(day) <= end) & F.coalesce(F.col("__until") > end, F.lit(True))

    known = sales.groupBy("sales_date").agg(_revenue(F.col("__until").isNull()).alias("final_revenue"),
                                            *[_revenue(current(n)).alias(f"__known{n}") for n in lags])
    by_lag = F.explode(F.array(*[F.struct(F.lit(n).alias("lag_days"), F.col(f"__known{n}").alias("known_revenue")) for n in lags]))
    some = F.greatest(*[F.coalesce(F.col(c) != 0, F.lit(True)) for c in known.columns if c != "sales_date"])
    last_day = raw_history.agg(utc_date(F.max(ingested_at))).scalar()
    return (known.where(some).select("sales_date", "final_revenue", by_lag.alias("k"))
            .where(F.date_add("sales_date", F.col("k.lag_days")) <= last_day)
            .select("sales_date", "k.lag_days", "k.known_revenue", "final_revenue",
                    F.when(F.col("final_revenue") != 0, F.col("k.known_revenue").cast("double") / F.col("final_revenue").cast("double"))
                    .alias("known_share")))
