"""Estimated daily users against exact ones."""
from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import events


def test_estimated_users_are_exact_on_small_days_and_close_on_large_ones(spark):
    # Made-up events: 99 users on one day, 60,000 on the next, each seen twice.
    day = lambda date, users: spark.range(2 * users).select(
        F.concat(F.lit("USR-"), (F.col("id") % users).cast("string")).alias("user_id"),
        F.lit("SES-1").alias("session_id"), F.lit(f"{date}T12:00:00Z").cast("timestamp").alias("event_timestamp"))
    rows = day("2025-03-01", 99).union(day("2025-03-02", 60_000)).repartition(6)
    small, large = events.approx_daily_active_users(rows).orderBy("event_date").collect()
    assert (small["approx_users"], small["events"]) == (99, 198)
    assert large["events"] == 120_000 and abs(large["approx_users"] - 60_000) < 0.05 * 60_000
