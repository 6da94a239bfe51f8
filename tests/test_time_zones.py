"""Results do not depend on the session time zone: dates and hours are UTC."""
from __future__ import annotations

from strata.plans import events, orders


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.drop("_silver_timestamp").collect())


def test_reports_are_the_same_in_any_session_time_zone(spark, sf0001):
    queries = [orders.snapshot_as_of, events.daily_active_users, events.hourly_traffic, orders.pruned_history]
    before = [_rows(q(spark, sf0001)) for q in queries]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = [q(spark, sf0001) for q in queries]
        spark.conf.set("spark.sql.session.timeZone", old)
        # Compare in one zone: rendering of instants depends on the session setting.
        assert [_rows(df) for df in after] == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
