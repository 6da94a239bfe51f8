"""Unit tests on small rows built here: cleaning, deduplication, checks and money."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import marts
from strata.operators.cleanse import clean_orders, silver_events_rows, silver_orders_rows
from strata.operators.dedup import latest_per_key

RAW = "order_id string, customer_id string, order_date string, product_name string, amount string, " \
      "status string, landed_at timestamp"
T1 = dt.datetime(2025, 1, 1, 1, 0)
T2 = dt.datetime(2025, 1, 2, 1, 0)


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_a_feed_sent_three_times_gives_the_same_silver_rows(spark):
    # Made-up feed: every seventh row lacks its customer.
    feed = [(f"R{i:03d}", f"K{i % 9}" if i % 7 else None, "2024-06-30", f"item {i}", f"{i}.25", ["returned", "Completed", "CANCELLED"][i % 3], T1)
            for i in range(1, 50)]
    once, thrice = (sorted(map(tuple, silver_orders_rows(orders(spark, feed * n), "landed_at").select("order_id", "status", "amount").collect()))
                    for n in (1, 3))
    assert once == thrice == [(f"R{i:03d}", ["RETURNED", "COMPLETED", "CANCELLED"][i % 3], i + 0.25) for i in range(1, 50) if i % 7]


def test_padded_key_collapses_and_later_version_wins(spark):
    rows = [("A", "C1", "2025-01-05", "x", "1.00", "COMPLETED", T1),
            (" A ", "C1", "2025-01-05", "x", "2.00", "CANCELLED", T2)]
    out = silver_orders_rows(orders(spark, rows), "landed_at").collect()
    assert len(out) == 1 and out[0]["amount"] == 2.0 and out[0]["status"] == "CANCELLED"


def test_blank_key_and_bad_amounts_are_dropped(spark):
    bad_amounts = ["0", "-1", "abc", "NaN", None, "1,299.00", "Infinity", "1e400", "0x10", "5d"]
    rows = [("  ", "C1", "2025-01-05", "x", "1.00", "COMPLETED", T1)]
    rows += [(f"O{i}", "C1", "2025-01-05", "x", a, "COMPLETED", T1) for i, a in enumerate(bad_amounts)]
    rows += [("OK", "C1", "2025-01-05", "x", " 12.50 ", "COMPLETED", T1)]
    out = clean_orders(orders(spark, rows)).collect()
    assert [(r["order_id"], r["amount"]) for r in out] == [("OK", 12.5)]


def test_event_timestamp_offsets_convert_to_utc(spark):
    raw = spark.createDataFrame(
        [("E1", "U1", " PAGE_VIEW ", "/ a/ b", "2025-01-05T08:12:34+02:00", "S1", T1),
         ("E2", "U1", "\tcheckout", "/", "2025-01-05 08:12:34Z", "S1", T1),
         ("E3", "U1", None, "/", "yesterday", "S1", T1)],
        "event_id string, user_id string, event_type string, page_url string, event_timestamp string, "
        "session_id string, landed_at timestamp")
    out = {r["event_id"]: r for r in silver_events_rows(raw, "landed_at").collect()}
    assert out["E1"]["event_timestamp"] == dt.datetime(2025, 1, 5, 6, 12, 34)
    assert out["E1"]["event_type"] == "page_view" and out["E1"]["page_url"] == "/a/b"
    assert out["E2"]["event_timestamp"] is None and out["E2"]["event_type"] == "\tcheckout"
    assert out["E3"]["event_type"] is None and out["E3"]["app_version"] is None


def test_values_with_a_trailing_line_break_are_malformed(spark):
    row = orders(spark, [("L1", "K1", "2024-06-30\n", "x", "1.00", "COMPLETED", T1), ("L2", "K1", "2024-06-30", "x", "1.00\n", "COMPLETED", T1)])
    assert [(r["order_id"], r["order_date"]) for r in clean_orders(row).collect()] == [("L1", None)]


def test_average_rounds_half_up_on_cents(spark):
    rows = [("O1", "C1", "2025-01-05", "x", "1.00", "COMPLETED", T1),
            ("O2", "C2", "2025-01-05", "x", "1.01", "COMPLETED", T1),
            ("O3", "C2", "2025-01-06", "x", "1.005", "COMPLETED", T1)]
    out = {r["sales_date"]: r for r in marts.daily_sales(silver_orders_rows(orders(spark, rows), "landed_at")).collect()}
    assert str(out[dt.date(2025, 1, 5)]["avg_order_value"]) == "1.01"
    assert str(out[dt.date(2025, 1, 6)]["total_revenue"]) == "1.01"


def test_latest_per_key_ignores_input_order(spark):
    rows = [("k", 1, "a"), ("k", 3, "b"), ("k", 2, "c"), ("j", 1, "z")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    for d in (df, df.orderBy(F.rand(7))):
        got = sorted(tuple(r) for r in latest_per_key(d, ["k"], "t").collect())
        assert got == [("j", 1, "z"), ("k", 3, "b")]


def test_keys_that_begin_alike_are_sorted_by_a_number(spark, capsys):
    rows = spark.createDataFrame([("ORD-1", 1, "a"), ("ORD-1", 2, "b"), (None, 1, "c"), (None, 3, "d")], "k string, t int, v string")
    latest = latest_per_key(rows, ["k"], "t")
    assert {tuple(r) for r in latest.collect()} == {("ORD-1", 2, "b"), (None, 3, "d")}
    latest.explain()
    plan = capsys.readouterr().out
    assert "Sort [" in plan and "Sort [k#" not in plan
