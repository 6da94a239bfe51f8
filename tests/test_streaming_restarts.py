"""Streaming writers that stop between or during their writes and run the same batch again."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import marts
from strata.sources.workspace import new_work_path
from strata.streaming import counts, dedup, landing, sessions

ORDERS = "order_id string, customer_id string, order_date string, product_name string, amount string, status string, _ingestion_timestamp timestamp"
EVENTS = "event_id string, user_id string, event_type string, page_url string, event_timestamp string, session_id string, _ingestion_timestamp timestamp"
DAY = dt.datetime(2025, 3, 1)


def order(key, day, amount, hour, status="COMPLETED"):
    return key, "C1", f"2025-01-{day:02d}", "lamp", amount, status, DAY + dt.timedelta(hours=hour)


def test_orders_and_daily_sales_survive_a_stop_between_their_writes(spark, monkeypatch):
    first = spark.createDataFrame([order("A", 1, "10.00", 0), order("B", 1, "5.00", 0)], ORDERS)
    second = spark.createDataFrame([order("A", 2, "12.00", 1), order("C", 3, "7.00", 1)], ORDERS)
    table, daily = new_work_path(spark, "orders"), new_work_path(spark, "daily")
    write = landing.orders_upsert_batch(table, daily)
    write(first, 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(landing, "refresh_daily_sales", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write(second, 1)
    write(second, 1)
    write(second, 1)
    now = landing.current_orders(spark, table)
    assert sorted((r["order_id"], r["amount"]) for r in now.collect()) == [("A", 12.0), ("B", 5.0), ("C", 7.0)]
    want = marts.daily_sales(now).drop(marts.GOLD_TS)
    got = landing.current_daily_sales(spark, daily).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and got.count() == 3


def test_a_refresh_takes_whole_rows_of_touched_days_only(spark, monkeypatch):
    table, daily = new_work_path(spark, "orders"), new_work_path(spark, "daily")
    write = landing.orders_upsert_batch(table, daily)
    # "moved" leaves day 1 for day 2, and "undated" loses its day; the last batch touches neither of them.
    write(spark.createDataFrame([order(k, 1, "1.00", 0) for k in ("moved", "undated", "stays")] + [order(f"far{i}", 9, "1.00", 0) for i in range(5)], ORDERS), 0)
    write(spark.createDataFrame([order("moved", 2, "1.00", 1), ("undated", "C1", None, "lamp", "1.00", "COMPLETED", DAY + dt.timedelta(hours=1))], ORDERS), 1)
    taken, latest = [], landing._latest
    with monkeypatch.context() as m:
        m.setattr(landing, "_latest", lambda rows: taken.append({r[0] for r in rows.select("order_id").collect()}) or latest(rows))
        write(spark.createDataFrame([order("new", 1, "1.00", 2)], ORDERS), 2)
    assert taken == [{"moved", "undated", "stays", "new"}]
    got = {r["sales_date"].day: r["total_orders"] for r in landing.current_daily_sales(spark, daily).collect()}
    assert got == {1: 2, 2: 1, 9: 5}


def event(key, minute, hour, kind="page_view"):
    at = DAY + dt.timedelta(minutes=minute)
    return key, "U1", kind, "/", at.strftime("%Y-%m-%dT%H:%M:%SZ"), "S1", DAY + dt.timedelta(hours=hour)


def test_hourly_counts_are_the_same_however_batches_are_cut_or_repeated(spark):
    # Files of one landing time are one unit: "late2" lands together with a newer event and still counts.
    rows = [event("a", 0, 0), event("b", 300, 1), event("late", 100, 2), event("c", 500, 3), event("late2", 200, 3), event("d", 400, 4)]
    history = spark.createDataFrame(rows, EVENTS).withColumn("event_timestamp", F.to_timestamp("event_timestamp"))
    want = sorted(map(tuple, counts.hourly_event_counts_replay(history).collect()))
    assert sum(r[2] for r in want) == 5
    for cuts in ([0, 6], [0, 1, 2, 3, 4, 5, 6], [0, 4, 6]):
        table = new_work_path(spark, "counts")
        write = counts.hourly_counts_batch(table)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2):
                write(spark.createDataFrame(rows[a:b], EVENTS), i)
        assert sorted(map(tuple, counts.current_counts(spark, table).collect())) == want


def test_first_arrivals_are_the_same_however_batches_are_cut_or_repeated(spark):
    # Landing hours of each id. "b" comes back after exactly seven days, "c" an hour later than that,
    # and each repeat of "d" extends the time in which it is dropped.
    landed = [("a", 0), ("a", 0), ("b", 0), ("c", 0), ("d", 0), ("d", 100), ("b", 168), ("c", 169), ("d", 200), ("d", 369)]
    rows = [event(key, 0, hour) for key, hour in sorted(landed, key=lambda r: r[1])]
    want = [("a", 0), ("b", 0), ("c", 0), ("c", 169), ("d", 0), ("d", 369)]
    for cuts in ([0, 10], [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [0, 6, 10]):
        table = new_work_path(spark, "first")
        write = dedup.dedup_events_batch(table)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2):
                write(spark.createDataFrame(rows[a:b], EVENTS), i)
        hours = F.timestamp_diff("HOUR", F.lit(DAY), "landed_at")
        assert sorted(map(tuple, dedup.deduped_events(spark, table).select("event_id", hours).collect())) == want


@pytest.mark.parametrize("stream", [counts.stream_hourly_event_counts, dedup.stream_dedup_events, sessions.stream_session_windows])
def test_many_small_files_are_read_in_one_batch(spark, tmp_path, stream):
    folder = tmp_path / "landing" / "events"
    folder.mkdir(parents=True)
    for i in range(1001):
        (folder / f"{i}.json").write_text(f'[{{"event_id": "e{i}", "user_id": "u", "event_timestamp": "2025-03-01T00:00:00Z"}}]')
    query = stream(spark, str(tmp_path), new_work_path(spark, "out"), new_work_path(spark, "ckpt"))
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
