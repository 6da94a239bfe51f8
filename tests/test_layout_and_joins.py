"""Where rows are put, what a scan reads, which join is planned, and the order of sorted reports."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import layout, marts
from strata.operators.joins import lookup_join
from strata.sources.workspace import new_work_path


def plan(df):
    return df._jdf.queryExecution().toString()


def test_zorder_files_follow_the_rows_and_cover_narrow_ranges(spark):
    # A third of the rows belong to one user; some have no user.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, "USR-0000000001").when(F.col("id") % 100 == 1, None)
        .otherwise(F.format_string("USR-%010d", F.col("id") * 7919 % 1000)).alias("user"),
        F.timestamp_seconds(F.col("id") * 6151 % 30_000 * 60).alias("at"), "id")
    path = new_work_path(spark, "clustered")
    assert layout.zorder_cluster(rows, ["user", "at"], path, rows_per_file=1000) == 30
    stored = spark.read.parquet(path)
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 30_000
    files = stored.groupBy(F.input_file_name()).agg(F.min("user"), F.max("user"), F.min("at"), F.max("at")).collect()
    assert 20 <= len(files) <= 30
    span = dt.timedelta(minutes=30_000)
    narrow = [low is None or (int(high[4:]) - int(low[4:])) / 1000 * ((last - first) / span) < 0.2 for _, low, high, first, last in files]
    assert sum(narrow) > 0.8 * len(files)  # each covers a small part of all users and times
    asked = sum(1 for _, low, high, *_ in files if low and low <= "USR-0000000777" <= high)
    assert asked < 0.6 * len(files)  # so that a reader of one user skips many


def test_cached_rows_are_reused_and_then_released(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            reads.add(b.num_rows)
            yield b

    source = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)], "k string, v int").mapInArrow(counted, "k string, v int")
    with layout.partitioned_cache(source, "k", 4) as kept:
        assert kept.count() == 5 and kept.where("k is null").count() == 2
        assert reads.value == 5  # read once
        assert kept.select("k", F.spark_partition_id()).distinct().count() == 3  # each value in one partition
        assert kept.storageLevel.useMemory
    assert not kept.storageLevel.useMemory
    with pytest.raises(ZeroDivisionError), layout.partitioned_cache(source, "k") as kept:
        1 / 0
    assert not kept.storageLevel.useMemory


def test_a_date_range_reads_only_its_partitions(spark):
    path = new_work_path(spark, "dated")
    spark.range(10).select("id", F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("day")).write.partitionBy("day").parquet(path)
    got = layout.scan_date_range(spark, path, "day", "2025-01-03", "2025-01-05")
    assert sorted(r["id"] for r in got.collect()) == [2, 3, 4]
    assert "PartitionFilters: [isnotnull(day" in plan(got) and len(got.inputFiles()) == 10
    assert got.select(F.input_file_name()).distinct().count() == 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_a_lookup_is_broadcast_only_under_its_bound(spark, how):
    large = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    small = spark.createDataFrame([(2, "x" * 2000), (3, "y")], "k int, w string")
    few, many = lookup_join(large, small, "k", how), lookup_join(large, small, "k", how, max_broadcast_bytes=1000)
    assert ("strategy=broadcast" in plan(few)) == (how != "full") and "strategy=broadcast" not in plan(many)
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))


def test_sorted_marts_keep_their_order_in_storage(spark):
    days = spark.createDataFrame([(f"C{i}", dt.date(2025, 1, 1 + i * 7 % 28), "COMPLETED", 1.0) for i in range(200)],
                                 "customer_id string, order_date date, status string, amount double")
    got = [r["sales_date"] for r in marts.sort_daily_sales(marts.daily_sales(days)).collect()]
    assert got == sorted(got) and len(got) == 4
    events = spark.createDataFrame([("e", "u", t) for t in "aabbbcd"], "event_id string, user_id string, event_type string")
    assert [r["event_type"] for r in marts.sort_event_funnel(marts.event_funnel(events)).collect()] == ["b", "a", "c", "d"]


def test_split_points_are_searched_once_a_row(spark):
    rows = spark.createDataFrame([(None,), (0.5,), (1.0,), (2.5,), (9.0,)], "x double")
    placed = rows.select(layout._bucket(F.col("x"), [1.0, 2.0, 3.0]).alias("n"))
    assert [r["n"] for r in placed.collect()] == [0, 0, 1, 2, 3]
    assert "lambda" not in placed._jdf.queryExecution().toString()  # no walk through all split points
