"""Jobs on stored tables: compaction, exports, the quality record, reconciliation and withdrawal."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import accounting, layout, marts
from strata.plans import corrections, ingest
from strata.plans.quality_report import LayerOutput, layer_quality_report
from strata.sources.workspace import new_work_path

UTC = dt.timezone.utc
ORDERS = "order_id string, customer_id string, order_date string, product_name string, amount string, status string, _ingestion_timestamp timestamp, _source_file string"
EVENTS = "event_id string, user_id string, event_type string, page_url string, event_timestamp string, session_id string, _ingestion_timestamp timestamp, _source_file string"


@pytest.mark.parametrize("target", [2_000, 20_000, 60_000, 10_000_000])
def test_compaction_leaves_one_small_file_per_partition_and_every_row(spark, target):
    # Repeating text takes far fewer bytes in few files than in many.
    rows = spark.range(40_000).select(
        "id", F.concat(F.lit("text "), F.col("id") % 50).alias("text"), F.rand(1).alias("x"),
        F.when(F.col("id") % 10 < 7, "a b+c:d").when(F.col("id") % 10 < 9, "2").alias("part"))
    src, dst = new_work_path(spark, "many"), new_work_path(spark, "few")
    rows.repartition(30).write.partitionBy("part").parquet(src)
    layout.compact_table(spark, src, dst, ["part"], target)
    before = {r["__p_part"]: r for r in layout.partition_sizes(spark, src, ["part"], target).collect()}
    after = {r["__p_part"]: r for r in layout.partition_sizes(spark, dst, ["part"], target).collect()}
    assert before.keys() == after.keys() == {"a b+c:d", "2", layout.NULL_PARTITION}
    for part, now in after.items():
        assert now["small"] <= 1 and (now["files"] < before[part]["files"] or before[part]["small"] < 2)
    old, new = spark.read.parquet(src), spark.read.parquet(dst)
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def test_a_larger_table_is_compacted_by_more_tasks(spark, monkeypatch):
    src, dst = new_work_path(spark, "many"), new_work_path(spark, "few")
    spark.range(4000).select("id", (F.col("id") % 80).alias("part")).repartition(4).write.partitionBy("part").parquet(src)
    monkeypatch.setattr(layout, "TASK_BYTES", 1000, raising=False)
    layout.compact_table(spark, src, dst, ["part"])
    tasks = spark.read.parquet(dst).select(F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1)).distinct().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_readers_of_an_export_see_one_finished_run(spark, monkeypatch):
    orders = spark.createDataFrame([("C1", dt.date(2025, 1, 1), "COMPLETED", 5.0), ("C2", dt.date(2025, 1, 2), "COMPLETED", 5.0)],
                                   "customer_id string, order_date date, status string, amount double")
    folder = new_work_path(spark, "export")

    def gold(rows):
        return {"daily_sales": marts.daily_sales(rows), "customer_summary": marts.customer_summary(rows)}

    def keys():
        return sorted(map(tuple, ingest.read_exported(spark, folder, ["daily_sales", "customer_summary"]).collect()))

    ingest.export_gold_files(spark, gold(orders), folder)
    first = keys()
    assert first == [("customer_summary", "C1"), ("customer_summary", "C2"), ("daily_sales", "2025-01-01"), ("daily_sales", "2025-01-02")]
    less = orders.where("customer_id = 'C2'")
    with pytest.raises(KeyError):  # stops after the first of its tables
        ingest.export_gold_files(spark, {"daily_sales": marts.daily_sales(less), "unknown": less}, folder)
    assert keys() == first
    ingest.export_gold_files(spark, gold(less), folder)
    assert keys() == [("customer_summary", "C2"), ("daily_sales", "2025-01-02")]


def test_quality_record_names_what_failed_and_logs_it(spark):
    table = spark.createDataFrame([("A", None), ("A", 1)], "k string, v int")
    log = new_work_path(spark, "audit")
    got = layer_quality_report(spark, [LayerOutput("silver", "t", table, spark.range(4), ["v"], ["k", "v", "w"], "k"),
                                       LayerOutput("bronze", "t", table, table, ["k"], ["k"], None)], audit_log=log)
    failed = {(r["layer"], r["check_name"]): r["detail"] for r in got.collect() if not r["passed"]}
    assert failed == {("silver", "row_count"): "2 rows written, at least 3 of 4 expected", ("silver", "nulls"): "v (1)",
                      ("silver", "schema"): "w", ("silver", "duplicates"): "1 duplicate rows on k"}
    assert got.count() == 7
    assert spark.read.parquet(log).where("status = 'FAILED'").count() == len(failed)


def at(day, month=1):
    return dt.datetime(2025, month, day, 12, tzinfo=UTC)


@pytest.fixture
def bronze(spark):
    """Made-up deliveries: A is corrected on day 2, B is only in the second, C gets a bad amount, D has no customer."""
    orders = [("A", "C1", "2025-01-01", "lamp", "5", "completed", at(1), "1"), (" A ", "C1", "2025-01-01", "lamp", "6", "completed", at(2), "2"),
              ("B", "C2", "2025-01-02", "lamp", "7", "completed", at(2), "2"), ("C", "C2", "2025-01-03", "lamp", "8", "completed", at(1), "1"),
              ("C", "C2", "2025-01-03", "lamp", "none", "completed", at(2), "2"), ("D", " ", "2025-01-03", "lamp", "8", "completed", at(3), "3")]
    events = [("E", "U", "bounce", "/", "2025-01-01T00:00:00Z", "S", at(d), str(d)) for d in (1, 2, 3)]
    paths = {}
    for name, rows, schema in (("orders", orders, ORDERS), ("events", events, EVENTS)):
        paths[name] = new_work_path(spark, name)
        spark.createDataFrame(rows, schema).write.parquet(paths[name])
    return paths


def test_every_landed_row_is_accounted_for(spark, bronze):
    from strata.operators.cleanse import silver_events_rows, silver_orders_rows
    landed = {n: spark.read.parquet(p).select(F.col("_ingestion_timestamp").alias("landed_at")) for n, p in bronze.items()}
    silver = {n: new_work_path(spark, n) for n in bronze}
    silver_orders_rows(spark.read.parquet(bronze["orders"]), "_ingestion_timestamp").write.parquet(silver["orders"])
    silver_events_rows(spark.read.parquet(bronze["events"]), "_ingestion_timestamp").write.parquet(silver["events"])
    balance = corrections.reconcile_layers(spark, landed, bronze, silver)
    got = {(r["feed"], r["landing_date"].day): tuple(r)[2:] for r in balance.collect()}
    assert got == {("orders", 1): (2, 2, 0, 1, 1, True), ("orders", 2): (3, 3, 1, 0, 2, True), ("orders", 3): (1, 1, 1, 0, 0, True),
                   ("events", 1): (1, 1, 0, 1, 0, True), ("events", 2): (1, 1, 0, 1, 0, True), ("events", 3): (1, 1, 0, 0, 1, True)}
    accounting.balance_gate(balance)
    lossy = new_work_path(spark, "lossy")
    spark.read.parquet(silver["orders"]).where("order_id <> 'B'").write.parquet(lossy)
    with pytest.raises(ValueError, match="Balance check FAILED: 1 days, the first is 2025-01-02"):
        accounting.balance_gate(corrections.reconcile_layers(spark, landed, bronze, silver | {"orders": lossy}))


def test_withdrawn_files_leave_every_layer(spark, bronze):
    out, again, log = (new_work_path(spark, n) for n in ("out", "again", "audit"))
    window = dt.datetime(2025, 1, 2, tzinfo=UTC), dt.datetime(2025, 1, 3, tzinfo=UTC)
    changed = corrections.withdraw_deliveries(spark, bronze, *window, out, log, at(9))
    got = {tuple(r)[:3]: (r["withdrawn_at"].day, r["restored_at"] and r["restored_at"].day) for r in changed.collect()}
    assert got == {("orders", "A", "reverted"): (2, 1), ("orders", "B", "removed"): (2, None)}
    silver = spark.read.parquet(f"{out}/silver/orders")
    assert sorted((r["order_id"], r["amount"]) for r in silver.collect()) == [("A", 5.0), ("C", 8.0)]
    assert spark.read.parquet(f"{out}/gold/daily_sales").count() == 2
    new = {n: f"{out}/bronze/{n}" for n in bronze}
    assert corrections.withdraw_deliveries(spark, new, *window, again, log, at(9)).isEmpty()
    assert spark.read.parquet(log).count() == 2
