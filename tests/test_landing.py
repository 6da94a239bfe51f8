"""Landing raw files: every file once, every character, every field."""
from __future__ import annotations

import importlib
import os
import time
from collections import Counter

import pytest

from strata.plans import bronze, ingest
from strata.plans.ingest import ingest_from_specs
from strata.sources.workspace import new_work_path
from strata.streaming.landing import stream_bronze_events

HEADER = "order_id,customer_id,order_date,product_name,amount,status\n"


def put(root, name, text, modified):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (modified, modified))


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def zone(request, monkeypatch):
    """The local time zone of the Python process."""
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield request.param
    monkeypatch.undo()
    time.tzset()


def test_every_file_lands_once_in_any_time_zone(spark, tmp_path, zone):
    # Made-up files, six hours apart; one has a header only.
    for i in range(4):
        put(tmp_path, f"landing/orders/{i}.csv", HEADER + f"O{i},C,2025-01-05,x,1.00,COMPLETED\n" * (i != 2), 1_735_700_000 + i * 21_600)
    path = new_work_path(spark, "bronze")
    first = bronze.land_orders(spark, str(tmp_path), path)
    assert (first.files, first.rows_read, first.rows_written) == (4, 3, 3)
    assert bronze.land_orders(spark, str(tmp_path), path).files == 0
    put(tmp_path, "landing/orders/late.csv", HEADER + "O9,C,2025-01-05,x,1.00,COMPLETED\n", 1_735_690_000)
    assert bronze.land_orders(spark, str(tmp_path), path).files == 1
    assert sorted(r[0] for r in spark.read.parquet(path).select("order_id").collect()) == ["O0", "O1", "O3", "O9"]


STOPS = {  # where a landing run stops, and what is stored by then
    "before the batch is noted": ("strata.sources.journal.note", 0),
    "before any row is stored": ("strata.plans.bronze.overwrite_table", 0),
    "before the batch is done": ("strata.plans.bronze.row_count_gate", 0),
    "before the end is noted": ("strata.sources.journal.note", 1),
}


@pytest.mark.parametrize("stop, restart", zip(STOPS, [bronze.land_orders, ingest.resume_landing] * 2))
def test_a_stop_at_any_point_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stop, restart):
    put(tmp_path, "landing/orders/a.csv", HEADER + "O1,C,2025-01-05,x,1.00,COMPLETED\n" * 2, 1_735_700_000)
    path = new_work_path(spark, "bronze")
    bronze.land_orders(spark, str(tmp_path), path)
    for name in "bc":
        put(tmp_path, f"landing/orders/{name}.csv", HEADER + f"{name},C,2025-01-05,x,1.00,COMPLETED\n" * 3, 1_735_800_000)
    target, calls = STOPS[stop]
    module, function = target.rsplit(".", 1)
    module = importlib.import_module(module)
    real, made = getattr(module, function), []

    def stopping(*args, **kwargs):
        made.append(1)
        if len(made) > calls:
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(module, function, stopping)
        with pytest.raises(KeyboardInterrupt):
            bronze.land_orders(spark, str(tmp_path), path)
    assert {r[0] for r in bronze.bronze_rows(spark, path, ["order_id"]).collect()} == {"O1"}  # readers don't see half a batch
    put(tmp_path, "landing/orders/d.csv", HEADER + "d,C,2025-01-05,x,1.00,COMPLETED\n", 1_735_900_000)
    assert restart(spark, str(tmp_path), path).files == 3
    assert Counter(r[0] for r in bronze.bronze_rows(spark, path, ["order_id"]).collect()) == {"O1": 2, "b": 3, "c": 3, "d": 1}
    assert bronze.land_orders(spark, str(tmp_path), path).files == 0
    log = spark.read.parquet(bronze.audit_path(path)).orderBy("log_id").collect()
    assert [(r["status"], r["rows_processed"]) for r in log] == [("SUCCESS", 2), ("FAILED", None), ("SUCCESS", 7), ("SUCCESS", 0)]


@pytest.mark.parametrize("restart", [bronze.land_orders, ingest.resume_landing])
def test_a_table_with_half_a_file_and_no_file_lists_ends_with_every_row_once(spark, tmp_path, restart):
    """As after a copy that was cut short: an older file is there in part, another one whole."""
    for i, name in enumerate("abc"):
        put(tmp_path, f"landing/orders/{name}.csv", HEADER + f"{name},C,2025-01-05,x,1.00,COMPLETED\n" * 3, 1_735_700_000 + 60 * i)
    path, other = new_work_path(spark, "bronze"), new_work_path(spark, "bronze")
    bronze.land_orders(spark, str(tmp_path), path)
    rows = spark.read.parquet(path)
    copied = rows.where("order_id = 'a'").limit(1).union(rows.where("order_id = 'b'"))
    copied.write.partitionBy(bronze.INGESTION_DATE, bronze.BATCH).parquet(other)
    assert restart(spark, str(tmp_path), other).files == 2
    assert Counter(r[0] for r in bronze.bronze_rows(spark, other, ["order_id"]).collect()) == {"a": 3, "b": 3, "c": 3}
    assert restart(spark, str(tmp_path), other).files == 0


def test_quotes_commas_and_spaces_stay_as_written(spark, tmp_path):
    put(tmp_path, "landing/orders/a.csv", HEADER + 'O1,C," 2025","say ""hi"", now", 1 ,\n', 1_735_700_000)
    path = new_work_path(spark, "bronze")
    bronze.land_orders(spark, str(tmp_path), path)
    row = spark.read.parquet(path).first()
    assert (row["order_date"], row["product_name"], row["amount"], row["status"]) == (" 2025", 'say "hi", now', " 1 ", None)


# Made-up records: a field that differs from another in case only, numbers with trailing zeros, an unknown
# field inside an object, and text that looks like numbers.
RECORDS = r'''[{"event_id": "E1", "Event_ID": "e", "score": 1.50, "page_url": "/a?b=1.50, 2.0 \"3\"", "context": {"locale": "de", "referrer": null}},
 {"event_id": 12.340, "context": {"locale": "fr", "os": {"v": 1.0}}, "device": [1.10, "x"]}, {"event_id": "E3"}]'''
WANTED = {"E1": ({"Event_ID": "e", "score": "1.50"}, "/a?b=1.50, 2.0 \"3\"", "de"),
          "12.340": ({"context": '{"locale":"fr","os":{"v":1.0}}', "device": '[1.10,"x"]'}, None, "fr"), "E3": (None, None, None)}


def stream_events(spark, root, path):
    stream_bronze_events(spark, root, path, new_work_path(spark, "checkpoint")).awaitTermination()


@pytest.mark.parametrize("land", [bronze.land_events, stream_events])
def test_every_event_field_is_kept_as_written(spark, tmp_path, land):
    put(tmp_path, "landing/events/1.json", RECORDS, 1_735_700_000)
    path = new_work_path(spark, "bronze")
    land(spark, str(tmp_path), path)
    got = {r["event_id"]: (r["other_fields"], r["page_url"], r["context"] and r["context"]["locale"]) for r in spark.read.parquet(path).collect()}
    assert got == WANTED


def test_specs_land_enabled_sources_once(spark, tmp_path):
    put(tmp_path, "raw/a/1.csv", "k,v\n1,x\n2,y\n", 1_735_700_000)
    put(tmp_path, "raw/b/1.json", '{"k": 1}\n{"k": 2, "extra": true}\n', 1_735_700_000)
    put(tmp_path, "raw/c/1.csv", "k\n1\n", 1_735_700_000)
    specs = spark.createDataFrame(
        [("a", "csv", "raw/a", True, False, True), ("b", "json", "raw/b", None, False, True), ("c", "csv", "raw/c", True, False, False)],
        "entity string, source_format string, raw_path string, header boolean, multi_line boolean, enabled boolean")
    root = new_work_path(spark, "bronze")
    assert sorted(tuple(r) for r in ingest_from_specs(spark, specs, str(tmp_path), root).collect()) == [("a", 2, 1), ("b", 2, 1)]
    assert sorted(tuple(r) for r in ingest_from_specs(spark, specs, str(tmp_path), root).collect()) == [("a", 0, 0), ("b", 0, 0)]


def test_a_broken_source_does_not_stop_the_others(spark, tmp_path):
    put(tmp_path, "raw/good/1.csv", "k\n1\n", 1_735_700_000)
    put(tmp_path, "raw/bad/1.parquet", "this is no Parquet file", 1_735_700_000)
    specs = spark.createDataFrame([(n, f, f"raw/{n}", True, False, True) for n, f in (("bad", "parquet"), ("good", "csv"), ("late", "csv"))],
                                  "entity string, source_format string, raw_path string, header boolean, multi_line boolean, enabled boolean")
    root = new_work_path(spark, "bronze")
    got = sorted(tuple(r) for r in ingest_from_specs(spark, specs, str(tmp_path), root).collect())
    assert got == [("bad", None, None), ("good", 1, 1), ("late", 0, 0)]
    log = {r["entity"]: (r["status"], r["rows_processed"]) for r in spark.read.parquet(f"{root}/audit").collect()}
    assert log == {"bad": ("FAILED", None), "good": ("SUCCESS", 1), "late": ("SUCCESS", 0)}


def test_event_files_are_listed_once_a_run(spark, tmp_path, monkeypatch):
    folder = tmp_path / "landing" / "events"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('[{"event_id": "1", "price": 1.50}, {"event_id": "2"}]')
    listings = []
    for name in ("list_files", "read_landed_folder"):
        real = getattr(bronze, name)
        monkeypatch.setattr(bronze, name, lambda *a, real=real, name=name: listings.append(name) or real(*a))
    path = new_work_path(spark, "events")
    assert bronze.land_events(spark, str(tmp_path), path).rows_written == 2
    assert listings == ["list_files"]
    assert sorted((r["event_id"], r["other_fields"]) for r in bronze.landed_rows(spark, path).collect()) == [("1", {"price": "1.50"}), ("2", None)]


def test_text_in_files_without_numbers_stays_as_it_is(spark, tmp_path):
    put(tmp_path, "landing/events/1.json", r'[{"event_id": "\u0001a", "page_url": "/1"}]', 1_735_700_000)  # made up for the test
    path = new_work_path(spark, "events")
    bronze.land_events(spark, str(tmp_path), path)
    assert [(r["event_id"], r["page_url"]) for r in bronze.landed_rows(spark, path).collect()] == [("\x01a", "/1")]


def test_landing_keeps_no_second_copy_of_the_rows(spark, tmp_path, monkeypatch):
    put(tmp_path, "landing/orders/1.csv", HEADER + "1,c,2025-01-01,p,1.00,COMPLETED\n", 1_735_700_000)
    kept = []
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df) or df)
    assert bronze.land_orders(spark, str(tmp_path), new_work_path(spark, "orders")).rows_written == 1
    assert not kept
