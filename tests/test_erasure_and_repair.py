"""Erasing customers from stored tables, and returning repaired rows from quarantine to silver."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.operators.repair import iso_date_text, iso_minute_text, plain_number_text
from strata.plans.erasure import Holder, erase_customers
from strata.sources.files import overwrite_table, read_table
from strata.sources.workspace import new_work_path

UTC = dt.timezone.utc
ORDERS = "order_id string, customer_id string, order_date string, product_name string, amount string, status string, _ingestion_timestamp timestamp, _source_file string, _batch string"
EVENTS = "event_id string, user_id string, event_type string, page_url string, event_timestamp string, session_id string, _ingestion_timestamp timestamp, _source_file string, _batch string"


def rows_of(spark, path):
    return sorted(map(tuple, read_table(spark, path).select("customer_id", "n").collect()), key=str)


def test_erased_customers_leave_every_table(spark):
    bronze, silver, lookup, log = (new_work_path(spark, n) for n in ("bronze", "silver", "lookup", "audit"))
    landed = spark.createDataFrame([(" C1 ", 1, "b1"), (" C1 ", 1, "b1"), ("C10", 2, "b1"), ("c1", 3, "b2"), ("C1", 4, "b2"), (None, 5, "b2"), ("C2", 6, "b3")],
                                   "customer_id string, n int, _batch string")
    overwrite_table(landed, bronze, ["_batch"])
    overwrite_table(landed.where("n in (2, 4, 6)").drop("_batch"), silver)
    overwrite_table(landed.where("n > 1").drop("_batch"), lookup)
    asked = spark.createDataFrame([("C1",), ("C1",), ("C2",), ("C3",), (None,)], "customer_id string")

    def erase():
        done = erase_customers(spark, asked, Holder(bronze, ["_batch"]), Holder(silver), [Holder(lookup)], log)
        return {r[0]: tuple(r)[1:] for r in done.collect()}

    assert erase() == {"C1": (3, 1), "C2": (1, 1), "C3": (0, 0)}
    assert rows_of(spark, bronze) == [("C10", 2), ("c1", 3), (None, 5)] == rows_of(spark, lookup)
    assert rows_of(spark, silver) == [("C10", 2)]
    assert erase() == {"C1": (0, 0), "C2": (0, 0), "C3": (0, 0)}
    records = read_table(spark, log).orderBy("log_id").collect()
    assert [(r["status"], r["rows_processed"]) for r in records] == [("SUCCESS", 8), ("SUCCESS", 0)]
    assert not any("C1" in str(v) for r in records for v in r)


@pytest.mark.parametrize("fix,written,read", [
    (iso_date_text, "3/1/2025", "2025-03-01"), (iso_date_text, "2025-3-1", "2025-03-01"), (iso_date_text, "13/1/2025", "13/1/2025"),
    (iso_date_text, "2025-02-30", "2025-02-30"), (iso_date_text, " 3/1/2025", " 3/1/2025"), (iso_date_text, None, None),
    (iso_minute_text, "03/01/2025 08:15", "2025-03-01T08:15:00Z"), (iso_minute_text, "3/1/2025", "3/1/2025"), (iso_minute_text, "yesterday", "yesterday"),
    (plain_number_text, "1,299.00", "1299.00"), (plain_number_text, "1,29.00", "1,29.00"), (plain_number_text, "12,345,678", "12345678")])
def test_only_known_forms_are_repaired(spark, fix, written, read):
    assert spark.createDataFrame([(written,)], "c string").select(fix(F.col("c"))).first()[0] == read
