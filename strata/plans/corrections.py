"""Withdrawing wrongly delivered files from every layer, replaying repaired rows, and reconciling the layers."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.accounting import landing_balance, withdrawn_records
from strata.operators.cleanse import (clean_events, clean_orders, normalise_events, normalise_orders, silver_events_rows,
                                      silver_orders_rows, valid_event, valid_order)
from strata.functions import utc_date
from strata.operators.removal import GONE, finish_removals, remove_rows
from strata.operators.repair import REPAIRS, judge_repairs
from strata.operators.runlog import audited
from strata.operators.upsert import upsert_table
from strata.plans import bronze as landing
from strata.plans.jobs import GOLD_BUILDERS, INGESTED_AT, RunLayout, gold_job
from strata.sources import journal
from strata.sources.files import overwrite_table, read_table
from strata.sources.workspace import new_work_path


def reconcile_layers(spark: SparkSession, landed: dict[str, DataFrame], bronze: dict[str, str], silver: dict[str, str]) -> DataFrame:
    """What became of every row that ``landed`` (column ``landed_at``), per feed and day, from
    the stored tables. The dictionaries have the keys ``orders`` and ``events``."""
    orders = normalise_orders(read_table(spark, bronze["orders"])).select(
        "order_id", F.col(INGESTED_AT).alias("landed_at"), valid_order(F.col("order_id"), F.col("customer_id"), F.col("amount")).alias("valid"))
    events = normalise_events(read_table(spark, bronze["events"], merge_schema=True)).select(
        "event_id", F.col(INGESTED_AT).alias("landed_at"), valid_event(F.col("event_id"), F.col("user_id")).alias("valid"))
    return landing_balance(landed["orders"], orders, read_table(spark, silver["orders"]), "order_id", "orders").unionByName(
        landing_balance(landed["events"], events, read_table(spark, silver["events"]), "event_id", "events"))


def _keep_out(spark: SparkSession, old: str, new: str, rows: DataFrame, gone: Column, partitions: list[str]) -> None:
    """Write the bronze table ``new`` without the rows that are ``gone``, as a table that landing runs go on with.

    Its file lists name all files of ``old``, withdrawn ones too, so that none of them lands again.
    """
    as_stored = set(partitions) - {landing.BATCH} <= set(rows.columns)
    if landing.BATCH not in rows.columns:  # a table that wasn't landed here: all its files are one batch
        rows = rows.withColumn(landing.BATCH, F.lit("b0"))
    if landing.INGESTION_DATE in partitions:
        rows = rows.withColumn(landing.INGESTION_DATE, utc_date(F.col(INGESTED_AT)))
    listed = landing.listed_files(spark, old)
    held = rows.groupBy(F.col("_source_file").alias("path")).agg(F.min(INGESTED_AT).alias("modified"))
    files = listed.select("path", "modified").unionByName(held.join(listed, "path", "left_anti"))
    overwrite_table(rows.where(~gone), new, partitions, as_stored=as_stored)
    kept = [r[0] for r in read_table(spark, new).select(landing.BATCH).distinct().collect()]
    journal.note(spark, landing.batches_path(new), [landing.begin_batch(spark, new, files), *kept], "done")


def withdraw_deliveries(spark: SparkSession, bronze: dict[str, str], start: dt.datetime, end: dt.datetime, out: str,
                        audit_log: str, run_time: dt.datetime) -> DataFrame:
    """Write all layers anew under ``out`` as if the files landed in [``start``, ``end``) never had.

    Returns the silver records that changed. The tables read stay as they are. The new ones are at
    ``bronze/orders``, ``silver/orders``, ``gold/daily_sales`` and so on, partitioned as the daily run
    has them, which can go on with them: files that it landed before, withdrawn ones included, don't
    land again. Withdrawing again from the new tables changes nothing.
    """
    with audited(spark, audit_log, "withdraw_deliveries", "bronze", "orders and events") as run:
        run_ts = F.lit(run_time).cast("timestamp")
        gone = (F.col(INGESTED_AT) >= F.lit(start)) & (F.col(INGESTED_AT) < F.lit(end))
        at = RunLayout("", out).table
        orders, events = read_table(spark, bronze["orders"]), read_table(spark, bronze["events"], merge_schema=True)
        _keep_out(spark, bronze["orders"], at("bronze", "orders"), orders, gone, landing.orders_source().partitions)
        _keep_out(spark, bronze["events"], at("bronze", "events"), events, gone, landing.events_source().partitions)
        silver = at("silver", "orders"), at("silver", "events")
        overwrite_table(silver_orders_rows(read_table(spark, at("bronze", "orders")), INGESTED_AT, run_ts), silver[0], ["order_date"])
        overwrite_table(silver_events_rows(read_table(spark, at("bronze", "events")), INGESTED_AT, run_ts), silver[1], ["event_type"])
        done = journal.steps(spark, landing.batches_path(at("bronze", "orders"))).select("step").collect()
        journal.note(spark, f"{silver[0]}_taken", [r[0] for r in done], "done")
        for name in GOLD_BUILDERS:
            gold_job(spark, name, *silver, at("gold", name), run_ts)
        changed = withdrawn_records(clean_orders(orders), "order_id", INGESTED_AT, gone, "orders").unionByName(
            withdrawn_records(clean_events(events), "event_id", INGESTED_AT, gone, "events"))
        run.rows = overwrite_table(changed, f"{out.rstrip('/')}/changed_records")
    return read_table(spark, f"{out.rstrip('/')}/changed_records")


def replay_quarantine(spark: SparkSession, layout: RunLayout, run_time: dt.datetime) -> DataFrame:
    """Return quarantined rows that are only written differently to silver, and build gold from it.

    Returns every row that was in quarantine with its outcome, see
    :func:`strata.operators.repair.judge_repairs`. Repaired rows leave the quarantine tables, held
    ones stay. Which row of a record is the newest is read from all of bronze, so another replay, or
    one after a stop, changes no silver row.
    """
    run_ts, at = F.lit(run_time).cast("timestamp"), layout.table
    silver_rows = {"orders": (silver_orders_rows, "order_date"), "events": (silver_events_rows, "event_type")}
    with audited(spark, layout.audit_log, "replay_quarantine", "silver", "orders and events") as run:
        told, run.rows = [], 0
        for feed, repair in REPAIRS.items():
            finish_removals(spark, at("quarantine", feed))
            quarantined = read_table(spark, at("quarantine", feed), merge_schema=True)
            judged = new_work_path(spark, f"replayed_{feed}")
            judge_repairs(quarantined, landing.landed_rows(spark, at("bronze", feed)), repair, INGESTED_AT).write.parquet(judged)
            rows = read_table(spark, judged)
            build, partition = silver_rows[feed]
            applied = build(rows.where("outcome = 'applied'"), INGESTED_AT, run_ts)
            if not applied.isEmpty():
                run.rows += upsert_table(spark, at("silver", feed), applied, [repair.key], partition)
            remove_rows(spark, at("quarantine", feed), lambda rows, r=repair: r.mark(rows, GONE), [landing.BATCH])
            known = F.col("outcome") != "held"
            told.append(rows.select(F.lit(feed).alias("feed"), "record_id", "reason", F.col("_source_file").alias("source_file"),
                                    F.col(INGESTED_AT).alias("landed_at"), "outcome", F.when(known, repair.business_time()).alias("business_time"),
                                    F.when(known, repair.amount()).alias("amount")))
        for name in GOLD_BUILDERS:
            gold_job(spark, name, at("silver", "orders"), at("silver", "events"), at("gold", name), run_ts)
    return told[0].unionByName(told[1])
