"""Reading and extending the pipeline's audit log.

The log has one row per stage run (layer, entity) with times, status, rows processed and
error text. These reports summarise stage health, group failures by cause, and work out
which stages of each run day still need to run.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from strata.functions import utc_date
from strata.sources.files import append_table, read_table, table_exists

# The stages of one daily run, in execution order: (layer, entity).
RUN_STAGES = [
    ("bronze", "orders"), ("bronze", "events"),
    ("silver", "orders"), ("silver", "events"),
    ("gold", "daily_sales"), ("gold", "customer_summary"), ("gold", "event_funnel"),
    ("serving", "daily_sales"), ("serving", "customer_summary"), ("serving", "event_funnel"),
]

AUDIT_COLUMNS = ["log_id", "pipeline_name", "layer", "entity", "run_start", "run_end", "status",
                 "rows_processed", "error_message", "created_at"]

OUTCOME_TYPE = StructType([
    StructField("pipeline_name", StringType(), False), StructField("layer", StringType(), False),
    StructField("entity", StringType(), False), StructField("run_start", TimestampType(), False),
    StructField("run_end", TimestampType(), True), StructField("status", StringType(), False),
    StructField("rows_processed", LongType(), True), StructField("error_message", StringType(), True),
])


def run_health(log: DataFrame) -> DataFrame:
    """Per layer and entity: attempts, successes, failures, unfinished stages, mean and
    longest successful duration in seconds, and the latest successful start."""
    ok = F.col("status") == F.lit("SUCCESS")
    secs = (F.unix_micros("run_end") - F.unix_micros("run_start")) / F.lit(1_000_000.0)
    ok_secs = F.when(ok & F.col("run_end").isNotNull(), secs)
    return log.groupBy("layer", "entity").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if(F.col("status") == F.lit("FAILED")).alias("failures"),
        F.count_if(F.col("status") == F.lit("RUNNING")).alias("unfinished"),
        F.avg(ok_secs).alias("avg_seconds"),
        F.max(ok_secs).alias("max_seconds"),
        F.max(F.when(ok, F.col("run_start"))).alias("last_success"))


def error_class(message) -> object:
    """The text before the first colon with outer spaces removed (the whole message if
    it has no colon); NULL for a NULL message."""
    return F.trim(F.substring_index(message, ":", 1))


def failure_causes(log: DataFrame) -> DataFrame:
    """Failed stages per layer and error class: count, first and last start."""
    return (log.filter(F.col("status") == F.lit("FAILED"))
            .withColumn("error_class", error_class(F.col("error_message")))
            .groupBy("layer", "error_class")
            .agg(F.count(F.lit(1)).alias("failures"), F.min("run_start").alias("first_seen"),
                 F.max("run_start").alias("last_seen")))


def resume_from_log(log: DataFrame, stages: Sequence[tuple[str, str]] = tuple(RUN_STAGES)) -> DataFrame:
    """Per run day (UTC date of the start), the stages whose latest log row that day is
    not a success, or that have no row at all; days without a pending stage are absent.

    Each logged day is expanded to its list of stages (a generator, no join of days with
    stages), then matched with each (day, stage)'s latest row by ``log_id``.
    """
    dated = log.withColumn("run_day", utc_date(F.col("run_start")))
    latest = dated.groupBy("run_day", "layer", "entity").agg(
        F.max(F.struct("log_id", "status")).alias("__l"))
    stage_list = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(l).alias("layer"), F.lit(e).alias("entity"))
                           for i, (l, e) in enumerate(stages)])
    grid = (dated.select("run_day").distinct()
            .select("run_day", F.explode(stage_list).alias("s")).select("run_day", "s.*"))
    joined = grid.join(latest, ["run_day", "layer", "entity"], "left")
    return (joined.select("run_day", F.col("stage_no").cast("int").alias("stage_no"), "layer", "entity",
                          F.col("__l.status").alias("last_status"), F.col("__l.log_id").alias("last_log_id"))
            .filter(F.col("last_status").isNull() | (F.col("last_status") != F.lit("SUCCESS"))))


def outcomes_frame(spark: SparkSession, outcomes: Sequence[dict]) -> DataFrame:
    """Stage outcomes (dicts with the fields of :data:`OUTCOME_TYPE`) as a DataFrame,
    in the order given."""
    rows = [tuple(o.get(f.name) for f in OUTCOME_TYPE.fields) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_TYPE)


def append_audit_records(log: DataFrame | None, outcomes: DataFrame, created_at=None,
                         base_id: int | None = None) -> DataFrame:
    """New audit rows for ``outcomes`` with ids continuing the log: greater than every
    existing id and rising in the order the outcomes are given. The log's greatest id is
    ``base_id`` when given, else a scalar subquery over ``log``; the outcomes (one per
    stage run) are numbered by a window.

    Returns only the new rows; append them to the stored log with
    :func:`strata.sources.files.append_table`.
    """
    if base_id is not None:
        base = F.lit(int(base_id)).cast("long")
    else:
        base = log.select(F.coalesce(F.max("log_id"), F.lit(0)).cast("long")).scalar()
    ordered = outcomes.withColumn("__pos", F.monotonically_increasing_id())
    w = Window.orderBy("__pos")
    numbered = ordered.withColumn("__seq", F.row_number().over(w))
    stamp = created_at if created_at is not None else F.current_timestamp()
    return (numbered.withColumn("log_id", F.col("__seq").cast("long") + base)
            .withColumn("created_at", stamp)
            .select(*AUDIT_COLUMNS))


def record_outcomes(spark: SparkSession, audit_path: str, outcomes: Sequence[dict]) -> None:
    """Append audit records for ``outcomes`` to the audit table, ids continuing the log.

    The log's greatest id is read first (one aggregate), so the append never reads the
    table it writes.
    """
    base = 0
    if table_exists(spark, audit_path):
        base = read_table(spark, audit_path).agg(F.max("log_id")).first()[0] or 0
    append_table(spark, append_audit_records(None, outcomes_frame(spark, outcomes), base_id=base), audit_path)


@dataclass
class Run:
    """What a job reports of itself while it runs."""
    rows: int | None = None
    outcome: dict | None = None


@contextmanager
def audited(spark: SparkSession, audit_path: str, pipeline_name: str, layer: str, entity: str) -> Iterator[Run]:
    """Append one audit record for the job inside: a success with the rows it reports, or its error."""
    run, start = Run(), dt.datetime.now(dt.timezone.utc)
    error = None
    try:
        yield run
    except BaseException as e:  # a stopped run is a failed one too
        error = f"{type(e).__name__}: {e}"
        raise
    finally:
        run.outcome = dict(pipeline_name=pipeline_name, layer=layer, entity=entity, run_start=start, run_end=dt.datetime.now(dt.timezone.utc),
                           status="FAILED" if error else "SUCCESS", rows_processed=None if error else run.rows, error_message=error)
        record_outcomes(spark, audit_path, [run.outcome])
