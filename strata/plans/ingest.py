"""Metadata-driven landing, restart of an interrupted landing, and gold export."""
from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.operators.runlog import audited, record_outcomes
from strata.operators.serving import SERVING_TABLES, cast_to_serving
from strata.plans import bronze
from strata.sources.files import csv_options, json_options, read_table, text_schema

LANDED_TYPE = StructType([StructField("entity", StringType(), False), StructField("rows_landed", LongType()),
                          StructField("files_landed", LongType())])

_GLOBS = {"csv": "*.csv", "json": "*.json", "parquet": "*.parquet"}


def spec_options(spec: dict) -> dict:
    """Reader options of one source spec."""
    fmt = spec["source_format"]
    if fmt == "csv":
        return csv_options(bool(spec["header"]))
    if fmt == "json":
        return json_options(bool(spec["multi_line"]))
    return {}


def spec_source(spec: dict) -> bronze.Source:
    """What one source spec says about its files. The columns that it names are those of JSON
    records; their other fields are kept in a map."""
    named = dict.fromkeys([*(spec.get("key_columns") or []), *(spec.get("critical_columns") or [])])
    fmt = spec["source_format"]
    return bronze.Source(spec["raw_path"], _GLOBS.get(fmt, "*"), fmt, spec_options(spec), text_schema(list(named)) if fmt == "json" else None, by_date=False)


def ingest_from_specs(spark: SparkSession, specs: DataFrame, landing_root: str, bronze_root: str,
                      tolerance: float = 0.01, audit_log: str | None = None, at_once: int = 8) -> DataFrame:
    """Land each enabled spec's new files into ``bronze_root/<entity>``, ``at_once`` sources at a time.

    Disabled specs are skipped even when files exist. Returns rows and files landed per enabled
    entity: zero when nothing was new, null when its landing failed. A failure doesn't stop the
    other sources; its error is in the audit log, by default ``bronze_root/audit``, where each
    entity gets a record.
    """
    log = audit_log or f"{bronze_root.rstrip('/')}/audit"
    outcomes: list[dict] = []

    def land(spec: dict) -> tuple[str, int | None, int | None]:
        run, start, error = bronze.LandingResult(0, 0, 0, None), dt.datetime.now(dt.timezone.utc), None
        try:
            run = bronze.land_files(spark, landing_root, spec_source(spec), f"{bronze_root.rstrip('/')}/{spec['entity']}", tolerance)
        except Exception as e:  # told in the log and in the result
            if not _missing(e, f"{landing_root.rstrip('/')}/{spec['raw_path'].strip('/')}"):
                error = f"{type(e).__name__}: {e}"
        outcomes.append(dict(pipeline_name="ingest_from_specs", layer="bronze", entity=spec["entity"], run_start=start,
                             run_end=dt.datetime.now(dt.timezone.utc), status="FAILED" if error else "SUCCESS",
                             rows_processed=None if error else run.rows_written, error_message=error))
        return (spec["entity"], None, None) if error else (spec["entity"], run.rows_read, run.files)

    enabled = [r.asDict() for r in specs.filter(F.col("enabled")).orderBy("entity").collect()]
    with ThreadPoolExecutor(at_once) as pool:
        landed = list(pool.map(inheritable_thread_target(spark)(land), enabled))
    if outcomes:
        record_outcomes(spark, log, outcomes)
    return spark.createDataFrame(landed, LANDED_TYPE)


def _missing(error: Exception, folder: str) -> bool:
    """Whether the error says that ``folder`` isn't there: its source has not delivered yet."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND" and folder.split(":", 1)[-1] in str(error)


def resume_landing(spark: SparkSession, landing_root: str, bronze_path: str, raw_path: str = "landing/orders",
                   audit_log: str | None = None) -> bronze.LandingResult:
    """Restart order landing after a stop, with an audit record of the restart.

    Any landing run does the same: it first stores the batch again that the stopped run left,
    which replaces its partial rows, and then lands the remaining files.
    """
    with audited(spark, audit_log or bronze.audit_path(bronze_path), "resume_landing", "bronze", "orders") as run:
        result = bronze.land_files(spark, landing_root, bronze.orders_source(raw_path), bronze_path)
        run.rows = result.rows_written
    return result


def export_gold_files(spark: SparkSession, gold: dict[str, DataFrame], folder: str) -> str:
    """Write every gold table under ``folder/<table>/run=<id>`` as Parquet with its serving
    column types, and then name the run in ``folder/exports``.

    That last write is one small file, so readers (:func:`exported_table`) go from one whole
    run to the next and never see tables of two runs. Returns the run's id.
    """
    run = uuid.uuid4().hex
    for name, df in gold.items():
        cast_to_serving(df, SERVING_TABLES[name]).write.parquet(f"{folder.rstrip('/')}/{name}/run={run}")
    done = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("exported_at"))
    done.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/exports")
    return run


def exported_table(spark: SparkSession, folder: str, name: str, run: str | None = None) -> DataFrame:
    """A gold table as ``run`` exported it; without ``run``, as the last finished one did."""
    base = folder.rstrip("/")
    run = run or read_table(spark, f"{base}/exports").agg(F.max_by("run", "exported_at")).first()[0]
    return read_table(spark, f"{base}/{name}/run={run}")


def read_exported(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Rows of the last finished export with ``table_name`` and ``row_key`` (first column
    as text)."""
    run = read_table(spark, f"{folder.rstrip('/')}/exports").agg(F.max_by("run", "exported_at")).first()[0]
    tables = [exported_table(spark, folder, name, run) for name in names]
    rows = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"))
            for name, df in zip(names, tables)]
    return reduce(DataFrame.unionByName, rows)
