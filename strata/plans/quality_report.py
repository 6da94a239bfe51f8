"""The quality record of one run: row-count, null, schema and duplicate checks on every
layer's output, one row per layer, entity and check."""
from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from strata.operators import quality
from strata.operators.runlog import record_outcomes

REPORT_TYPE = StructType([StructField("layer", StringType(), False), StructField("entity", StringType(), False),
                          StructField("check_name", StringType(), False), StructField("passed", BooleanType(), False),
                          StructField("detail", StringType(), True)])


@dataclass
class LayerOutput:
    """One stage's output and what it is checked against."""
    layer: str
    entity: str
    table: DataFrame
    expected_rows: DataFrame
    critical: list[str]
    columns: list[str]
    key: str | None


def layer_quality_report(spark: SparkSession, outputs: list[LayerOutput], tolerance: float = 0.01,
                         audit_log: str | None = None) -> DataFrame:
    """Run the four checks on each output. ``expected_rows`` holds the rows meant to be
    written; ``key`` is None for layers without a key (bronze), which get no duplicate
    check. ``detail`` names the failing columns or counts and is NULL when the check passed.
    Every failed check is also recorded in the audit table at ``audit_log``."""
    rows, start = [], dt.datetime.now(dt.timezone.utc)
    for o in outputs:
        actual = o.table.count()
        expected = o.expected_rows.count()
        floor_ = quality.minimum_count(expected, tolerance)
        rows.append((o.layer, o.entity, "row_count", actual >= floor_,
                     None if actual >= floor_ else f"{actual} rows written, at least {floor_} of {expected} expected"))
        failed = [(r["column_name"], r["null_count"]) for r in
                  quality.null_report(o.table, o.critical).filter(~F.col("passed")).collect()]
        rows.append((o.layer, o.entity, "nulls", not failed,
                     ", ".join(f"{c} ({n})" for c, n in failed) if failed else None))
        missing = [c for c in o.columns if c not in set(o.table.columns)]
        rows.append((o.layer, o.entity, "schema", not missing, ", ".join(missing) if missing else None))
        if o.key is not None:
            d = quality.duplicate_report(o.table, o.key, o.entity).first()
            rows.append((o.layer, o.entity, "duplicates", bool(d["passed"]),
                         None if d["passed"] else f"{d['duplicate_rows']} duplicate rows on {o.key}"))
    failures = [dict(pipeline_name="layer_quality", layer=layer, entity=entity, run_start=start,
                     run_end=dt.datetime.now(dt.timezone.utc), status="FAILED", rows_processed=None,
                     error_message=f"{check} check FAILED: {detail}")
                for layer, entity, check, passed, detail in rows if not passed]
    if audit_log is not None and failures:
        record_outcomes(spark, audit_log, failures)
    return spark.createDataFrame(rows, REPORT_TYPE)
