"""Bronze landing: raw files to an append-only table with lineage and a row-count check.

Files land in batches. Before anything is stored, a batch gets a name and the list of its
files, and its rows go to a table partition of its own. A run that stops leaves an open batch.
The next run stores it again from the same files, which replaces whatever the stopped run left
in its partition and touches no other. So a stop at any point loses and repeats nothing.
"""
from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions import utc_date
from strata.operators.quality import row_count_gate, row_count_report_from_counts
from strata.operators.runlog import audited
from strata.sources import journal
from strata.sources.files import (csv_options, json_options, json_records, landed_texts, list_files, overwrite_table,
                                  read_landed_folder, read_table, table_exists, text_schema)
from strata.sources.workspace import new_work_path

ORDER_FILE_COLUMNS = ["order_id", "customer_id", "order_date", "product_name", "amount", "status"]
BRONZE_ORDER_COLUMNS = ORDER_FILE_COLUMNS + ["_ingestion_timestamp", "_source_file", "_layer"]
BRONZE_EVENT_COLUMNS = ["event_id", "user_id", "event_type", "page_url", "event_timestamp", "session_id",
                        "app_version", "context", "_ingestion_timestamp", "_source_file", "_layer"]
# Partition columns of bronze tables: the UTC day a file landed, and the batch it landed in.
INGESTION_DATE = "_ingestion_date"
BATCH = "_batch"


@dataclass
class LandingResult:
    """What one landing run did."""
    files: int
    rows_read: int
    rows_written: int
    report: DataFrame | None


def ledger_path(bronze_path: str) -> str:
    """Where the file lists of a bronze table's batches are, a partition for each."""
    return bronze_path.rstrip("/") + "_files"


def batches_path(bronze_path: str) -> str:
    """Where it is noted which batches were begun and which are done."""
    return bronze_path.rstrip("/") + "_batches"


def audit_path(bronze_path: str) -> str:
    """The audit log of landings for which no other log is named."""
    return bronze_path.rstrip("/") + "_audit"


def listed_files(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The files of all batches: ``path``, ``modified`` and ``_batch``."""
    ledger, begun = ledger_path(bronze_path), journal.steps(spark, batches_path(bronze_path))
    if begun.isEmpty():
        return spark.createDataFrame([], f"path string, modified timestamp, {BATCH} string")
    return read_table(spark, ledger).join(begun.select(F.col("step").alias(BATCH)), BATCH, "left_semi").select("path", "modified", BATCH)


def begin_batch(spark: SparkSession, bronze_path: str, files: DataFrame) -> str:
    """Write down a new batch of ``files`` (``path``, ``modified``) and return its name."""
    batch = journal.new_step()
    files.select("path", "modified").write.mode("overwrite").parquet(f"{ledger_path(bronze_path)}/{BATCH}={batch}")
    journal.note(spark, batches_path(bronze_path), batch, "begun")
    return batch


def landed_rows(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table without the rows of a batch that isn't done."""
    rows = read_table(spark, bronze_path, merge_schema=True)
    left = [batch for batch, _ in journal.open_steps(spark, batches_path(bronze_path))]
    return rows.where(~F.col(BATCH).isin(left)) if left else rows


@dataclass(frozen=True)
class Source:
    """Where the files of one feed are, and how they are read.

    ``schema`` names the fields that get a column; JSON records keep all others in a map.
    """
    raw_path: str
    glob: str
    source_format: str
    options: dict
    schema: StructType | None = None
    by_date: bool = True

    @property
    def partitions(self) -> list[str]:
        return [INGESTION_DATE, BATCH] if self.by_date else [BATCH]

    @property
    def whole_files(self) -> bool:
        """Whether each file is read as one text, so that the rows can come from a listing of the files."""
        return self.source_format == "json" and self.options.get("multiLine", "true") == "true"

    def read(self, spark: SparkSession, landing_root: str, since: int, listed: DataFrame | None = None) -> DataFrame:
        """Rows of the files that arrived from ``since`` (epoch seconds) on, with lineage.

        A feed of ``whole_files`` takes them from the files ``listed`` before, if there are any.
        """
        if self.whole_files and listed is not None:
            recent = listed.where(F.col("modified") >= F.timestamp_seconds(F.lit(since)))
            return json_records(landed_texts(recent), self.schema or StructType([]))
        if self.source_format != "json":
            return read_landed_folder(spark, landing_root, self.raw_path, self.glob, since, self.source_format, self.options, self.schema)
        multi_line = self.options.get("multiLine", "true") == "true"
        text = read_landed_folder(spark, landing_root, self.raw_path, self.glob, since, "text", {"wholetext": str(multi_line).lower()})
        return json_records(text, self.schema or StructType([]), multi_line)


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("_source_file").alias("path")).agg(F.count(F.lit(1)).alias("rows"))


def _land_batch(spark: SparkSession, landing_root: str, source: Source, bronze_path: str, batch: str, tolerance: float,
                listed: DataFrame | None = None) -> LandingResult:
    """Store the files of a begun batch in its partition, check each one's rows and note it as done.

    Listing a folder of many files is costly, so a feed of whole files is read from the files that
    are ``listed`` already. Reading fails if one of them is gone.
    """
    files = read_table(spark, f"{ledger_path(bronze_path)}/{BATCH}={batch}")
    n, earliest = files.agg(F.count(F.lit(1)), F.min(F.unix_timestamp("modified"))).first()
    if listed is None or not source.whole_files:
        listed = list_files(spark, landing_root, source.raw_path, source.glob, earliest)
    seen = listed.join(files, "path", "left_semi").count()
    if seen != n:
        raise RuntimeError(f"{n - seen} of {n} files under {source.raw_path} are gone before they were landed")
    wanted = files.select(F.col("path").alias("_source_file"))
    rows = source.read(spark, landing_root, earliest, listed).join(wanted, "_source_file", "left_semi").withColumn(BATCH, F.lit(batch))
    if source.by_date:
        rows = rows.withColumn(INGESTION_DATE, utc_date(F.col("_ingestion_timestamp")))
    # Counting reads the files once more, without their columns. Keeping all rows for it would take longer.
    expected = _kept(_counts(rows).select(F.col("path").alias("_source_file"), F.col("rows").alias("expected_count")), "landed-files")
    # Without days, all rows go to one partition, which every task can write its share of.
    written = overwrite_table(rows, bronze_path, source.partitions, only_partitions=True, as_stored=not source.by_date)
    if not written:  # files without rows
        journal.note(spark, batches_path(bronze_path), batch, "done")
        return LandingResult(n, 0, 0, None)
    stored = read_table(spark, bronze_path).where(F.col(BATCH) == batch).select("_source_file")
    report = _kept(row_count_report_from_counts(expected, stored, ["_source_file"], tolerance), "landing-report")
    row_count_gate(report)
    journal.note(spark, batches_path(bronze_path), batch, "done")
    read, stored = report.agg(F.sum("expected_count"), F.sum("actual_count")).first()
    return LandingResult(n, int(read), int(stored), report)


def _take_stock(spark: SparkSession, landing_root: str, source: Source, bronze_path: str, files: DataFrame) -> DataFrame:
    """Deal with rows in the table whose ``files`` no batch lists, as in a table that was copied or
    filled by other means.

    Files that are there whole are listed as a batch that is done. Of files that are there in
    part, the table partitions they are in are stored anew without them, so that they can land.
    Returns the files that are left to land.
    """
    if files.isEmpty() or not table_exists(spark, bronze_path):
        return files
    earliest = files.agg(F.min(F.unix_timestamp("modified"))).first()[0]
    table = read_table(spark, bronze_path)
    if not set(source.partitions) <= set(table.columns):
        raise ValueError(f"{bronze_path} is no landing table: it needs the partition columns {source.partitions}")
    there = table.where(F.col("_ingestion_timestamp") >= F.timestamp_seconds(F.lit(earliest))).select("_source_file").groupBy(
        F.col("_source_file").alias("path")).agg(F.count(F.lit(1)).alias("stored")).join(files, "path")
    there = _kept(there, "unlisted-files")
    if there.isEmpty():
        return files
    own = _counts(source.read(spark, landing_root, earliest).join(there.select(F.col("path").alias("_source_file")), "_source_file", "left_semi"))
    judged = _kept(there.join(own, "path", "left").select("path", "modified", (F.col("stored") == F.coalesce("rows", F.lit(0))).alias("whole")), "unlisted-files")
    partial = judged.where("not whole").select(F.col("path").alias("_source_file"))
    if not partial.isEmpty():
        columns = source.partitions
        for part in table.join(partial, "_source_file", "left_semi").select(*columns).distinct().collect():
            inside = " and ".join(f"{c} = '{part[c]}'" for c in columns)
            rest = _kept(table.where(inside).join(partial, "_source_file", "left_anti").drop(*columns), "whole-files")
            rest.write.mode("overwrite").parquet("/".join([bronze_path.rstrip("/"), *(f"{c}={part[c]}" for c in columns)]))
    whole = judged.where("whole")
    if not whole.isEmpty():
        journal.note(spark, batches_path(bronze_path), begin_batch(spark, bronze_path, whole), "done")
    return files.join(whole, "path", "left_anti")


def land_files(spark: SparkSession, landing_root: str, source: Source, bronze_path: str, tolerance: float = 0.01, until=None) -> LandingResult:
    """Store the files of ``source`` that no batch has yet, after any batch that a stopped run left.

    Fails if a file has fewer rows stored than ``floor(rows read * (1 - tolerance))``. ``until``
    leaves later files for another run.
    """
    results = [_land_batch(spark, landing_root, source, bronze_path, batch, tolerance)
               for batch, _ in journal.open_steps(spark, batches_path(bronze_path))]
    listed = list_files(spark, landing_root, source.raw_path, source.glob)
    files = listed.select("path", "modified")
    if until is not None:
        files = files.where(F.col("modified") <= F.lit(until))
    new = _kept(files.join(listed_files(spark, bronze_path), "path", "left_anti"), "new-files")
    new = _take_stock(spark, landing_root, source, bronze_path, new)
    if not new.isEmpty():
        results.append(_land_batch(spark, landing_root, source, bronze_path, begin_batch(spark, bronze_path, new), tolerance, listed))
    return LandingResult(sum(r.files for r in results), sum(r.rows_read for r in results), sum(r.rows_written for r in results),
                         results[-1].report if results else None)


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` as written to the shared work folder, so that later changes don't touch it."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def orders_source(raw_path: str = "landing/orders") -> Source:
    """Order CSV files with a header row; every column is text."""
    return Source(raw_path, "*.csv", "csv", csv_options(True), text_schema(ORDER_FILE_COLUMNS))


def land_orders(spark: SparkSession, landing_root: str, bronze_path: str, raw_path: str = "landing/orders",
                until=None, audit_log: str | None = None) -> LandingResult:
    """Land new order files into bronze, with an audit record of the run."""
    with audited(spark, audit_log or audit_path(bronze_path), "land_orders", "bronze", "orders") as run:
        result = land_files(spark, landing_root, orders_source(raw_path), bronze_path, until=until)
        run.rows = result.rows_written
    return result


# Fields that every event table has, whether or not the landed files carry them yet.
EVENT_RECORD_SCHEMA = StructType([
    StructField(n, StringType(), True)
    for n in ["event_id", "user_id", "event_type", "page_url", "event_timestamp", "session_id", "app_version"]
] + [StructField("context", StructType([StructField("locale", StringType(), True),
                                        StructField("referrer", StringType(), True)]), True)])


def events_source(raw_path: str = "landing/events", schema: StructType = EVENT_RECORD_SCHEMA) -> Source:
    """Event JSON files, an array of objects each. Their table is not split by day, only by batch."""
    return Source(raw_path, "*.json", "json", json_options(True), schema, by_date=False)


def land_events(spark: SparkSession, landing_root: str, bronze_path: str, raw_path: str = "landing/events",
                until=None, schema: StructType = EVENT_RECORD_SCHEMA, audit_log: str | None = None) -> LandingResult:
    """Land new event files into bronze, with an audit record of the run.

    The fields of ``schema`` are columns, and all other fields are in the map ``other_fields``.
    """
    with audited(spark, audit_log or audit_path(bronze_path), "land_events", "bronze", "events") as run:
        result = land_files(spark, landing_root, events_source(raw_path, schema), bronze_path, until=until)
        run.rows = result.rows_written
    return result


def bronze_rows(spark: SparkSession, bronze_path: str, columns: Sequence[str]) -> DataFrame:
    """The given columns of a bronze table's landed rows."""
    df = landed_rows(spark, bronze_path)
    return df.select(*[c for c in columns if c in df.columns])
