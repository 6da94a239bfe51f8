"""Carrying out customers' requests to be erased."""
from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import trim_spaces
from strata.operators.removal import GONE, finish_removals, remove_rows
from strata.operators.runlog import audited
from strata.sources.files import read_table
from strata.sources.workspace import new_work_path


@dataclass(frozen=True)
class Holder:
    """A stored table with a ``customer_id`` column."""
    path: str
    partition_by: Sequence[str] = field(default=())


def erase_customers(spark: SparkSession, requests: DataFrame, bronze: Holder, silver: Holder, others: Sequence[Holder],
                    audit_log: str) -> DataFrame:
    """Remove every row of the customers in ``requests`` (column ``customer_id``) from the bronze and
    silver orders and from ``others``: history, quarantine, customer summary, customer lookup.

    A row is a customer's if its id, without outer spaces, is exactly the requested one. Returns each
    requested customer with the rows that bronze and silver had; zeros where there was nothing, so
    also when the job is repeated. Bronze goes last: as long as a stopped job's requests have
    rows anywhere, running it again removes them. The audit record counts rows and names nobody.

    Daily totals hold no customer ids and stay until they are built again. Landed files aren't
    touched; finished batches don't land again.
    """
    with audited(spark, audit_log, "erase_customers", "all", "customers") as run:
        work = new_work_path(spark, "erasure")
        requests.where("customer_id is not null").select("customer_id").distinct().write.parquet(f"{work}/requests")
        asked = read_table(spark, f"{work}/requests")
        marked = asked.select(F.col("customer_id").alias("__asked"))
        same = trim_spaces(F.col("customer_id")) == F.col("__asked")

        def mark(rows: DataFrame) -> DataFrame:
            return rows.join(marked, same, "left").withColumn(GONE, F.col("__asked").isNotNull()).drop("__asked")

        def count(holder: Holder, name: str) -> DataFrame:
            finish_removals(spark, holder.path)
            ids = read_table(spark, holder.path).select(trim_spaces(F.col("customer_id")).alias("customer_id"))
            return ids.join(asked, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))

        report = asked.join(count(bronze, "bronze_rows"), "customer_id", "left").join(count(silver, "silver_rows"), "customer_id", "left")
        report.fillna(0, ["bronze_rows", "silver_rows"]).write.parquet(f"{work}/report")
        holders = [*others, silver, bronze]
        run.rows = sum(remove_rows(spark, h.path, mark, h.partition_by) for h in holders)
        left = [h.path for h in holders if not read_table(spark, h.path).join(marked, same, "left_semi").isEmpty()]
        if left:
            raise RuntimeError(f"Erasure check FAILED: rows of requested customers are left in {left}")
    return read_table(spark, f"{work}/report")
