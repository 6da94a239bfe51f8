"""Removing rows from stored Parquet tables.

Only the partitions that hold such rows are written again. What stays of them is staged first and
then swapped in; a swap that was stopped is finished by the next removal from the table.
"""
from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import journal
from strata.sources.files import overwrite_table, read_table
from strata.sources.workspace import new_work_path

#: The boolean column that marks the rows to remove.
GONE = "__gone"
_FILE, _FOLDER = "__file", "__folder"


def _swap(spark: SparkSession, path: str, staged: str, partition_by: Sequence[str], emptied: Sequence[str], some_left: bool) -> None:
    rows = read_table(spark, staged)
    if some_left:
        overwrite_table(rows, path, partition_by, only_partitions=bool(partition_by))
    for folder in emptied:
        rows.drop(*partition_by).limit(0).write.mode("overwrite").parquet(folder)


def finish_removals(spark: SparkSession, path: str) -> None:
    """Finish a removal from the table at ``path`` that was stopped while it swapped partitions."""
    removals = path.rstrip("/") + "_removals"
    for step, detail in journal.open_steps(spark, removals):
        _swap(spark, path, **json.loads(detail))
        journal.note(spark, removals, step, "done")


def remove_rows(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()) -> int:
    """Remove the rows that ``mark`` gives a true ``GONE`` column; returns how many.

    ``mark`` gets the table's rows and must return each of them once, with its columns. The names
    of the folders that change must fit the driver; the table's other folders aren't read twice.
    """
    finish_removals(spark, path)
    files = mark(read_table(spark, path, merge_schema=True).withColumn(_FILE, F.col("_metadata.file_path"))).groupBy(_FILE).agg(
        F.count_if(GONE).alias("gone"), F.count_if(~F.col(GONE)).alias("left"))
    file = F.replace(F.col(_FILE), F.lit("+"), F.lit("%2B"))  # a plus sign is no space here
    folder = F.url_decode(F.regexp_extract(file, "^(.*)/[^/]*$", 1))  # once a file, not for every row
    found = files.groupBy(folder.alias(_FOLDER)).agg(F.sum("gone").alias("gone"), F.sum("left").alias("left")).where("gone > 0").collect()
    if not found:
        return 0
    touched = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*[r[_FOLDER] for r in found])
    staged = new_work_path(spark, "left")
    mark(touched).where(~F.col(GONE)).drop(GONE).write.parquet(staged)
    detail = {"staged": staged, "partition_by": list(partition_by), "emptied": [r[_FOLDER] for r in found if not r["left"]],
              "some_left": any(r["left"] for r in found)}
    removals, step = path.rstrip("/") + "_removals", journal.new_step()
    journal.note(spark, removals, step, "begun", json.dumps(detail))
    _swap(spark, path, **detail)
    journal.note(spark, removals, step, "done")
    return sum(r["gone"] for r in found)
