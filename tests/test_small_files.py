"""Feeds of very many small files."""
from __future__ import annotations

from pyspark.sql import functions as F

from strata.sources.files import SMALL_FILE_SETTINGS, expect_small_files, list_files, overwrite_table, read_table
from strata.sources.workspace import new_work_path


def test_folders_are_listed_without_sending_each_file_from_a_task(spark):
    root = new_work_path(spark, "feed")
    spark.range(40).select(F.col("id").alias("hour"), F.lit("x").alias("value")).write.partitionBy("hour").text(root)
    session = spark.newSession()
    expect_small_files(session)
    assert all(session.conf.get(k) == v for k, v in SMALL_FILE_SETTINGS.items())
    spark.sparkContext.setJobGroup("listing", "list many folders")
    try:
        files = list_files(session, root, glob="*.txt")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
        assert files.count() == 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_rows_that_come_as_stored_are_written_without_a_shuffle(spark):
    old, new = new_work_path(spark, "old"), new_work_path(spark, "new")
    overwrite_table(spark.range(100).withColumn("part", F.col("id") % 5), old, ["part"])
    spark.sparkContext.setJobGroup("copy", "copy a table")
    try:
        assert overwrite_table(read_table(spark, old).where("id > 9"), new, ["part"], as_stored=True) == 90
        jobs = [spark.sparkContext.statusTracker().getJobInfo(j) for j in spark.sparkContext.statusTracker().getJobIdsForGroup("copy")]
        assert max(len(j.stageIds) for j in jobs) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in read_table(spark, new).collect()} == {(i, i % 5) for i in range(10, 100)}
