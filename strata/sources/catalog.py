"""Named tables stored as Parquet under one root folder.

A :class:`Catalog` maps a table name to ``<root>/<name>.parquet`` and reads it with
Spark, so filters and column selections of later steps push down into the scan.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Catalog:
    """Tables of one environment, read lazily from ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # The shop's raw inputs.
    def order_feed(self) -> DataFrame:
        return self.table("order_feed")

    def event_feed(self) -> DataFrame:
        return self.table("event_feed")

    def customer_ref(self) -> DataFrame:
        return self.table("customer_ref")

    def source_specs(self) -> DataFrame:
        return self.table("source_specs")

    def served_daily_sales(self) -> DataFrame:
        return self.table("served_daily_sales")

    def run_log(self) -> DataFrame:
        return self.table("run_log")
