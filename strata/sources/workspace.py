"""Where jobs keep intermediate tables.

Intermediate and rewritten tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder, so that every
executor can read them and they survive the loss of an executor.
"""
from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write intermediate "
                           "tables need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
