"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes the documents that the one before kept, and all but the last return
documents again. ``run`` applies them in order; its result is the last stage's.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import stages
from strata.sources.workspace import new_work_path

STAGES = [
    ("toxicity", stages.without_toxic),
    ("near duplicates", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark_passages),
    ("source mixture", stages.mixed_to_weights),
    ("token ids", stages.as_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``, each written before the next."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
