"""Stages of a corpus pipeline: each takes documents and decides what becomes of them.

A stage gets ``(spark, docs, root)``, where ``root`` is the folder of the tables that it may
look things up in, and works on any ``docs`` with the columns ``doc_id``, ``text`` and ``source``.
All but the last return rows with the columns of ``docs``. No stage fails on null or empty
texts, repeated rows or an empty table.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, mixture, simhash, token_store, toxicity
from strata.llm.queries import table, tokenizer_file
from strata.sources.workspace import new_work_path


def _beside(docs: DataFrame, add) -> DataFrame:
    """What ``add`` makes of ``docs`` packed into one column ``row``, beside the columns that it reads.

    No column of ``docs`` can then clash with those that an operator adds.
    """
    return add(docs.select("doc_id", "text", F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the toxicity model, trained on all labels, doesn't call toxic."""
    scored = _beside(docs, lambda d: toxicity.score_toxicity(d, table(spark, root, "labels"), keep_text=True))
    return _unpacked(scored.where("predicted = 0"), docs.columns)


def _identity() -> Column:
    """Tells documents apart that lack an id or share one. Sorts by id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Documents that lack an id or share one are still documents of their own; only rows that
    repeat id and text count as one.
    """
    groups = simhash.near_duplicates(docs.select(_identity().alias("id"), "text"), key="id", words=3, bits=3)
    first = groups.where("id = component_id").select("id").distinct()
    rows = docs.select(_identity().alias("id"), F.struct(*docs.columns).alias("row"))
    return rows.join(first, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of which less than a twentieth lies in benchmark passages."""
    found = _beside(docs, lambda d: decontaminate.contamination(d, table(spark, root, "benchmark"), keep_text=True))
    return _unpacked(found.where("not contaminated"), docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mixture of their sources takes them: not at all, once or twice.

    Of rows that repeat id, source and text, one stands for all and comes as often as they are taken.
    """
    identity = F.struct(_identity(), "source").cast("string").alias("id")
    mixed = mixture.mix(docs.select(identity, "source", "text"), weights=(5, 2, 1), share=1.5, most=2, key="id")
    copies = mixed.where("copies > 0").groupBy("id").agg(F.sum("copies").cast("int").alias("copies"))
    rows = docs.select(identity, F.struct(*docs.columns).alias("row")).join(copies, "id").dropDuplicates(["id"])
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def as_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the documents' token ids to a store and returns, from it, where each one's are."""
    store = token_store.write_store(docs, new_work_path(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return store.read(store.find(token_store.keys_of(docs)), ids=False)
