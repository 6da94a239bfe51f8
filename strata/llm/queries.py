"""The operators of this package, applied to the tables of a folder."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (centroids, decontaminate, language_model, licenses, line_rules, mixture, quality, sharding, simhash, spelling,
                        token_counts, token_store, toxicity)
from strata.sources.workspace import new_work_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int):
    """The fold of a document: a checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score. Labels of every fourth fold are held out from learning."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scored = quality.score_quality(docs, labels.where(_fold(4) != 2), label="quality", threshold=0.7)
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, root, "documents"), words=3, bits=3)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds a context of 2048."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return token_counts.token_counts(docs, tokenizer_file("word_bpe_49k.json"), limit=2048)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score. Labels of every fifth fold are held out from learning."""
    docs, labels = table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels")
    scored = toxicity.score_toxicity(docs, labels.where(_fold(5) != 0))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def line_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and its verdict after line-by-line cleaning."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return line_rules.apply_line_rules(docs, clean_text=False)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that every document's notices name."""
    return licenses.scan_licenses(table(spark, root, "documents").select("doc_id", "text"))


def token_id_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's token ids to a new store and reads each back by its key."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    store = token_store.write_store(docs, new_work_path(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return store.read(store.find(token_store.keys_of(docs)), ids=False).drop("copy")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside benchmark passages of 13 words."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, table(spark, root, "benchmark"), window=13, one_in=20)
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mix of all sources at 150 % of their words."""
    mixed = mixture.mix(table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return mixed.select(*first, *[c for c in mixed.columns if c not in first])


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents to 24 shuffled shards and reads back where each one went."""
    shards = sharding.write_shards(table(spark, root, "documents"), new_work_path(spark, "shards"), shards=24)
    raw = F.coalesce(F.col("text"), F.lit(""))
    return shards.select("doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw.cast("binary")).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's cluster among 16, after three rounds."""
    return centroids.cluster_vectors(table(spark, root, "embeddings"), k=16, rounds=3)


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every longer word of the documents and the word that it is a spelling variant of."""
    return spelling.group_spellings(table(spark, root, "documents").select("doc_id", "text"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability. Documents of every tenth fold are held out from learning."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, _fold(10) != 0)
    held_out = F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
