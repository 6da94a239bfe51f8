"""Scores texts with a language model that is trained on the corpus itself.

The model is that of :mod:`strata.llm.maxent`. Word counts are exact over all training texts.
Its weights are trained in rounds: every training text is in one round, each task follows the
gradient over its texts, and the tasks' changes are averaged row by row.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import maxent
from strata.llm.textmap import bound_batches
from strata.llm.vocabulary import once_per_worker
from strata.sources.workspace import new_work_path

#: Most words in the list that every worker holds. The counts of others are joined.
LISTED = 500_000
#: Tokens that a task learns from at least, if there are as many.
PER_LEARNER = 4_000_000
#: Rounds of training.
ROUNDS = 2


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token (``token``, ``n``) is in the column ``text``, text ends included."""
    def tally(batches):
        for b in batches:
            words, which, _ = maxent.tokens_of(b.column(0))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(which, minlength=len(words)))], ["token", "n"])

    return texts.select("text").mapInArrow(tally, "token string, n long").where("n > 0").groupBy("token").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> maxent.Vocabulary:
    """The words counted most, at most LISTED, and the masses of the shared places.

    Counts are dealt into steps of an eighth of a power of two; the list ends between two steps.
    """
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect()
    held = np.cumsum([r["words"] for r in steps])
    inside = [r["step"] for r, total in zip(steps, held) if total <= LISTED]
    rows = counts.where(step >= min(inside)).toArrow() if inside else pa.table({"token": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    rows = rows.sort_by([("n", "descending"), ("token", "ascending")])
    words, n = rows["token"].to_numpy(), rows["n"].to_numpy()
    place = F.crc32(F.right("token", F.lit(2)).cast("binary")) % maxent.SHARED
    others = counts.where(~F.col("token").isin([str(w) for w in words[:maxent.FREQUENT]])) if len(words) else counts
    mass = np.full(maxent.SHARED, maxent.ADDED)
    for r in others.groupBy(place.alias("place")).agg(F.sum(F.col("n") + F.lit(maxent.ADDED)).alias("mass")).collect():
        mass[r["place"]] += r["mass"]
    return maxent.Vocabulary(words, n, mass)


def _unpacked(shared) -> maxent.Vocabulary:
    """The vocabulary that a broadcast holds, built once in each worker."""
    return once_per_worker("language model", str(shared.value[3]), lambda: maxent.Vocabulary(*shared.value[:3]))


def _train(texts: DataFrame, words, bias: np.ndarray, tokens: int) -> np.ndarray:
    """The weights after all rounds over the column ``text``."""
    spark = texts.sparkSession
    weights = np.zeros((maxent.ROWS, maxent.WIDE), np.float32)
    moved = [f"w{i}" for i in range(maxent.WIDE)]
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches):
            learner = maxent.Learner(start.value, bias)
            for b in batches:
                distinct, which, lengths = maxent.tokens_of(b.column(0))
                _, place, hashes = _unpacked(words).look_up(distinct)
                learner.learn(maxent.Passage(place[which], hashes[which], lengths))
            rows, seen, change = learner.changes()
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen), *(pa.array(c) for c in (change * seen[:, None]).T.astype(np.float32))],
                                             ["row", "seen", *moved])

        turned = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        changes = turned.coalesce(max(1, tokens // ROUNDS // PER_LEARNER)).mapInArrow(learn, f"row long, seen long, {', '.join(f'{m} float' for m in moved)}")
        mean = changes.groupBy("row").agg(*[(F.sum(m) / F.sum("seen")).cast("float").alias(m) for m in moved]).toArrow()
        weights = weights.copy()
        weights[mean["row"].to_numpy()] += np.stack([mean[m].to_numpy() for m in moved], 1)
        start.unpersist()
    return weights


def score_texts(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the log10 probability of its text.

    ``learn_from`` tells which rows the model learns from; null counts as false. The columns:
    the key, ``n_tokens`` (words and one end), ``n_known`` (those that training texts have),
    ``train_tokens`` (of all training texts), ``base_score`` (from each token's share of the
    training tokens alone) and ``score`` (from the model). Null texts count as empty; a table
    without training texts makes all words equally unknown.
    """
    spark = docs.sparkSession
    bound_batches(spark, rows=4000, size="8m")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    training = rows.where("learn").select("text")
    counts = _stored(count_tokens(training), "token-counts")
    distinct, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    listed = _vocabulary(counts)
    words = spark.sparkContext.broadcast((listed.words, listed.counts, listed.mass, new_work_path(spark, "listed")))
    weights = spark.sparkContext.broadcast(_train(training, words, listed.bias, tokens))
    whole = float(np.log10(tokens + maxent.ADDED * (distinct + 1)))
    kind = docs.schema[key].dataType

    def score(batches):
        for b in batches:
            known = _unpacked(words)
            distinct, which, lengths = maxent.tokens_of(b.column(1))
            at, place, hashes = known.look_up(distinct)
            passage = maxent.Passage(place[which], hashes[which], lengths)
            own = np.where(at >= 0, np.log10(known.counts[np.maximum(at, 0)] + maxent.ADDED) if len(known.counts) else 0.0, 0.0)
            shared = place >= maxent.FREQUENT
            part = np.where(shared, own - np.log10(known.mass)[np.where(shared, place - maxent.FREQUENT, 0)], 0.0)
            ends = np.cumsum(lengths)
            total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[np.concatenate([[0], ends])])
            rest = at[which] < 0
            left = np.concatenate([[0], np.cumsum(rest)])[np.concatenate([[0], ends])].astype(np.int32)
            others = distinct.take(pa.array(which[rest]))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(lengths), pa.array(lengths - np.diff(left)), pa.array(total(own[which])),
                 pa.array(total(maxent.log_chances(weights.value, known.bias, passage) + part[which])), pa.ListArray.from_arrays(pa.array(left), others)],
                ["key", "n_tokens", "known", "base", "model", "others"])

    fields = f"key {kind.simpleString()}, n_tokens long, known long, base double, model double, others array<string>"
    scored = _stored(rows.select("key", "text").mapInArrow(score, fields).withColumn("at", F.monotonically_increasing_id()), "text-scores")
    others = scored.select("at", F.explode("others").alias("token")).join(counts, "token", "left")
    others = others.groupBy("at").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(maxent.ADDED))).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("others").join(others, "at", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * F.lit(whole)).alias("base_score"), (F.col("model") + logs).alias("score"))
