"""A document quality classifier: regularised quadratic discriminant analysis.

Each class of documents is a normal distribution over transformed text statistics. Its
covariance is shrunk towards the pooled one and towards a sphere, so that a few labels are
enough. A document's score follows from the difference of its two log densities, that is
from its Mahalanobis distances, which use the covariances' Cholesky factors.
"""
from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textmap import with_text_columns
from strata.sources.workspace import new_work_path

_SYMBOLS = np.frombuffer(b"#*$%&<>@^~=+_{}[]\\/`", np.uint8)
STATISTICS = ("symbols", "bars", "shouts", "capitals", "digits", "stutter", "variety", "word_length")


def statistics(text: str) -> list[float]:
    """Shares of a text's bytes and words that tell junk from prose, on a log scale.

    The log flattens differences between small shares. A text without words has the
    statistics of a text in which nothing stands out.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n, w = len(raw) + 20, len(words) + 5
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum() / 2 + 20
    repeats = sum(map(eq, words, words[1:]))
    # Distinct words among as many as a text of this length can be expected to vary.
    variety = len(set(words)) / len(words) if words else 1.0
    shares = (counts[_SYMBOLS].sum() / n, counts[124] / n, counts[33] / n, max(0, counts[65:91].sum() - len(words) / 8) / letters,
              counts[48:58].sum() / n, repeats / w)
    return [float(np.log(0.01 + s)) for s in shares] + [float(np.log(0.1 + variety)), float(np.log(2 + min(40, n / w)))]


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log densities' constants of both classes."""

    means: np.ndarray
    whiten: np.ndarray
    constant: np.ndarray
    temper: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        logs = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for m, w, c in zip(self.means, self.whiten, self.constant)]
        return 1 / (1 + np.exp(-np.clip(self.temper * (logs[1] - logs[0]), -50, 50)))


def fit(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrink: float = 0.2, floor: float = 0.02, temper: float = 0.5) -> Discriminant:
    """A discriminant from each class's count, sum and sum of outer products.

    ``shrink`` is the part of the pooled covariance in each class's, ``floor`` the variance added
    to every direction, and ``temper`` scales log densities down, as statistics of a text are not
    as independent as the model has them. A class without rows gets the other's distribution.
    """
    d = len(STATISTICS)
    total = sum(m[0] for m in moments.values())
    if not total:
        return Discriminant(np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2), temper)
    cov = lambda n, s, q: q / n - np.outer(s / n, s / n)
    whole = tuple(sum(m[i] for m in moments.values()) for i in range(3))
    of = {c: moments[c] if moments.get(c, (0,))[0] else whole for c in (0, 1)}
    pooled = sum(m[0] * cov(*m) for m in of.values()) / sum(m[0] for m in of.values())
    means, whiten, constant = [], [], []
    for c in (0, 1):
        n, s, q = of[c]
        mixed = min(1.0, shrink + d / n)
        factor = np.linalg.cholesky((1 - mixed) * cov(n, s, q) + mixed * pooled + floor * np.eye(d))
        means.append(s / n)
        whiten.append(np.linalg.inv(factor))
        prior = (moments.get(c, (0,))[0] + 1) / (total + 2)
        constant.append(np.log(prior) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(constant), temper)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: its key, ``score`` (0 to 1, higher is better) and ``predicted``.

    ``labels`` (key and a 0/1 label) holds what may be learned from: all of it is, in one
    aggregate of sums over the labelled rows. Repeated labels of a key count as the lowest; null
    ones don't count. Null and empty texts get a score like others. Texts are read once.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "statistics")
    with_text_columns(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                      lambda texts: [[statistics(t) for t in texts]],
                      [("x", T.ArrayType(T.DoubleType()))], keep_text=False).write.parquet(path)
    rows = spark.read.parquet(path)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"))
    d = len(STATISTICS)
    at = lambda i: F.col("x")[i]
    sums = [F.sum(at(i)) for i in range(d)] + [F.sum(at(i) * at(j)) for i in range(d) for j in range(i + 1)]
    moments = {}
    for r in rows.join(known, "key").groupBy("label").agg(F.count(F.lit(1)), *sums).collect():
        products = np.zeros((d, d))
        products[np.tril_indices(d)] = r[2 + d:]
        moments[int(r[0])] = (r[1], np.array(r[2:2 + d]), products + np.tril(products, -1).T)
    model = spark.sparkContext.broadcast(fit(moments))

    def judge(batches):
        for b in batches:
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            p = model.value.score(x)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32))], [key, "score", "predicted"])

    return rows.select("key", "x").mapInArrow(judge, f"{key} {dict(docs.dtypes)[key]}, score double, predicted int")
