"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, or eight bytes at fixed positions. Two fingerprints within
three bits differ in at most three bytes, so they share at least five. An inverted index
over byte positions finds such pairs: its postings are keyed by four positions and their
bytes, and the fourteen sets of positions are chosen so that any five shared bytes hold
one of them. Postings stay short, as a key has 32 bits. Pairs that meet in a posting have
their shared bytes tallied and, from the guaranteed number on, their bits compared.
"""
from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import connected_components
from strata.llm.textmap import with_text_columns
from strata.sources.workspace import new_work_path

#: Shingles hashed at once: bounds the memory that one very long text takes.
BLOCK = 1 << 18
_PAIRINGS = [((0, 1), (2, 3)), ((0, 2), (1, 3)), ((0, 3), (1, 2))]
#: Sets of four byte positions; every set of five positions contains one of them.
POSITIONS = [(0, 1, 2, 3), (4, 5, 6, 7)] + [
    a + (b[0] + 4, b[1] + 4) for pair in _PAIRINGS for a in pair for b in pair]


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    Words are what ASCII white space separates, with A-Z in lower case. Each run of
    ``words`` words (all words, where there are fewer) is hashed with XXH64, repeats
    included; a bit is set if more than half of the hashes have it. No words give zero.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = tokens[start:start + BLOCK + words - 1]
        runs = zip(*(part[i:] for i in range(words))) if len(tokens) >= words else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` without its text, with the column ``fingerprint`` (long)."""
    return with_text_columns(docs, text, lambda texts: [[fingerprint(t, words, seed) for t in texts]],
                             [("fingerprint", T.LongType())], keep_text=False)


def _byte(column: str, position: int) -> F.Column:
    return F.shiftrightunsigned(F.col(column), 56 - 8 * position).bitwiseAND(F.lit(255))


def links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints, ``a < b``, within ``bits`` bits (at most 3)."""
    if not 0 <= bits <= 3:
        raise ValueError("the index guarantees pairs of up to 3 differing bits")
    keys = [F.struct(F.lit(k).alias("set"), sum(
        (_byte("fingerprint", p) * (1 << 8 * i) for i, p in enumerate(chosen)), F.lit(0)).alias("bytes"))
        for k, chosen in enumerate(POSITIONS)]
    postings = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("k"))
    left = postings.select(F.col("k.set").alias("set"), F.col("k.bytes").alias("bytes"), F.col("fingerprint").alias("a"))
    right = left.withColumnRenamed("a", "b")
    shared = sum((F.when(_byte("a", p) == _byte("b", p), 1).otherwise(0) for p in range(8)), F.lit(0))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    met = (left["set"] == right["set"]) & (left["bytes"] == right["bytes"]) & (F.col("a") < F.col("b"))
    return left.join(right, met & (shared >= 8 - bits) & (differ <= bits)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: its key, ``fingerprint`` (hex) and ``component_id``.

    Documents link if their fingerprints differ in at most ``bits`` bits; ``component_id``
    is the smallest key reachable over links, the row's own included. Rows without words
    have the fingerprint zero and link like others. Null keys keep their row and are never
    the smallest, so a component of null keys only has a null id. Repeated rows stay.

    Equal fingerprints meet in an aggregate first, so copies never form pairs.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "fingerprints")
    fingerprints(docs.select(F.col(key).alias("doc_key"), F.col(text).alias("text")), "text", words).write.parquet(path)
    prints = spark.read.parquet(path)
    roots = connected_components(links(prints, bits)).withColumnRenamed("node", "fingerprint")
    least = prints.groupBy("fingerprint").agg(F.min("doc_key").alias("least"))
    grouped = least.join(roots, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least")
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = grouped.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("doc_key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

