"""Shuffling a corpus into shards, in two passes.

The first pass scatters the records over buckets by seeded hashes. A bucket holds about as
many bytes as a task can shuffle in memory, and a shard has as many buckets as it needs.
The second pass loads each bucket, puts it into a random order (Fisher-Yates) and writes
it. A record's place in its shard follows from its place in the bucket and the sizes of
the shard's earlier buckets.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textmap import bound_batches


def shard_of(key: str, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the key is highest.

    The key and the number of shards alone decide. With one more shard, a record stays or
    goes into the new one.
    """
    ranks = [F.struct(F.xxhash64(F.col(key), F.lit(s), F.lit(seed)).alias("rank"), F.lit(s).alias("shard"))
             for s in range(shards)]
    return (F.greatest(*ranks) if shards > 1 else ranks[0])["shard"]


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text",
                 seed: int = 17, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write ``docs`` as shuffled shards under ``path`` and return them as read back.

    The result has the columns of ``docs`` and ``shard``, ``slot`` (from 0, without gaps in
    each shard) and ``grown_shard``, the shard with one shard more; columns of ``docs`` with
    these names are replaced. Reruns over the same rows agree. Null texts and null keys are
    records like others; an empty table gives no rows. Rows that repeat in key and text
    share a bucket.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    own = {"shard", "slot", "grown_shard", "bucket"}
    docs = docs.select(*[c for c in docs.columns if c.lower() not in own])
    total = docs.agg(F.sum(F.octet_length(text) + F.lit(64))).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    placed = docs.withColumns({
        "shard": shard_of(key, shards, seed), "grown_shard": shard_of(key, shards + 1, seed),
        "bucket": F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)), F.lit(per_shard)).cast("int")})
    sizes: dict[int, dict[int, int]] = {}
    for r in placed.groupBy("shard", "bucket").count().collect():  # a row for each bucket of bucket_bytes
        sizes.setdefault(r["shard"], {})[r["bucket"]] = r["count"]
    starts = spark.sparkContext.broadcast(_starts(sizes))
    schema = T.StructType(placed.drop("bucket").schema.fields + [T.StructField("slot", T.LongType())])
    names, at = schema.names, placed.columns.index("bucket")

    def shuffled(group: pa.Table) -> pa.Table:
        shard, bucket = group.column("shard")[0].as_py(), group.column(at)[0].as_py()
        order = pc.sort_indices(group.select([key, text]), [(key, "ascending"), (text, "ascending")]).to_numpy()
        mixed = order[np.random.default_rng([seed, shard, bucket]).permutation(len(order))]
        slots = pa.array(np.arange(len(order), dtype=np.int64) + starts.value[shard, bucket])
        kept = group.take(pa.array(mixed)).remove_column(at)
        return pa.Table.from_arrays([*kept.columns, slots], names)

    (placed.groupBy("shard", "bucket").applyInArrow(shuffled, schema)
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    return spark.read.schema(schema).parquet(path)


def _starts(sizes: dict[int, dict[int, int]]) -> dict[tuple[int, int], int]:
    out = {}
    for shard, of in sizes.items():
        at = 0
        for bucket in sorted(of):
            out[shard, bucket], at = at, at + of[bucket]
    return out
