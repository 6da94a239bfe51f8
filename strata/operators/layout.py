"""Table layout jobs: compaction, Z-order clustering and a partitioned cache.

Each rewrite reads a table and writes it to a new path with the rows unchanged; only how
rows are spread over files differs.
"""
from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from strata.sources.files import read_table
from strata.sources.workspace import new_work_path


#: Folder name of a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Stored bytes that a task of a compaction rewrites, about. In memory they take several times as much.
TASK_BYTES = 32 * 1024 * 1024


def partition_sizes(spark: SparkSession, path: str, partition_cols: Sequence[str], target_file_bytes: int = 0) -> DataFrame:
    """Per table partition its bytes, its ``files`` and how many of them are ``small`` (below
    the target), from the file listing. No rows are read."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    values = [F.url_decode(F.replace(F.regexp_extract("path", f"/{c}=([^/]*)/", 1), F.lit("+"), F.lit("%2B"))).alias(f"__p_{c}")
              for c in partition_cols]
    return listing.select(*values, "length").groupBy(*[f"__p_{c}" for c in partition_cols]).agg(
        F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"), F.count_if(F.col("length") < target_file_bytes).alias("small"))


def compact_table(spark: SparkSession, src: str, dst: str, partition_cols: Sequence[str],
                  target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite the table at ``src`` into ``dst`` with at most one file per table partition
    below ``target_file_bytes``.

    Rows are spread over a partition's files by a hash, so a large partition is written by
    several tasks. Their number follows from the bytes at ``src``, which may shrink when small
    files become large ones. Partitions that got several small files for that reason are
    written again with fewer, sized by what they take at ``dst``. The number of tasks grows with the
    table, so that none has to hold more of a larger one.
    """
    df = read_table(spark, src)
    keys = [f"__p_{c}" for c in partition_cols]
    keyed = df.withColumns({f"__p_{c}": F.coalesce(F.col(c).cast("string"), F.lit(NULL_PARTITION)) for c in partition_cols})
    fitting = F.greatest(F.lit(1), F.floor(F.col("bytes") / F.lit(1.1 * target_file_bytes)))

    def rewrite(files: DataFrame, mode: str) -> None:
        stored = files.agg(F.sum("bytes")).first()[0] or 0
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored // TASK_BYTES))
        # One row per table partition: bounded by the folders of the table.
        spread = keyed.join(F.broadcast(files), keys).withColumn("__s", F.pmod(F.xxhash64(*df.columns), F.col("__k")))
        (spread.repartition(tasks, *partition_cols, "__s").select(*df.columns).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(dst))

    rewrite(partition_sizes(spark, src, partition_cols).select(*keys, "bytes", fitting.alias("__k")), "errorifexists")
    while True:
        written = partition_sizes(spark, dst, partition_cols, target_file_bytes).where("small > 1")
        path = new_work_path(spark, "compaction")
        written.select(*keys, "bytes", F.least(fitting, F.col("files") - 1).alias("__k")).write.parquet(path)
        again = read_table(spark, path)
        if again.isEmpty():
            return
        rewrite(again, "overwrite")


def _order_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """For each column a number that rises with its values.

    For text it is made of the seven bytes after the beginning that all values share.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    texts = [c for c in columns if isinstance(kinds[c], StringType)]
    ends = df.agg(F.lit(0), *[f(c) for c in texts for f in (F.min, F.max)]).first()[1:] if texts else []
    shared = {c: len(commonprefix([(low or "").encode(), (high or "").encode()])) for c, low, high in zip(texts, ends[::2], ends[1::2])}

    def key(c: str) -> Column:
        if c in shared:
            after = F.hex(F.substring(F.col(c).cast("binary"), F.lit(shared[c] + 1), F.lit(7)))
            return F.when(F.col(c).isNotNull(), F.conv(F.rpad(after, 14, "0"), 16, 10).cast("double"))
        if isinstance(kinds[c], (DateType, TimestampType)):
            return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
        return F.col(c).cast("double")

    return [key(c) for c in columns]


def _bucket(key: Column, bounds: Sequence[float]) -> Column:
    """How many of the sorted split points are at or below the value, by binary search; 0 for NULL."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys, side="right"))

    return F.when(key.isNotNull(), place(key)).otherwise(0) if bounds else F.lit(0)


def interleave(a, b, bits: int):
    """Morton code of two non-negative ``bits``-bit integers: bit i of ``a`` goes to
    position 2i+1 and bit i of ``b`` to 2i."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z + F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("long"), 2 * i + 1) \
              + F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("long"), 2 * i)
    return z


def zorder_cluster(df: DataFrame, columns: Sequence[str], dst: str, rows_per_file: int = 5_000_000, bits: int = 8) -> int:
    """Rewrite ``df`` to ``dst`` in files of about ``rows_per_file`` rows, ordered along a Z-curve of
    two columns; returns the number of files asked for.

    Each column is cut into up to ``2**bits`` buckets of about equal size. The split points come
    from quantile summaries that tasks build side by side and merge, over all rows. The bucket
    numbers are bit-interleaved, and the rows are range-partitioned and sorted by that key, so each
    file covers a compact box of both columns.
    """
    a, b = _order_keys(df, columns)
    shares = F.array(*[F.lit(i / 2 ** bits) for i in range(1, 2 ** bits)])
    rows, *splits = df.select(a.alias("a"), b.alias("b")).agg(F.count(F.lit(1)), *[F.percentile_approx(c, shares, 20 * 2 ** bits) for c in "ab"]).first()
    bounds = [sorted(set(s or [])) for s in splits]
    files = max(1, -(-rows // rows_per_file))
    placed = df.withColumns({"__a": _bucket(a, bounds[0]), "__b": _bucket(b, bounds[1])})  # once a row, not for every bit
    keyed = placed.withColumn("__z", interleave(F.col("__a"), F.col("__b"), bits)).drop("__a", "__b")
    (keyed.repartitionByRange(files, "__z").sortWithinPartitions("__z").drop("__z")
     .write.mode("errorifexists").parquet(dst))
    return files


@contextmanager
def partitioned_cache(df: DataFrame, column: str, partitions: int | None = None) -> Iterator[DataFrame]:
    """``df`` hash-partitioned by ``column`` and kept for reuse while the ``with`` block runs.

    All rows of a value, NULL included, share a partition. They are kept in memory, spilling to
    disk, from the first read on, and released when the block ends, also by an error.
    """
    parted = (df.repartition(partitions, column) if partitions else df.repartition(column)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield parted
    finally:
        parted.unpersist()


def scan_date_range(spark: SparkSession, path: str, column: str, d0, d1) -> DataFrame:
    """Rows of a table partitioned by ``column`` with ``d0 <= column <= d1``; the filter
    is on the partition column, so partitions outside the range are not read."""
    return read_table(spark, path).filter(F.col(column).between(F.lit(d0).cast("date"), F.lit(d1).cast("date")))
