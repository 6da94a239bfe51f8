"""A store of token ids with keyed access.

Under a store's folder lie

* ``payload/``: files of raw little-endian token ids, 16 bits wide if the vocabulary fits,
  else 32. Documents follow each other in ascending key order, each closed by an end id;
  the files continue each other in the order of their numbers.
* ``index/``: a Parquet table of buckets, each a minimal perfect hash function over its keys
  and, by slot, a fingerprint of the key with the file, offset and length of its ids.
* ``files/``: a Parquet table with a row for each payload file: number, name and first id.

A lookup hashes the key to a bucket and to a slot there, compares the fingerprint and reads
one range of one file, however large the store is.
"""
from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chunks import TextCoder
from strata.llm.textmap import SLICE, bound_batches
from strata.llm.vocabulary import digest, load_tokenizer, once_per_worker

#: Keys in a bucket of the index, on average.
BUCKET_KEYS = 512
_ENTRY = np.dtype([("fingerprint", "<u4"), ("part", "<i4"), ("at", "<i8"), ("n", "<i8")])


def _spread(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    """Positions below ``size``, independent from level to level."""
    x = h1 ^ (h2 + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_hash(h1: np.ndarray, h2: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash function over distinct pairs of 64-bit hashes.

    Level by level, each key marks a position; keys alone on theirs are placed and the rest
    go to the next level. A key's slot is the number of placed positions before its own.
    """
    levels = []
    while len(h1):
        size = 2 * len(h1) + 1
        at = _spread(h1, h2, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = ~alone[at]
        h1, h2 = h1[left], h2[left]
        if len(levels) > 200:
            raise ValueError("two keys have the same 128-bit hash")
    return levels


def slots(levels: list[np.ndarray], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 for some keys that are not in the function's set."""
    out, before = np.full(len(h1), -1, np.int64), 0
    left = np.arange(len(h1))
    for level, alone in enumerate(levels):
        at = _spread(h1[left], h2[left], level, len(alone))
        found = alone[at]
        out[left[found]] = before + np.cumsum(alone)[at[found]] - 1
        before += int(alone.sum())
        left = left[~found]
    return out


def _hashed(key: Column, copy: Column, buckets: int) -> list[Column]:
    h1 = F.xxhash64(key, copy)
    return [h1.alias("h1"), F.xxhash64(copy, key, F.lit(1)).alias("h2"),
            F.pmod(F.shiftright(h1, 20), F.lit(buckets)).alias("bucket")]


class TokenStore:
    """A store that was written by :func:`write_store`."""

    def __init__(self, spark: SparkSession, path: str, wide: bool, buckets: int):
        self.spark, self.path, self.wide, self.buckets = spark, path, wide, buckets
        self.index, self.files = spark.read.parquet(f"{path}/index"), spark.read.parquet(f"{path}/files")

    def find(self, keys: DataFrame, key: str = "doc_id") -> DataFrame:
        """``keys`` (columns ``key`` and ``copy``, the number of a repeated key's row from 0)
        with ``part``, ``at`` and ``n``: the file, first id in it and number of ids. Keys that
        the store lacks are left out, but for one in four billion."""
        asked = keys.select(F.col(key).alias("key"), F.col("copy").cast("long").alias("copy"),
                            *_hashed(F.col(key), F.col("copy").cast("long"), self.buckets))
        kind = dict(keys.dtypes)[key]

        def resolve(wanted: pa.Table, index: pa.Table) -> pa.Table:
            if not index.num_rows:
                return pa.table([*wanted.select(["key", "copy"]).slice(0, 0).columns, pa.array([], pa.int32()),
                                 pa.array([], pa.int64()), pa.array([], pa.int64())], ["key", "copy", "part", "at", "n"])
            sizes, marks, entries = (index[c][0].as_py() for c in ("sizes", "marks", "entries"))
            h1, h2 = (wanted[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
            bits = np.unpackbits(np.frombuffer(marks, np.uint8))[:sum(sizes)].astype(bool)
            slot = slots(np.split(bits, np.cumsum(sizes)[:-1]), h1, h2)
            found = np.frombuffer(entries, _ENTRY)[np.maximum(slot, 0)]
            same = (slot >= 0) & (found["fingerprint"] == h2.astype(np.uint32))
            kept = wanted.select(["key", "copy"]).filter(pa.array(same))
            return pa.table([*kept.columns, *(pa.array(np.ascontiguousarray(found[f][same])) for f in ("part", "at", "n"))],
                            ["key", "copy", "part", "at", "n"])

        return asked.groupBy("bucket").cogroup(self.index.groupBy("bucket")).applyInArrow(
            resolve, f"key {kind}, copy long, part int, at long, n long").withColumnRenamed("key", key)

    def read(self, found: DataFrame, key: str = "doc_id", ids: bool = True) -> DataFrame:
        """The ids of what :meth:`find` found: ``start`` (ids of all documents before it),
        ``n_tokens``, ``ids_crc32`` over the ids as 32-bit numbers and, if wanted, ``ids``."""
        names = self.spark.sparkContext.broadcast({r["part"]: (r["name"], r["start"]) for r in self.files.collect()})
        folder, kind = f"{self.path}/payload", np.dtype("<u4" if self.wide else "<u2")
        near = found.select(key, "copy", "part", "at", "n").repartitionByRange("part", "at").sortWithinPartitions("part", "at")

        def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = pafs.FileSystem.from_uri(folder)
            part, file = None, None
            for batch in batches:
                out: list[tuple] = []
                for p, at, n in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                    if p != part:
                        part, file = p, fs.open_input_file(f"{root}/{names.value[p][0]}")
                    raw = np.frombuffer(file.read_at(n * kind.itemsize, at * kind.itemsize), kind).astype("<u4")
                    out.append((names.value[p][1] + at, n, zlib.crc32(raw), raw if ids else None))
                columns = [pa.array([o[i] for o in out], pa.int64()) for i in range(3)]
                columns += [pa.array([o[3] for o in out], pa.list_(pa.int64()))] if ids else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *columns], [key, "copy", *fields])

        fields = ["start", "n_tokens", "ids_crc32"] + ["ids"] * ids
        return near.mapInArrow(load, f"{key} {dict(found.dtypes)[key]}, copy long, start long, n_tokens long, "
                                     f"ids_crc32 long" + ", ids array<long>" * ids)


def keys_of(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The keys under which a store holds ``docs``: each key with its rows' numbers from 0."""
    return docs.groupBy(key).count().select(key, F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy"))


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, key: str = "doc_id",
                text: str = "text", file_bytes: int = 32 << 20) -> TokenStore:
    """Encode every text and write it to a new store under ``path``.

    Texts are encoded as the tokenizer encodes them whole, without added special tokens, and
    ``end_id`` closes each. Null and empty texts have the end id alone. A null key sorts
    first and is a key like others; rows that repeat a key are numbered from 0. An empty
    table gives an empty store. The tokenizer must be of the byte-level kind that joins a
    word with the space before it. The driver reads ``tokenizer_file`` and holds one row per
    payload file (``file_bytes`` of text).
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    wide = max(load_tokenizer(definition).get_vocab_size(), end_id + 1) > 1 << 16
    kind, shared, name = np.dtype("<u4" if wide else "<u2"), spark.sparkContext.broadcast(definition), digest(definition)
    folder, end = f"{path}/payload", np.array([end_id], kind).tobytes()
    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = once_per_worker("text coder", f"{name} {kind}", lambda: TextCoder(shared.value, kind))
        fs, root = pafs.FileSystem.from_uri(folder)
        part, file, at = TaskContext.get().partitionId(), None, 0
        own = f"{part:06d}-{uuid.uuid4().hex[:12]}.ids"  # a repeated task writes another file
        before, run, head = object(), 0, True
        try:
            for batch in batches:
                file = file or fs.open_output_stream(f"{root}/{own}")
                for start in range(0, batch.num_rows, SLICE):
                    piece, rows = batch.slice(start, SLICE), []
                    for k, ids in zip(piece.column(0).to_pylist(), coder.encode([t or "" for t in piece.column(1).to_pylist()])):
                        head = head and (k == before or not at)
                        run = run + 1 if at and k == before else 0
                        before, n = k, len(ids) // kind.itemsize + 1
                        file.write(ids + end)
                        rows.append((run, at, n, head))
                        at += n
                    yield pa.RecordBatch.from_arrays(
                        [piece.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
                         pa.array([r[3] for r in rows]), pa.array([part] * len(rows), pa.int32()), pa.array([own] * len(rows))],
                        ["key", "run", "at", "n", "head", "part", "name"])
        finally:
            if file:
                file.close()

    size = docs.agg(F.sum(F.octet_length(text) + F.lit(16))).first()[0] or 0
    tied = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.rand(7).alias("tie"))
    placed = tied.repartitionByRange(max(1, -(-size // file_bytes)), "key", "tie").sortWithinPartitions("key", "tie")
    placed.select("key", "text").mapInArrow(
        write, f"key {dict(docs.dtypes)[key]}, run long, at long, n long, head boolean, part int, name string").write.parquet(f"{path}/records")
    records = spark.read.parquet(f"{path}/records")

    files = records.groupBy("part", "name").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"), F.min_by("key", "at").alias("first"),
                                                F.max_by("key", "at").alias("last"), F.max_by("run", "at").alias("run")).orderBy("part").collect()
    start, earlier, last, held = 0, [], object(), 0
    for r in files:  # a key's rows may go on from file to file
        held = held if r["first"] == last else 0
        earlier.append((r["part"], r["name"], start, held))
        held = r["run"] + 1 + (held if r["first"] == r["last"] else 0)
        start, last = start + r["n"], r["last"]
    table = spark.createDataFrame(earlier, "part int, name string, start long, held long")
    table.write.parquet(f"{path}/files")

    buckets = max(1, -(-sum(r["rows"] for r in files) // BUCKET_KEYS))
    counted = records.join(table.select("part", "held"), "part").withColumn(
        "copy", F.col("run") + F.when(F.col("head"), F.col("held")).otherwise(0))
    hashed = counted.select(*_hashed(F.col("key"), F.col("copy"), buckets), "part", "at", "n")

    def build(group: pa.Table) -> pa.Table:
        h1, h2 = (group[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        levels = build_hash(h1, h2)
        entries, slot = np.zeros(len(h1), _ENTRY), slots(levels, h1, h2)
        entries["fingerprint"][slot] = h2.astype(np.uint32)
        for field in ("part", "at", "n"):
            entries[field][slot] = group[field].to_numpy()
        return pa.table({"bucket": group["bucket"][:1], "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
                         "marks": [np.packbits(np.concatenate(levels)).tobytes()], "entries": [entries.tobytes()]})

    hashed.groupBy("bucket").applyInArrow(build, "bucket long, sizes array<int>, marks binary, entries binary").write.parquet(f"{path}/index")
    return TokenStore(spark, path, wide, buckets)
