"""K-means over integer vectors, with an exact search for the nearest centroid.

The search is that for equal-average equal-variance neighbours. Centroids are sorted by the
mean of their components. For each vector, the scan starts at its own mean and goes outward.
It ends when the difference of means alone puts all centroids further out beyond the best one
found. Before that, centroids whose deviation differs too much are passed over. What is left
is compared in integers.
"""
from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import new_work_path

#: Components are held within this bound, so that squared distances fit 64 bits.
BOUND = 1 << 27
#: Allowance for rounding in the bounds, which are computed in floating point.
_SLACK = 1e-9


def integer_vectors(df: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """``df`` with ``floor(scale * x)`` for every component x in the column ``v``.

    Only vectors with ``size`` components stay, all of them finite. Results beyond BOUND are
    set to it.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    scaled = F.transform(x, lambda c: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(c.cast("double") * F.lit(float(scale))))).cast("int"))
    return df.where(x.isNotNull() & (F.size(x) == size)).where(finite).withColumn("v", scaled)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance; ties go to the smaller number."""
    n, d = vectors.shape
    sums, centre_sums = vectors.sum(1), centroids.sum(1)
    spread = lambda x, s: np.sqrt(np.maximum(0.0, (x.astype(float) ** 2).sum(1) - s.astype(float) ** 2 / d))
    deviation, centre_deviation = spread(vectors, sums), spread(centroids, centre_sums)
    order = np.argsort(centre_sums, kind="stable")
    ordered = centre_sums[order]
    right = np.searchsorted(ordered, sums)
    left = right - 1
    best, which = np.full(n, np.iinfo(np.int64).max), np.full(n, len(centroids))
    active = np.arange(n)
    while len(active):
        l, r, s = left[active], right[active], sums[active]
        to_left = np.where(l >= 0, s - ordered[np.maximum(l, 0)], np.iinfo(np.int64).max)
        to_right = np.where(r < len(order), ordered[np.minimum(r, len(order) - 1)] - s, np.iinfo(np.int64).max)
        gap = np.minimum(to_left, to_right)
        within = gap.astype(float) ** 2 / d * (1 - _SLACK) <= best[active]
        within &= (l >= 0) | (r < len(order))
        active, l, r, gap, down = active[within], l[within], r[within], gap[within], (to_left <= to_right)[within]
        centre = order[np.where(down, l, np.minimum(r, len(order) - 1))]
        left[active] -= down
        right[active] += ~down
        least = gap.astype(float) ** 2 / d + (deviation[active] - centre_deviation[centre]) ** 2
        # The deviations carry rounding errors of the size of the largest squares.
        close = least * (1 - 1e-6) - 1 <= best[active]
        who, centre = active[close], centre[close]
        distance = ((vectors[who] - centroids[centre]) ** 2).sum(1)
        better = (distance < best[who]) | ((distance == best[who]) & (centre < which[who]))
        best[who[better]], which[who[better]] = distance[better], centre[better]
    return which, best


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean, or as it was if it has none."""
    k, size = centroids.shape
    names = [f"s{i}" for i in range(size)]
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def sums(batches):
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for b in batches:
            v = _matrix(b.column(0), size)
            which, _ = nearest(v, shared.value)
            order = np.argsort(which, kind="stable")
            held, first = np.unique(which[order], return_index=True)
            if len(held):
                total[held] += np.add.reduceat(v[order], first)
                count[held] += np.diff(np.append(first, len(order)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(count), *(pa.array(c) for c in total.T)], ["cluster", "n", *names])

    parts = rows.select("v").mapInArrow(sums, f"cluster long, n long, {', '.join(f'{c} long' for c in names)}")
    added = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col(c).cast("decimal(38,0)")) for c in names]).collect()
    after = centroids.copy()
    for row in added:
        if row[1]:
            after[row[0]] = [int(s) // row[1] for s in row[2:]]
    return after


def cluster_vectors(df: DataFrame, k: int, rounds: int, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """One row per usable vector: its key, ``cluster``, squared ``distance``, and its cluster's measures.

    Usable vectors have ``size`` finite components; see :func:`integer_vectors`. The first
    centroids are the ``k`` vectors whose SHA-256 of ``seed:key`` is smallest; where keys are
    shared, smaller components come first. A table with fewer vectors gets fewer centroids. After
    ``rounds`` rounds, vectors are assigned once more. ``cluster_inertia`` and ``inertia`` add up
    the distances, null if beyond 64 bits. ``centroid_sha256`` names the cluster's centroid.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "vectors")
    integer_vectors(df.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector", size, scale).select("key", "v").write.parquet(path)
    rows = spark.read.parquet(path)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(digest, "v").limit(k).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches):
        for b in batches:
            which, distance = nearest(_matrix(b.column(1), size), shared.value)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(which.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    out = new_work_path(spark, "clusters")
    rows.mapInArrow(assign, f"key {rows.schema['key'].dataType.simpleString()}, cluster int, distance long").write.parquet(out)
    assigned = spark.read.parquet(out)
    sums = {r["cluster"]: int(r["s"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    fits = lambda x: x if x < 1 << 63 else None
    measures = [(c, fits(s), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, s in sums.items()]
    measured = spark.createDataFrame(measures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(measured), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
