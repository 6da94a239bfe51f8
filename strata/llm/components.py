"""Connected components of a graph given as an edge table."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import new_work_path


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has the columns ``a`` and ``b``. The result has one row ``(node, root)`` per
    node; ``root`` is the smallest node of its component. An empty table gives an empty one.

    Alternates two kinds of rounds until the edges no longer change: each node links its
    larger neighbours to the smallest node that it sees, then its smaller ones. Every
    component becomes a star around its smallest node after a number of rounds that grows
    with the logarithm of its size. No round has more edges than the one before, and each
    node's minimum is a partial aggregate, so that a hub doesn't burden one task.
    """
    spark = edges.sparkSession
    now = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct(), "components")
    digest = None
    while True:
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            now.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        low = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(low, "hi").select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*").where("hi <> lo").distinct())
        now = _stored(small, "components")
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(seen) == digest:
            break
        digest = tuple(seen)
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        now.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
