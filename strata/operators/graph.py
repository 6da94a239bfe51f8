"""PageRank over the graph of page-to-page transitions.

Power iteration on DataFrames: each round joins the edge list to the current ranks,
sums contributions per target page, and spreads the rank of pages without out-edges
evenly. Rounds continue until the largest relative change is below ``tol``. The edge
list is persisted once, and each round's rank table is checkpointed into the shared
checkpoint folder, so the plan never grows with the number of rounds and a lost
executor costs one round, not the whole history.
"""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import shared_dir


def pagerank(transitions: DataFrame, damping: float = 0.85, tol: float = 1e-7, max_rounds: int = 300) -> DataFrame:
    """Ranks of all pages occurring in ``transitions`` (from_page, to_page, transitions),
    self-transitions excluded; ranks sum to 1. Changes shrink by about the damping factor
    each round, so what is left after a change of ``tol`` is below six times that. Fails if ``max_rounds`` don't suffice."""
    spark = transitions.sparkSession
    shared_dir(spark)
    edges = (transitions.filter(F.col("from_page") != F.col("to_page"))
             .select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
                     F.col("transitions").cast("double").alias("w")))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    nodes = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page"))).distinct() \
        .join(out.select(F.col("src").alias("page"), F.lit(True).alias("has_out")), "page", "left") \
        .select("page", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    v = nodes.count()
    if v == 0:
        edges.unpersist()
        return spark.createDataFrame([], "page_url string, rank double")
    ranks = nodes.select("page", "has_out", F.lit(1.0 / v).alias("rank"))
    dangling = ranks.filter(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        contrib = (edges.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = (ranks.join(contrib.withColumnRenamed("dst", "page"), "page", "left")
               .select("page", "has_out", "rank",
                       (F.lit((1 - damping) / v) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / v)))
                       .alias("new_rank"))).checkpoint()
        # One pass gives both the convergence measure and next round's dangling mass.
        stats = new.agg(F.max(F.abs(F.col("new_rank") - F.col("rank")) / F.col("rank")).alias("change"),
                        F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("new_rank"))), F.lit(0.0)).alias("dangling")
                        ).first()
        ranks = new.select("page", "has_out", F.col("new_rank").alias("rank"))
        dangling = stats["dangling"]
        if stats["change"] is None or stats["change"] < tol:
            break
    else:
        edges.unpersist()
        raise RuntimeError(f"PageRank still changes by {stats['change']:.2g} after {max_rounds} rounds")
    edges.unpersist()
    return ranks.select(F.col("page").alias("page_url"), "rank")
