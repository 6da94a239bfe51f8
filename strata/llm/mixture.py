"""Mixing sources to target weights by entropy balancing.

Each source has a token target. Document rates balance it: among all rates that meet the
targets they stay closest, in relative entropy, to taking each document once. Such rates are
exponential tilts, ``exp(tilt * size)`` bounded by the most copies allowed, with one tilt per
source, which Newton steps on the convex dual find. The dual depends on the documents only
through how many of them have each size, so the steps run over that aggregate. Last, rates
are rounded into whole copies whose tokens add up to the targets.
"""
from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.textmap import bound_batches
from strata.sources.workspace import new_work_path

#: Documents whose rates are rounded together.
GROUP = 1024


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """``left`` with the columns that ``right`` has for its source; a null source matches itself."""
    other = right.withColumnRenamed("source", "other")
    return left.join(other, F.col("source").eqNullSafe(F.col("other")), how).drop("other")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """A row ``(source, source_size, target)`` per source of ``sizes`` (source, size).

    Sources in code-point order, null last, get ``weights`` in turn, repeating. By weight
    they share ``share`` times all tokens. No target exceeds ``most`` times its source's
    size; what is cut off goes to the others by weight, until none is above.
    """
    if share > most:
        raise ValueError("the mix asks for more than the most copies of everything give")
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    # Filling up by level: the sources that fill first are those with the lowest cap per weight.
    level = Window.orderBy("fill", F.col("source").asc_nulls_last())
    so_far, rest, everything = level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    ranked = each.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most)).withColumn(
        "fill", F.col("cap") / F.col("weight"))
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0))
    leveled = ranked.withColumn("level", left / F.sum("weight").over(rest))
    # The level is the first one that leaves its source below its cap.
    final = F.min(F.when(F.col("level") < F.col("fill"), F.struct("fill", "level"))).over(everything)["level"]
    return leveled.withColumn("final", final).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"))


def tilts(sizes: DataFrame, targets: DataFrame, most: float, steps: int = 60, within: float = 1e-6) -> DataFrame:
    """Per source of ``targets``, the ``tilt`` whose rates give the target, and ``scale``.

    Newton's method over all sources at once, held inside a shrinking bracket so that it
    can't diverge. Each step is one aggregate over the numbers of documents by source and
    size, and its small result is written out, so that a lost executor costs one step.
    """
    spark = sizes.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = new_work_path(spark, "mixture")
        df.write.parquet(path)
        return spark.read.parquet(path)

    by_size = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).cast("double").alias("docs")))
    scale = by_size.groupBy("source").agg((F.sum(F.col("docs") * F.col("size")) / F.sum("docs")).alias("scale"))
    state = stored(_with_source(targets, scale).select(
        "source", "target", "scale", "source_size", F.lit(0.0).alias("tilt"),
        F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), (F.col("target") >= F.col("source_size") * most).alias("done")))
    for _ in range(steps):
        x = F.col("tilt") * F.col("size") / F.col("scale")
        rate = F.exp(F.least(x, F.lit(float(np.log(most)))))
        sums = _with_source(by_size, state).groupBy("source").agg(
            F.sum(F.col("docs") * F.col("size") * rate).alias("got"),
            F.sum(F.when(x < float(np.log(most)), F.col("docs") * F.col("size") * F.col("size") / F.col("scale") * rate)
                  .otherwise(0.0)).alias("slope"))
        now = _with_source(state, sums)
        off = F.col("target") - F.col("got")
        low, high = F.when(off > 0, F.col("tilt")).otherwise(F.col("low")), F.when(off < 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + off / F.nullif(F.col("slope"), F.lit(0.0))
        held = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.col("done") | (F.abs(off) <= within * F.greatest("target", F.lit(1.0)))
        state = stored(now.select("source", "target", "scale", "source_size", F.when(done, F.col("tilt")).otherwise(held).alias("tilt"),
                                  low.alias("low"), high.alias("high"), done.alias("done")))
        if not state.where(~F.col("done")).limit(1).count():
            break
    return state.select("source", "tilt", "scale")


def _rounded(sizes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Whole copies, each rate's floor or the next number, whose tokens follow the rates'.

    Goes from the longest document to the shortest and carries what is over or missing along,
    so that the shortest ones settle the balance.
    """
    copies = np.floor(rates + 1e-9).astype(np.int64)
    over = 0.0
    for i in np.argsort(-sizes, kind="stable"):
        over += (rates[i] - copies[i]) * sizes[i]
        if rates[i] - copies[i] > 1e-9 and over >= sizes[i] / 2:
            copies[i] += 1
            over -= sizes[i]
    return copies


def mix(docs: DataFrame, weights: Sequence[float], share: float, most: int = 2, key: str = "doc_id",
        source: str = "source", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``size`` (words), ``source_size`` and ``target``
    of its source, its ``rate``, ``copies`` (0 to ``most``) and ``taken`` (words that the mix takes).

    Words are what ASCII white space separates. Null and empty texts have the size 0 and no
    copies. A null source is a source of its own. Repeated rows are rows of their own. Reruns
    over the same rows agree.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = new_work_path(spark, "mixture-sizes")
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes, weights, share, most)
    found = tilts(sizes, targets, most)
    per_source = sizes.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    plan = _with_source(_with_source(targets, found, "left"), per_source).withColumn(
        "number", F.row_number().over(Window.orderBy("source")))
    rate = F.when(F.col("size") == 0, 0.0).when(F.col("target") >= F.col("source_size") * most, float(most)).otherwise(
        F.least(F.exp(F.col("tilt") * F.col("size") / F.col("scale")), F.lit(float(most))))
    rated = _with_source(sizes, plan).select(
        "key", "size", "source_size", "target", rate.alias("rate"), "number",
        F.pmod(F.xxhash64("key", "size"), F.col("groups")).alias("part"))
    schema = f"key {dict(docs.dtypes)[key]}, size long, source_size long, target double, rate double, copies long"

    def settle(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("key", "ascending")])
        copies = _rounded(group["size"].to_numpy(), group["rate"].to_numpy())
        return group.drop_columns(["number", "part"]).append_column("copies", pa.array(copies))

    out = rated.groupBy("number", "part").applyInArrow(settle, schema)
    return out.withColumn("taken", F.col("copies") * F.col("size")).withColumnRenamed("key", key)
