"""Keeping one row per key.

Implemented as an aggregation (``max`` of a struct led by the ordering column) rather
than a ``row_number`` window: the aggregate is combined map-side before the shuffle,
so a key repeated millions of times costs one row per map task instead of sending
every copy to a single reducer, and the survivor is deterministic because the
remaining columns break ties.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``; ties between
    different rows go to the greatest remaining values, column by column.

    Rows are sorted to be grouped. Keys often begin alike, which makes them slow to compare, so
    their hash comes first.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias("__o"), *[F.col(c) for c in others])
    return (df.groupBy(F.xxhash64(*keys).alias("__h"), *keys).agg(F.max(packed).alias("__r"))
              .select(*keys, F.col(f"__r.__o").alias(order_col), *[F.col(f"__r.{c}").alias(c) for c in others])
              .select(*df.columns))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the row with the least ``order_col`` (ties: least values)."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias("__o"), *[F.col(c) for c in others])
    return (df.groupBy(*keys).agg(F.min(packed).alias("__r"))
              .select(*keys, F.col(f"__r.__o").alias(order_col), *[F.col(f"__r.{c}").alias(c) for c in others])
              .select(*df.columns))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies collapse to one row (a map-side combined aggregate)."""
    return df.distinct()
