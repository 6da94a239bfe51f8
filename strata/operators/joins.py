"""Joining a large table to a lookup table.

A broadcast join avoids shuffling the large side, but only a side of bounded size may be
shipped to every executor. :func:`lookup_join` measures the lookup side first and hints
a broadcast only under a bound on its bytes; above it the plan is a shuffle join, which adaptive
execution may still turn into a broadcast from runtime sizes, and whose skewed key
partitions (for example one reseller account holding a large share of orders) adaptive
skew-join handling splits.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join types for which the right side can be the broadcast build side.
_BROADCASTABLE_RIGHT = {"inner", "left", "left_outer", "leftouter", "left_semi", "leftsemi",
                        "semi", "left_anti", "leftanti", "anti", "cross"}

# Default bound on the size of a lookup table, written as text, that every executor gets a copy of.
MAX_BROADCAST_BYTES = 100_000_000


def lookup_join(large: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
                max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Equi-join ``large`` to ``small`` on shared column names with any join type.

    ``small`` is broadcast only when the join type allows it and all its rows together have at
    most ``max_broadcast_bytes`` bytes; otherwise Spark plans a shuffle join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how.lower() in _BROADCASTABLE_RIGHT and max_broadcast_bytes > 0:
        size = small.agg(F.sum(F.octet_length(F.struct(*small.columns).cast("string")).cast("long"))).first()[0] or 0
        if size <= max_broadcast_bytes:
            return large.join(F.broadcast(small), keys, how)
    return large.join(small, keys, how)


def enrich_orders(silver_orders: DataFrame, customers: DataFrame,
                  max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Silver orders with the customer's name, segment and country (NULL when the
    customer is unknown) and a ``matched`` flag; every order is kept exactly once."""
    lookup = customers.select("customer_id", "customer_name", "segment", "country",
                              F.lit(True).alias("matched"))
    joined = lookup_join(silver_orders.select("order_id", "customer_id", "order_date", "amount", "status"),
                         lookup, ["customer_id"], "left", max_broadcast_bytes)
    return joined.select("order_id", "customer_id", "order_date", "amount", "status",
                         "customer_name", "segment", "country",
                         F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))


def orders_without_customer(silver_orders: DataFrame, customers: DataFrame,
                            max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Silver orders whose customer id matches no lookup row exactly."""
    cols = ["order_id", "customer_id", "order_date", "amount", "status"]
    return lookup_join(silver_orders.select(*cols), customers.select("customer_id"), ["customer_id"],
                       "left_anti", max_broadcast_bytes).select(*cols)
