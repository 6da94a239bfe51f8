"""PageRank against a dense power iteration, and layout rewrites keeping every row."""
from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.operators.graph import pagerank
from strata.operators.layout import interleave


def test_pagerank_matches_dense_iteration(spark):
    # A small graph with a dangling page (d), a self-transition and a two-page cycle.
    edges = [("a", "b", 2), ("b", "a", 1), ("b", "c", 3), ("c", "a", 1), ("c", "d", 1), ("a", "a", 5)]
    df = spark.createDataFrame(edges, "from_page string, to_page string, transitions long")
    got = {r["page_url"]: r["rank"] for r in pagerank(df).collect()}
    pages = ["a", "b", "c", "d"]
    idx = {p: i for i, p in enumerate(pages)}
    m, out = np.zeros((4, 4)), np.zeros(4)
    for s, d, w in edges:
        if s != d:
            m[idx[d], idx[s]] += w
            out[idx[s]] += w
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    x = np.full(4, 0.25)
    for _ in range(1000):
        x = 0.15 / 4 + 0.85 * (p @ x + x[out == 0].sum() / 4)
    assert abs(sum(got.values()) - 1) < 1e-9
    for page in pages:
        assert abs(got[page] - x[idx[page]]) / x[idx[page]] < 1e-6


def test_interleave_places_bits_alternately(spark):
    df = spark.createDataFrame([(0b11, 0b00), (0b00, 0b11), (0b10, 0b01)], "a int, b int")
    got = [r[0] for r in df.select(interleave(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [0b1010, 0b0101, 0b1001]


def test_incremental_daily_sales_equals_full_build_after_last_landing(spark, sf0001):
    from strata.operators import marts
    from strata.plans import orders
    from strata.plans.silver import silver_orders
    got = orders.incremental_daily_sales(spark, sf0001, "2025-12-01T00:00:00Z", "2100-01-01T00:00:00Z")
    full = marts.daily_sales(silver_orders(spark, sf0001))
    cols = ["sales_date", "total_orders", "total_revenue", "avg_order_value", "max_order_value", "unique_customers"]
    # With nothing deleted, every day of the full build appears with the same measures;
    # a day that lost its last completed order may linger from before.
    missing = full.select(*cols).exceptAll(got.select(*cols))
    assert missing.count() == 0
