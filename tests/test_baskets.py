"""Products bought together, against a count over all pairs."""
from __future__ import annotations

import random
from collections import defaultdict

import pytest

from strata.operators import baskets


@pytest.mark.parametrize("largest", [0, 1, 8])
def test_partners_equal_a_count_of_all_pairs(spark, monkeypatch, largest):
    """Made-up purchases: two resellers buy nearly everything, and some products are bought by them alone."""
    monkeypatch.setattr(baskets, "LARGEST", largest)
    rng = random.Random(4)
    names = [f"{c}{i}" for i in range(30) for c in "aÉz"]
    rows = [("R1", n) for n in names] + [("R2", n) for n in names[::2]] + [(f"C{rng.randrange(60)}", rng.choice(names[:50])) for _ in range(300)]
    rows += [rows[0], ("C1", ""), ("C1", None), (None, "a1"), ("alone", "only")]
    by = defaultdict(set)
    for c, p in rows:
        if c and p:
            by[p].add(c)
    want = {}
    for p, own in by.items():
        partners = sorted((-len(own & theirs), q.encode(), q) for q, theirs in by.items() if q != p and own & theirs)[:5]
        want |= {(p, i): (q, -n, -n / len(own)) for i, (n, _, q) in enumerate(partners, 1)}
    got = baskets.bought_together(spark.createDataFrame(rows, "customer_id string, product_name string")).collect()
    assert {(r["product_name"], r["rank"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
