"""SimHash fingerprints, the index over their bytes, and components."""
from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from strata.llm import simhash
from strata.llm.components import connected_components
from tests.llm.conftest import prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_any_five_shared_bytes_hold_an_indexed_set():
    assert all(any(set(s) <= set(five) for s in simhash.POSITIONS) for five in combinations(range(8), 5))


@pytest.mark.parametrize("text", ["", " \t", "One", "One two", "A b C d", "x " * 50, prose(4, 300), "Äpfel ÄPFEL äpfel\x0bund"])
def test_fingerprint_equals_its_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_blocks_of_a_long_text_add_up(monkeypatch):
    text = prose(5, 1000)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.fingerprint(text) == whole


def test_links_are_all_pairs_within_three_bits(spark):
    rng = random.Random(3)
    prints = [0, (1 << 64) - 1]
    for _ in range(12):  # families around a centre, up to five bits away from it
        centre = rng.getrandbits(64)
        prints += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(12)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    df = spark.createDataFrame([(p,) for p in signed + signed[:5]], "fingerprint long")
    want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    got = [tuple(r) for r in simhash.links(df).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    df = spark.createDataFrame(chain[::-1] + star + [(200, 201), (201, 200), (300, 300)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert connected_components(df.limit(0)).count() == 0


def test_odd_rows_keep_their_place_and_copies_their_group(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert by[0]["fingerprint"] == "0" * 16 and by[0]["component_id"] == by[1]["component_id"] == by[2]["component_id"] == 0
    assert by[7]["component_id"] == by[6]["component_id"] == 6 and by[8]["component_id"] == 8
    assert simhash.near_duplicates(no_docs).count() == 0
