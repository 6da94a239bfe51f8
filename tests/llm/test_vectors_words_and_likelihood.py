"""Clustering, spelling variants and text probabilities against plain versions of the same."""
from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import language_model, maxent, spelling
from strata.llm.centroids import cluster_vectors, nearest
from strata.llm.letter_trees import near_pairs
from tests.llm.conftest import prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _vectors():
    """Made-up vectors: clusters, a value that many share, ties, and ones that can't be used."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(i % 5, 1, 64)]) for i in range(300)]
    rows += [(1000 + i, [0.5] * 64) for i in range(40)] + [(7, [0.25] * 64), (7, [-0.25] * 64)]
    return rows + [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [math.nan] + [1.0] * 63), (2004, [math.inf] * 64)]


def test_clusters_equal_plain_k_means(spark):
    rows = _vectors()
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, cluster string")
    got = Counter(tuple(r) for r in cluster_vectors(df.repartition(5), k=16, rounds=3).collect())

    ids, vectors = zip(*[(k, [math.floor(64 * x) for x in v]) for k, v in rows[:342]])
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), vectors[i]))
    centres = [vectors[i] for i in order[:16]]
    for turn in range(4):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for v in vectors]
        which = [d.index(min(d)) for d in distances]
        if turn < 3:
            for c in set(which):
                own = [v for v, w in zip(vectors, which) if w == c]
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    inertia = Counter()
    for d, w in zip(distances, which):
        inertia[w] += min(d)
    name = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    assert got == Counter((i, w, min(d), inertia[w], sum(inertia.values()), name(w)) for i, w, d in zip(ids, which, distances))


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    schema = "vec_id long, embedding array<double>"
    assert cluster_vectors(spark.createDataFrame([], schema), k=4, rounds=2).count() == 0
    two = cluster_vectors(spark.createDataFrame([(1, [1e300] * 64), (None, [0.0] * 64)], schema), k=4, rounds=2).collect()
    assert sorted(r["distance"] for r in two) == [0, 0] and len({r["cluster"] for r in two}) == 2


@pytest.mark.parametrize("size", [2, 64, 1 << 27])
def test_the_bounded_scan_finds_the_nearest_centroid(size):
    rng = np.random.default_rng(size)
    v = rng.integers(-size, size + 1, (500, 64))
    c = np.concatenate([v[:20], v[:3]])
    squares = ((v[:, None] - c) ** 2).sum(2)
    which, distance = nearest(v, c)
    assert (which == squares.argmin(1)).all() and (distance == squares.min(1)).all()


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_letter_trees_find_every_pair_one_edit_apart():
    rng = np.random.default_rng(3)
    words = sorted({"".join(rng.choice(list("abcé÷"), rng.integers(5, 8))) for _ in range(1500)})
    for length in (5, 6, 7):
        short = [w for w in words if len(w) == length]
        for other in (length, length + 1):
            held = [w for w in words if len(w) == other]
            got = Counter((short[i], held[j]) for q, m in near_pairs(short, held, most=8) for i, j in zip(q, m))
            assert got == Counter((a, b) for a in short for b in held if _one_edit(a, b))


def _plain_spellings(rows, one_in=31, times=10):
    n = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if h % one_in == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            n[run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= times * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_spellings_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BOX", 10)  # so that many boxes exchange words
    words = ["workshop", "workshops", "wörkshops", "Ébauches", "bridges", "bridged", "bridge", "×÷letters", "ÀÉÎõüý" * 40]
    chain = ["aaaaaaaa"] * 300 + ["aaaaaaab"] * 30 + ["aaaaaabb"] * 3 + ["zaaaaaaa"] * 30
    rows = [(i, " ".join(w * (1 + i % 3 == 1) or w for w in words)) for i in range(200)] + [(i, prose(i, 300).replace(" ", "")) for i in range(40)]
    rows += [(None, " ".join(chain)), (500, " ".join(chain)), (500, None), (501, ""), (502, "workshop " * 3000)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], "doc_id long, text string, word string, n string").repartition(6)
    got = [tuple(r) for r in spelling.group_spellings(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_spellings(rows)
    assert any(form and form != root for _, form, root, *_ in got)


def test_no_documents_have_no_spellings(spark, no_docs):
    assert spelling.group_spellings(no_docs).count() == 0


def _tokens(text):
    return re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [""]


def _plain_base(rows, learned):
    counts = Counter(t for text, use in zip(rows, learned) if use for t in _tokens(text))
    total = sum(counts.values())
    whole = total + maxent.ADDED * (len(counts) + 1)
    score = lambda text: sum(math.log10((counts[t] + maxent.ADDED) / whole) for t in _tokens(text))
    return [(len(_tokens(t)), sum(counts[x] > 0 for x in _tokens(t)), total, round(score(t), 6)) for t in rows]


@pytest.mark.parametrize("listed", [500_000, 20, 0])
def test_counts_and_base_scores_are_exact(spark, odd_docs, listed, monkeypatch):
    monkeypatch.setattr(language_model, "LISTED", listed)  # words beyond the list are joined
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    got = language_model.score_texts(odd_docs, F.col("doc_id") % 3 != 0).collect()
    want = _plain_base([t for _, t in rows], [k is not None and k % 3 != 0 for k, _ in rows])
    assert Counter((r[0], r[1], r[2], r[3], round(r[4], 6)) for r in got) == Counter((k, *w) for (k, _), w in zip(rows, want))
    assert all(math.isfinite(r["score"]) and r["score"] <= 1e-6 for r in got)


def test_texts_without_training_or_rows(spark, odd_docs, no_docs):
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0
    got = language_model.score_texts(odd_docs, F.lit(None).cast("boolean")).collect()
    assert len(got) == odd_docs.count() and {(r["n_known"], r["train_tokens"], r["base_score"]) for r in got} == {(0, 0, 0.0)}


def test_context_raises_the_probability_of_held_out_texts(spark):
    """Two made-up languages: the words before tell which one a text is in."""
    rng = np.random.default_rng(1)
    speech = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("en", "ão")]
    rows = [(i, " ".join(rng.choice(speech[i % 2], 80))) for i in range(600)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).where("doc_id < 100").collect()
    gain = sum(r["score"] - r["base_score"] for r in got) / sum(r["n_tokens"] for r in got)
    assert gain > 0.2  # knowing the language is worth 0.3


def test_all_words_together_have_a_probability_of_at_most_one():
    """The listed words, and an unknown one in each shared place, in any context."""
    words = np.array([f"{chr(97 + i % 26)}{i}" for i in range(400)], object)
    counts = np.arange(400, 0, -1)
    mass = np.full(maxent.SHARED, maxent.ADDED)
    for w, n in zip(words[maxent.FREQUENT:], counts[maxent.FREQUENT:]):
        mass[maxent.shared_place(w[-2:])] += n + maxent.ADDED
    known = maxent.Vocabulary(words, counts, mass)
    _, place, hashes = known.look_up(pa.array(words))
    weights = np.random.default_rng(2).normal(0, 1, (maxent.ROWS, maxent.WIDE)).astype(np.float32)
    every = maxent.Passage(np.arange(maxent.WIDE ** 2), np.zeros(maxent.WIDE ** 2, np.uint64), np.ones(maxent.WIDE ** 2, np.int64))
    chance = 10 ** maxent.log_chances(weights, known.bias, every)
    inside = np.bincount(place, np.where(place < maxent.FREQUENT, 1.0, (counts + maxent.ADDED) / mass[np.maximum(place - maxent.FREQUENT, 0)]), maxent.WIDE ** 2)
    inside[maxent.FREQUENT:] += maxent.ADDED / mass
    assert math.isclose((chance * inside).sum(), 1.0, rel_tol=1e-4)
