"""Mixtures that meet their targets, shards without gaps, and pipeline stages on odd rows."""
from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from strata.llm import mixture, sharding, stages
from strata.sources.workspace import new_work_path
from tests.llm.conftest import prose


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, free = {}, set(order)
    while free:
        left, total = share * sum(sizes.values()) - sum(targets.values()), sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: left * weight[s] / total for s in free}
        targets |= {s: most * sizes[s] for s in over}
        free -= over
    return targets


def test_a_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * int(rng.lognormvariate(3, 1)), rng.choice(["a", "a", "a", "b", "B", "é", None, "z"])) for i in range(3000)]
    rows += [(3000, None, "empty"), (3001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in mixture.mix(docs, (5, 2, 1), 1.5).collect()}
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for i, text, source in rows:
        sizes[source] += len((text or "").split())
        taken[source] += got[i]["taken"]
        assert 0 <= got[i]["copies"] <= 2 and got[i]["taken"] == got[i]["copies"] * got[i]["size"]
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for i, _, source in rows:
        assert got[i]["source_size"] == sizes[source] and got[i]["target"] == pytest.approx(targets[source])
    assert all(abs(taken[s] - t) <= 0.01 * t + 3 for s, t in targets.items())


def test_a_mix_of_odd_rows(odd_docs, no_docs):
    assert mixture.mix(odd_docs, (5, 2, 1), 1.5).count() == odd_docs.count()
    assert mixture.mix(no_docs, (1,), 1.5).count() == 0
    with pytest.raises(ValueError):
        mixture.mix(odd_docs, (1,), 3.0)


@pytest.mark.parametrize("bucket_bytes", [1 << 25, 2000])
def test_shards_hold_every_record_once_without_gaps(spark, odd_docs, no_docs, bucket_bytes):
    docs = odd_docs.unionByName(spark.createDataFrame([(i, prose(i, 20), "en", "s", "x", "y") for i in range(100, 400)], odd_docs.schema))
    write = lambda d: sharding.write_shards(d, new_work_path(spark, "shards"), 5, bucket_bytes=bucket_bytes)
    rows = write(docs).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(str(r["text"]) for r in rows) == sorted(str(r["text"]) for r in docs.collect())
    place = lambda found: sorted((str(r["doc_id"]), str(r["text"]), r["shard"], r["slot"]) for r in found)
    assert place(write(docs.repartition(3)).collect()) == place(rows)
    assert write(no_docs).count() == 0


def test_stages_keep_columns_and_survive_odd_rows(spark, odd_docs, no_docs, tmp_path):
    spark.createDataFrame([(6, 1), (7, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(2, 40_000)[:400])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    whole = odd_docs.count()
    kept = stages.without_toxic(spark, odd_docs, str(tmp_path))
    assert kept.columns == odd_docs.columns and kept.count() == whole
    first = stages.one_of_each_group(spark, odd_docs, str(tmp_path))
    assert first.columns == odd_docs.columns
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in first.collect()) == [-1, 0, 3, 4, 5, 6, 8]
    clean = stages.without_benchmark_passages(spark, odd_docs, str(tmp_path))
    assert clean.columns == odd_docs.columns and clean.count() == whole
    mixed = stages.mixed_to_weights(spark, odd_docs, str(tmp_path))
    assert mixed.columns == odd_docs.columns
    for stage in (stages.without_toxic, stages.one_of_each_group, stages.without_benchmark_passages, stages.mixed_to_weights, stages.as_token_ids):
        assert stage(spark, no_docs, str(tmp_path)).count() == 0


def test_stages_tell_documents_without_or_with_shared_ids_apart(spark, tmp_path):
    texts = [prose(s, 50) for s in range(40)]
    rows = [(None if i % 2 else 7, t, "s") for i, t in enumerate(texts)] + [(7, texts[0], "s"), (3, texts[1], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = stages.one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(r["text"] for r in first) == sorted(texts)
    assert [r["doc_id"] for r in first if r["text"] == texts[1]] == [3]
    mixed = [r["text"] for r in stages.mixed_to_weights(spark, docs, str(tmp_path)).collect()]
    words = sum(len(t.split()) for _, t, _ in rows)
    assert abs(sum(len(t.split()) for t in mixed) - 1.5 * words) <= 50
    assert max(Counter(mixed).values()) <= 4 and set(mixed) <= set(texts)
