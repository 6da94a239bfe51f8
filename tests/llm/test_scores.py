"""The quality and toxicity models: accuracy on held-out rows and odd rows."""
from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import quality, toxicity
from strata.llm.lexicon import Lexicon
from tests.llm.conftest import prose


def labelled(spark, make, n=400):
    """Made-up documents, every fifth with label ``make`` gives it; the last hundred are held out."""
    rows = [(i, make(i, prose(1000 + i)) if i % 5 == 0 else prose(1000 + i), i % 5 == 0) for i in range(n)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, {r[0]: r[2] for r in rows}


def test_quality_tells_junk_from_prose(spark):
    ruin = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: "buy buy buy " * 20, lambda t: t.replace(" ", "*** ")]
    docs, junk = labelled(spark, lambda i, t: ruin[i // 5 % 4](t))
    labels = spark.createDataFrame([(i, int(not bad)) for i, bad in junk.items() if i < 300], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert np.mean([r["predicted"] == (not junk[r["doc_id"]]) for r in rows if r["doc_id"] >= 300]) >= 0.97


def test_toxicity_finds_learned_terms(spark):
    # Made-up insults: two whole words and a stem with many endings.
    def insult(i, text):
        words = text.split()
        words.insert(random.Random(i).randrange(len(words)), ["grobnik", "flozzer", "zwurf" + random.Random(i).choice(WORDS_END)][i // 5 % 3])
        return " ".join(words)
    docs, toxic = labelled(spark, insult, 900)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in toxic.items() if i < 700], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert np.mean([r["predicted"] == toxic[r["doc_id"]] for r in rows if r["doc_id"] >= 700]) >= 0.97


def test_misspelled_terms_decide(spark):
    # Made-up insults. Held-out documents have them misspelled only, or have an ordinary lookalike.
    def insult(i, text):
        return text + " " + (["grobnik", "flozzer"] if i < 700 else ["grobnk", "flozzar"])[i // 5 % 2]
    docs, toxic = labelled(spark, insult, 900)
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 1, F.concat("text", F.lit(" glozzer"))).otherwise(F.col("text")))
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in toxic.items() if i < 700], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).where("doc_id >= 700").collect()
    assert {r["doc_id"] for r in rows if r["predicted"]} == {i for i, bad in toxic.items() if bad and i >= 700}


WORDS_END = ["en", "ig", "heit", "lich", "ung", "al", "os", "ita", "um", "ex"]


def test_one_edit_is_a_misspelling():
    lexicon = Lexicon(["grobnik", "flozzer", "zwurf*", "bad"])
    for word in ("grobnk", "grobnikk", "gr0bnik", "robnik", "grobnic", "xgrobnik"):
        assert lexicon.misspelled(word) == "grobnik"
    for word in ("grobnik", "grbnk", "bat", "zwurg", "river", ""):
        assert lexicon.misspelled(word) is None
    assert (lexicon.exact("zwurfig"), lexicon.exact("flozzer"), lexicon.exact("flozzers")) == ("zwurf*", "flozzer", None)


def test_stems_have_misspellings():
    d = toxicity.Detector(["grobnik*", "zwu*"], ["globniks"])
    for word in ("grobnks", "grobbniken", "gr0bniks", "robnikig", "grobni*s"):
        assert d.finds(word) == [(word, False, False)]
    for word in ("grobnis", "grobni", "grbnks", "globniken", "zwo", "river"):
        assert d.finds(word) == []
    assert d.finds("grobniks grobnik-like") == [("grobniks", True, False), ("grobnik", True, False)]


def test_disguised_terms_are_found():
    d = toxicity.Detector(["grobnik"], ["grob-ik"])
    for word in ("gr0bnik", "gro*nik", "grob-nik", "gr_bnik"):
        assert d.finds(f"you,{word}!! go") == [(word, False, False)]
    for text in ("grob-ik", "gr0bn1k", "gr 0bnik", "river-bank 4you"):
        assert d.finds(text) == []
    assert d.finds("grobnik-like") == [("grobnik", True, False)]


def test_quotation_is_not_abuse():
    d = toxicity.Detector(["grobnik"], ["grobnin"])
    assert d.finds('you grobnik and you grobnic, not grobnin') == [("grobnik", True, False), ("grobnic", False, False)]
    assert d.finds('he wrote "what a grobnik" there') == [("grobnik", True, True)]
    for text in ("you’re a grobnik and you’re done", 'a "hello" grobnik "bye"', "the dogs’ grobnik isn’t ‘here", "‘tis a grobnik, she’s “new”"):
        assert d.finds(text) == [("grobnik", True, False)]
    for text in ("„du grobnik“ stand da", "« le grobnik »", "“the ‘old’ word grobnik”", "'it’s “grobnik”'", "»grobnik« und «grobnik»"):
        assert all(quoted for _, _, quoted in d.finds(text))
    said, plain = (float(np.dot(d.features(t), toxicity.PRIOR)) for t in ("she called him a grobnik", "go away grobnik"))
    assert said < 0 < plain


@pytest.mark.parametrize("score, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_odd_rows_and_labels(spark, odd_docs, no_docs, score, label):
    labels = spark.createDataFrame([(6, 1), (6, 0), (7, None), (None, 1), (8, 0), (99, 1)], f"doc_id long, {label} int")
    rows = score(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] in (0, 1) for r in rows)
    assert len(score(odd_docs, labels.limit(0)).collect()) == len(rows)
    assert score(no_docs, labels).count() == 0
