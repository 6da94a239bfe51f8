"""Token counts and the token store against the tokenizer itself."""
from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import token_counts, token_store
from strata.llm.chunks import TextCoder
from strata.llm.vocabulary import load_tokenizer
from strata.sources.workspace import new_work_path

TEXT = st.lists(st.sampled_from(["a", "The", "it's", " ", "  ", "\n", "\t", "\r\n", ".", "12", "é", "́", " ", " ", "\x1c", "\x85", "<|endoftext|>", "ß", "中文", "🙂"]),
                max_size=14).map("".join)


@pytest.fixture(scope="module")
def definitions(tokenizer):
    return {n: open(tokenizer(n), encoding="utf-8").read() for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def test_chunks_give_the_ids_of_whole_texts(definitions):
    coder, plain = TextCoder(definitions["byte_bpe_50k.json"], np.dtype("<u2")), load_tokenizer(definitions["byte_bpe_50k.json"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXT, max_size=3))
    def check(texts):
        for t, ids in zip(texts, coder.encode(texts)):
            assert np.frombuffer(ids, "<u2").tolist() == plain.encode(t, add_special_tokens=False).ids, repr(t)

    check()


def test_word_lengths_add_up_to_whole_texts(definitions):
    lengths, plain = token_counts.WordLengths((definitions["word_bpe_49k.json"], {"a": 1})), load_tokenizer(definitions["word_bpe_49k.json"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXT, max_size=3))
    def check(texts):
        assert lengths.count(texts) == [len(plain.encode(t, add_special_tokens=False).ids) for t in texts], texts

    check()


def test_counts_of_odd_rows(odd_docs, no_docs, tokenizer):
    plain = load_tokenizer(open(tokenizer("word_bpe_49k.json"), encoding="utf-8").read())
    want = sorted((r["doc_id"] or -1, len((r["text"] or "").encode()), len(plain.encode(r["text"] or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    rows = token_counts.token_counts(odd_docs, tokenizer("word_bpe_49k.json")).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in rows) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in rows)
    assert token_counts.token_counts(no_docs, tokenizer("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 100, 5000])
def test_the_hash_function_is_perfect_and_minimal(n):
    rng = np.random.default_rng(n)
    h1, h2 = (rng.integers(0, 1 << 64, n, np.uint64) for _ in range(2))
    h1[: n // 2] = h1[0]  # keys may share half of their hash
    levels = token_store.build_hash(h1, h2)
    assert sorted(token_store.slots(levels, h1, h2)) == list(range(n))


@pytest.mark.parametrize("file_bytes", [1 << 25, 3000])
def test_a_store_gives_every_document_back(spark, odd_docs, tokenizer, file_bytes):
    name = tokenizer("byte_bpe_50k.json")
    plain = load_tokenizer(open(name, encoding="utf-8").read())
    store = token_store.write_store(odd_docs, new_work_path(spark, "store"), name, file_bytes=file_bytes)
    rows = store.read(store.find(token_store.keys_of(odd_docs))).orderBy("start").collect()
    want = sorted(((r["doc_id"] if r["doc_id"] is not None else -1), [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 0]) for r in odd_docs.collect())
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["ids"]) for r in rows) == want
    keys = [r["doc_id"] if r["doc_id"] is not None else -1 for r in rows]
    assert keys == sorted(keys)
    start = 0
    for r in rows:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(r["ids"]), zlib.crc32(np.array(r["ids"], "<u4")))
        start += r["n_tokens"]
    absent = spark.createDataFrame([(10_000 + i, 0) for i in range(500)], "doc_id long, copy long")
    assert store.find(absent).count() == 0


def test_an_empty_store(spark, no_docs, tokenizer):
    store = token_store.write_store(no_docs, new_work_path(spark, "store"), tokenizer("byte_bpe_50k.json"))
    assert store.read(store.find(token_store.keys_of(no_docs))).count() == 0
