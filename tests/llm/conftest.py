"""Small made-up documents, odd ones among them."""
from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, Slot string"
WORDS = "the river runs past old mills and under stone bridges where children fish on warm days".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) + str(rng.randrange(30)) * (rng.random() < .3) for _ in range(n)]
    return " ".join(w + "." if i % 12 == 11 else w for i, w in enumerate(words))


def odd_rows() -> list[tuple]:
    """Null and empty texts, white space alone, rare characters, a repeated row and a long text."""
    texts = [None, "", " \n\t ", "one", "Ünïcödé wörds  und mehr\n\n — ok", "a\x1cb  c <|endoftext|> it's 12,5!", prose(1), prose(1), prose(2, 40_000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[6], (None, prose(3), None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
