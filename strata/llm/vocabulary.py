"""Encoding words with a tokenizer, each distinct word once per worker."""
from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable

import numpy as np

#: Words that a worker remembers; then it starts anew. About 0.2 KB each.
REMEMBERED = 1_200_000
#: Characters of the longest word that is remembered.
LONGEST = 64
#: Words given to the tokenizer at once.
TOGETHER = 50_000
_LOADED: dict = {}


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def digest(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()


def once_per_worker(kind: str, key: str, make: Callable):
    """``make()``, called once in each Python worker and kept for its later tasks.

    A worker keeps one object of each ``kind``, that of the latest ``key``.
    """
    if _LOADED.get(kind, ("",))[0] != key:
        _LOADED[kind] = (key, make())
    return _LOADED[kind][1]


def encode_words(tokenizer, words: Iterable[str]):
    """For each word its token ids, as an array; the words are encoded on their own."""
    words = list(words)
    for start in range(0, len(words), TOGETHER):
        part = words[start:start + TOGETHER]
        coded = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, np.uint32)
        ends = np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(part)))
        yield from zip(part, np.split(ids, ends[:-1]))
