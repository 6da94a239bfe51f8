"""Benchmark passages in training documents, by Wu-Manber multi-pattern search over words.

The patterns are the windows of consecutive words of the benchmark's items. The search looks
at the last two words of the place where a pattern could end. A shift table says how far the
next possible end is from there, which for most pairs of words is nearly a whole window, so
few positions of a text are looked at. Pairs that do end a pattern lead to a bucket of the
patterns with this suffix, which are compared word by word.
"""
from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textmap import with_text_columns
from strata.llm.vocabulary import once_per_worker

#: Letters, digits and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower() if text.isascii() else text.translate(_LOWER))


class WordSearch:
    """All occurrences of patterns, which are tuples of ``length`` words."""

    def __init__(self, patterns: Iterable[tuple[str, ...]], length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[str, ...], int] = {}
        self.buckets: dict[tuple[str, ...], list[tuple[str, ...]]] = defaultdict(list)
        for p in set(patterns):
            for end in range(self.block, length + 1):
                pair, far = p[end - self.block:end], length - end
                self.shift[pair] = min(far, self.shift.get(pair, far))
            self.buckets[p[length - self.block:]].append(p)

    def find(self, words: list[str]) -> list[tuple[int, tuple[str, ...]]]:
        """``(first word's position, pattern)`` of each occurrence."""
        found, length, block = [], self.length, self.block
        shift, far, end, n = self.shift.get, length - block + 1, length, len(words)
        while end <= n:
            pair = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = shift(pair, far)
            if step == 0:
                here = tuple(words[end - length:end])
                found += [(end - length, p) for p in self.buckets[pair] if p == here]
                step = 1
            end += step
        return found


class Benchmark:
    """The searches for a part of a benchmark's items, one for each window length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.owners: dict[tuple[str, ...], set[str]] = defaultdict(set)
        for name, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                self.owners[tuple(words[i:i + window])].add(name)
        lengths = {len(p) for p in self.owners}
        self.searches = [WordSearch((p for p in self.owners if len(p) == n), n) for n in sorted(lengths)]

    def hits(self, words: list[str]) -> tuple[set[int], set[str]]:
        """The positions of words inside an occurrence and the items that occur."""
        at: set[int] = set()
        items: set[str] = set()
        for search in self.searches:
            for start, pattern in search.find(words):
                at.update(range(start, start + search.length))
                items |= self.owners[pattern]
        return at, items


def _parts(benchmark: DataFrame, item: str, text: str, part_bytes: int) -> Iterable[list[tuple[str, str]]]:
    """The items in parts of about ``part_bytes``, fetched one row after the other."""
    part, size = [], 0
    for r in benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        part.append((r[0] or "", r[1]))
        size += len(r[1])
        if size >= part_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = 13, one_in: int = 20, part_bytes: int = 8 << 20, keep_text: bool = False) -> DataFrame:
    """``docs`` with its words inside benchmark passages.

    A document's word is hit if it lies in an occurrence of ``window`` consecutive words of an
    item; an item with fewer words counts as one window. New columns: ``n_words``, ``n_hit``,
    ``hit_words`` (positions), ``items`` (sorted as strings), ``n_items``, ``items_sha256`` (of
    the comma-joined items) and ``contaminated``, true from one hit word in ``one_in`` on. Null
    and empty texts have no words and are clean; an empty benchmark leaves all clean. Repeated
    items count once, and a null item id counts as the empty name.

    The benchmark goes to the workers in parts of bounded size. Every part is one more pass
    over the texts inside the same stage, without a shuffle.
    """
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast(p) for p in _parts(benchmark, item, item_text, part_bytes)]
    names = [hashlib.sha256(repr((p.value, window)).encode()).hexdigest() for p in parts]

    def compute(texts: list[str]):
        rows = []
        found = [(words_of(t), set(), set()) for t in texts]
        for k, (part, name) in enumerate(zip(parts, names)):
            search = once_per_worker(f"benchmark {k if k < 8 else 8}", name, lambda: Benchmark(part.value, window))
            for words, at, items in found:
                more = search.hits(words)
                at |= more[0]
                items |= more[1]
        for words, at, items in found:
            names_ = sorted(items)
            rows.append((len(words), len(at), sorted(at), names_, len(names_), hashlib.sha256(",".join(names_).encode()).hexdigest(),
                         len(at) > 0 and one_in * len(at) >= len(words)))
        return list(zip(*rows))

    return with_text_columns(docs, text, compute, [
        ("n_words", T.LongType()), ("n_hit", T.LongType()), ("hit_words", T.ArrayType(T.LongType())), ("items", T.ArrayType(T.StringType())),
        ("n_items", T.LongType()), ("items_sha256", T.StringType()), ("contaminated", T.BooleanType())], keep_text)
