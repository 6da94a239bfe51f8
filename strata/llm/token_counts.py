"""Token counts of whole texts, without encoding any frequent word twice.

A tokenizer that always breaks at white space and drops it gives a text the tokens of its
words. So a text's count is a sum of word lengths, looked up in two tiers inside the map
task: a compact table of the corpus's frequent words, broadcast to every worker, and the
worker's own cache, which encodes the words that the table lacks. Texts and words are
never shuffled; only each task's short list of its frequent words is.
"""
from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textmap import bound_batches, with_text_columns
from strata.llm.vocabulary import LONGEST, REMEMBERED, digest, encode_words, load_tokenizer, once_per_worker

#: str.split() breaks at these, a tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def frequent_words(docs: DataFrame, text: str = "text", size: int = 65_536, per_task: int = 4_096) -> list[str]:
    """Up to ``size`` of the corpus's most frequent words of at most 32 characters.

    Every task reads all its texts and sends its ``per_task`` most frequent words with their
    counts, so what travels is bounded by the number of tasks. The choice only decides which
    words are found in the first tier, never a count.
    """
    bound_batches(docs.sparkSession)

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                seen.update((t or "").split())
            if len(seen) > REMEMBERED:
                seen = Counter(dict(seen.most_common(REMEMBERED // 4)))
        best = [(w, n) for w, n in seen.most_common(2 * per_task) if len(w) <= 32][:per_task]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in best], pa.string()),
                                          pa.array([n for _, n in best], pa.int64())], ["word", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(top, "word string, n long")
    return [r.word for r in found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
            .select("word").collect()]


class WordLengths(dict):
    """The tokens of each word: of the frequent ones from the start, of others once met."""

    def __init__(self, shared: tuple[str, dict[str, int]]):
        definition, self.frequent = shared
        super().__init__(self.frequent)
        self.tokenizer = load_tokenizer(definition)

    def learn(self, words: set[str]) -> dict[str, int]:
        found = {w: len(ids) for w, ids in encode_words(self.tokenizer, words)}
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.frequent)
        self.update((w, n) for w, n in found.items() if len(w) <= LONGEST)
        return found

    def count(self, texts: list[str]) -> list[int]:
        out: list = []
        missing: set[str] = set()
        for t in texts:
            if any(c in t for c in _SEPARATORS):
                out.append(len(self.tokenizer.encode(t, add_special_tokens=False).ids))
                continue
            words = t.split()
            lengths = list(map(self.get, words))
            if None in lengths:
                late = [w for w, n in zip(words, lengths) if n is None]
                missing.update(late)
                out.append((late, sum(filter(None, lengths))))
            else:
                out.append(sum(lengths))
        new = self.learn(missing) if missing else {}
        return [o if isinstance(o, int) else o[1] + sum(map(new.__getitem__, o[0])) for o in out]


def token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts equal what the tokenizer gives for the whole text without added special tokens;
    special strings inside a text are handled as it handles them by default. Null and empty
    texts have no bytes and no tokens. ``tokenizer_file`` is read on the driver; it must
    describe a tokenizer that drops white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    table = {w: len(ids) for w, ids in encode_words(load_tokenizer(definition), frequent_words(docs, text))}
    shared, key = docs.sparkSession.sparkContext.broadcast((definition, table)), digest(definition)

    def compute(texts: list[str]):
        counts = once_per_worker("word lengths", key, lambda: WordLengths(shared.value)).count(texts)
        return [[len(t.encode()) for t in texts], counts, [n > limit for n in counts]]

    return with_text_columns(docs, text, compute, [("n_bytes", T.LongType()), ("n_tokens", T.LongType()),
                                                   ("over_limit", T.BooleanType())], keep_text=False)
