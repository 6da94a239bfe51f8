"""Toxic documents: abusive terms, their misspellings and the context they stand in.

What counts as abusive is learned from labelled documents: words and stems that toxic ones
have far more often than others. In a text, each word is looked up in the lexicon of these
terms, exactly and with one edit. The words around a find tell abuse from quotation, and a
small logistic model turns the finds of a document into its score.
"""
from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.lexicon import Lexicon
from strata.llm.textmap import bound_batches, with_text_columns
from strata.llm.vocabulary import digest, once_per_worker
from strata.sources.workspace import new_work_path

WORD = re.compile(r"[^\W\d_]+")
#: Words on either side of a find that make up its context.
WINDOW = 6
#: Opening quotation marks with those that close them, and words that report what others said, in four languages.
CLOSED_BY = {'"': '"', "“": "”", "„": "“”", "”": "”", "«": "»", "»": "«", "‘": "’", "‹": "›", "›": "‹"}
REPORTING = frozenset("""said says called calls quoted quote wrote writes word term insult slur
sagte schrieb nannte Wort Zitat dijo llamó escribió palabra cita dit appelé écrit mot citation""".lower().split())
#: What the model assumes before it sees a label: its weights, the constant first, and how firmly.
PRIOR = np.array([-3.0, 5.0, 0.2])
FIRMNESS = np.array([0.3, 0.3, 3.0])
#: What one misspelling counts of an exact find. Labels have too few misspellings to learn it from.
MISSPELLED = 0.8
#: A word and, if one digit or symbol joins it to the next word, that character and the next word.
_JOINED = re.compile(r"([^\W\d_]+)(?=([^\s\"“”„«»‘’‹›][^\W\d_]+)?)")
# A mark between two letters or digits is an apostrophe.
_PIECE = re.compile(_JOINED.pattern + r"|((?<![^\W_])[\"“”„«»‘’‹›]|[\"“”„«»‘’‹›](?![^\W_]))")


def _beginnings(text: str) -> dict[str, int]:
    """The beginnings of a text's words from 3 letters on, with a $ after whole words.

    Each has one of 63 bits, by the word before. A passage that many texts copy has its words in
    the same place each time, so its words have few bits, however many texts hold it.
    """
    words, out = WORD.findall(text.lower()), {}
    before = dict(zip(words[1:], words))
    for w in set(words):
        bit = 1 << zlib.crc32(before.get(w, "").encode()) % 63
        for n in range(3, min(len(w), 12) + 1):
            out[w[:n]] = out.get(w[:n], 0) | bit
        if 3 <= len(w) <= 24:
            out[w + "$"] = bit
    return out


def _copy_key(text: str) -> int:
    """A number that near copies of a text mostly share: the least hash of five words in a row."""
    words = text.lower().split()
    return min((xxhash.xxh64_intdigest(" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4))), default=0) >> 1


def _edited(word: str, term: str) -> int:
    """The place in ``word`` where it first differs from ``term``."""
    return len(commonprefix([word, term]))


def quotations(marks: list[str]) -> list[tuple[int, int]]:
    """The places of opening and closing marks that belong together. Words are empty strings."""
    waiting, out = [], []
    for i, p in enumerate(marks):
        if not p:
            continue
        opened = next((k for k in range(len(waiting) - 1, -1, -1) if p in CLOSED_BY[marks[waiting[k]]]), None)
        if opened is not None:
            out.append((waiting[opened], i))
            del waiting[opened:]
        elif p in CLOSED_BY:
            waiting = [*waiting[-7:], i]  # an apostrophe may look like a mark that nothing closes
    return out


class Detector:
    """Finds terms in texts. Remembers which words are ordinary and which are not.

    An ordinary word that looks like a misspelling also clears the words that share its
    beginning up to two letters after the edit, such as its inflected forms. Two words with one
    digit or symbol between them are also looked up as one, which may be a disguised term (``l0ser``).
    """

    def __init__(self, terms: list[str], ordinary: list[str], most: int = 1_500_000):
        self.lexicon, self.most = Lexicon(terms), most
        self.ordinary = frozenset(filter(None, map(self._lookalike, ordinary)))
        self.clean: set[str] = set()
        self.found: dict[str, bool] = {}

    def _lookalike(self, word: str) -> str | None:
        """The beginning that tells a misspelling's family, or None if ``word`` misspells no term."""
        term = self.lexicon.misspelled(word)
        if not term:
            return None
        at = _edited(word, term)
        # If something else than the digit or symbol is the edit, the word before it is a find by itself.
        return word[:at + 3] if word.isalpha() or not word[at:at + 1].isalpha() else None

    def _look(self, words: set[str]) -> None:
        if len(self.clean) > self.most:
            self.clean.clear()
        for w in words:
            exact = w.isalpha() and bool(self.lexicon.exact(w))
            family = None if exact else self._lookalike(w)
            if exact or (family and family not in self.ordinary):
                self.found[w] = exact
            else:
                self.clean.add(w)

    def finds(self, text: str) -> list[tuple[str, bool, bool]]:
        """``(word, exact, quoted)`` for each find, in the text's order."""
        text = text.lower()
        words = {w for pair in set(_JOINED.findall(text)) for w in (pair[0], "".join(pair))}
        self._look(words - self.clean - self.found.keys())
        if self.found.keys().isdisjoint(words):
            return []
        out, used = [], -1
        found = _PIECE.findall(text)
        pieces = [word or quote for word, _, quote in found]
        quoted = quotations([quote for _, _, quote in found])
        for i, (word, rest, _) in enumerate(found):
            p = word + rest if word + rest in self.found else word
            if p in self.found and i > used:
                used = i + (p != word)
                marked = any(i - WINDOW <= start < i < end <= i + WINDOW for start, end in quoted)
                out.append((p, self.found[p], marked or not REPORTING.isdisjoint(pieces[max(0, i - 3):i])))
        return out

    def features(self, text: str) -> list[float]:
        """A constant, how surely a term stands as abuse, and the log of how many quoted finds there are.

        An exact find is sure. Each misspelling leaves a share of the doubt, so that several come close to it.
        """
        n = Counter((exact, quoted) for _, exact, quoted in self.finds(text))
        sure = 1.0 if n[True, False] else 1 - (1 - MISSPELLED) ** n[False, False]
        return [1.0, sure, float(np.log1p(n[True, True] + n[False, True]))]


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, other: int, tried: int,
                 ratio: float = 20.0) -> list[str]:
    """The terms among beginnings of words, given how many toxic and other texts have each.

    A term is ``ratio`` times as frequent in toxic texts, with a log-likelihood gain that chance
    doesn't give any of the ``tried`` beginnings. Of beginnings of each other that occur in about the same texts, the longest stands for
    all; if it is a whole word, only that word is the term, else all words that begin so are.
    """
    good, evidence = {}, np.log(tried + 1)
    for p, a, b in counts:
        expected = (a + b) * toxic / (toxic + other)
        gain = a * np.log(a / expected) + (b * np.log(b / (a + b - expected)) if b else 0.0)
        if gain >= evidence and a / toxic >= ratio * (b + 0.5) / (other + 1):
            good[p] = a
    longest: dict[str, int] = {}
    for p, a in good.items():
        if len(p) > 3:
            longest[p[:-1]] = max(longest.get(p[:-1], 0), a)
    closed = [p for p, a in good.items() if longest.get(p, 0) < 0.9 * a]
    terms, stems = [], ()
    for p in sorted(closed, key=len):
        if not p.startswith(stems):
            terms.append(p[:-1] if p.endswith("$") else p + "*")
            stems += () if p.endswith("$") else (p,)
    return sorted(terms)


def fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards ``PRIOR``."""
    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(FIRMNESS), x.T @ (y - p) - FIRMNESS * (w - PRIOR))
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _counted(sample: DataFrame, make: Callable[[str], dict[str, int]]) -> DataFrame:
    """``(word, n, places)``: the texts of ``sample`` for which ``make`` gives the word, and the
    union of the bits that it gives with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, bits = Counter(), Counter()
        for b in batches:
            for t in b.column(0).to_pylist():
                given = make(t)
                seen.update(given.keys())
                for word, bit in given.items():
                    bits[word] |= bit
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()),
                                          pa.array([bits[w] for w in seen], pa.int64())], ["word", "n", "places"])

    counts = sample.select("text").mapInArrow(run, "word string, n long, places long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.bit_or("places").alias("places"))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = 10_000, candidates: int = 50_000) -> tuple[list[str], list[str], np.ndarray]:
    """Terms, ordinary words that look like misspellings, and the model's weights.

    Learns from at most about ``rows`` labelled documents, chosen by a hash of their key; near
    copies among them count once. ``candidates`` bounds the beginnings of words whose counts
    reach the driver, the most frequent in toxic texts.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
    part = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 62)) < int(part * (1 << 62)))
    drawn = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    path = new_work_path(spark, "labelled")
    with_text_columns(drawn, "text", lambda texts: [[_copy_key(t) for t in texts]], [("copy", T.LongType())]).repartition(64, "copy").dropDuplicates(
        ["copy", "label"]).select("text", "label").write.parquet(path)
    sample = spark.read.parquet(path).withColumn("text", F.coalesce("text", F.lit("")))
    toxic, other = sample.where("label = 1"), sample.where("label = 0")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    path = new_work_path(spark, "beginnings")
    _counted(toxic, _beginnings).write.parquet(path)
    met = spark.read.parquet(path)
    common = met.where("bit_count(places) >= greatest(6, least(n, 40) / 2)")
    often = {r["word"]: r["n"] for r in common.orderBy(F.desc("n"), "word").limit(candidates).collect()}
    asked = spark.sparkContext.broadcast(frozenset(often))
    clean = _counted(other, lambda t: {p: 0 for p in _beginnings(t).keys() & asked.value})
    counts = {r["word"]: r["n"] for r in clean.collect()}
    terms = choose_terms([(p, n, counts.get(p, 0)) for p, n in often.items()], totals.get(1, 0), totals.get(0, 0), met.count()) if len(totals) == 2 else []

    def lookalikes(t: str) -> dict[str, int]:
        d = once_per_worker("lookalikes", repr(terms), lambda: Detector(terms, []))
        return {w: 0 for w, exact, _ in d.finds(t) if not exact}

    ordinary = [r["word"] for r in _counted(other, lookalikes).orderBy(F.desc("n"), "word").limit(candidates).collect()]

    def features(texts: list[str]) -> list:
        d = once_per_worker("features", repr((terms, ordinary)), lambda: Detector(terms, ordinary))
        return [[d.features(t) for t in texts]]

    seen = with_text_columns(sample, "text", features, [("x", T.ArrayType(T.DoubleType()))], keep_text=False).groupBy("x", "label").count().collect()
    x, y, n = (np.array(v, float) for v in zip(*seen)) if seen else (np.zeros((0, len(PRIOR))), np.zeros(0), np.zeros(0))
    return terms, ordinary, fit_weights(np.repeat(x, n.astype(int), 0), np.repeat(y, n.astype(int)))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   threshold: float = 0.5, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted``.

    ``labels`` (key and a 0/1 label) holds what may be learned from; see :func:`learn`. If it has
    no toxic or no other text, there are no terms and all documents have the same low score, as
    null and empty texts always have. Repeated labels of a key count as the highest.
    """
    terms, ordinary, weights = learn(docs, labels, key, text, label)
    shared = docs.sparkSession.sparkContext.broadcast((terms, ordinary, weights))
    name = digest(repr((terms, ordinary)))

    def compute(texts: list[str]):
        terms, ordinary, weights = shared.value
        d = once_per_worker("toxicity", name, lambda: Detector(terms, ordinary))
        scores = [float(1 / (1 + np.exp(-np.dot(d.features(t), weights)))) for t in texts]
        return [scores, [int(s >= threshold) for s in scores]]

    return with_text_columns(docs, text, compute, [("score", T.DoubleType()), ("predicted", T.IntegerType())], keep_text)
