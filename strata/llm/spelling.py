"""Groups the spelling variants of a corpus' words, found by their letter counts.

Words one edit apart have nearly the same letter counts. A coarse k-d tree over these counts,
built from a sample, deals the words of each length into boxes. A word also goes to the other
boxes that one edit can lead to. Each box is then searched with a tree of its own
(:mod:`strata.llm.letter_trees`). The sample decides how evenly the boxes are filled, not what
is found.
"""
from __future__ import annotations

from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.letter_trees import Tree, letter_counts, near_pairs
from strata.sources.workspace import new_work_path

#: Words in a box of the coarse tree, roughly; more once there are very many words.
BOX = 20_000
#: Boxes, roughly, and sampled words that the coarse tree is built from, at most.
BOXES, SAMPLED = 20_000, 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def damaged_words(docs: DataFrame, key: str, text: str, one_in: int, shortest: int, least: int) -> DataFrame:
    """The words of all texts (``word``) and how often they occur (``n``), some with a letter lost.

    Words are runs of ASCII and Latin-1 letters, with A-Z in lower case. A word loses a letter in
    documents where a checksum of the document's key and the word is divisible by ``one_in``.
    Only words of ``shortest`` letters or more that then occur ``least`` times or more count.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit("([A-Za-zÀ-ÿ]{%d,})" % shortest), F.lit(1))
    found = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.explode(runs).alias("run"))
    found = found.select("key", F.translate("run", _UPPER, _LOWER).alias("run"))
    found = found.select("run", F.crc32(F.concat("key", F.lit(":"), "run").cast("binary")).alias("h"))
    lost = (F.col("h") % F.length("run")).cast("int")
    word = F.when(F.col("h") % one_in == 0, F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.length("run")))).otherwise(F.col("run"))
    return found.select(word.alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _coarse_trees(words: DataFrame) -> dict[int, tuple[int, Tree]]:
    """For each word length the number of its first box and the coarse tree."""
    total = words.count()
    share = min(1.0, SAMPLED / max(1, total))
    box = max(BOX, total // BOXES)
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word") if share < 1 else words.select("word")
    by_length: dict[int, list[str]] = {}
    for word in picked.toArrow()["word"].to_pylist():
        by_length.setdefault(len(word), []).append(word)
    trees, first = {}, 0
    for length in sorted(by_length):
        tree = Tree.over(letter_counts(by_length[length]), max(1, int(box * share)), tight=False)
        tree.rows = [None] * len(tree.rows)
        trees[length] = (first, tree)
        first += len(tree.rows)
    return trees


def _dealt(words: DataFrame, trees: dict[int, tuple[int, Tree]]) -> DataFrame:
    """Each word in its own box (``own``) and in those where words one edit away may be.

    Of two boxes of one length only the later one gets the other's words. Lengths that the
    sample lacks have one box each.
    """
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def deal(batches):
        for b in batches:
            column, n = b.column(0), b.column(1)
            held = column.to_pylist()
            sizes = np.fromiter(map(len, held), np.int64, len(held))
            for length in np.unique(sizes):
                rows = np.flatnonzero(sizes == length)
                counts = letter_counts([held[i] for i in rows])
                home = np.full(len(rows), -1)
                for other, reach in ((length, 0), (length, 2), (length + 1, 1)):
                    first, tree = shared.value.get(int(other), (-int(other), None))
                    leaves = tree.leaves_near(counts, reach) if tree else [(0, np.arange(len(rows)))] if reach != 2 else []
                    for leaf, who in leaves:
                        if not reach:
                            home[who] = leaf
                        elif reach == 2:
                            who = who[home[who] < leaf]
                        at = pa.array(rows[who])
                        box = pa.array(np.full(len(who), first + leaf))
                        yield pa.RecordBatch.from_arrays([box, pa.array(np.full(len(who), not reach)), pa.array(np.full(len(who), other)), column.take(at), n.take(at)],
                                                         ["box", "own", "length", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "box long, own boolean, length long, word string, n long")


def _search(table: pa.Table) -> pa.Table:
    """The pairs one edit apart between a box's own words and all words that came to it."""
    own = table.filter(table["own"])
    words, counts, out = own["word"].to_pylist(), own["n"].to_numpy(), []
    if words:
        asked, asked_counts = table["word"].to_pylist(), table["n"].to_numpy()
        inside, sizes = table["own"].to_numpy(), np.fromiter(map(len, asked), np.int64, table.num_rows)
        home = np.cumsum(inside) - 1
        for length in np.unique(sizes):
            rows = np.flatnonzero(sizes == length)
            for q, m in near_pairs([asked[i] for i in rows], words):
                q = rows[q]
                once = ~inside[q] | (home[q] < m)
                out.append((q[once], m[once]))
    q, m = (np.concatenate(x) if out else np.zeros(0, np.int64) for x in (zip(*out) if out else ((), ())))
    left, right = table["word"].combine_chunks().take(pa.array(q)), own["word"].combine_chunks().take(pa.array(m))
    both = lambda a, b: pa.chunked_array([a, b], a.type)
    return pa.table({"word": both(left, right), "near": both(right, left), "near_n": np.concatenate([counts[m], asked_counts[q]]) if out else np.zeros(0, np.int64)})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of different words one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` of Latin letters and a count ``n``. The result has the
    columns ``word``, ``near`` and ``near_n``.
    """
    dealt = _dealt(words, _coarse_trees(words))
    return dealt.groupBy("box").applyInArrow(_search, "word string, near string, near_n long")


def group_spellings(docs: DataFrame, key: str = "doc_id", text: str = "text", one_in: int = 31, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """One row per word of the corpus: the word that it is a variant of, if any.

    For words and ``n`` see :func:`damaged_words`. A word's ``form`` is the most frequent word
    one edit apart (on a tie the first in code-point order) if that occurs ``times`` as often or
    more, else null. ``root`` follows the forms to the last one and is the word itself if it has
    none. ``n_near`` counts the words one edit apart; ``form_n`` is the form's ``n``. Null and
    empty texts have no words; rows that repeat count again.
    """
    words = _stored(damaged_words(docs, key, text, one_in, shortest, least), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= F.col("n") * times
    found = _stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, form_n).alias("form_n")), "forms")
    # Each form occurs so many times as often as the one before it, which bounds the chain.
    most = found.agg(F.max("form_n")).first()[0] or 1
    forms = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(int(log10(most / least) / log10(times) + 1e-9) - 1):
        roots = roots.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
