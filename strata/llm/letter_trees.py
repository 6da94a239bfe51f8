"""K-d trees over the letter counts of words, for finding words one edit apart.

An inserted or deleted letter changes one count by one. A replaced letter changes two, so that
one edit moves a word by an L1 distance of two at most. A search skips every box of the tree
that is further away, and words whose counts fit are then compared letter by letter.
"""
from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Letters that words are made of: a-z and the 64 characters from U+00C0 on.
LETTERS = 90
_AT = np.zeros(256, np.int64)
_AT[97:123] = np.arange(26)
_AT[192:] = np.arange(26, LETTERS)
#: Comparisons made at once.
_BLOCK = 1 << 22


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter, a row per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = _AT[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(owner * LETTERS + letters, minlength=len(words) * LETTERS).reshape(-1, LETTERS)
    # Squares of counts stay exact: in 32 bits up to words of 2000 letters.
    return counts.astype(np.float32 if lengths.max(initial=0) < 2000 else np.float64)


@dataclass
class Tree:
    """Boxes of letter counts. A node has two children, or none and the rows in it."""

    low: list = field(default_factory=list)
    high: list = field(default_factory=list)
    children: list = field(default_factory=list)
    rows: list = field(default_factory=list)

    @classmethod
    def over(cls, counts: np.ndarray, most: int, tight: bool) -> Tree:
        """Splits the rows of ``counts`` until a leaf has ``most`` or they are all alike.

        ``tight`` boxes hold just these rows. Otherwise the leaves' boxes cover all possible
        counts, each once, so that other rows have a leaf too.
        """
        tree = cls()
        width = counts.shape[1]
        todo = [(np.arange(len(counts)), np.zeros(width, counts.dtype), np.full(width, 1e9, counts.dtype), None)]
        while todo:
            rows, low, high, parent = todo.pop()
            held = counts[rows]
            if tight and len(rows):
                low, high = held.min(0), held.max(0)
            if parent is not None:
                tree.children[parent].append(len(tree.rows))
            at = len(tree.rows)
            for part, value in ((tree.low, low), (tree.high, high), (tree.children, []), (tree.rows, rows)):
                part.append(value)
            if len(rows) <= most:
                continue
            letter = held.std(0).argmax()
            column = held[:, letter]
            cut = np.floor(np.median(column))
            if cut == column.max():
                cut -= 1
            if cut < column.min():
                continue
            tree.rows[at] = None
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = cut, cut + 1
            todo += [(rows[column > cut], above, high, at), (rows[column <= cut], low, below, at)]
        return tree

    def leaves_near(self, counts: np.ndarray, reach: int):
        """Each leaf within ``reach`` of any row of ``counts``, and which rows these are."""
        todo, ones = [(0, np.arange(len(counts)))], np.ones(counts.shape[1], counts.dtype)
        while todo:
            node, who = todo.pop()
            c = counts.take(who, 0)
            apart = np.maximum(c, self.low[node])
            apart -= np.minimum(c, self.high[node], out=c)
            who = who[apart @ ones <= reach]
            if len(who):
                if self.children[node]:
                    todo += [(child, who) for child in self.children[node]]
                else:
                    yield node, who


def _letters(words: list[str]) -> np.ndarray:
    """The words' letters, a row per word; all words have one length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` is one edit from that of ``b``, which has as many letters or one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= a.shape[1]


def near_pairs(queries: list[str], words: list[str], most: int = 64):
    """Arrays of positions (in ``queries``, in ``words``) of all pairs one edit apart, in parts.

    All queries have one length, and all words have that length or one letter more.
    """
    if not queries or not words:
        return
    asked, held = letter_counts(queries), letter_counts(words)
    used = np.flatnonzero(asked.any(0) | held.any(0))
    asked, held = np.ascontiguousarray(asked[:, used]), np.ascontiguousarray(held[:, used], asked.dtype)
    edits = 2 if len(queries[0]) == len(words[0]) else 1
    left, right = _letters(queries), _letters(words)
    tree = Tree.over(held, most, tight=True)
    # Counts that differ by one in one letter, or in two, have a squared distance of one or two.
    # One product of these rows gives the squared distance of two words.
    square = lambda x: (x ** 2).sum(1, keepdims=True)
    one = lambda x: np.ones((len(x), 1), x.dtype)
    ask, hold = np.hstack([-2 * asked, square(asked), one(asked)]), np.hstack([held, one(held), square(held)])
    for leaf, who in tree.leaves_near(asked, edits):
        members = tree.rows[leaf]
        theirs = hold[members].T
        for start in range(0, len(who), max(1, _BLOCK // len(members))):
            part = who[start:start + max(1, _BLOCK // len(members))]
            at = np.flatnonzero(ask.take(part, 0) @ theirs == edits)
            q, m = part[at // len(members)], members[at % len(members)]
            fits = _one_edit(left[q], right[m])
            if fits.any():
                yield q[fits], m[fits]
