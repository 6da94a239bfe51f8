"""A hashed maximum-entropy language model: the arithmetic on batches of tokens.

A word's probability is a product of two softmaxes over sixteen outcomes each: its class, and
its place in the class. A frequent word has a place of its own. Other words with like endings
share one, and each has its part of what the words of that place were counted. The weight of
an outcome is summed over the features of its context: the word before (a bigram) and each of
the two words further back (skips). All weights share one hashed table.
"""
from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Outcomes of each softmax.
WIDE = 16
#: Places of frequent words; each of the others is shared by words with like endings.
FREQUENT = WIDE * WIDE // 2
SHARED = WIDE * WIDE - FREQUENT
#: Rows of the weight table; a power of two.
ROWS = 1 << 15
#: Tokens between two updates.
STEP = 1 << 14
#: Keeps the first steps of a row of weights small: the sum of squared slopes that it starts with.
DAMPING = 30.0
#: What is added to every count, so that unknown words have a share too.
ADDED = 0.1
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shared_place(ending: str) -> int:
    """Which of the shared places the words with this ending (up to two characters) have."""
    return zlib.crc32(ending.encode("utf-8", "surrogatepass")) % SHARED


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct tokens of a batch, which of them each token is, and each text's number of them.

    A text's tokens are its words between ASCII white space, with A-Z in lower case, and an
    empty string for its end. Null counts as empty.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    words, owner = parts.flatten(), pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "")
    owner = owner[real.to_numpy(zero_copy_only=False)]
    coded = pa.concat_arrays([words.filter(real), pa.array([""], words.type)]).dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False)
    out = np.full(len(owner) + len(texts), which[-1], np.int64)
    out[np.arange(len(owner)) + owner] = which[:-1]
    return coded.dictionary, out, np.bincount(owner, minlength=len(texts)) + 1


@dataclass
class Vocabulary:
    """The most counted words, most first, with their counts, and the mass of each shared place.

    A place's mass is the count of its words with what is added to each and to one unknown word.
    """

    words: np.ndarray
    counts: np.ndarray
    mass: np.ndarray

    def __post_init__(self):
        self.index = pd.Index(self.words, dtype=object)
        frequent = self.words[:FREQUENT]
        # Words with like endings share classes, as they often have the same role.
        self.place = np.empty(len(frequent), np.int64)
        self.place[sorted(range(len(frequent)), key=lambda i: frequent[i][::-1])] = np.arange(len(frequent))
        leaves = np.full(WIDE * WIDE, 1e-9)
        leaves[self.place] = self.counts[:FREQUENT] + ADDED
        leaves[FREQUENT:] = self.mass
        leaves = leaves.reshape(-1, WIDE)
        self.bias = np.log(np.concatenate([leaves.sum(1)[None], leaves])).astype(np.float32)
        self.bias -= self.bias.max(1, keepdims=True)

    def look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's position in the list (-1: not there), its place and its hash.

        Places from FREQUENT on are shared.
        """
        words = distinct.to_numpy(zero_copy_only=False)
        at = self.index.get_indexer(words)
        endings = pc.utf8_slice_codeunits(distinct, -2).dictionary_encode()
        classes = np.array([shared_place(e) for e in endings.dictionary.to_pylist()], np.int64)
        place = FREQUENT + classes[endings.indices.to_numpy(zero_copy_only=False)]
        often = (at >= 0) & (at < FREQUENT)
        place[often] = self.place[at[often]]
        return at, place, pd.util.hash_array(words, categorize=False)


class Passage:
    """Tokens of whole texts in turn: the place and hash of each, and how far into its text it is."""

    def __init__(self, place: np.ndarray, hashes: np.ndarray, lengths: np.ndarray):
        self.place, self.hashes = place, hashes
        self.since = np.arange(len(place)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def parts(self):
        """For every STEP tokens: their places, and the feature hashes of their contexts, a row per
        feature. Nothing reaches back over a text's start."""
        for start in range(0, len(self.place), STEP):
            at = np.arange(start, min(start + STEP, len(self.place)))
            since = self.since[at]
            yield self.place[at], np.stack([np.where(since >= k, self.hashes.take(at - k, mode="clip"), np.uint64(k)) * odd
                                            for k, odd in enumerate(_ODD, 1)])


def _softmaxes(place: np.ndarray):
    """For both softmaxes, each token's row of biases and its outcome."""
    yield np.zeros(len(place), np.int64), place // WIDE
    yield 1 + place // WIDE, place % WIDE


def _chances(weights: np.ndarray, bias: np.ndarray, features: np.ndarray, node: np.ndarray):
    """The table rows of each feature and the probabilities of the outcomes, a row per token."""
    rows = ((features ^ (node.astype(np.uint64) * _ODD[1])) * _ODD[0] >> np.uint64(64 - ROWS.bit_length() + 1)).astype(np.int64)
    p = bias.take(node, 0)
    for r in rows:
        p += weights.take(r, 0)
    np.exp(np.minimum(p, 60, out=p), out=p)
    p /= (p @ np.ones(WIDE, np.float32))[:, None]
    return rows, p


def log_chances(weights: np.ndarray, bias: np.ndarray, passage: Passage) -> np.ndarray:
    """The log10 probability of each token's place."""
    out = []
    for place, features in passage.parts():
        total = np.zeros(len(place))
        for node, outcome in _softmaxes(place):
            _, p = _chances(weights, bias, features, node)
            total += np.log10(np.maximum(p.take(np.arange(len(node)) * WIDE + outcome), 1e-30))
        out.append(total)
    return np.concatenate(out) if out else np.zeros(0)


class Learner:
    """Follows the gradient of the log likelihood over the tokens that it is shown."""

    def __init__(self, weights: np.ndarray, bias: np.ndarray, rate: float = 0.6):
        self.start, self.weights, self.bias, self.rate = weights, weights.copy(), bias, rate
        self.seen = np.zeros(len(weights), np.int64)
        self.squares = np.full(len(weights), DAMPING, np.float32)

    def learn(self, passage: Passage) -> None:
        for place, features in passage.parts():
            for node, outcome in _softmaxes(place):
                self._step(features, node, outcome)

    def _step(self, features, node, outcome) -> None:
        rows, p = _chances(self.weights, self.bias, features, node)
        p.reshape(-1)[np.arange(len(node)) * WIDE + outcome] -= 1
        rows = rows.ravel()
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        ordered = rows.take(order)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        touched = ordered[first]
        # Sums over runs of rows; as complex numbers, two weights are added at once.
        slope = np.add.reduceat(p.view(np.complex64).take(order % len(node), 0), first).view(np.float32)
        self.seen[touched] += np.diff(np.append(first, len(ordered)))
        # A row's steps shrink with all its slopes so far.
        squares = self.squares[touched] + (slope * slope) @ np.ones(WIDE, np.float32)
        self.squares[touched] = squares
        self.weights[touched] = self.weights.take(touched, 0) - slope * (self.rate / np.sqrt(squares))[:, None]

    def changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that were touched, how often, and how their weights moved."""
        rows = np.flatnonzero(self.seen)
        return rows, self.seen[rows], self.weights[rows] - self.start[rows]
