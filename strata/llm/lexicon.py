"""A trie of terms and the Levenshtein automaton that walks it."""
from __future__ import annotations

from collections.abc import Iterable


class Lexicon:
    """Finds the term that a word is, or that it misspells.

    Terms are whole words (``loser``) or stems that any ending may follow (``idiot*``). A word
    misspells a whole-word term if one edit turns it into the term: a letter added, dropped or
    changed. It misspells a stem if one edit turns its beginning into the stem. The stem's last
    letter may then only be changed to a digit or symbol, as any other word that shares the
    letters before it (``idiom``) would count. Terms and stems under ``shortest`` letters have no
    misspellings, as too many ordinary words are one edit away.
    """

    def __init__(self, terms: Iterable[str], shortest: int = 5):
        self.stems = tuple(sorted(t[:-1] for t in terms if t.endswith("*")))
        self.whole = frozenset(t for t in terms if not t.endswith("*"))
        self.trie: dict = {}
        long = [t for t in self.whole if len(t) >= shortest]
        for t in long:
            node = self.trie
            for letter in t:
                node = node.setdefault(letter, {})
            node[""] = t
        stems = [t for t in self.stems if len(t) >= shortest]
        for t in stems:
            node = self.trie
            for letter in t[:-1]:
                node = node.setdefault(letter, {})
            node.setdefault("*", []).append(t)
        # One edit leaves either the first or the second half of a term as it is.
        self.heads = tuple({t[:len(t) // 2] for t in long + stems})
        self.tails = tuple({t[len(t) // 2:] for t in long})
        # The second half of a stem, by the places where it may start.
        self.inner: dict[int, tuple[str, ...]] = {}
        for t in stems:
            for at in range(len(t) // 2 - 1, len(t) // 2 + 2):
                self.inner[at] = self.inner.get(at, ()) + (t[len(t) // 2:],)

    def exact(self, word: str) -> str | None:
        if word in self.whole:
            return word
        return next((s + "*" for s in self.stems if word.startswith(s)), None) if word.startswith(self.stems) else None

    def misspelled(self, word: str) -> str | None:
        """The first term, in alphabetical order, one edit away from ``word``.

        The automaton's state after some letters of a term is a row of edit distances to the
        beginnings of ``word``; branches of the trie whose state can't accept any more are left.
        """
        if not (word.startswith(self.heads) or word.endswith(self.tails)
                or any(word.startswith(tails, at) for at, tails in self.inner.items())):
            return None
        todo = [(self.trie, tuple(min(i, 2) for i in range(len(word) + 1)))]
        found = []
        while todo:
            node, row = todo.pop()
            if "" in node and row[-1] == 1:
                found.append(node[""])
            for stem in node.get("*", ()):
                if not word.startswith(stem) and any(
                        (edits == 1 and w == stem[-1]) or (edits == 0 and not w.isalpha()) for edits, w in zip(row, word)):
                    found.append(stem + "*")
            for letter, below in node.items():
                if letter in ("", "*"):
                    continue
                state = [min(2, row[0] + 1)]
                for i, other in enumerate(word):
                    state.append(min(row[i] + (letter != other), row[i + 1] + 1, state[i] + 1, 2))
                if min(state) < 2:
                    todo.append((below, tuple(state)))
        return min(found, default=None)
