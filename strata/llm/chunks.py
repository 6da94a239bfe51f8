"""Whole-text token ids from the remembered ids of the text's chunks."""
from __future__ import annotations

import re

import numpy as np

from strata.llm.vocabulary import LONGEST, REMEMBERED, encode_words, load_tokenizer

#: White space beyond ASCII's, and separators that only some definitions count as such.
_RARE = "\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
_UNEVEN = ("  ", "\n\n", " \n", "\n ", "\t", "\r", "\x0b", "\x0c")
#: A word with the space before it; a run of white space without its last character.
_CHUNK = re.compile(r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")


class TextCoder:
    """Encodes texts as a byte-level tokenizer does, each distinct chunk once.

    Such a tokenizer never merges over the place before a word's space, so a text's ids are
    those of its chunks in turn. Chunks are named without the space that most start with: "x"
    stands for " x", " x" for "x" and "\\nx" for itself. Texts with rare white space are
    encoded whole.
    """

    def __init__(self, definition: str, kind: np.dtype):
        self.tokenizer, self.kind, self.known = load_tokenizer(definition), kind, {}

    def _names(self, text: str) -> list[str] | None:
        if any(c in text for c in _RARE):
            return None
        if text[0] in " \n" or text[-1] in " \n" or any(s in text for s in _UNEVEN):
            return [c[1:] if c[0] == " " and c[1:2].strip() else " " + c for c in _CHUNK.findall(text)]
        names = text.replace("\n", " \n").split(" ")
        names[0] = " " + names[0]
        return names

    def _learn(self, names: set[str]) -> dict[str, bytes]:
        ordered = list(names)
        chunks = [n[1:] if n[0] == " " else n if n[0] == "\n" else " " + n for n in ordered]
        found = {n: ids.astype(self.kind).tobytes() for n, (_, ids) in zip(ordered, encode_words(self.tokenizer, chunks))}
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((n, ids) for n, ids in found.items() if len(n) <= LONGEST)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of the coder's kind."""
        out: list = []
        missing: set[str] = set()
        for t in texts:
            names = self._names(t) if t else []
            if names is None:
                out.append(np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, self.kind).tobytes())
                continue
            ids = list(map(self.known.get, names))
            if None in ids:
                missing.update(n for n, i in zip(names, ids) if i is None)
                out.append((names, ids))
            else:
                out.append(b"".join(ids))
        new = self._learn(missing) if missing else {}
        return [o if isinstance(o, bytes) else b"".join(new[n] if i is None else i for n, i in zip(*o)) for o in out]
