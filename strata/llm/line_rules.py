"""Cleaning documents line by line, then judging what is left.

Every line faces rules of its own: navigation, boilerplate, stray symbols, shouting, stuttering
and repetition. Failing lines go. A document goes if it fails the base rules or if it loses too
much of its text with its lines.
"""
from __future__ import annotations

import re
from collections import Counter
from itertools import count, groupby
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.textmap import with_text_columns

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")
#: Separators between the entries of a menu or a path.
_NAVIGATION = re.compile(r"\s[|>»›·•]\s|\s::\s")
#: A line of one to four plain words without closing punctuation, as menus have them.
_ENTRY = re.compile(r"\s*+[^\W\d_][\w'’&/-]*+(?:[ \t]++[\w'’&/-]++){0,3}+\s*+$")
#: Words that an entry of a menu has at most on average, and entries on lines of their own that make a menu.
_ENTRY_WORDS, _ENTRIES = 4, 4
#: Entries on lines of their own have at most so many words on average; lines of verse have more.
_OWN_LINE_WORDS = 2.5
_DIGIT = re.compile(r"\d")
#: Short lines of these kinds come from a page's frame, not from its text.
_BOILERPLATE = re.compile(
    r"cookie|privacy policy|terms of (?:use|service)|all rights reserved|sign (?:in|up)\b|log ?in\b|subscribe|newsletter|"
    r"javascript|click here|read more|share (?:this|on)|back to top|skip to content|follow us|add to cart", re.I)
_WINDOW = 5


def repeated_words(words: list[str]) -> int:
    """The words that lie in a run of five words which the text has twice or more.

    Runs are compared by hashes; those that seem to repeat are then compared word by word.
    """
    runs = len(words) - _WINDOW + 1
    if runs < 2:
        return 0
    number: dict[str, int] = {}
    fresh = count()
    ids = np.fromiter((number[w] if w in number else number.setdefault(w, next(fresh)) for w in words), np.uint64, len(words))
    if len(number) == len(words):
        return 0
    code = np.zeros(runs, np.uint64)
    for i in range(_WINDOW):
        code = (code + ids[i:i + runs] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    order = np.argsort(code, kind="stable")
    alike = code[order[1:]] == code[order[:-1]]
    if not alike.any():
        return 0
    suspects = np.unique(np.concatenate([order[1:][alike], order[:-1][alike]])).tolist()
    times = Counter(tuple(words[i:i + _WINDOW]) for i in suspects)
    marked = np.zeros(len(words) + 1, np.int64)
    for i in suspects:
        if times[tuple(words[i:i + _WINDOW])] > 1:
            marked[i] += 1
            marked[i + _WINDOW if i + _WINDOW <= len(words) else len(words)] -= 1
    return int((np.cumsum(marked) > 0).sum())


def is_menu(line: str, n: int) -> bool:
    """Whether separators divide a line of ``n`` words, themselves included, into short entries.

    Entries of more than a word or two could also be a sentence with signs in it, which has an end.
    """
    signs = len(_NAVIGATION.findall(line))
    return n >= 3 and signs * 3 > n or (
        signs >= 2 and n - signs <= _ENTRY_WORDS * (signs + 1) and not line.rstrip().endswith((".", "!", "?", "…", ";", ":")))


def menu_lines(lines: list[str]) -> set[int]:
    """The places of lines in menus that have an entry on each line, with or without empty lines between.

    Entries after a line that ends with a colon are a list that belongs to the text.
    """
    out, run, before = set(), [], ""
    for i, line in enumerate([*lines, "."]):
        if _ENTRY.match(line):
            run.append(i)
        elif line.strip():
            if (len(run) >= _ENTRIES and not before.endswith(":")
                    and sum(len(_WORD.findall(lines[k])) for k in run) <= _OWN_LINE_WORDS * len(run)):
                out.update(run)
            run, before = [], line.rstrip()
    return out


def table_lines(lines: list[str]) -> set[int]:
    """The places of lines in tables of data, whose signs divide columns and not the entries of a menu.

    These are three lines or more in a row with as many cells each, and a column with a number in
    every line but perhaps the first, its heading.
    """
    out = set()
    for signs, group in groupby(range(len(lines)), lambda i: len(_NAVIGATION.findall(lines[i]))):
        places = list(group)
        if signs and len(places) >= 3:
            columns = zip(*(_NAVIGATION.split(lines[i]) for i in places[1:]))
            if any(all(map(_DIGIT.search, cells)) for cells in columns):
                out.update(places)
    return out


def line_fault(line: str, words: list[str]) -> str | None:
    """The rule that a line with words fails, or None."""
    n = len(words)
    if is_menu(line, n):
        return "navigation"
    if n <= 12 and _BOILERPLATE.search(line):
        return "boilerplate"
    if 2 * sum(map(bool, map(_SYMBOL.search, words))) > n:
        return "symbols"
    shouts = sum(w[-2:] in ("!!", "??", "?!", "!?") for w in words)
    if n >= 3 and 2 * shouts > n or shouts >= 3 and 5 * shouts > n:
        return "punctuation"
    if n >= 5 and 2 * sum(map(eq, words, words[1:])) > n:
        return "stutter"
    return None


def clean(text: str, fewest: int = 10, most_repeated: int = 20, most_lost: int = 50) -> tuple:
    """The measures of a text, its verdict and the text without its failing lines.

    ``most_lost`` is the largest share, in percent, of its words that a document may lose to
    line rules. A repeated line with ten words or more is removed from its second time on.
    """
    words = _WORD.findall(text)
    n, chars = len(words), sum(map(len, words))
    repeated = repeated_words(words)
    seen: set[str] = set()
    kept_lines, lost, twice, faults = [], 0, 0, []
    lines = text.split("\n")
    menus = menu_lines(lines)
    tables = table_lines(lines) if len(lines) >= 3 and _NAVIGATION.search(text) else ()
    for i, line in enumerate(lines):
        own = _WORD.findall(line)
        if not own:
            kept_lines.append(line)
            continue
        again = line in seen
        twice += again
        seen.add(line)
        fault = "repeated" if again and len(own) >= 10 else line_fault(line, own) or ("navigation" if i in menus else None)
        if fault == "navigation" and i in tables:
            fault = None
        if fault:
            lost += len(own)
            faults.append(fault)
        else:
            kept_lines.append(line)
    base_failed = n < fewest or 100 * repeated > most_repeated * n
    kept = not base_failed and 100 * lost <= most_lost * n
    return n, chars, len(_SYMBOL.findall(text)), twice, repeated, base_failed, kept, lost, sorted(set(faults)), "\n".join(kept_lines)


FIELDS = [("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()), ("n_dup_lines", T.LongType()),
          ("n_repeat_words", T.LongType()), ("base_failed", T.BooleanType()), ("kept", T.BooleanType()), ("n_lost_words", T.LongType()),
          ("faults", T.ArrayType(T.StringType())), ("clean_text", T.StringType())]


def apply_line_rules(docs: DataFrame, text: str = "text", clean_text: bool = True, **limits: int) -> DataFrame:
    """``docs`` without its text, with the columns of ``FIELDS``; see :func:`clean` for ``limits``.

    ``clean_text`` is the text without the lines that failed; it can be left out. Null and empty
    texts have no words, so they fail the base rules. Words are what ASCII white space separates.
    """
    fields = FIELDS if clean_text else FIELDS[:-1]
    return with_text_columns(docs, text, lambda texts: list(zip(*(clean(t, **limits)[:len(fields)] for t in texts))), fields, keep_text=False)
