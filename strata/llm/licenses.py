"""Licence notices in documents, found by a trained paragraph classifier.

Each paragraph (line) is a bag of word pairs and triples, and a multinomial logistic regression
names its licence family or calls it unknown. It learns from known notices, from shortened
and altered forms of them, and from the corpus's own paragraphs as examples of the unknown.
The unknown class's constant is then set so that hardly any of those passes. A named family
holds only if the paragraph also resembles one of the family's notices and has words of its own.
"""
from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textmap import with_text_columns
from strata.sources.workspace import new_work_path

_WORD = re.compile(r"[^\W_]+")
UNKNOWN = "unknown"

#: Usual notices of each licence family, as people put them into files and pages.
NOTICES = {
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "apache": ["Licensed under the Apache License, Version 2.0.", "This file is released under the Apache License 2.0.",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL v2 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "GNU Lesser General Public License", "GNU Affero General Public License"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "isc": ["Licensed under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "eclipse": ["Licensed under the Eclipse Public License, Version 2.0.",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "zlib": ["Licensed under the zlib License.", "This software is provided 'as-is', without any express or implied warranty."],
    "creative_commons": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-ND 3.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public_domain": ["This work is in the public domain.", "Dedicated to the public domain under CC0 1.0 Universal.",
                      "This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved.", "Copyright 2020 by the author. All rights reserved."],
}
#: Short names that tags such as "SPDX-License-Identifier: MIT" give each family.
TAGS = {"mit": ["MIT"], "apache": ["Apache-2.0", "Apache 2"], "bsd": ["BSD-3-Clause", "BSD-2-Clause", "BSD"], "mozilla": ["MPL-2.0"],
        "gpl": ["GPL-3.0-or-later", "GPL-2.0-only", "LGPL-2.1", "AGPL-3.0", "GPLv2", "GPLv3", "GPL"], "isc": ["ISC"], "eclipse": ["EPL-2.0"],
        "boost": ["BSL-1.0"], "zlib": ["Zlib"], "creative_commons": ["CC-BY-4.0", "CC-BY-SA-4.0"], "public_domain": ["CC0-1.0", "Unlicense"]}
for _family, _tags in TAGS.items():
    NOTICES[_family] += [f"{before} {tag}" for tag in _tags for before in ("SPDX-License-Identifier:", "License:", "Licensed under", "GNU" if "GPL" in tag else "the")]
#: What a notice of each family must say in some form. Other words of a notice are common to many licences.
OWN_WORDS = {
    "mit": r"\bmit\b|free of charge,? to any person", "apache": r"\bapache\b|except in compliance with the license", "gpl": r"gpl|\bgeneral public licen[sc]e",
    "bsd": r"\bbsd\b|source and binary forms", "mozilla": r"\bmozilla\b|\bmpl\b", "isc": r"\bisc\b|with or without fee", "eclipse": r"\beclipse\b|\bepl\b",
    "boost": r"\bboost\b|\bbsl\b", "zlib": r"\bzlib\b|express or implied warranty", "creative_commons": r"\bcc[ -]by\b|\bcreative commons\b",
    "public_domain": r"\bpublic domain\b|\bcc0\b|\bunlicense\b", "reserved": r"\brights reserved\b"}
FAMILIES = [*sorted(NOTICES), UNKNOWN]


def pairs_and_triples(words: list[str]) -> set[str]:
    """Pairs and triples of neighbouring words; numbers are all alike."""
    words = ["0" if w.isdigit() else w for w in words]
    return {*map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Classifier:
    """Weights by n-gram and family, the families' constants and the notices' n-grams."""

    def __init__(self, grams: list[str], weights: np.ndarray, constant: np.ndarray, alike: float):
        self.known = dict(zip(grams, weights))
        self.constant, self.alike = constant, alike
        self.notices = {f: [pairs_and_triples(words_of(t)) for t in NOTICES[f]] for f in NOTICES}

    def classify(self, paragraph: str) -> tuple[str, float]:
        """The family and its probability. Paragraphs without a known n-gram are unknown."""
        words = words_of(paragraph)
        grams = pairs_and_triples(words) & self.known.keys() if len(words) > 1 else ()
        if not grams:
            return UNKNOWN, 1.0
        logits = self.constant + sum(self.known[g] for g in sorted(grams))
        p = np.exp(logits - logits.max())
        p /= p.sum()
        best = int(p.argmax())
        family = FAMILIES[best]
        if family != UNKNOWN and (not re.search(OWN_WORDS[family], paragraph, re.I)
                                  or max(len(grams & n) / len(n) for n in self.notices[family]) < self.alike):
            return UNKNOWN, float(p[-1])
        return family, float(p[best])


def train(unknown: list[str], seed: int = 5, rounds: int = 300, passing: float = 0.001, alike: float = 0.3) -> Classifier:
    """A classifier from ``NOTICES`` and paragraphs that are mostly no notices.

    ``passing`` is the share of the latter that may be taken for a notice after calibration,
    and ``alike`` the share of a notice's n-grams that a paragraph must have to be confirmed.
    """
    rng = random.Random(seed)
    examples: list[tuple[set[str], int]] = []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = words_of(notice)
            for k in range(12):  # the notice, then forms of it that lack a word or sit in a sentence
                own = [w for w in words if not k or rng.random() > 0.1]
                examples.append((pairs_and_triples(own), FAMILIES.index(family)))
    grams = sorted(set().union(*(g for g, _ in examples)))
    at = {g: i for i, g in enumerate(grams)}
    held = Counter(frozenset(pairs_and_triples(words_of(t)) & at.keys()) for t in unknown)
    # A paragraph that has most of a notice is one, though it comes from the corpus.
    notices = [pairs_and_triples(words_of(t)) for ts in NOTICES.values() for t in ts]
    plain = {g: n for g, n in held.items() if not any(len(g & t) >= 0.5 * len(t) for t in notices)}
    examples += [(set(g), len(FAMILIES) - 1) for g in sorted(plain, key=sorted)] + [(set(), len(FAMILIES) - 1)] * 20
    x = np.zeros((len(examples), len(grams)))
    y = np.zeros((len(examples), len(FAMILIES)))
    for i, (g, label) in enumerate(examples):
        x[i, [at[q] for q in g]] = 1
        y[i, label] = 1
    w, b = np.zeros((len(grams), len(FAMILIES))), np.zeros(len(FAMILIES))
    for _ in range(rounds):
        z = x @ w + b
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        w -= 2.0 * (x.T @ (p - y) / len(x) + 1e-4 * w)
        b -= 2.0 * (p - y).mean(0)
    margins = sorted((max((b + sum(w[at[q]] for q in g))[:-1]) - (b + sum(w[at[q]] for q in g))[-1], n) for g, n in plain.items() if g)
    passed, limit = 0, passing * sum(plain.values())
    for margin, n in reversed(margins):
        passed += n
        if passed > limit:
            b[-1] += max(0.0, margin)
            break
    return Classifier(grams, w, b, alike)


def sample_paragraphs(docs: DataFrame, text: str = "text", most: int = 20_000) -> list[str]:
    """About ``most`` different paragraphs of all ``docs``, chosen by a hash.

    Words that no notice has tell the classifier nothing, so each run of them becomes an "x".
    """
    line = F.explode(F.split(F.col(text), "\n")).alias("line")
    lines = docs.select(line).where("length(line) > 3").select("line", F.pmod(F.xxhash64("line"), F.lit(1 << 62)).alias("at"))
    path = new_work_path(docs.sparkSession, "paragraphs")
    # A first cut by the estimated number of different lines keeps most of them out of the shuffle.
    different = lines.agg(F.approx_count_distinct("at")).first()[0]
    share = min(1.0, most / max(1, different))
    lines.where(F.col("at") < int(share * (1 << 62))).select("line").distinct().write.parquet(path)
    telling = {"0", *(w for notices in NOTICES.values() for n in notices for w in words_of(n))}

    def shorten(line: str) -> str:
        return " ".join(" ".join(run) if told else "x" for told, run in groupby(words_of(line), lambda w: w.isdigit() or w in telling))

    short = with_text_columns(docs.sparkSession.read.parquet(path), "line", lambda lines: [list(map(shorten, lines))], [("short", T.StringType())], keep_text=False)
    return sorted(r[0] for r in short.collect())


def scan_licenses(docs: DataFrame, text: str = "text", sample: int = 20_000) -> DataFrame:
    """``docs`` without its text, with the licence notices in it.

    ``families`` has the families found, sorted; ``paragraphs`` the numbers (from 0) of the lines
    that hold a notice; ``family`` the family of the first, or ``unknown``; ``probability`` its
    probability. Null and empty texts are unknown. The classifier learns from at most ``sample``
    paragraphs of the corpus and then reads every line of every text.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(sample_paragraphs(docs, text, sample)))

    def compute(texts: list[str]):
        rows = []
        for t in texts:
            found = [(i, *model.value.classify(line)) for i, line in enumerate(t.split("\n"))]
            found = [f for f in found if f[1] != UNKNOWN]
            rows.append((found[0][1] if found else UNKNOWN, found[0][2] if found else 1.0, sorted({f[1] for f in found}), [f[0] for f in found]))
        return list(zip(*rows))

    return with_text_columns(docs, text, compute, [("family", T.StringType()), ("probability", T.DoubleType()),
                                                   ("families", T.ArrayType(T.StringType())), ("paragraphs", T.ArrayType(T.LongType()))], keep_text=False)
