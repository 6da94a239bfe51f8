"""Benchmark passages, line rules and licence notices in texts."""
from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from strata.llm import decontaminate, licenses, line_rules
from tests.llm.conftest import prose


def plain_hits(words, items, window=13):
    at, found = set(), set()
    for name, text in items:
        own = decontaminate.words_of(text or "")
        for i in range(max(1, len(own) - window + 1) if own else 0):
            run = own[i:i + window]
            for j in range(len(words) - len(run) + 1):
                if words[j:j + len(run)] == run:
                    at.update(range(j, j + len(run)))
                    found.add(str(name))
    return at, found


@pytest.mark.parametrize("part_bytes", [1 << 20, 1])
def test_contamination_equals_plain_search(spark, odd_docs, no_docs, part_bytes):
    rng = random.Random(2)
    items = [(i, prose(50 + i, 30)) for i in range(5)] + [(5, "Two words"), (6, "the"), (7, None), (8, "--"), (9, "a a a a a a a a a a a a a a")]
    texts = [" ".join(prose(60 + i, 20).split() + items[i % 5][1].upper().split()[rng.randrange(10):][:rng.randrange(8, 25)] + ["TWO, words!"] * (i % 3)) for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(30, "a " * 40), (31, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.contamination(docs, benchmark, part_bytes=part_bytes, keep_text=True).collect():
        words = decontaminate.words_of(r["text"] or "")
        at, found = plain_hits(words, items)
        assert (r["n_words"], r["hit_words"], r["items"]) == (len(words), sorted(at), sorted(found))
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r["contaminated"] == (len(at) > 0 and 20 * len(at) >= len(words))
    assert decontaminate.contamination(odd_docs, benchmark).count() == odd_docs.count()
    assert not decontaminate.contamination(odd_docs, benchmark.limit(0)).where("contaminated").count()
    assert decontaminate.contamination(no_docs, benchmark).count() == 0


def test_words_in_repeated_runs():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice("abc") for _ in range(rng.randrange(25))]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert line_rules.repeated_words(words) == len(covered)


def test_failing_lines_go_and_documents_that_lose_too_much():
    text = "\n".join([prose(7, 30), "Home | News | Shop | About", "Accept all cookies", prose(8, 30)])
    got = dict(zip([n for n, _ in line_rules.FIELDS], line_rules.clean(text)))
    assert got["kept"] and got["faults"] == ["boilerplate", "navigation"] and got["clean_text"] == prose(7, 30) + "\n" + prose(8, 30)
    menu = "\n".join(" | ".join(prose(i, 12).split()) for i in range(5))
    got = dict(zip([n for n, _ in line_rules.FIELDS], line_rules.clean(menu)))
    assert not got["base_failed"] and not got["kept"] and got["clean_text"] == ""


def test_menus_with_several_words_an_entry():
    entries = ["About us", "Contact us", "Our team", "Latest news", "Find a shop", "Opening hours"]
    for menu in (" | ".join(entries), "\n".join(entries), "\n\n".join(entries), "Buy now!! Best price ever!! Only today!! Call the shop"):
        got = dict(zip([n for n, _ in line_rules.FIELDS], line_rules.clean(menu)))
        assert not got["base_failed"] and not got["kept"] and not got["clean_text"].strip()


def test_prose_headings_and_lists_stay():
    text = """The old mill

How it works
Water turns the wheel, and the wheel turns the stone.
If a > b and b > c then a > c holds.
What a day!! We saw the river, the bridge and all of the mills.

You need:
Flour
Fresh yeast
Warm water
Sea salt

- two bowls
- one spoon
- a towel
- an oven"""
    got = dict(zip([n for n, _ in line_rules.FIELDS], line_rules.clean(text)))
    assert got["kept"] and got["faults"] == [] and got["clean_text"] == text


def test_verse_and_tables_of_data_stay():
    verse = """The river runs low
The mill stands still
A heron waits there
Under the hill
No miller comes now
No wagon rolls by
Only the swallows
Cross the wide sky"""
    table = "Name | Age | City\nAnna | 31 | Oslo\nBoris | 47 | Sofia\nChen | 28 | Xiamen"
    for text in (verse, table):
        got = dict(zip([n for n, _ in line_rules.FIELDS], line_rules.clean(text)))
        assert got["kept"] and got["faults"] == [] and got["clean_text"] == text
    got = dict(zip([n for n, _ in line_rules.FIELDS], line_rules.clean(table + "\n\nHome | Shop | Help")))
    assert got["faults"] == ["navigation"] and got["clean_text"] == table + "\n"


def test_measures_equal_their_definitions():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("ab#*$é |<\n\n\t\x0b\u00a0") for _ in range(rng.randrange(40)))
        got = dict(zip([n for n, _ in line_rules.FIELDS], line_rules.clean(text)))
        words = "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ")
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        assert got["n_words"] == sum(w != "" for w in words) and got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert got["n_dup_lines"] == len(lines) - len(set(lines))


def test_line_rules_on_odd_rows(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in line_rules.apply_line_rules(odd_docs).collect()}
    assert (rows[0]["n_words"], rows[0]["base_failed"], rows[0]["kept"]) == (0, True, False) and rows[6]["kept"]
    assert line_rules.apply_line_rules(no_docs).count() == 0


def test_licence_notices_are_named_and_prose_is_unknown(spark, odd_docs, no_docs):
    notices = {"Released under the MIT License.": "mit", "This code is licensed under the Apache License, Version 2.0": "apache", "All rights reserved.": "reserved",
               "Licensed under CC BY-NC 4.0.": "creative_commons", "licensed under the GNU General Public License, version 3": "gpl"}
    plain = ["The licensed driver drove under the bridge.", "All seats are reserved for guests.", "", None, "mit"]
    texts = [prose(i, 40) + "\n" + t for i, t in enumerate(notices)] + plain + [prose(i, 60) for i in range(50, 80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sorted(licenses.scan_licenses(docs).collect(), key=lambda r: r["doc_id"])
    assert [r["family"] for r in rows[:5]] == list(notices.values()) and all(r["paragraphs"] == [1] for r in rows[:5])
    assert {r["family"] for r in rows[5:]} == {licenses.UNKNOWN}
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count() and licenses.scan_licenses(no_docs).count() == 0


def test_tags_and_less_common_licences():
    model = licenses.train([prose(i) for i in range(300)] + ["The licensed driver left.", "under the terms of the treaty of 1820"])
    for line, family in {"SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache", "License: MIT": "mit", "GNU GPLv3": "gpl",
                         "Licensed under the ISC License": "isc", "made available under the terms of the Eclipse Public License v2.0": "eclipse",
                         "Licensed under the Blue Oak Model License": licenses.UNKNOWN, "License: see the file": licenses.UNKNOWN,
                         "Licensed under the terms of the Foo Public License, version 3": licenses.UNKNOWN}.items():
        assert model.classify(line)[0] == family, line
