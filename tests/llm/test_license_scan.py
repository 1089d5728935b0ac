"""License signatures on texts made up for these tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm import license_scan
from quotelens.llm.license_rules import all_rules

SCHEMA = "doc_id long, text string, licenses string, n_words string"


def scan(spark, texts):
    rows = spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(texts)], SCHEMA)
    return sorted(license_scan.find_licenses(rows).collect(), key=lambda r: r.doc_id)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.data())
def test_every_match_holds_its_keyword(data):
    _, _, key, pattern = data.draw(st.sampled_from(all_rules()))
    sample = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdefghijklmnopqrstuvwxyz0123456789 "))
    assert f" {key}" in f" {sample}"


def test_rules_are_many_and_compile():
    assert len(all_rules()) > 250 and all(re.compile(pattern) for *_, pattern in all_rules())


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", ["mit"]),
    ("// SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0"]),
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", ["apache-2.0"]),
    ("Content: Creative Commons Attribution-ShareAlike 4.0 International", ["cc-by-sa"]),
    ("mit einer Lizenz", []),
])
def test_known_notices(spark, text, labels):
    assert [x.label for x in scan(spark, [text])[0].licenses] == labels


def test_phrases_are_found_at_every_place(spark):
    texts = [None, "", " .,; ", "CC-BY cc by; CC BY", "all rights\nreserved. Not all rights", "ACC BY", "GNU General Public License", "ü CC by é"]
    got = [(r.n_words, [tuple(x) for x in r.phrases]) for r in scan(spark, texts)]
    assert got == [(0, []), (0, []), (0, []), (6, [(0, 2, "cc-by"), (2, 4, "cc-by"), (4, 6, "cc-by")]),
                   (6, [(0, 3, "reserved")]), (2, []), (4, [(1, 4, "gpl")]), (4, [(1, 3, "cc-by")])]


def resolve(spans):
    """Spans (start, end, level, rule) left when each is compared with every other."""
    def loses(x, y):
        inside = y[0] <= x[0] and x[1] <= y[1]
        first = (y[0], -y[1], -y[2], y[3]) < (x[0], -x[1], -x[2], x[3])
        around = x[0] <= y[0] and y[1] <= x[1]
        return inside and first and y[2] >= x[2] or around and y[2] > x[2]
    return sorted(x for x in spans if not any(loses(x, y) for y in spans))


def test_overlaps_are_resolved_as_by_comparing_all_pairs(spark):
    from random import Random
    from pyspark.sql import functions as F
    rng = Random(1)
    cases = []
    for _ in range(60):
        starts = [(rng.randint(0, 12), rng.randint(1, 6), rng.randint(1, 3)) for _ in range(rng.randint(0, 9))]
        cases.append([(s, s + n, level, rule) for rule, (s, n, level) in enumerate(starts)])
    rows = [(i, sorted((s, -e, -level, rule, "x") for s, e, level, rule in case)) for i, case in enumerate(cases)]
    frame = spark.createDataFrame(rows, "id int, spans array<struct<start:int,back:int,low:int,rule:int,label:string>>")
    for r in frame.select("id", license_scan._resolved(F.col("spans")).alias("left")).collect():
        assert sorted((x.start, -x.back, -x.low, x.rule) for x in r.left) == resolve(cases[r.id])


def test_a_notice_repeated_thousands_of_times(spark):
    found = scan(spark, ["MIT License\n" * 20_000])[0]
    assert (found.n_words, len(found.licenses), found.score) == (40_000, 20_000, 0.8)


def test_no_texts(spark):
    assert scan(spark, []) == []
