"""License scan against plain Python over small texts; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from clicklens.llm.license_rules import license_rules
from clicklens.llm.license_scan import scan_licenses
from clicklens.llm.queries import license_labels

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PARTS = ["cc by", "CC-BY", "CC BY-NC 4.0", "GNU General Public License, version 3",
         "general public\nlicense", "All rights reserved.", "all  rights", "Apache-2.0",
         "SPDX-License-Identifier: MIT", "Released under the MIT License", "K", "é",
         "https://www.apache.org/licenses/LICENSE-2.0", "licensed under the Apache License v2.0",
         "plain words", "cc", "by", "reserved", "\x01", "$0", "\\", ""]


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _expected(text):
    """Words, all matches of all rules, and those that stand, found without any keyword."""
    words = _words(text)
    joined = "".join(w + " " for w in words)
    found = []
    for rule in license_rules():
        for m in re.finditer(rf"(?a:(?i:(?<![^ ]){rule.pattern} ))", joined):
            start = joined[:m.start()].count(" ")
            found.append((start, -(start + m[0].count(" ")), rule.priority, rule.label))
    found = [(a, -b, p, label) for a, b, p, label in sorted(found)]
    outer = [d for i, d in enumerate(found) if all(e[1] < d[1] for e in found[:i])]
    kept = [d for i, d in enumerate(outer) if not (
        (i and outer[i - 1][1] > d[0] and outer[i - 1][2] <= d[2])
        or (i + 1 < len(outer) and outer[i + 1][0] < d[1] and outer[i + 1][2] < d[2]))]
    return len(words), [d for d in found if d[2] == 5], kept


def test_scan_equals_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", *PARTS] + [
        rng.choice([" ", ". ", "\n"]).join(rng.choices(PARTS, k=rng.randrange(1, 14)))
        for _ in range(200)]
    texts += ["word all rights reserved " * 3000, texts[30]]
    docs = spark.createDataFrame([(i // 2, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score int, licenses string")
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        n, phrases, kept = _expected(text)
        assert row.n_words == n
        assert [tuple(d)[:4] for d in row.phrases] == phrases, text
        assert [tuple(d)[:4] for d in row.licenses] == kept, text
        assert row.score == max((d.confidence for d in row.licenses), default=0.0)


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_keyword_is_needed():
    """A rule's keyword is part of the shortest text that its pattern matches."""
    for rule in license_rules():
        shortest = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1],
                          rule.pattern)
        shortest = re.sub(r"\.\{(\d+),\d+\}", "x", re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(
            r".\?", "", shortest)))
        assert re.fullmatch(rule.pattern, shortest), rule
        assert rule.keyword in shortest, rule


def test_labels_of_stored_documents(spark, tmp_path):
    texts = {1: "Licensed under CC BY-NC 4.0. All rights reserved. CC-BY!", 2: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r[1:] for r in license_labels(spark, str(tmp_path)).collect()}
    assert rows[1] == (12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved", 0.9)
    assert rows[2] == (0, 0, None, None, "", "", 0.0)
