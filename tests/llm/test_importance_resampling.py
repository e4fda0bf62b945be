"""Importance resampling against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from clicklens.llm import importance_resampling
from clicklens.llm.importance_resampling import feature_hashes, resample_towards

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _features(text):
    words = _words(text)
    return [crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3)
            for i in range(len(words) - n + 1)]


def _expected(docs, target, percent, min_words, buckets=10000):
    s = Counter(f % buckets for _, t in docs for f in _features(t))
    t = Counter(f % buckets for text in target for f in _features(text))
    rows = []
    for doc_id, text in docs:
        features = _features(text)
        weight = sum(math.floor(1000 * math.log(
            (t[f % buckets] + 1) * (s.total() + buckets)
            / ((s[f % buckets] + 1) * (t.total() + buckets)))) for f in features)
        digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = -math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        rows.append([doc_id, len(_words(text)), len(features), weight,
                     weight + math.floor(1000 * noise), None])
    long_enough = [r for r in rows if r[1] >= min_words]
    best = sorted(long_enough, key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for i, row in enumerate(best[:len(long_enough) * percent // 100]):
        row[5] = i + 1
    return rows


def test_draw_equals_plain_python(spark):
    rng = random.Random(8)
    texts = [" ".join(f"W{int(50 * rng.random() ** 2)}" for _ in range(rng.randrange(60)))
             for _ in range(150)]
    texts += [None, "", "\n", "one", "É é-A_b", "word " * 5000]
    docs = [*enumerate(texts), (None, texts[3])]
    target = [*texts[:9], None, "w1 w2 w3 " * 30]
    got = resample_towards(
        spark.createDataFrame([(i, t, 1.5, "x") for i, t in docs],
                              "doc_id long, text string, score double, place string"),
        spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string"),
        percent=30, min_words=20)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    rows = sorted((list(r) for r in got.collect()), key=str)
    assert rows == sorted(_expected(docs, target, 30, 20), key=str)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")] * 4, "doc_id long, text string")
    assert resample_towards(empty, docs).count() == 0
    ranks = [r["rank"] for r in resample_towards(docs, empty, percent=50, min_words=1).collect()]
    assert sorted(ranks, key=str) == [1, 2, None, None]


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    monkeypatch.setattr(importance_resampling, "BLOCK", 5)
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices("aB Zé9_\n`@\x7f\xa0", k=rng.randrange(40)))
        got = [h for block in feature_hashes(text.encode()) for h in block.tolist()]
        assert sorted(got) == sorted(_features(text))
