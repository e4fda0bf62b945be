"""Text operators against plain Python over small texts; all texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clicklens.llm.decontamination import benchmark_matches, remove_benchmark_passages
from clicklens.llm.language_model import bigram_scores, fit_bigram_model
from clicklens.llm.lexicon_fingerprints import (
    fingerprint_likeness, fit_lexicon, lexicon_fingerprints,
)
from clicklens.llm.packing import byte_bpe_encoder, near_equal_windows, pack_sequences
from clicklens.llm.personal_data import find_personal_data, redact_personal_data
from clicklens.llm.quality import fit_quality_model, quality_scores
from clicklens.llm.simhash import (
    drop_near_duplicates, near_duplicate_groups,
)
from clicklens.llm.toxicity import fit_toxicity_index, reject_toxic, toxicity_scores

SCHEMA = "doc_id long, text string, score double, word string"


def _words(rng, n, size=3000):
    return [f"w{int(size * rng.random() ** 2)}" for _ in range(n)]


def _docs(spark, texts):
    """Documents with ids from 0, and columns whose names operators also use."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = [_words(rng, rng.randrange(1, 300)) for _ in range(60)]
    out = [" ".join(w) for w in base]
    for words in base[:25]:
        changed = list(words)
        changed[rng.randrange(len(changed))] = "other"
        out.append("  ".join(changed).upper())
    return [*out, out[3], out[3], None, "", " \t\n", "é", "one two", " ".join(base[5] * 60)]


def test_near_duplicates_equal_brute_force(spark, texts):
    prints = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))]
        prints.append(sum(1 << b for b in range(64) if w and 2 * sum(x >> b & 1 for x in h) > len(h)))
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(groups[j] for j in range(len(texts))
                      if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    docs = _docs(spark, texts)
    got = sorted(tuple(r) for r in near_duplicate_groups(docs).collect())
    assert got == [(i, format(p, "016x"), g) for i, (p, g) in enumerate(
        zip(prints, groups, strict=True))]
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))
    assert kept.columns == docs.columns


def test_benchmark_matches_equal_brute_force(spark, texts):
    words = [(t or "").lower().split() for t in texts]
    items = [" ".join(words[1][:40]), " ".join(words[2][5:30]), "one two", "!?", None,
             " ".join(words[7][:12]), " ".join(words[7][2:14])]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)],
                                      "item_id long, text string, doc_id string")
    want = []
    for w in words:
        hit, found = set(), set()
        for i, item in enumerate(items):
            q = re.findall("[a-z0-9é]+", item or "")
            size = min(10, len(q))
            for a in range(len(q) - size + 1) if q else []:
                for b in range(len(w) - size + 1):
                    if w[b:b + size] == q[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(i)
        want.append((len(w), len(hit), sorted(found)))
    docs = _docs(spark, texts)
    for block in (4_000_000, 100):
        rows = benchmark_matches(docs, benchmark, block_bytes=block).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in rows] == want
    cleaned = remove_benchmark_passages(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert {r.doc_id for r in cleaned.collect()} == {
        i for i, (n, hit, _) in enumerate(want) if hit <= n / 2}
    assert benchmark_matches(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_packing_is_a_round_trip_without_padding(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*texts, "an <|endoftext|> within"]
    rows = pack_sequences(_docs(spark, texts), folder, capacity=256, windows=8).collect()
    encode, ids, lengths = byte_bpe_encoder(folder), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert ids == {i: [*encode(t or "").tolist(), 1] for i, t in enumerate(texts)}
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths.values())


def test_windows_are_near_equal_and_hold_their_capacity():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 500) for _ in range(400)]
    windows = near_equal_windows(sizes, 2048)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400))
    assert max(sums) <= 2048 and max(sums) - min(sums) < 100
    assert near_equal_windows([6, 6, 6], 10) and len(near_equal_windows([6, 6, 6], 10)) == 3


def test_bigram_scores_equal_plain_counts_and_add_up_to_one(spark):
    rng = random.Random(8)
    train = [" ".join(f"w{int(9 * rng.random() ** 2)}" for _ in range(rng.randrange(1, 9)))
             for _ in range(60)] + [None]
    model = fit_bigram_model(_docs(spark, train))
    pairs, words = Counter(), Counter()
    for text in train:
        tokens = ["<s>", *(text or "").split(), "</s>"]
        pairs.update(zip(tokens, tokens[1:], strict=False))
        words.update(tokens[1:])
    before = Counter(w for _, w in pairs)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        y = n[0] / max(n[0] + 2 * n[1], 1)
        found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
        return [0, *(min(max(d, 0.1 * k), 0.95 * k) for k, d in enumerate(found, 1))]

    of_pairs, of_words = discounts(pairs.values()), discounts(before.values())

    def chance(context, word):
        taken = sum(of_words[min(c, 3)] for c in before.values())
        alone = (before[word] - of_words[min(before[word], 3)]) / len(pairs) + (
            taken / len(pairs) / (len(words) + 1))
        counts = {w: c for (v, w), c in pairs.items() if v == context}
        if not counts:
            return alone
        own = counts.get(word, 0)
        spread = sum(of_pairs[min(c, 3)] for c in counts.values())
        return (own - of_pairs[min(own, 3)] + spread * alone) / sum(counts.values())

    for context in ("<s>", "w0", "w5", "new"):
        assert math.isclose(sum(chance(context, w) for w in [*words, "new"]), 1.0)
    tests = ["w0 w1", "", "new w0", "w5 w5 w2 w7", None]
    rows = bigram_scores(_docs(spark, tests), model).orderBy("doc_id").collect()
    for text, row in zip(tests, rows, strict=True):
        tokens = ["<s>", *(text or "").split(), "</s>"]
        assert row.n_known == sum(w in words for w in tokens[1:])
        assert math.isclose(row.score, sum(math.log10(chance(*p)) for p in zip(
            tokens, tokens[1:], strict=False)), rel_tol=1e-9)
        assert math.isclose(row.base_score, sum(math.log10(
            (words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1))) for w in tokens[1:]))


def test_personal_data_spans_and_masks(spark):
    texts = ["mail é a@b.co._x@d.ef or q@w", "at 1.2.3.4.5 300.1.1.1 and 001.02.3.255", None, "",
             "pay 4111 1111-1111 1111 or 4111 1111 1111 1112", "call +1 (23) 456-7890.",
             "9" * 30_000, "a" * 30_000 + "@b.c", 'token = "0641917ea4e9feb9cda83477b57ac2654884f485"']
    docs = _docs(spark, texts)
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.spans] for r in rows]
    assert spans == [[("email", 7, 13), ("email", 13, 21)], [("ip", 3, 10), ("ip", 27, 39)], [], [],
                     [("card", 4, 23)], [("phone", 5, 21)], [], [("email", 0, 30_004)],
                     [("secret", 9, 49)]]
    masked = [r.text for r in redact_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[0] == "mail é [EMAIL][EMAIL] or q@w" and masked[2:4] == [None, ""]
    assert masked[8] == 'token = "[SECRET]"' and masked[5] == "call [PHONE]."


def test_classifiers_learn_and_have_defined_scores_without_labels(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(600):
        words, bad, toxic = _words(rng, 60), i % 5 == 0, i % 4 == 0
        words = [w + "!!" for w in words] if bad else words
        words[7:7] = rng.choices(["fool", "scum", "trash"], k=3) if toxic else ["then"]
        texts.append(" ".join(words))
        labels.append((i, int(toxic), int(not bad)))
    docs = _docs(spark, [*texts, None, ""])
    table = spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)],
                                  "doc_id long, toxic int, quality int")
    learnt = table.where("doc_id % 3 > 0")
    index = fit_toxicity_index(docs, learnt)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, index).collect()}
    assert len(scores) == 602 and scores[600] == scores[601]
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, t, _ in labels if i % 3 == 0]) > 0.95
    assert reject_toxic(docs, index).columns == docs.columns
    good = {r.doc_id: r.score for r in quality_scores(
        docs, fit_quality_model(docs, learnt, terms=300)).collect()}
    assert np.mean([(good[i] >= 0.5) == bool(q) for i, _, q in labels if i % 3 == 0]) > 0.95
    none = table.limit(0)
    assert toxicity_scores(docs, fit_toxicity_index(docs, none)).where("score = 0.5").count() == 602
    assert quality_scores(docs, fit_quality_model(docs, none, terms=9)).where(
        "abs(score - 0.5) < 1e-9").count() == 602


def test_lexicon_fingerprints_tell_shared_halves_from_other_texts(spark):
    rng = random.Random(6)
    halves = [_words(rng, 150, 20_000) for _ in range(60)]
    texts = [" ".join(a + b) for a, b in zip(halves, halves[1:], strict=False)] * 2
    docs = _docs(spark, [*texts, None, ""])
    prints = lexicon_fingerprints(docs, fit_lexicon(docs))
    assert prints.columns == ["doc_id", "score", "word", "fingerprint"]
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert all(found[i] == found[i + 59] for i in range(59)) and found[118] == found[119]
    pairs = spark.createDataFrame([(found[i], found[i + 1], found[i + 10]) for i in range(45)],
                                  "a string, near string, far string")
    near, far, same = pairs.select(
        F.avg(fingerprint_likeness("a", "near")), F.avg(fingerprint_likeness("a", "far")),
        F.avg(fingerprint_likeness("a", "a"))).first()
    assert near > 0.15 and far < 0.05 and same == 1.0


def test_short_texts_keep_their_likeness_after_an_edit(spark):
    texts = [[f"t{i}x{j}" for j in range(8)] for i in range(60)]
    docs = _docs(spark, [" ".join(t) for t in texts] * 2)
    edited = _docs(spark, [" ".join([*t[:7], "other"]) for t in texts])
    lexicon = fit_lexicon(docs)
    pairs = lexicon_fingerprints(docs.where("doc_id < 60"), lexicon).select(
        "doc_id", F.col("fingerprint").alias("a")).join(lexicon_fingerprints(
            edited, lexicon).select("doc_id", F.col("fingerprint").alias("b")), "doc_id")
    assert pairs.select(F.min(fingerprint_likeness("a", "b"))).first()[0] > 0.5


def test_many_near_copies_keep_their_terms_in_the_lexicon(spark):
    rng = random.Random(12)
    copied = [f"c{i}" for i in range(80)]
    texts = [" ".join(["the", *copied[:i], f"new{i}", *copied[i + 1:]]) for i in range(40)]
    texts += [" ".join(["the", *_words(rng, 80, 20_000)]) for _ in range(80)]
    docs = _docs(spark, texts)
    lexicon = fit_lexicon(docs)
    words = spark.createDataFrame([(w,) for w in ["the", *copied]], "w string")
    kept = words.join(lexicon, F.xxhash64("w") == F.col("term")).select("w").collect()
    assert {r.w for r in kept} == set(copied)
    found = {r.doc_id: r.fingerprint for r in lexicon_fingerprints(docs, lexicon).collect()}
    pairs = spark.createDataFrame([(found[i], found[i + 1]) for i in range(39)],
                                  "a string, b string")
    assert pairs.select(F.min(fingerprint_likeness("a", "b"))).first()[0] > 0.8


def test_terms_stay_with_their_texts_whatever_the_size_of_the_lexicon(spark):
    docs = _docs(spark, ["some plain words", "other words", None])
    small = spark.createDataFrame([("words",), ("plain",)], "w string").select(
        F.xxhash64("w").alias("term"))
    large = small.union(spark.range(3_000_000).select(F.xxhash64("id")))
    found = lexicon_fingerprints(docs, large)
    assert found.collect() == lexicon_fingerprints(docs, small).collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
