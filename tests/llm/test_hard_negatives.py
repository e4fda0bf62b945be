"""Hard negatives against brute force; all vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import hard_negatives
from clicklens.llm.hard_negatives import mine_hard_negatives, vertical_scan

SCHEMA = "vec_id long, embedding array<float>, label int, score double, block string"


def _expected(rows, anchors, positives=5, negatives=5, percent=80):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    rows = {r[0]: r for r in sorted(rows, key=lambda r: (r[0], r[2], r[1]), reverse=True)}.values()
    found = set()
    for a, vector, label in rows:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label)
                        for i, v, other in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            hits = [s for s in scored if not s[2] and -percent * p <= -100 * s[0] <= -100 * p]
            found |= {(a, positive, rank + 1, n, -p, -s)
                      for rank, (s, n, _) in enumerate(hits[:negatives])}
    return found


@pytest.mark.parametrize("block, slab", [(8192, 16384), (40, 7)])
def test_equal_brute_force(spark, monkeypatch, block, slab):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "SLAB_ANCHORS", slab)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 20)) * 0.3
    rows = [(i, (centres[i % 4] + rng.normal(size=20) * 0.3).astype(np.float32).tolist(), i % 3)
            for i in range(300)]
    common = rows[10][1]
    rows += [(300 + i, common, i % 2) for i in range(30)]
    rows += [(400, None, 1), (405, [1.0, None], 1), (410, [math.nan] * 20, 1), (415, common, None),
             (None, common, 1), (420, [math.inf] * 20, 0), (425, [], 1), (430, [0.5], 1),
             (435, [0.0] * 20, 2), (10, rows[11][1], 2), (5, rows[5][1], rows[5][2])]
    vectors = spark.createDataFrame([(*r, 0.1, "x") for r in rows], SCHEMA)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                           "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == _expected(rows, lambda i: i % 5 == 0)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).count() == 0


def test_scan_keeps_the_best_and_their_ties():
    rng = np.random.default_rng(1)
    for _ in range(50):
        columns = rng.integers(-9, 9, (12, 200))
        anchor, alive = rng.integers(-9, 9, 12), rng.random(200) < 0.7
        limits = np.column_stack([columns.min(axis=1), columns.max(axis=1)])
        scores = anchor @ columns
        rows, sums = vertical_scan(columns, limits, anchor, alive, -50, 90)
        assert rows.tolist() == np.flatnonzero(alive & (scores >= -50) & (scores <= 90)).tolist()
        assert sums.tolist() == scores[rows].tolist()
        rows, sums = vertical_scan(columns, limits, anchor, alive, -2**62, 2**62, keep=6)
        least = np.sort(scores[alive])[-6]
        assert rows.tolist() == np.flatnonzero(alive & (scores >= least)).tolist()
