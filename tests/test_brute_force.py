"""Results without reference SQL, checked against brute force, laws or exact round trips."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicklens.operators import neighbours
from clicklens.operators.neighbours import knn_pairs, may_be_nearest
from clicklens.plans import clicks, customers, visitors
from clicklens.plans.common import CAR_FEATURES
from tests.conftest import data_root
from tests.helpers import write_tables


def _brute_knn(q, t, k, exclude_self):
    out = {}
    for qi, qv in q.items():
        cand = sorted((math.dist(qv, tv), ti) for ti, tv in t.items()
                      if not (exclude_self and ti == qi))
        out[qi] = [ti for _, ti in cand[:k]]
    return out


@pytest.mark.parametrize("exclude_self", [False, True])
def test_knn_pairs_equal_brute_force(spark, exclude_self):
    rng = random.Random(7)
    pts = {i: [float(rng.randint(0, 6)), float(rng.randint(0, 6)), rng.random()]
           for i in range(400)}
    for i in range(400, 430):
        pts[i] = list(pts[i - 400])
    df = spark.createDataFrame([(i, v) for i, v in pts.items()], "id bigint, vec array<double>")
    got = knn_pairs(df.withColumnRenamed("id", "qid"), df.withColumnRenamed("id", "tid"), 7,
                    exclude_self=exclude_self).collect()
    by_q = {}
    for r in sorted(got, key=lambda r: (r["qid"], r["rank"])):
        by_q.setdefault(r["qid"], []).append(r["tid"])
    assert by_q == _brute_knn(pts, pts, 7, exclude_self)


def test_a_vector_is_sent_to_few_tiles_not_to_every_cell(spark, monkeypatch):
    """In 32 dimensions nearly all cells must be visited; here there are 16 in 2 or 3 tiles."""
    vectors = np.random.default_rng(3).normal(size=(4000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "id bigint, vec array<double>")
    sent = []
    plain = neighbours._first_pairs
    monkeypatch.setattr(neighbours, "_first_pairs", lambda scored, keep: (
        sent.append(scored.count() / keep / 4000), plain(scored, keep))[1])
    got = knn_pairs(df.withColumnRenamed("id", "qid"), df.withColumnRenamed("id", "tid"), 3,
                    exclude_self=True).where("rank = 1").collect()
    exact = ((vectors[:, None] - vectors[:500]) ** 2).sum(axis=2).T
    exact[np.arange(500), np.arange(500)] = np.inf
    found = {r["qid"]: r["tid"] for r in got}
    assert [found[i] for i in range(500)] == exact.argmin(axis=1).tolist()
    assert len(found) == 4000 and sent[-1] <= 3


def test_tiles_are_few_until_they_are_full(spark, monkeypatch):
    """A vector that must visit all tiles is copied to each, so there are no more than needed."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "CELL_TARGET", 20)
    vectors = np.random.default_rng(6).normal(size=(4000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "tid bigint, vec array<double>")
    cells = neighbours._PivotCells(df, "tid", "vec")
    first, spread = cells.tiles()
    assert 8 <= max(map(sum, zip(first, spread, strict=True))) <= 12
    monkeypatch.setattr(neighbours, "TILE_ROWS", 200)
    assert neighbours._PivotCells(df, "tid", "vec").tile_rows == 200


def test_vectors_of_single_precision_are_sent_as_such_and_compared_as_doubles(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "id bigint, vec array<float>")
    train = df.withColumnRenamed("id", "tid")
    assert neighbours._PivotCells(train, "tid", "vec").cells.schema["_tv"].dataType.simpleString(
        ) == "array<float>"

    def pairs(kind):
        queries, rows = (df.select(F.col("id").alias(c), F.col("vec").cast(kind)) for c in (
            "qid", "tid"))
        return sorted(knn_pairs(queries, rows, 3, exclude_self=True).collect())

    assert pairs("array<float>") == pairs("array<double>")


def test_compressed_bounds_discard_most_pairs():
    """Of pairs of 64-dimensional vectors under a fifth is left, all true neighbours among them."""
    rng = np.random.default_rng(2)
    queries, train = rng.normal(size=(300, 64)), rng.normal(size=(1000, 64)) * 1e3
    train[:500] = rng.normal(size=(500, 64))
    train[500:520] = train[:20]
    exact = ((queries[:, None] - train) ** 2).sum(axis=2)
    left = np.zeros(exact.shape, bool)
    left[may_be_nearest(queries, train, 10, np.full(300, np.inf))] = True
    assert left[exact <= np.sort(exact, axis=1)[:, 9:10]].all()
    assert left.mean() < 0.2


def test_bounds_discard_pairs_without_ranking_them(monkeypatch):
    """No k-th nearest row is sought for queries whose bounds leave few rows of a block."""
    rng = np.random.default_rng(5)
    queries, train = rng.normal(size=(200, 16)), rng.normal(size=(3000, 16))
    exact = np.sqrt(((queries[:, None] - train) ** 2).sum(axis=2))
    bounds = np.sort(exact, axis=1)[:, 20]
    ranked = []
    plain = np.partition
    monkeypatch.setattr(neighbours.np, "partition",
                        lambda a, *args, **kw: (ranked.append(len(a)), plain(a, *args, **kw))[1])
    barred = np.arange(200), exact.argmin(axis=1)
    left = np.zeros(exact.shape, bool)
    left[may_be_nearest(queries, train, 5, bounds, barred)] = True
    within = exact <= bounds[:, None]
    within[barred] = False
    assert not ranked and left[within].all() and left.sum() < within.sum() * 1.01
    bounds[:3] = np.inf
    left[:] = False
    left[may_be_nearest(queries, train, 5, bounds, barred)] = True
    exact[barred] = np.inf
    assert ranked == [3] and (left[:3] == (exact[:3] <= np.sort(exact[:3], axis=1)[:, 4:5])).all()


def test_queries_of_a_tile_meet_only_the_pivots_of_its_cells(monkeypatch):
    """The other cells' pivots decided which tiles a query visits, and are not needed there."""
    rng = np.random.default_rng(8)
    train, queries = rng.random((900, 2)), rng.random((300, 2))
    tree = neighbours._PivotTree(train[:60])
    cells, away, from_top = tree.place(train)
    for cell in range(60):
        tree.measure(cell, away[cells == cell].max(), from_top[cells == cell].max())
    tile = np.flatnonzero(cells < 7)
    sizes = []
    plain = neighbours._distances
    monkeypatch.setattr(neighbours, "_distances",
                        lambda a, b: (sizes.append(len(a) * len(b)), plain(a, b))[1])
    tree.place(queries)
    placing = sum(sizes)
    sizes.clear()
    got = neighbours._score_blocks(2, False, tree)(
        pd.DataFrame({"_qid": range(300), "_qv": list(queries), "_bound": 0.2}),
        pd.DataFrame({"_cell": cells[tile], "_tid": tile, "_tv": list(train[tile])}))
    assert sum(sizes) == placing + 300 * 7
    found = {(q, t) for q, t, d in got.itertuples(index=False) if d <= 0.2}
    exact = plain(queries, train[tile])
    assert found == {(q, tile[i]) for q in range(300) for i in exact[q].argsort()[:2]
                     if exact[q, i] <= 0.2}


def test_repeated_ids_are_each_compared_but_never_with_themselves(spark):
    """Rows of one id are no neighbours of each other, and each of them has neighbours."""
    points = [(1, [0.0, 0.0]), (1, [9.0, 0.0]), (2, [1.0, 0.0]), (3, [9.5, 0.0]), (4, None)]
    df = spark.createDataFrame(points, "id bigint, vec array<double>")
    got = knn_pairs(df.withColumnRenamed("id", "qid"), df.withColumnRenamed("id", "tid"), 2,
                    exclude_self=True)
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 1.0, 2), (1, 3, 0.5, 1), (2, 1, 1.0, 1), (2, 1, 8.0, 2), (3, 1, 0.5, 1),
        (3, 2, 8.5, 2)]


def _brute_dbscan(points, eps, min_samples):
    ids = sorted(points)
    nb = {i: [j for j in ids if math.dist(points[i], points[j]) <= eps] for i in ids}
    core = {i for i in ids if len(nb[i]) >= min_samples}
    label, comps = {}, []
    for i in sorted(core):
        if i in label:
            continue
        stack, comp = [i], []
        label[i] = len(comps)
        while stack:
            c = stack.pop()
            comp.append(c)
            for j in nb[c]:
                if j in core and j not in label:
                    label[j] = len(comps)
                    stack.append(j)
        comps.append(min(comp))
    order = {c: n + 1 for n, c in enumerate(sorted(comps))}
    out = {}
    for i in ids:
        if i in core:
            out[i] = order[comps[label[i]]]
        else:
            near = [order[comps[label[j]]] for j in nb[i] if j in core]
            out[i] = min(near) if near else 0
    return out, {i: len(nb[i]) for i in ids}


def _small_hits(spark, n=600, seed=11):
    """Made-up click hits for the test, with repeated deliveries and odd values."""
    rng = random.Random(seed)
    choices = {"body_type": ["suv", "SUV", "van", ""], "body_colour": ["red", "blue", "dark_blue"],
               "model_line": ["A", "B", "C", "Händler"], "engine": ["d", "p", "e"],
               "trim_level": ["base", "sport", "luxury"]}
    rows = []
    for i in range(n):
        vals = {k: rng.choice(v) for k, v in choices.items()}
        rows.append((1000 + i, str(1451606400 + i * 3600), "de-DE", "/p", "organic",
                     vals["body_type"], vals["body_colour"], f"V{i % 50}", "Desktop",
                     "Registration", "Failed", vals["model_line"], vals["engine"],
                     vals["trim_level"], "1", "2", str(i % 7)))
    rows += rows[:20]  # repeated deliveries
    schema = ("hit_id bigint, hit_time string, browser_language string, page_url string, "
              "channel string, body_type string, body_colour string, visitor_id string, "
              "platform string, event_name string, event_outcome string, model_line string, "
              "engine string, trim_level string, visit_high string, visit_low string, "
              "visit_num string")
    return spark.createDataFrame(rows, schema)


def test_click_knn_equals_brute_force(spark, tmp_path):
    root = write_tables(str(tmp_path), hits=_small_hits(spark))
    preds = {r["hit_id"]: r for r in clicks.click_trim_predictions(spark, root).collect()}
    feats = {r["hit_id"]: r["features"] for r in clicks.hit_feature_vectors(spark, root).collect()}
    hits = {r["hit_id"]: r["trim_level"] for r in
            spark.read.parquet(f"{root}/hits.parquet").select("hit_id", "trim_level").collect()}
    train = {h: v[:4] for h, v in feats.items() if h not in preds}
    assert 0 < len(preds) < len(feats)
    for h, row in preds.items():
        cand = sorted((math.dist(feats[h][:4], tv), t) for t, tv in train.items())[:10]
        votes = {}
        for _, t in cand:
            votes[hits[t]] = votes.get(hits[t], 0) + 1
        best = min(votes.items(), key=lambda kv: (-kv[1], kv[0]))
        assert (row["predicted"], row["share"], row["actual"]) == (best[0], best[1] / 10,
                                                                    hits[h])


def test_test_split_is_stable_and_near_a_fifth(spark):
    root = data_root("sf0.01")
    split = clicks.hit_test_split(spark, root)
    a = {r["hit_id"]: r["is_test"] for r in split.collect()}
    b = {r["hit_id"]: r["is_test"] for r in split.repartition(5).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert len(a) >= 10_000 and abs(share - 0.2) <= 0.01


def test_kmeans_laws_and_saved_model(spark):
    root = data_root("sf0.001")
    res = clicks.click_kmeans(spark, root).collect()
    centers = {tuple(r["center"]) for r in res}
    assert len(centers) <= 10
    by_cluster = {}
    for r in res:
        by_cluster.setdefault(r["cluster"], set()).add(tuple(r["center"]))
        best = min(math.dist(r["features"], c) for c in centers)
        assert math.dist(r["features"], r["center"]) <= best + 1e-9
    assert all(len(v) == 1 for v in by_cluster.values())
    saved = {r["hit_id"]: r["cluster"] for r in clicks.saved_model_clusters(spark, root).collect()}
    assert saved == {r["hit_id"]: r["cluster"] for r in res}


def test_elbow_costs_are_the_stated_sums(spark):
    root = data_root("sf0.001")
    feats = [r["features"] for r in clicks.hit_feature_vectors(spark, root).collect()]
    for r in clicks.click_elbow(spark, root).collect():
        assert len(r["centers"]) <= r["k"]
        cost = sum(min(math.dist(f, c) ** 2 for c in r["centers"]) for f in feats)
        assert r["cost"] == pytest.approx(cost, rel=1e-9)


def _lloyd(points, k=4, rounds=20):
    distinct = sorted({(w, f) for _, f, w in points})
    n = len(distinct)
    centers = [[distinct[math.floor(i * (n - 1) / (k - 1))][1],
                distinct[math.floor(i * (n - 1) / (k - 1))][0]] for i in range(k)]

    def assign(p):
        d = [math.dist(p, c) for c in centers]
        return d.index(min(d))

    for _ in range(rounds):
        groups = {}
        for _, f, w in points:
            groups.setdefault(assign((f, w)), []).append((f, w))
        centers = [[float(np.mean([g[0] for g in groups[i]])), float(np.mean([g[1] for g in groups[i]]))]
                   if i in groups else centers[i] for i in range(k)]
    return {c: assign((f, w)) for c, f, w in points}, centers


def test_fixed_start_segments_equal_plain_lloyd(spark):
    root = data_root("sf0.01")
    prof = customers.customer_profiles(spark, root).where(F.col("weight").isNotNull()).collect()
    want, centers = _lloyd([(r["cust_id"], r["frequency"], r["weight"]) for r in prof])
    got = customers.reproducible_segments(spark, root).collect()
    assert {r["cust_id"]: r["cluster_group"] for r in got} == want
    for r in got:
        c = centers[r["cluster_group"]]
        assert r["frequency_centroid"] == pytest.approx(c[0]) and r["weight_centroid"] == pytest.approx(c[1])


def test_segment_job_centroids_are_nearest(spark):
    root = data_root("sf0.01")
    rows = customers.customer_segments(spark, root).collect()
    cents = {r["cluster_group"]: (r["frequency_centroid"], r["weight_centroid"]) for r in rows}
    ids = {r["cluster_group"]: r["cluster_id"] for r in rows}
    assert len(set(ids.values())) == len(ids) and min(ids.values()) > 12
    for r in rows:
        p = (r["frequency"], r["weight"])
        assert math.dist(p, cents[r["cluster_group"]]) <= min(
            math.dist(p, c) for c in cents.values()) + 1e-6


def test_segmentation_run_stores_centroids_and_members(spark, tmp_path):
    root = data_root("sf0.01")
    clusters_path, members_path = str(tmp_path / "clusters"), str(tmp_path / "members")
    spark.read.parquet(f"{root}/segment_clusters.parquet").write.parquet(clusters_path)
    orders = spark.read.parquet(f"{root}/delivered_commands.parquet")
    members = customers.run_customer_segmentation(spark, orders, clusters_path, members_path)
    stored = spark.read.parquet(clusters_path)
    assert stored.count() == 12 + members.select("cluster_group").distinct().count()
    new = stored.where("id > 12").collect()
    assert len({r["time_stamp"] for r in new}) == 1 and all(r["algorithm_id"] == 1 for r in new)
    assert spark.read.parquet(members_path).count() == members.count()


def test_approx_visitors_within_bounds(spark):
    root = data_root("sf0.01")
    exact = {r[0]: r[1] for r in visitors.monthly_unique_visitors(spark, root).collect()}
    approx = {r[0]: r[1] for r in visitors.approx_monthly_unique_visitors(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for m, n in exact.items():
        allowed = max(2, 0.05 * n) if n < 1000 else 0.05 * n
        assert abs(approx[m] - n) <= allowed


def test_signatures_keep_empty_parts(spark):
    root = data_root("sf0.01")
    sigs = clicks.hit_signatures(spark, root).collect()
    hits = {r["hit_id"]: r for r in spark.read.parquet(f"{root}/hits.parquet").collect()}
    for r in sigs:
        assert r["signature"] == "_".join(hits[r["hit_id"]][f] for f in CAR_FEATURES)


def test_approximate_trim_votes_track_the_exact_ones(spark):
    root = data_root("sf0.01")
    exact = {r["hit_id"]: r for r in clicks.click_trim_predictions(spark, root).collect()}
    approx = {r["hit_id"]: r for r in clicks.approx_click_trim_predictions(spark, root).collect()}
    assert exact.keys() == approx.keys()
    same = sum(exact[h]["predicted"] == approx[h]["predicted"] for h in exact) / len(exact)

    def acc(rows):
        return sum(r["predicted"] == r["actual"] for r in rows.values()) / len(rows)

    assert same >= 0.8
    assert abs(acc(exact) - acc(approx)) <= 0.05


def _python_zip_lines(content):
    import io
    import zipfile

    if not content:
        return []
    try:
        z = zipfile.ZipFile(io.BytesIO(bytes(content)))
        if z.testzip() is not None:
            return []
    except Exception:
        return []
    out = []
    for info in z.infolist():
        if info.is_dir():
            continue
        text = z.read(info).decode("utf-8", errors="replace")
        lines = text.split("\n")
        if text.endswith("\n"):
            lines.pop()
        if text == "":
            lines = []
        out += [(info.filename, i + 1, line) for i, line in enumerate(lines)]
    return out
