"""Job writers: output layout, run ids, manifests and reruns."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F
from clicklens.plans.events import run_event_count_job, run_feed_quarantine, write_distinct_hits
from clicklens.plans.visitors import run_unique_visitor_job
from tests.conftest import data_root


def test_event_job_writes_series_in_time_order(spark, tmp_path):
    root = data_root("sf0.01")
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    counts = run_event_count_job(spark, lines, str(tmp_path), "run42")
    files = glob.glob(str(tmp_path / "event_counts-run42" / "*.json"))
    records = [json.loads(x) for f in files for x in open(f) if x.strip()]
    assert {r["serie"] for r in records} == {r["serie"] for r in counts.collect()}
    months = {r["label"]: r["bucket"] for r in counts.collect()}
    for rec in records:
        labels = [p[0] for p in rec["data"]]
        assert [months[x] for x in labels] == sorted(months[x] for x in labels)
    assert sum(int(p[1]) for r in records for p in r["data"]) == counts.agg(F.sum("hits")).first()[0]


def test_quarantine_and_distinct_outputs(spark, tmp_path):
    root = data_root("sf0.01")
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    counts = {r["reason"]: r["lines"] for r in
              run_feed_quarantine(lines, str(tmp_path / "q")).collect()}
    assert set(counts) <= {"header", "ragged", "bad_time"} and sum(counts.values()) > 0
    hits = spark.read.parquet(f"{root}/hits.parquet")
    write_distinct_hits(hits, str(tmp_path / "hits"))
    assert spark.read.parquet(str(tmp_path / "hits")).count() == hits.select("hit_id").distinct().count()
    n = run_unique_visitor_job(spark, hits, str(tmp_path / "ids"))
    assert n == hits.select("visitor_id").distinct().count()


def test_saved_model_rejects_or_keeps_unseen_values(spark, tmp_path):
    import pytest

    from clicklens.plans import clicks
    from clicklens.plans.common import CAR_FEATURES

    root = data_root("sf0.001")
    hits = spark.read.parquet(f"{root}/hits.parquet").dropDuplicates(["hit_id"]).select(
        "hit_id", *CAR_FEATURES)
    indexer, coded = clicks.coded_hits(hits)
    path = clicks.save_click_model(
        clicks.click_kmeans_pipeline(indexer, clicks.fit_click_kmeans(coded)), str(tmp_path))
    assert path.endswith("click_kmeans_k10")
    unseen = hits.limit(3).withColumn("engine", F.lit("warp drive"))
    with pytest.raises(Exception):
        clicks.score_with_saved_model(path, unseen).collect()
    kept = clicks.score_with_saved_model(path, unseen, keep_unseen=True).collect()
    assert len(kept) == 3 and all(0 <= r["cluster"] < 10 for r in kept)


def test_cluster_report_json(spark, tmp_path):
    from clicklens.plans import clicks

    root = data_root("sf0.01")
    report = clicks.density_cluster_report(spark, root)
    out = str(tmp_path / "report")
    clicks.write_cluster_report(report, out)
    records = [json.loads(x) for f in glob.glob(out + "/*.json") for x in open(f) if x.strip()]
    assert len(records) == report.count()
    for rec in records:
        assert rec["name"].startswith("Cluster_") and rec["size"] == len(rec["children"])
        child = rec["children"][0]
        assert child["display"] is True and child["size"] == 1
        assert child["subname"].startswith("Number of clicks: ")
        assert child["key"].startswith("Percent: ")
        assert abs(sum(float(c["key"].split(": ")[1]) for c in rec["children"]) - 100) < 1e-6
