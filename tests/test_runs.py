"""Jobs that keep results between runs, and the reports that are made with them."""

from __future__ import annotations

import datetime as dt
import glob
import io
import json
import math
import zipfile

import pytest
from pyspark.sql import functions as F

from clicklens.plans import clicks, customers, events
from clicklens.plans.common import CAR_FEATURES
from tests.conftest import data_root


def _zip(*lines: str) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("log.tsv", "\n".join(lines) + "\n")
    return packed.getvalue()


def test_stopped_segmentation_never_becomes_visible(spark, tmp_path):
    orders = spark.read.parquet(f"{data_root('sf0.001')}/delivered_commands.parquet")
    members, clusters = str(tmp_path / "members"), str(tmp_path / "clusters")
    stamps = [dt.datetime(2018, 1, 1, 3, 0, i, tzinfo=dt.timezone.utc) for i in range(2)]
    # The first run's centroids end up elsewhere, as if it had stopped before storing them.
    customers.run_customer_segmentation(spark, orders, str(tmp_path / "lost"), members,
                                        stamp=stamps[0])
    customers.run_customer_segmentation(spark, orders, clusters, members, stamp=stamps[1])
    stored = customers.stored_members(spark.read.parquet(clusters), spark.read.parquet(members))
    assert {r["run"] for r in stored.select("run").distinct().collect()} == {"20180101T030001"}


def test_scaled_segments_have_nearest_centres(spark):
    rows = customers.scaled_customer_segments(spark, data_root("sf0.01")).collect()
    spans = [(min(r[m] for r in rows), max(r[m] for r in rows)) for m in ("frequency", "weight")]

    def scaled(*values):
        return [(v - lo) / (hi - lo) for v, (lo, hi) in zip(values, spans)]

    centres = {r["cluster_group"]: scaled(r["frequency_centroid"], r["weight_centroid"])
               for r in rows}
    assert len(centres) <= 4
    for r in rows:
        point = scaled(r["frequency"], r["weight"])
        assert point == pytest.approx([r["frequency_scaled"], r["weight_scaled"]])
        nearest = min(math.dist(point, c) for c in centres.values())
        assert math.dist(point, centres[r["cluster_group"]]) <= nearest + 1e-9


def test_watch_report_counts_listed_customers_once(spark):
    members = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (5, 2)],
                                    "cust_id bigint, cluster_group int").withColumns(
        {"frequency_centroid": F.lit(1.0), "weight_centroid": F.lit(2.0)})
    watch = spark.createDataFrame([(3,), (4,), (4,), (1,), (99,)], "cust_id bigint")
    got = customers.watch_report(members, watch).collect()
    assert [(r["position"], r["cluster_group"], r["customers"], r["watched"]) for r in got] == [
        (1, 1, 2, 2), (2, 0, 2, 1), (3, 2, 1, 0)]


def test_click_clustering_profiles_and_reports_every_combination(spark, tmp_path):
    root = data_root("sf0.001")
    hits = spark.read.parquet(f"{root}/hits.parquet").select("hit_id", *CAR_FEATURES).distinct()
    profile = clicks.run_click_clustering(hits, str(tmp_path / "models"),
                                          str(tmp_path / "report")).collect()
    assert len(profile) == hits.select(*CAR_FEATURES).distinct().count()
    assert sum(r["clicks"] for r in profile) == hits.count()
    records = [json.loads(line) for f in glob.glob(str(tmp_path / "report" / "*.json"))
               for line in open(f)]
    sizes = {f"Cluster_{r['cluster']}": r["cluster_size"] for r in profile}
    assert {r["name"]: r["size"] for r in records} == sizes
    scored = clicks.score_with_saved_model(str(tmp_path / "models" / "click_kmeans_k10"), hits)
    totals = {r["cluster"]: r["cluster_clicks"] for r in profile}
    assert {r["cluster"]: r["count"] for r in scored.groupBy("cluster").count().collect()} == totals
    pivot = clicks.choice_pivot_totals(spark, root).first().asDict()
    assert sum(v or 0 for v in pivot.values()) == hits.count()


def test_written_event_series_hold_the_counts(spark):
    root = data_root("sf0.01")
    series = events.written_event_series(spark, root).select("serie", F.explode("data").alias("p"))
    got = {(r["serie"], r["p"]["label"]): r["p"]["count"] for r in series.collect()}
    assert got == {(r["serie"], r["label"]): r["hits"]
                   for r in events.feed_event_counts(spark, root).collect()}
