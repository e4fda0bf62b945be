"""Stored daily visitor summaries against exact counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clicklens.plans import reach
from clicklens.plans.common import load


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_estimates_are_close_to_exact_counts_for_every_day(spark, root):
    found = reach.active_visitors(spark, root).persist()
    checked = reach.reach_errors(load(spark, root, "daily_log_lines"), found).collect()
    assert len(checked) == found.count() > 0
    assert {r.days for r in checked} == {7, 30, 365}
    for r in checked:
        assert abs(r.visitors_estimate - r.visitors) <= max(2, 0.05 * r.visitors)
    found.unpersist()


def test_files_in_any_order_and_repeated_give_the_same_estimates(spark, scratch):
    ids = spark.range(60_000).select(
        F.concat(F.lit("srv_2017-03-0"), F.col("id") % 4 + 1, F.lit(".tsv")).alias("log_file"),
        F.concat(F.lit("time\tv"), F.col("id") % 23_000).alias("line"))
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    reach.add_daily_visitors(ids, whole)
    for day in (3, 1, 4, 2, 3):
        one = ids.where(F.col("log_file").contains(f"-0{day}."))
        reach.add_daily_visitors(one.where("line < 'time\tv3'"), parts)
        before = {d: sorted(os.listdir(f"{parts}/{d}")) for d in os.listdir(parts) if "day=" in d}
        reach.add_daily_visitors(one.orderBy(F.desc("line")), parts)
        after = {d: sorted(os.listdir(f"{parts}/{d}")) for d in os.listdir(parts) if "day=" in d}
        assert {d for d in after if after[d] != before.get(d)} == {f"day=2017-03-0{day}"}
    assert _rows(reach.visitor_reach(spark, whole)) == _rows(reach.visitor_reach(spark, parts))


def test_windows_span_days_without_files_and_count_the_empty_id(spark, scratch):
    rows = [("a_2017-01-01.tsv", "t\tx"), ("b_2017-01-01.tsv", "t\ty"), ("a_2017-01-06.tsv", "t\t"),
            ("a_2017-01-08.tsv", "t\tx"), ("a_2017-01-20.tsv", "no id"), ("undated.tsv", "t\tz"),
            ("a_2017-01-08.tsv", None)]
    lines = spark.createDataFrame(rows, "log_file string, line string")
    reach.add_daily_visitors(lines, scratch + "/store")
    found = {(r.day, r.days): round(r.visitors_estimate)
             for r in reach.visitor_reach(spark, scratch + "/store", (1, 3, 7, 8)).collect()}
    first, sixth, eighth = (dt.date(2017, 1, d) for d in (1, 6, 8))
    assert found == {
        (first, 1): 2, (first, 3): 2, (first, 7): 2, (first, 8): 2,
        (sixth, 1): 1, (sixth, 3): 1, (sixth, 7): 3, (sixth, 8): 3,
        (eighth, 1): 1, (eighth, 3): 2, (eighth, 7): 2, (eighth, 8): 3}
