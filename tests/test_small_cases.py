"""Small exact cases with hand-computed results, one per rule of the jobs."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicklens.functions.dates import GRAINS, bucket_label, epoch_to_ts, parse_epoch
from clicklens.functions.text import  tsv_line_to_csv
from clicklens.operators.clustering import dense_vector_clusters, label_rows
from clicklens.operators.customers import customer_monthly, customer_profile
from clicklens.operators.features import fit_value_indexer, value_codes
from clicklens.operators.graph import edge_line_errors, friend_counts, parse_edges
from clicklens.operators.relational import add_row_number, count_not_null, filter_values
from clicklens.operators.reports import hierarchy_rollup
from clicklens.plans.common import EventSpec
from clicklens.plans.events import event_counts, feed_rejected_lines
from clicklens.plans.graph import run_friend_count_job
from clicklens.plans.logs import device_split, read_device_split, write_device_split
from tests.helpers import lines_table, write_tables

FEED = [
    "23,61,69,369,370,376,377,378,956,957,962",
    "1483230600,a,x,Registration,Failed,p,q,r,1,1,1",
    "1485909000,a,x,Registration,Failed,p,q,r,1,1,1",
    "1485909000,a,x,Registration,Request Success,p,q,r,1,1,1",
    "1485909000,a,x,Registration,Failed,,,,2,1,1",
    "1485909000,a,x,Login,Failed,p,q,r,3,1,1",
    "1493942400,a,x,Registration,Failed,p,q,r,4,1,1",
    "1493942401,a,x,Registration,Failed,p,q,r,5,1,1",
    "23,61,69,369,370,376,377,378,956,957,962",
    "1485909000,too,short",
]


def _counts(df):
    return sorted((r["serie"], r["label"], r["hits"]) for r in df.collect())


@pytest.mark.parametrize("unique,expected", [
    (True, [("Registration Failed", "Feb 2017", 1), ("Registration Failed", "Jan 2017", 1),
            ("Registration Failed", "May 2017", 1),
            ("Registration Request Success", "Feb 2017", 1)]),
    (False, [("Registration Failed", "Feb 2017", 2), ("Registration Failed", "Jan 2017", 1),
             ("Registration Failed", "May 2017", 1),
             ("Registration Request Success", "Feb 2017", 1)]),
])
def test_event_counts_on_coded_feed(spark, unique, expected):
    lines = lines_table(spark, {"f.csv": FEED})
    spec = EventSpec(unique=unique)
    assert _counts(event_counts(lines, spec)) == expected


def test_columns_follow_each_files_header(spark):
    reordered = [",".join(reversed(line.split(","))) for line in FEED[:8]]
    a = event_counts(lines_table(spark, {"a.csv": FEED}))
    b = event_counts(lines_table(spark, {"b.csv": reordered}))
    assert _counts(a) == _counts(b)


def test_feed_rejections_have_reasons(spark, tmp_path):
    # Made-up feed lines: a blank line and a line with a bad time are appended on purpose.
    lines = lines_table(spark, {"event_count/partition0.csv": FEED + ["", "n/a,a,x,R,F,p,q,r,1,1,1"]})
    root = write_tables(str(tmp_path), feed_lines=lines)
    got = {r["line_no"]: r["reason"] for r in feed_rejected_lines(spark, root).collect()}
    assert got == {9: "header", 10: "ragged", 11: "ragged", 12: "bad_time"}


def test_bucket_labels_of_a_sunday_half_past_midnight(spark):
    ts = epoch_to_ts(F.lit(1483230600))
    row = spark.range(1).select(*[bucket_label(ts, g).alias(g) for g in GRAINS]).first()
    assert tuple(row) == ("Jan 2017", "Week 00, 2017", "2017-01-01", "Sunday",
                          "2017-01-01 12AM", "12AM")


def test_bucket_labels_agree_with_strftime(spark):
    instants = [1420070400 + i * 7919 * 60 for i in range(2000)]
    df = spark.createDataFrame([(e,) for e in instants], "e bigint")
    ts = epoch_to_ts(F.col("e"))
    got = df.select("e", *[bucket_label(ts, g).alias(g) for g in GRAINS]).collect()
    fmt = {"month": "%b %Y", "week": "Week %W, %Y", "day": "%Y-%m-%d", "weekday": "%A",
           "hour": "%Y-%m-%d %I%p", "hourday": "%I%p"}
    for row in got:
        t = dt.datetime.fromtimestamp(row["e"], dt.timezone.utc)
        for g in GRAINS:
            assert row[g] == t.strftime(fmt[g]), (row["e"], g)


def test_epoch_parsing(spark):
    texts = [" 1467", "+5", "-7", "1467.0", "n/a", "", " 1 2", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_epoch(F.col("t"))).collect()]
    assert got == [1467, 5, -7, None, None, None, None, None]


def test_value_filter_is_exact_and_keeps_copies(spark):
    df = spark.createDataFrame([("Registration",), ("registration",), ("Registration ",),
                                ("Registration",)], "e string")
    assert filter_values(df, {"e": ["Registration"]}).count() == 2
    assert filter_values(df, {}).count() == 4
    assert filter_values(df, {"e": []}).count() == 0


def test_customer_profile_counts_null_bills_in_the_divisor(spark):
    rows = [(1, 7, "2017-02-27", "999"), (2, 7, "2017-02-28", "10"), (3, 7, "2017-04-01", "30"),
            (4, 7, "2017-04-02", None), (5, 1, "2017-04-01", "50"), (6, None, "2017-04-01", "50"),
            (6, None, "2017-04-01", "50")]
    orders = spark.createDataFrame(
        [(i, c, dt.datetime.fromisoformat(d), Decimal(b) if b else None) for i, c, d, b in rows],
        "command_id bigint, cust_id bigint, com_deliverdate timestamp, "
        "billing_command decimal(18,2)")
    monthly = customer_monthly(orders, "2017-08-31", 6, [1])
    got = sorted((r["tmonth"], r["freq"], r["amount"], float(r["weight"]))
                 for r in monthly.collect())
    assert got == [("2017/02", 1, 10.0, 10.0), ("2017/04", 2, 15.0, 30.0)]
    prof = customer_profile(monthly).first()
    assert (prof["months"], prof["frequency"], prof["amount"], prof["weight"]) == (2, 1.5, 12.5, 20.0)


def test_device_classification_is_case_sensitive(spark):
    lines = lines_table(spark, {"s_2017-03-01.tsv": [
        "1\tMobile Web\t/home", "2\tDesktop\t/help/Mobile Web", "3\tmobile web\t/home",
        "4\tTablet\t/a,b"]}, file_col="log_file")
    split = device_split(lines).orderBy("line_no").collect()
    assert [r["device"] for r in split] == ["mobile", "mobile", "desktop", "desktop"]
    assert split[3]["fields"] == ["4", "Tablet", "/a,b"]
    csv = lines.select(tsv_line_to_csv("line")).collect()[3][0]
    assert csv == "4,Tablet,/a\\,b"


def test_device_split_rerun_replaces_only_its_days(spark, tmp_path):
    out = str(tmp_path / "split")
    two_days = lines_table(spark, {
        "s_2017-03-01.tsv": ["a\tMobile Web"],
        "s_2017-03-02.tsv": ["b\tDesktop", "x\tMobile Web"]}, file_col="log_file")
    write_device_split(two_days, out)
    # The second day no longer has mobile lines.
    again = lines_table(spark, {"s_2017-03-02.tsv": ["c\tDesktop", "d\tDesktop"]},
                        file_col="log_file")
    write_device_split(again, out)
    back = read_device_split(spark, out).collect()
    assert sorted((r["csv_line"], r["device"], str(r["day"])) for r in back) == [
        ("a,Mobile Web", "mobile", "2017-03-01"), ("c,Desktop", "desktop", "2017-03-02"),
        ("d,Desktop", "desktop", "2017-03-02")]


def test_device_split_writes_one_file_per_day_and_device(spark, tmp_path):
    out = tmp_path / "split"
    write_device_split(lines_table(spark, {
        f"s_2017-03-0{day}.tsv": ["a\tMobile Web", "b\tDesktop"] * 40 for day in (1, 2)},
        file_col="log_file"), str(out))
    assert len(list(out.glob("lines/**/*.txt"))) == 4
    assert read_device_split(spark, str(out)).count() == 160


def _zip(members: dict[str, bytes], dirs=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for d in dirs:
            z.writestr(d + "/", b"")
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_friend_counts_and_string_order(spark, tmp_path):
    lines = spark.createDataFrame([(1, "1 2"), (2, "2 1"), (3, "1 10"), (4, "3 3")],
                                  "line_no bigint, line string")
    got = sorted(tuple(r) for r in friend_counts(parse_edges(lines)).collect())
    assert got == [("1", 2), ("10", 1), ("2", 1), ("3", 1)]
    out = str(tmp_path / "friends")
    run_friend_count_job(lines, out)
    written = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name)) as fh:
                written += [json.loads(x) for x in fh if x.strip()]
    assert written == [{"key": "1", "value": "2"}, {"key": "10", "value": "1"},
                       {"key": "2", "value": "1"}, {"key": "3", "value": "1"}]


def test_invalid_edge_lines(spark, tmp_path):
    lines = spark.createDataFrame([(1, ""), (2, "a  b"), (3, "a\tb"), (4, "a b c"), (5, "a b"),
                                   (6, "a ")], "line_no bigint, line string")
    got = sorted((r["line_no"], r["tokens"]) for r in edge_line_errors(lines).collect())
    assert got == [(1, 1), (2, 3), (3, 1), (4, 3), (6, 2)]
    with pytest.raises(Exception, match="invalid edge line"):
        run_friend_count_job(lines, str(tmp_path / "out"), on_error="raise")


def test_categorical_density_clusters(spark):
    rows = [("sedan", "red")] * 3 + [("van", "blue")] * 2 + [("coupe", "red")]
    df = spark.createDataFrame(rows, "body string, colour string")
    model = fit_value_indexer(df, ["body", "colour"])
    coded = model.transform(df)
    clusters = dense_vector_clusters(coded, ["body_index", "colour_index"], 2)
    got = sorted(set((r["body"], r["colour"], r["cluster"]) for r in
                     label_rows(coded, clusters, ["body_index", "colour_index"]).collect()))
    assert got == [("coupe", "red", 0), ("sedan", "red", 1), ("van", "blue", 2)]


def test_value_codes_match_the_indexer(spark):
    rows = [("b",), ("a",), ("c",), ("c",), ("SUV",), ("suv",), ("",), ("",)]
    df = spark.createDataFrame(rows, "f string")
    table = {r["value"]: r["code"] for r in value_codes(df, ["f"]).collect()}
    assert table == {"": 0.0, "c": 1.0, "SUV": 2.0, "a": 3.0, "b": 4.0, "suv": 5.0}
    coded = fit_value_indexer(df, ["f"]).transform(df).collect()
    assert all(table[r["f"]] == r["f_index"] for r in coded)


def test_row_numbers_are_gapless_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("k"))
    got = add_row_number(df.repartition(9), ["k"]).collect()
    assert sorted((r["k"], r["row_num"]) for r in got) == [(i, i) for i in range(5000)]


def test_count_not_null_with_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, s string")
    plain = {r[0]: r[1] for r in count_not_null(df).collect()}
    nan = {r[0]: r[1] for r in count_not_null(df, nan_as_null=True).collect()}
    assert plain == {"x": 2, "s": 2} and nan == {"x": 1, "s": 2}


def test_rollup_keeps_null_values_apart(spark):
    df = spark.createDataFrame([("t", None, 1.0), ("t", "b", 2.0), (None, None, 4.0)],
                               "a string, b string, q double")
    def key(x):
        return (x[0], str(x[1]), str(x[2]))

    got = sorted(((r["level"], r["a"], r["b"], r["quantity"])
                  for r in hierarchy_rollup(df, ["a", "b"], "q").collect()), key=key)
    assert got == sorted([(0, None, None, 7.0), (1, "t", None, 3.0), (1, None, None, 4.0),
                          (2, "t", None, 1.0), (2, "t", "b", 2.0), (2, None, None, 4.0)],
                         key=key)


def test_code_ties_follow_code_points_beyond_the_bmp(spark):
    # U+FB01 sorts before U+1F600 by code point, after it in UTF-16 units.
    df = spark.createDataFrame([("\U0001F600",), ("ﬁ",)], "f string")
    model = fit_value_indexer(df, ["f"])
    codes = {r["f"]: r["f_index"] for r in model.transform(df).collect()}
    assert codes == {"ﬁ": 0.0, "\U0001F600": 1.0}
