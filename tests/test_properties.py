"""Properties that hold for any input, checked on small generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.operators.events import count_events
from clicklens.operators.graph import friend_counts, parse_edges
from clicklens.operators.reports import signature_shares
from clicklens.plans.logs import device_split

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.sampled_from(["a", "b", "a_b", "", "Ä"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), values, values), min_size=1, max_size=40))
def test_percents_of_each_cluster_sum_to_100(spark, rows):
    df = spark.createDataFrame(rows, "cluster int, f1 string, f2 string")
    shares = signature_shares(df, "cluster", ["f1", "f2"])
    for r in shares.groupBy("cluster").agg(F.sum("percent").alias("p")).collect():
        assert abs(r["p"] - 100.0) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=30),
       st.randoms(use_true_random=False))
def test_reversing_edges_changes_nothing(spark, edges, rnd):
    flipped = [(b, a) if rnd.random() < 0.5 else (a, b) for a, b in edges]

    def counts(pairs):
        lines = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(pairs)],
                                      "line_no bigint, line string")
        return sorted(tuple(r) for r in friend_counts(parse_edges(lines)).collect())

    got = counts(edges)
    assert got == counts(flipped)
    loops = {a for a, b in edges if a == b}
    pairs = {frozenset((a, b)) for a, b in edges if a != b}
    assert sum(n for _, n in got) == 2 * len(pairs) + len(loops)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["2016-12-31", "2017-01-01", "2017-12-31",
                                           "2018-01-01"]),
                          st.sampled_from(["x\tMobile Web", "y\tmobile web", "", "z\tDesktop "])),
                min_size=1, max_size=30))
def test_device_split_loses_no_line(spark, rows):
    lines = spark.createDataFrame([(f"s_{d}.tsv", i + 1, line) for i, (d, line) in
                                   enumerate(rows)], "log_file string, line_no bigint, line string")
    split = device_split(lines).collect()
    expected = [i + 1 for i, (d, _) in enumerate(rows) if "2017-01-01" <= d < "2018-01-01"]
    assert sorted(r["line_no"] for r in split) == expected
    for r in split:
        assert (r["device"] == "mobile") == ("Mobile Web" in rows[r["line_no"] - 1][1])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["R", "L"]),
                          st.integers(1451606400, 1496000000)), min_size=1, max_size=40))
def test_unique_counts_never_exceed_raw_counts(spark, rows):
    df = spark.createDataFrame(rows, "s int, e string, epoch bigint")
    uniq = count_events(df, ["e"], ["s"], unique=True).agg(F.sum("hits")).first()[0]
    raw = count_events(df, ["e"], ["s"], unique=False).agg(F.sum("hits")).first()[0]
    assert uniq <= raw == len(rows)
    assert uniq == len({(s, e) for s, e, _ in rows})
