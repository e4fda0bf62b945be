"""Results stay exact when one visitor, session and car choice holds a third of the hits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.plans import clicks, events, visitors
from tests.conftest import data_root
from tests.helpers import write_tables
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    hits = spark.read.parquet(f"{data_root('sf0.01')}/hits.parquet")
    one = hits.where(F.col("hit_time").rlike("^[0-9]+$")).limit(1).collect()[0].asDict()
    n = hits.count() // 2
    # Made-up hot rows for the test: copies of one real hit under new hit ids.
    hot = spark.range(n).select(
        (F.lit(9_000_000_000_000_000_000) + F.col("id")).cast("bigint").alias("hit_id"),
        *[F.lit(v).alias(k) for k, v in one.items() if k != "hit_id"],
    ).withColumn("hit_time", (F.lit(int(one["hit_time"])) + F.col("hit_id") % 86400)
                 .cast("string"))
    skewed = hits.unionByName(hot.select(*hits.columns))
    return write_tables(str(tmp_path_factory.mktemp("skew")), hits=skewed)


@pytest.mark.parametrize("query,sql", [
    (events.weekly_event_counts, events.WEEKLY_EVENT_COUNTS_SQL),
    (events.first_hit_per_session_event, events.FIRST_HIT_PER_SESSION_EVENT_SQL),
    (visitors.monthly_unique_visitors, visitors.MONTHLY_UNIQUE_VISITORS_SQL),
    (clicks.click_density_clusters, clicks.CLICK_DENSITY_CLUSTERS_SQL),
    (clicks.density_signature_shares, clicks.DENSITY_SIGNATURE_SHARES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys_keep_results_exact(spark, skewed_root, query, sql):
    con = duck(skewed_root)
    con.execute(f"CREATE OR REPLACE VIEW hits AS SELECT * FROM "
                f"read_parquet('{skewed_root}/hits.parquet/*.parquet')")
    assert_same(query(spark, skewed_root), con, sql)
