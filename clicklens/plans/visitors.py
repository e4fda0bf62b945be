"""Visitor counts over the click table (``hits``): exact, per month, and approximate.

Distinct counting shuffles (visitor, bucket) pairs after a map-side de-duplication, so a
visitor holding a large share of the rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.dates import epoch_to_ts
from clicklens.operators.events import with_epoch
from clicklens.plans.common import load

#: Relative standard deviation of the HyperLogLog++ sketch used for approximate counts.
APPROX_RSD = 0.01


def visitor_ids(hits: DataFrame, visitor_col: str = "visitor_id") -> DataFrame:
    """Distinct visitor ids, compared as exact strings ('' is an id)."""
    return hits.select(visitor_col).distinct()


def count_distinct_visitors(hits: DataFrame, visitor_col: str = "visitor_id") -> DataFrame:
    """One row: the exact number of distinct visitor ids (a null id counts as one)."""
    return visitor_ids(hits, visitor_col).agg(F.count(F.lit(1)).alias("visitors"))


def run_unique_visitor_job(spark: SparkSession, hits: DataFrame, out: str) -> int:
    """Write the distinct visitor ids under ``out`` and return their number.

    The ids are written once and counted from the written table, so the distinct step
    runs once and the count survives the loss of executors after the write.
    """
    visitor_ids(hits).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).count()


def unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct visitor ids over all hits."""
    return count_distinct_visitors(load(spark, root, "hits"))


def _monthly(hits: DataFrame) -> DataFrame:
    timed = with_epoch(hits.select("hit_time", "visitor_id"), "hit_time")
    return timed.select(F.date_trunc("month", epoch_to_ts(F.col("epoch"))).alias("month_start"),
                        "visitor_id")


def monthly_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors per UTC calendar month of hit time."""
    monthly = _monthly(load(spark, root, "hits"))
    return monthly.groupBy("month_start").agg(F.count_distinct("visitor_id").alias("visitors"))


def approx_monthly_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per month (1% relative error).

    Sketches merge in any order, so the estimate does not depend on row order or
    partitioning, and each task ships one fixed-size sketch per month.
    """
    monthly = _monthly(load(spark, root, "hits"))
    est = F.approx_count_distinct("visitor_id", rsd=APPROX_RSD).cast("double")
    return monthly.groupBy("month_start").agg(est.alias("visitors_estimate"))


UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT visitor_id) AS visitors FROM hits"

MONTHLY_UNIQUE_VISITORS_SQL = """
SELECT date_trunc('month', make_timestamp(TRY_CAST(trim(hit_time) AS BIGINT) * 1000000))
         AS month_start,
       count(DISTINCT visitor_id) AS visitors
FROM hits
WHERE regexp_full_match(trim(hit_time), '[+-]?[0-9]+')
  AND TRY_CAST(trim(hit_time) AS BIGINT) IS NOT NULL
GROUP BY ALL
"""
