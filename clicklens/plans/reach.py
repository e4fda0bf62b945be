"""Reach of the site: distinct visitors of the last days, from stored daily summaries.

A log file is read once, when it arrives. What is kept of it is a HyperLogLog sketch of its
day's visitor ids, of at most some 16 KB however many lines the file has. Sketches of the same
ids merge to the same sketch, so repeats of a file change nothing, and any range of days is
answered by merging its days.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.common import load
from clicklens.session import scratch_path
from clicklens.sources.daily_logs import log_day, visitor_id

#: Window lengths of the report, in days.
WINDOWS = (7, 30, 365)

#: Base-2 logarithm of a sketch's registers; 14 gives a standard error of about 0.8%.
LOG_REGISTERS = 14


def _day_visitors(lines: DataFrame) -> DataFrame:
    """Day and visitor id of every line that has both."""
    return lines.select(log_day("log_file").alias("day"), visitor_id().alias("visitor_id")).where(
        "day IS NOT NULL AND visitor_id IS NOT NULL")


def add_daily_visitors(lines: DataFrame, store: str) -> None:
    """Add the visitors of newly arrived log ``lines`` to the daily summaries under ``store``.

    Only the folders ``day=<yyyy-MM-dd>`` of the lines' own days get a new file. A day's summary
    is the merger of all its files, so files may arrive in any order, and a run repeated after a
    stop, or over lines taken in before, changes no estimate.
    """
    # A sketch ignores empty strings, but '' is an id; its hash is not ignored.
    daily = _day_visitors(lines).groupBy("day").agg(
        F.hll_sketch_agg(F.xxhash64("visitor_id"), LOG_REGISTERS).alias("visitors"))
    daily.write.mode("append").partitionBy("day").parquet(store)


def _trailing(daily: DataFrame, days: int) -> DataFrame:
    """Per last day, the merged visitors of ``days`` calendar days.

    Spans double until they reach ``days``; the last two overlap, which merging allows. A
    summary is thus copied some 2 log2(days) times, not once for each window it lies in.
    """
    spans, length = daily, 1
    while length < days:
        shift = min(length, days - length)
        spans = spans.select(F.explode(F.array("day", F.date_add("day", shift))).alias("day"),
                             "visitors").groupBy("day").agg(
            F.hll_union_agg("visitors").alias("visitors"))
        length += shift
    return spans


def visitor_reach(spark: SparkSession, store: str, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Estimated distinct visitors of the last days, for every day with a summary.

    Returns ``day``, ``days`` (each of ``windows``) and ``visitors_estimate``: the distinct ids
    of that day and the ``days - 1`` calendar days before it. Reads summaries only.
    """
    stored = spark.read.schema("visitors binary, day date").parquet(store)
    daily = stored.groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors"))
    # A sketch merged with itself is estimated from its registers alone. Otherwise the estimate
    # would also depend on the order in which ids arrived.
    estimate = F.hll_sketch_estimate(F.hll_union("visitors", "visitors")).cast("double")
    known = stored.select("day").distinct()
    return reduce(DataFrame.unionByName, [
        _trailing(daily, days).join(known, "day", "left_semi").select(
            "day", F.lit(days).alias("days"), estimate.alias("visitors_estimate"))
        for days in windows])


def reach_errors(lines: DataFrame, reach: DataFrame) -> DataFrame:
    """Compare rows of :func:`visitor_reach` with exact counts over the log ``lines``.

    Adds ``visitors``, the exact number, and ``relative_error``. The cost follows the number of
    days that the given rows span, so pass the rows worth checking, such as month ends.
    """
    seen = _day_visitors(lines).distinct()
    spans = reach.select("day", "days", F.explode(F.sequence(
        F.date_sub("day", F.col("days") - 1), "day")).alias("_seen"))
    exact = spans.join(seen.withColumnRenamed("day", "_seen"), "_seen").groupBy(
        "day", "days").agg(F.count_distinct("visitor_id").alias("visitors"))
    return reach.join(exact, ["day", "days"]).withColumn(
        "relative_error", F.col("visitors_estimate") / F.col("visitors") - 1)


def active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors of the last 7, 30 and 365 days for every day of the server logs."""
    store = scratch_path(spark, "daily-visitors")
    add_daily_visitors(load(spark, root, "daily_log_lines"), store)
    return visitor_reach(spark, store)
