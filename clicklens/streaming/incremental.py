"""Event counts maintained by merging newly arrived feed files into stored state.

State lives in a folder of versioned tables: ``firsts`` (earliest time of every
session-and-event combination), ``counts`` (per event pair and month), ``processed`` (file
names) and ``commits`` (one row per finished version). A run reads the latest committed
version, handles only files not yet processed, writes version v+1 of every table and
commits last; a run stopped before its commit leaves an uncommitted version that the next
run overwrites. Processing a batch again changes nothing, and any batching of the same
files gives the same counts.

Each run rewrites the whole ``firsts`` table, so its cost grows with the stored state. When
the feed arrives as files in a folder, ``clicklens.streaming.jobs.
start_feed_event_count_stream`` run with ``availableNow`` keeps the same state in the
streaming state store instead, and a run costs only what its new files bring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.dates import bucket_label, epoch_to_ts
from clicklens.operators.events import serie_name
from clicklens.operators.relational import filter_epoch_range, filter_values
from clicklens.plans.common import EventSpec
from clicklens.plans.events import feed_records


def _committed_version(spark: SparkSession, state: str) -> int:
    try:
        row = spark.read.parquet(f"{state}/commits").agg(F.max("version")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return 0
        raise
    return int(row[0] or 0)


def _counts(firsts: DataFrame, spec: EventSpec) -> DataFrame:
    month = F.date_trunc("month", epoch_to_ts(F.col("epoch")))
    counts = firsts.groupBy(*spec.events, month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("hits"))
    return counts.select(F.col(spec.events[0]).alias("event_369"),
                         F.col(spec.events[1]).alias("event_370"),
                         serie_name(spec.events).alias("serie"),
                         bucket_label(F.col("month_start"), "month").alias("label"),
                         "month_start", "hits")


def run_incremental_event_counts(spark: SparkSession, lines: DataFrame, state: str,
                                 spec: EventSpec = EventSpec()) -> int:
    """Merge the feed files of ``lines`` not yet processed into the state under ``state``.

    Returns the committed version after the run (unchanged when no file is new).
    """
    state = state.rstrip("/")
    version = _committed_version(spark, state)
    if version:
        done = spark.read.parquet(f"{state}/processed/version={version}")
        lines = lines.join(done, "feed_file", "left_anti")
    new_files = lines.select("feed_file").distinct().persist()
    if new_files.limit(1).count() == 0:
        new_files.unpersist()
        return version
    keys = list(spec.session) + list(spec.events)
    records = feed_records(lines, spec)
    kept = filter_epoch_range(filter_values(records, spec.filters), "epoch", spec.start,
                              spec.end, spec.include_end_day)
    batch = kept.groupBy(*keys).agg(F.min("epoch").alias("epoch"))
    if version:
        old = spark.read.parquet(f"{state}/firsts/version={version}")
        batch = batch.unionByName(old).groupBy(*keys).agg(F.min("epoch").alias("epoch"))
        processed = done.unionByName(new_files)
    else:
        processed = new_files
    nxt = version + 1
    batch.write.mode("overwrite").parquet(f"{state}/firsts/version={nxt}")
    firsts = spark.read.parquet(f"{state}/firsts/version={nxt}")
    _counts(firsts, spec).write.mode("overwrite").parquet(f"{state}/counts/version={nxt}")
    processed.write.mode("overwrite").parquet(f"{state}/processed/version={nxt}")
    new_files.unpersist()
    spark.createDataFrame([(nxt,)], "version int").write.mode("append").parquet(
        f"{state}/commits")
    return nxt


def incremental_event_counts_result(spark: SparkSession, state: str) -> DataFrame:
    """The counts of the latest committed version."""
    version = _committed_version(spark, state.rstrip("/"))
    if not version:
        return spark.createDataFrame([], "event_369 string, event_370 string, serie string, "
                                         "label string, month_start timestamp, hits bigint")
    return spark.read.parquet(f"{state.rstrip('/')}/counts/version={version}")
