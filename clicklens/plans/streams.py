"""Stream and incremental versions of the jobs, run over the tables to completion.

Each function starts its job on a fresh output and checkpoint folder under the shared
checkpoint directory, reads the table as a file stream, runs until every available file is
consumed and returns the job's result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans.common import EventSpec, load, spec_on_hits
from clicklens.session import read_table_stream, scratch_path, use_job_settings
from clicklens.streaming.incremental import (
    incremental_event_counts_result, run_incremental_event_counts,
)
from clicklens.streaming.jobs import (
    archive_ingest_result, device_split_result, event_count_result, run_to_end,
    start_archive_ingest_stream, start_device_split_stream, start_event_count_stream,
    start_unique_visitor_stream, unique_visitor_result,
)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    use_job_settings(spark)
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def streamed_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors counted by a stream over the hits."""
    out, ckpt = _paths(spark, "unique-visitor-stream")
    run_to_end(start_unique_visitor_stream(read_table_stream(spark, root, "hits"), out, ckpt))
    return unique_visitor_result(spark, out)


def streamed_device_split(spark: SparkSession, root: str) -> DataFrame:
    """Device split of the daily logs written by a stream per day and device."""
    out, ckpt = _paths(spark, "device-split-stream")
    lines = read_table_stream(spark, root, "daily_log_lines")
    run_to_end(start_device_split_stream(lines, out, ckpt))
    return device_split_result(spark, out)


def streamed_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unique-session registration counts kept by a stream over the hits."""
    out, ckpt = _paths(spark, "event-count-stream")
    spec = spec_on_hits(EventSpec())
    query = start_event_count_stream(
        read_table_stream(spark, root, "hits"), out, ckpt, filters=spec["filters"],
        start=spec["start"], end=spec["end"], session=spec["session"], events=spec["events"])
    run_to_end(query)
    return event_count_result(spark, out, spec["events"])


def streamed_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Member lines of feed archives expanded by a stream over the bucket listing."""
    out, ckpt = _paths(spark, "archive-ingest-stream")
    listing = read_table_stream(spark, root, "bucket_objects")
    run_to_end(start_archive_ingest_stream(listing, out, ckpt))
    return archive_ingest_result(spark, out)


def incremental_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event counts of the feed merged into stored state; a second run finds nothing new."""
    use_job_settings(spark)
    state = scratch_path(spark, "event-count-state")
    lines = load(spark, root, "feed_lines")
    run_incremental_event_counts(spark, lines, state)
    run_incremental_event_counts(spark, lines, state)
    return incremental_event_counts_result(spark, state)
