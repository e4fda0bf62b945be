"""Structured Streaming versions of the incremental jobs.

Every stream writes through a checkpoint, so a restart resumes where it stopped: file
sources remember the files they consumed, streaming de-duplication and aggregation keep
their state in the state store, and ``foreachBatch`` sinks write each micro-batch to a
folder named after its batch id, replacing it on a replay, so nothing is counted twice.
Each ``start_*`` function returns the running query; the ``*_result`` functions read the
current result back as a batch DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.dates import bucket_label
from clicklens.functions.text import tsv_line_to_csv
from clicklens.operators.events import serie_name, with_epoch
from clicklens.operators.relational import filter_epoch_range, filter_values
from clicklens.sources.daily_logs import classify_device, log_fields, select_daily_files
from clicklens.sources.objects import expand_zip_archives, select_archives


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _read_batches(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Read a folder of ``batch_id=<n>`` outputs, optionally only batches below ``below``."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df if below is None else df.where(F.col("batch_id") < below)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


# ---------------------------------------------------------------------------------------
# Distinct visitors

def start_unique_visitor_stream(hits: DataFrame, out: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Append every visitor id the first time it is seen; seen ids are streaming state."""
    ids = hits.select("visitor_id").dropDuplicates(["visitor_id"])
    return _writer(ids, checkpoint, available_now).format("parquet").outputMode(
        "append").start(out)


def unique_visitor_result(spark: SparkSession, out: str) -> DataFrame:
    """One row: the number of distinct visitor ids written so far."""
    return spark.read.parquet(out).agg(F.count(F.lit(1)).alias("visitors"))


# ---------------------------------------------------------------------------------------
# Device split

def start_device_split_stream(lines: DataFrame, out: str, checkpoint: str,
                              start: str = "2017-01-01", end: str = "2018-01-01",
                              available_now: bool = True) -> StreamingQuery:
    """Classify the lines of arriving log files and append them per day and device.

    The file sink's log plus the checkpoint make each file's lines land exactly once.
    """
    picked = select_daily_files(lines, start, end)
    rows = picked.select("log_file", "line_no", classify_device().alias("device"),
                         log_fields().alias("fields"), "day",
                         tsv_line_to_csv("line").alias("csv_line"))
    return (_writer(rows, checkpoint, available_now).format("parquet").outputMode("append")
            .partitionBy("day", "device").start(out))


def device_split_result(spark: SparkSession, out: str) -> DataFrame:
    """The split written so far: ``log_file, line_no, day, device, fields``."""
    df = spark.read.parquet(out)
    return df.select("log_file", "line_no", F.col("day").cast("date").alias("day"),
                     F.col("device").cast("string").alias("device"), "fields")


# ---------------------------------------------------------------------------------------
# Event counts with late data

def _month_start_epoch(epoch: int) -> int:
    day = dt.datetime.fromtimestamp(int(epoch), dt.timezone.utc)
    return int(dt.datetime(day.year, day.month, 1, tzinfo=dt.timezone.utc).timestamp())


def _earliest_per_combination(events: Sequence[str]):
    """State function: keep a combination's earliest epoch and emit month count deltas.

    Called once per combination present in a micro-batch. When the batch holds an earlier
    hit than the state (or the combination is new), it emits +1 for the new month and -1
    for the month the combination leaves.
    """
    n_events = len(events)

    def update(key, batches, state):
        earliest = min(int(pdf["epoch"].min()) for pdf in batches)
        old = state.get[0] if state.exists else None
        if old is not None and earliest >= old:
            return
        state.update((earliest,))
        pair = list(key[-n_events:])
        rows = [pair + [_month_start_epoch(earliest), 1]]
        if old is not None:
            rows.append(pair + [_month_start_epoch(old), -1])
        yield pd.DataFrame(rows, columns=[*events, "month_epoch", "delta"])

    return update


def start_event_count_stream(hits: DataFrame, out: str, checkpoint: str,
                             filters: Mapping[str, Sequence[str]] | None = None,
                             start: str | None = "2016-01-01", end: str | None = "2017-05-05",
                             session: Sequence[str] = ("visit_high", "visit_low", "visit_num"),
                             events: Sequence[str] = ("event_name", "event_outcome"),
                             available_now: bool = True) -> StreamingQuery:
    """Monthly unique-session event counts that follow late hits.

    The earliest time of every session-and-event combination is kept as per-key state for
    all time (no watermark, so late hits are never dropped). A micro-batch touches only the
    combinations it contains: each one whose earliest hit moves emits count deltas (+1 for
    its new month, -1 for the month it leaves). The sink sums the deltas of the batch per
    event pair and month and writes them keyed by batch id, so a replayed batch overwrites
    its own output and nothing is counted twice; the cost of a batch does not grow with
    the history.
    """
    if filters is None:
        filters = {"event_name": ["Registration"], "event_outcome": ["Failed", "Request Success"]}
    keys = list(session) + list(events)
    timed = with_epoch(hits.select(*keys, "hit_time"), "hit_time")
    kept = filter_epoch_range(filter_values(timed, filters), "epoch", start, end)
    return _start_earliest_counts(kept, keys, events, out, checkpoint, available_now)


def start_feed_event_count_stream(files: DataFrame, out: str, checkpoint: str,
                                  spec=None, available_now: bool = True) -> StreamingQuery:
    """Event counts of feed files as they land in a folder, merged into stored state.

    ``files`` is a whole-file text stream (``readStream.text(folder, wholetext=True)``).
    The file source's log in the checkpoint records which files were processed, and the
    earliest hit of each session-and-event combination is per-key state, so a run costs
    what its new files bring, not what was stored before. Run it with ``available_now`` as
    an incremental batch job, or continuously.
    """
    from clicklens.plans.common import EventSpec
    from clicklens.plans.events import event_record_ids
    from clicklens.sources.delimited import file_path, parse_whole_files, select_coded_columns

    spec = spec or EventSpec()
    parsed = parse_whole_files(files.select(file_path(F.col("_metadata.file_path")).alias("path"),
                                            "value"))
    coded = select_coded_columns(parsed.where(F.col("status").isNull()),
                                 event_record_ids(spec), keep=("feed_file", "line_no"))
    timed = with_epoch(coded, spec.time)
    kept = filter_epoch_range(filter_values(timed, spec.filters), "epoch", spec.start,
                              spec.end, spec.include_end_day)
    keys = list(spec.session) + list(spec.events)
    return _start_earliest_counts(kept, keys, spec.events, out, checkpoint, available_now)


def _start_earliest_counts(kept: DataFrame, keys: Sequence[str], events: Sequence[str],
                           out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    out_schema = ", ".join([f"`{e}` string" for e in events] + ["month_epoch bigint",
                                                                "delta int"])
    deltas = kept.select(*keys, "epoch").groupBy(*keys).applyInPandasWithState(
        _earliest_per_combination(events), out_schema, "epoch bigint", "append",
        "NoTimeout")
    delta_path = f"{out.rstrip('/')}/deltas"

    def merge(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy(*events, F.timestamp_seconds("month_epoch").alias(
            "month_start")).agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
        _write_batch(summed, delta_path, batch_id)

    return _writer(deltas, checkpoint, available_now).outputMode("append").foreachBatch(
        merge).start()


def event_count_result(spark: SparkSession, out: str,
                       events: Sequence[str] = ("event_name", "event_outcome")) -> DataFrame:
    """Current counts: the sum of all deltas per event pair and month, empty months dropped."""
    deltas = _read_batches(spark, f"{out.rstrip('/')}/deltas")
    if deltas is None:
        return spark.createDataFrame([], "event_369 string, event_370 string, serie string, "
                                         "label string, month_start timestamp, hits bigint")
    counts = deltas.groupBy(*events, "month_start").agg(F.sum("delta").cast("bigint")
                                                        .alias("hits"))
    counts = counts.where(F.col("hits") > 0)
    return counts.select(F.col(events[0]).alias("event_369"), F.col(events[1]).alias("event_370"),
                         serie_name(events).alias("serie"),
                         bucket_label(F.col("month_start"), "month").alias("label"),
                         "month_start", "hits")


# ---------------------------------------------------------------------------------------
# Archive ingest

def start_archive_ingest_stream(listing: DataFrame, out: str, checkpoint: str,
                                marker: str = "feed", dest: str = "done",
                                available_now: bool = True) -> StreamingQuery:
    """Expand feed archives as their listing rows arrive, each archive at most once.

    Repeated listing rows are dropped by streaming de-duplication. An archive is expanded
    in the batch it arrives in unless its done marker arrived in that batch or earlier;
    every batch records the keys it saw and the archives it expanded (its done markers),
    keyed by batch id, so a restart never expands an archive twice.
    """
    rows = listing.dropDuplicates(["object_key"])
    base = out.rstrip("/")
    keys_path, done_path, lines_path = f"{base}/keys", f"{base}/expanded", f"{base}/lines"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        seen = batch.select("object_key")
        earlier = _read_batches(spark, keys_path, below=batch_id)
        if earlier is not None:
            seen = seen.unionByName(earlier.select("object_key"))
        cands = select_archives(batch, marker, dest).withColumn(
            "target_key", F.concat(F.lit(dest + "/"),
                                   F.regexp_extract("object_key", r"^[^/]*/(.*)$", 1)))
        pending = cands.join(seen.withColumnRenamed("object_key", "target_key"),
                             "target_key", "left_anti")
        done_before = _read_batches(spark, done_path, below=batch_id)
        if done_before is not None:
            pending = pending.join(done_before.select("object_key"), "object_key", "left_anti")
        lines = expand_zip_archives(pending).withColumn("csv_line", tsv_line_to_csv("line"))
        _write_batch(lines, lines_path, batch_id)
        _write_batch(pending.select("object_key", "target_key"), done_path, batch_id)
        _write_batch(batch.select("object_key"), keys_path, batch_id)
        batch.unpersist()

    return _writer(rows, checkpoint, available_now).foreachBatch(ingest).start()


def archive_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    """All member lines expanded so far."""
    lines = _read_batches(spark, f"{out.rstrip('/')}/lines")
    if lines is None:
        return spark.createDataFrame([], "object_key string, member string, line_no bigint, "
                                         "line string, csv_line string")
    return lines.select("object_key", "member", "line_no", "line", "csv_line")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

