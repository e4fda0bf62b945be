"""Streams over several arriving files and restarts equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.plans import events, logs, visitors
from clicklens.streaming.incremental import (
    incremental_event_counts_result, run_incremental_event_counts,
)
from clicklens.streaming.jobs import (
    device_split_result, event_count_result, run_to_end,
    start_device_split_stream, start_event_count_stream,
    start_unique_visitor_stream, unique_visitor_result,
)
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def _arrive(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder``, in the table's row order."""
    with_idx = df.withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    bounds = [round(n * i / parts) for i in range(parts + 1)]
    ordered = with_idx.withColumn("_r", F.row_number().over(Window.orderBy("_i")) - 1)
    for i in range(parts):
        chunk = ordered.where((F.col("_r") >= bounds[i]) & (F.col("_r") < bounds[i + 1]))
        chunk.drop("_i", "_r").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stream(spark, folder, schema, parts):
    paths = [os.path.join(folder, f"part{i}") for i in range(parts)]
    staging = os.path.join(folder, "landing")
    os.makedirs(staging, exist_ok=True)
    return paths, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staging)


def _land(src, staging, i):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(staging, f"{i}-{name}"))


def test_event_count_stream_with_restart_equals_batch(spark, tmp_path):
    root = data_root("sf0.01")
    hits = spark.read.parquet(f"{root}/hits.parquet")
    folder = _arrive(hits, str(tmp_path / "in"), 3)
    paths, stream = _stream(spark, folder, hits.schema, 3)
    staging = os.path.join(folder, "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(paths[0], staging, 0)
    run_to_end(start_event_count_stream(stream, out, ckpt))
    _land(paths[1], staging, 1)
    _land(paths[2], staging, 2)
    run_to_end(start_event_count_stream(stream, out, ckpt))
    run_to_end(start_event_count_stream(stream, out, ckpt))
    assert_same(event_count_result(spark, out), duck(root), events.HITS_EVENT_COUNTS_SQL)


def test_unique_visitor_and_device_streams(spark, tmp_path):
    root = data_root("sf0.01")
    for table, start, result, sql in [
        ("hits", start_unique_visitor_stream, unique_visitor_result, visitors.UNIQUE_VISITORS_SQL),
        ("daily_log_lines", start_device_split_stream, device_split_result,
         logs.DEVICE_SPLIT_LINES_SQL),
    ]:
        df = spark.read.parquet(f"{root}/{table}.parquet")
        folder = _arrive(df, str(tmp_path / table), 3)
        paths, stream = _stream(spark, folder, df.schema, 3)
        staging = os.path.join(folder, "landing")
        out, ckpt = str(tmp_path / f"{table}-out"), str(tmp_path / f"{table}-ckpt")
        for i, p in enumerate(paths):
            _land(p, staging, i)
            run_to_end(start(stream, out, ckpt))
        assert_same(result(spark, out), duck(root), sql)


def test_incremental_counts_any_batching(spark, tmp_path):
    root = data_root("sf0.01")
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    files = sorted(r[0] for r in lines.select("feed_file").distinct().collect())
    con = duck(root)
    for order, state in [(files, "a"), (list(reversed(files)), "b")]:
        path = str(tmp_path / state)
        for i in range(0, len(order), 7):
            batch = lines.where(F.col("feed_file").isin(order[i:i + 7]))
            run_incremental_event_counts(spark, batch, path)
        version = run_incremental_event_counts(spark, lines, path)
        assert version == run_incremental_event_counts(spark, lines, path)
        assert_same(incremental_event_counts_result(spark, path), con,
                    events.FEED_EVENT_COUNTS_SQL)


def test_feed_files_counted_incrementally_as_they_land(spark, tmp_path):
    from clicklens.streaming.jobs import start_feed_event_count_stream

    root = data_root("sf0.01")
    rows = spark.read.parquet(f"{root}/feed_lines.parquet").collect()
    files = {}
    for r in sorted(rows, key=lambda r: (r["feed_file"], r["line_no"])):
        files.setdefault(r["feed_file"], []).append(r["line"])
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    names = sorted(files, reverse=True)
    for start in range(0, len(names), 5):
        for name in names[start:start + 5]:
            (landing / name.replace("/", "_")).write_text("\n".join(files[name]) + "\n")
        stream = spark.readStream.text(str(landing), wholetext=True)
        run_to_end(start_feed_event_count_stream(stream, out, ckpt))
    stream = spark.readStream.text(str(landing), wholetext=True)
    run_to_end(start_feed_event_count_stream(stream, out, ckpt))
    assert_same(event_count_result(spark, out, ("369", "370")), duck(root),
                events.FEED_EVENT_COUNTS_SQL)
