"""Jobs over the daily web-server logs (``daily_log_lines``): visitors and the device split.

The device split classifies each line as mobile or desktop and writes one comma-separated
output per prefix, device and day; a rerun of a day replaces only that day's outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.functions.dates import date_text_to_epoch
from clicklens.functions.text import tsv_line_to_csv
from clicklens.operators.relational import first_rows
from clicklens.plans.common import load
from clicklens.session import scratch_path
from clicklens.sources.daily_logs import (
    classify_device, log_day, log_fields, log_prefix, select_daily_files, visitor_id,
)

SPLIT_START, SPLIT_END = "2017-01-01", "2018-01-01"
#: Lines of a day that one task writes, so a very busy day is written in parallel.
WRITE_LINES = 2_000_000


def device_split(lines: DataFrame, start: str = SPLIT_START, end: str = SPLIT_END,
                 prefix: str | None = None) -> DataFrame:
    """Lines of the files dated in ``[start, end)`` with day, device and tab-split fields."""
    picked = select_daily_files(lines, start, end, prefix)
    return picked.select("log_file", "line_no", "day", classify_device().alias("device"),
                         log_fields().alias("fields"))


def write_device_split(lines: DataFrame, out: str, start: str = SPLIT_START,
                       end: str = SPLIT_END) -> None:
    """Write the split as escaped comma-separated text per prefix, device and day.

    Each run adds folders ``lines/run=<time>/prefix=<p>/device=<d>/day=<yyyy-MM-dd>`` and then
    records the days it covers in ``days``. :func:`read_device_split` takes every day from the
    last run that covers it, so a rerun replaces all of a day's outputs, even those of a device
    that no longer occurs, and a run that stopped halfway replaces none.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S.%f")
    # Names are read once per file, not for every line.
    files = select_daily_files(lines.groupBy("log_file").count(), start, end).select(
        "log_file", log_prefix("log_file").alias("prefix"), "day",
        F.ceil(F.col("count") / WRITE_LINES).alias("_tasks")).persist()
    salt = F.pmod(F.xxhash64("log_file", "line_no"), F.col("_tasks"))
    rows = lines.join(F.broadcast(files), "log_file").select(
        F.lit(run).alias("run"), "prefix", classify_device().alias("device"), "day",
        tsv_line_to_csv("line").alias("value"), salt.alias("_spread"))
    (rows.repartition("prefix", "device", "day", "_spread").drop("_spread")
         .write.mode("append").partitionBy("run", "prefix", "device", "day")
         .option("lineSep", "\n").text(f"{out}/lines"))
    files.select(F.lit(run).alias("run"), "prefix", "day").distinct().write.mode(
        "append").parquet(f"{out}/days")


def read_device_split(spark: SparkSession, out: str) -> DataFrame:
    """The current lines of a written split: ``prefix, device, day, csv_line``."""
    last = spark.read.parquet(f"{out}/days").groupBy("prefix", "day").agg(
        F.max("run").alias("run"))
    lines = spark.read.schema(
        "value string, run string, prefix string, device string, day date").option(
        "lineSep", "\n").text(f"{out}/lines")
    # A file name may be the date alone; an empty folder value is read back as null.
    lines = lines.withColumn("prefix", F.coalesce("prefix", F.lit("")))
    return lines.join(last, ["run", "prefix", "day"], "left_semi").select(
        "prefix", "device", "day", F.col("value").alias("csv_line"))


def written_device_split(spark: SparkSession, root: str) -> DataFrame:
    """The device split of 2017 as written and read back."""
    out = scratch_path(spark, "device-split")
    write_device_split(load(spark, root, "daily_log_lines"), out)
    return read_device_split(spark, out)


def device_split_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every log line of 2017 classified as mobile or desktop, tagged with its file's day."""
    return device_split(load(spark, root, "daily_log_lines"))


def device_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per day and device class with the day's share of each class."""
    split = device_split(load(spark, root, "daily_log_lines"))
    counts = split.groupBy("day", "device").agg(F.count(F.lit(1)).alias("lines"))
    per_day = Window.partitionBy("day")
    return counts.withColumn("day_share", F.col("lines") / F.sum("lines").over(per_day))


def first_classified_lines(spark: SparkSession, root: str) -> DataFrame:
    """The first ten classified lines of 2017 in file and line order."""
    picked = select_daily_files(load(spark, root, "daily_log_lines"), SPLIT_START, SPLIT_END)
    rows = picked.select("log_file", "line_no", classify_device().alias("device"), "line")
    return first_rows(rows, ["log_file", "line_no"], 10)


def march_server_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of server srv000_'s daily files for March 2017, tagged with their day."""
    picked = select_daily_files(load(spark, root, "daily_log_lines"), "2017-03-01",
                                "2017-04-01", prefix="srv000_")
    return picked.select("log_file", "line_no", "day", "line")


def log_lines_as_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every log line rewritten as unquoted, backslash-escaped comma-separated text."""
    lines = load(spark, root, "daily_log_lines")
    return lines.select("log_file", "line_no", tsv_line_to_csv("line").alias("csv_line"))


def write_lines_as_csv(lines: DataFrame, out: str) -> None:
    """Write converted lines as text, one output folder per input file (``<name>.csv``)."""
    rows = lines.select(
        F.regexp_replace(F.col("log_file"), r"\.[^.]*$", ".csv").alias("csv_file"),
        "line_no", tsv_line_to_csv("line").alias("value"))
    (rows.repartition("csv_file").sortWithinPartitions("csv_file", "line_no")
         .drop("line_no").write.mode("errorifexists").partitionBy("csv_file").text(out))


def log_visitor_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitor ids (second field) of all log lines, '' included."""
    lines = load(spark, root, "daily_log_lines")
    return lines.select(visitor_id().alias("visitor_id")).where(
        F.col("visitor_id").isNotNull()).distinct()


def daily_log_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitor ids per day of the file names."""
    lines = load(spark, root, "daily_log_lines")
    ids = lines.select(log_day("log_file").alias("day"), visitor_id().alias("visitor_id"))
    ids = ids.where(F.col("visitor_id").isNotNull() & F.col("day").isNotNull())
    return ids.groupBy("day").agg(F.count_distinct("visitor_id").alias("visitors"))


def log_file_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Epoch seconds of the UTC midnight of each log file's date."""
    files = load(spark, root, "daily_log_lines").select("log_file").distinct()
    text = F.regexp_extract("log_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv$", 1)
    return files.select("log_file", text.alias("date_text"),
                        date_text_to_epoch(text).alias("epoch"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_SPLIT = """
WITH s AS (
  SELECT log_file, line_no, line,
         CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.tsv$', 1) AS DATE) AS day
  FROM daily_log_lines
  WHERE regexp_matches(log_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}\\.tsv$')),
r AS (
  SELECT log_file, line_no, line, day,
         CASE WHEN contains(line, 'Mobile Web') THEN 'mobile' ELSE 'desktop' END AS device
  FROM s WHERE day >= DATE '2017-01-01' AND day < DATE '2018-01-01')
"""

DEVICE_SPLIT_LINES_SQL = _SPLIT + """
SELECT log_file, line_no, day, device, string_split(line, chr(9)) AS fields FROM r
"""

DEVICE_DAILY_COUNTS_SQL = _SPLIT + """
, c AS (SELECT day, device, count(*) AS lines FROM r GROUP BY ALL)
SELECT day, device, lines, lines / sum(lines) OVER (PARTITION BY day) AS day_share FROM c
"""

FIRST_CLASSIFIED_LINES_SQL = _SPLIT + """
SELECT CAST(row_number() OVER (ORDER BY log_file, line_no) AS INTEGER) AS position,
       log_file, line_no, device, line
FROM r ORDER BY log_file, line_no LIMIT 10
"""

MARCH_SERVER_LINES_SQL = """
SELECT log_file, line_no,
       CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.tsv$', 1) AS DATE) AS day,
       line
FROM daily_log_lines
WHERE regexp_full_match(log_file, 'srv000_2017-03-[0-9]{2}\\.tsv')
"""

LOG_LINES_AS_CSV_SQL = """
SELECT log_file, line_no,
       replace(replace(replace(line, '\\', '\\\\'), ',', '\\,'), chr(9), ',') AS csv_line
FROM daily_log_lines
"""

LOG_VISITOR_IDS_SQL = """
SELECT DISTINCT string_split(line, chr(9))[2] AS visitor_id FROM daily_log_lines
WHERE len(string_split(line, chr(9))) >= 2
"""

DAILY_LOG_VISITORS_SQL = """
SELECT CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.tsv$', 1) AS DATE) AS day,
       count(DISTINCT string_split(line, chr(9))[2]) AS visitors
FROM daily_log_lines
WHERE len(string_split(line, chr(9))) >= 2
  AND regexp_matches(log_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}\\.tsv$')
GROUP BY ALL
"""

LOG_FILE_EPOCHS_SQL = """
SELECT log_file, regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.tsv$', 1) AS date_text,
       CAST(epoch(CAST(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.tsv$', 1)
                       AS DATE)::TIMESTAMP) AS BIGINT) AS epoch
FROM (SELECT DISTINCT log_file FROM daily_log_lines)
"""

WRITTEN_DEVICE_SPLIT_SQL = _SPLIT + """
SELECT regexp_replace(log_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}\\.tsv$', '') AS prefix, device, day,
       replace(replace(replace(line, '\\', '\\\\'), ',', '\\,'), chr(9), ',') AS csv_line
FROM r
"""
