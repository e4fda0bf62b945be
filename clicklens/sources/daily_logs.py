"""Headerless daily web-server logs named ``<prefix><yyyy-MM-dd>.tsv``.

A log line is a tab-separated record: UTC time, visitor id, device label, page path,
referrer and user agent when complete. The day of a line is always the date in its file's
name, never the time inside the line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.text import split_plain

_NAME_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv$"


def log_day(file_col: str | Column) -> Column:
    """Date in a log file name (null when the name does not end in yyyy-MM-dd.tsv)."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    text = F.regexp_extract(c, _NAME_DATE, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def log_prefix(file_col: str | Column) -> Column:
    """Server prefix of a log file name: the text before its date."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.regexp_extract(c, r"^(.*)" + _NAME_DATE, 1)


def log_fields(line_col: str = "line") -> Column:
    """The line split on every tab, empty fields kept."""
    return split_plain(F.col(line_col), "\t")


def visitor_id(line_col: str = "line") -> Column:
    """Second tab-separated field, or null for lines with fewer than two fields."""
    return F.get(log_fields(line_col), 1)


def classify_device(line_col: str = "line", marker: str = "Mobile Web") -> Column:
    """'mobile' when the exact, case-sensitive marker occurs anywhere in the line."""
    return F.when(F.col(line_col).contains(marker), F.lit("mobile")).otherwise(F.lit("desktop"))


def daily_file_names(prefix: str, start: str, end: str) -> list[str]:
    """Names ``prefix + yyyy-MM-dd + '.tsv'`` for each day of the half-open ``[start, end)``."""
    first, stop = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [f"{prefix}{(first + dt.timedelta(days=i)).isoformat()}.tsv"
            for i in range((stop - first).days)]


def select_daily_files(lines: DataFrame, start: str, end: str, prefix: str | None = None,
                       file_col: str = "log_file") -> DataFrame:
    """Lines of the daily files dated in ``[start, end)``, with their ``day``.

    With a ``prefix`` the exact file names become an ``In`` filter that prunes the scan;
    without one every prefix counts and files are picked by the date in their name.
    """
    if prefix is not None:
        lines = lines.where(F.col(file_col).isin(daily_file_names(prefix, start, end)))
    day = log_day(file_col)
    kept = lines.withColumn("day", day)
    return kept.where((F.col("day") >= F.to_date(F.lit(start)))
                      & (F.col("day") < F.to_date(F.lit(end))))


def read_daily_files(spark: SparkSession, folder: str, prefix: str, start: str,
                     end: str) -> DataFrame:
    """Read ``folder/<prefix><day>.tsv`` for the days in ``[start, end)`` that exist.

    Returns ``(log_file, line_no, day, line)``. Each file is read whole so that line numbers
    are exact; days without a file are skipped.
    """
    from clicklens.sources.delimited import read_text_lines

    names = daily_file_names(prefix, start, end)
    if not names:
        return _empty_lines(spark)
    pattern = f"{folder.rstrip('/')}/{{{','.join(names)}}}"
    try:
        lines = read_text_lines(spark, pattern, file_col="path", line_col="line")
    except AnalysisException:
        return _empty_lines(spark)
    lines = lines.withColumn("log_file", F.substring_index("path", "/", -1))
    return lines.select("log_file", "line_no", log_day("log_file").alias("day"), "line")


def _empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "log_file string, line_no bigint, day date, line string")
