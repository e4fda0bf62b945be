"""Event records and event counting: the core of the event-count job.

A *record* is one valid hit with session columns, event columns and epoch seconds. The
counting chain is: value filters, date range, optional de-duplication of each
session-and-event combination to its earliest hit, calendar bucket, count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.dates import bucket_label, bucket_start, epoch_to_ts, parse_epoch
from clicklens.functions.text import join_values, serie_from_key
from clicklens.operators.relational import earliest_per_key, filter_epoch_range, filter_values


def with_epoch(df: DataFrame, time_col: str, epoch_col: str = "epoch") -> DataFrame:
    """Add integer epoch seconds parsed from ``time_col`` and drop rows without a valid time."""
    return df.withColumn(epoch_col, parse_epoch(time_col)).where(F.col(epoch_col).isNotNull())


def record_key(session_cols: Sequence[str], event_cols: Sequence[str]):
    """Display key: session values then event values joined with '_'."""
    return join_values(list(session_cols) + list(event_cols), "_")


def serie_name(event_cols: Sequence[str]):
    """Series name: the event values joined by one blank."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in event_cols])


def serie_from_record_key(key_col: str, n_session: int):
    """Series name rebuilt from a record key by splitting at '_' (display only)."""
    return serie_from_key(F.col(key_col), n_session, "_")


def dedup_session_events(records: DataFrame, session_cols: Sequence[str],
                         event_cols: Sequence[str], epoch_col: str = "epoch",
                         tiebreak_col: str | None = None,
                         keep_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the earliest record of every session-and-event combination.

    The time bucket is not part of the combination, so a session spanning two buckets
    counts only in the first. Ties on time go to the smaller ``tiebreak_col``.
    """
    order = [epoch_col] + ([tiebreak_col] if tiebreak_col else [])
    return earliest_per_key(records, list(session_cols) + list(event_cols), order, keep_cols)


def count_events(records: DataFrame, event_cols: Sequence[str], session_cols: Sequence[str],
                 epoch_col: str = "epoch", grain: str = "month", unique: bool = True,
                 filters: Mapping[str, Sequence[str]] | None = None,
                 start: str | None = None, end: str | None = None,
                 include_end_day: bool = False, count_col: str = "hits") -> DataFrame:
    """Count records per event combination and calendar bucket.

    Returns the event columns, ``label``, ``bucket`` (a sortable bucket start) and the count.
    With ``unique`` only the earliest record of each session-and-event combination counts.
    Empty buckets are not filled.
    """
    df = filter_values(records, filters)
    df = filter_epoch_range(df, epoch_col, start, end, include_end_day)
    if unique:
        df = dedup_session_events(df, session_cols, event_cols, epoch_col)
    ts = epoch_to_ts(F.col(epoch_col))
    df = df.select(*event_cols, bucket_label(ts, grain).alias("label"),
                   bucket_start(ts, grain).alias("bucket"))
    return df.groupBy(*event_cols, "bucket", "label").agg(F.count(F.lit(1)).alias(count_col))


def event_series(counts: DataFrame, event_cols: Sequence[str], count_col: str = "hits",
                 bucket_col: str = "bucket", points_col: str = "points") -> DataFrame:
    """Nest bucket counts into one time series per event combination, in bucket order.

    A series holds one point per bucket with data, so its length is bounded by the number
    of buckets in the time span, not by the number of rows.
    """
    pts = F.sort_array(F.collect_list(F.struct(F.col(bucket_col), F.col("label"),
                                               F.col(count_col))))
    return counts.groupBy(*event_cols).agg(pts.alias(points_col)).withColumn(
        "serie", serie_name(event_cols))
