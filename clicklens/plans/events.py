"""Event-count jobs over the coded click feed (``feed_lines``) and the click table (``hits``).

The feed job parses every feed file against its own header, drops repeated headers, ragged
lines and bad times, filters by event values and date, keeps the earliest hit of each
session-and-event combination and counts combinations per calendar month. Everything is
one lazy plan: two shuffles (header join, unless broadcast; combination de-duplication)
and a final small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.dates import GRAINS, bucket_label, epoch_to_ts, parse_epoch
from clicklens.functions.text import join_values, serie_from_key
from clicklens.operators.events import (
    count_events, dedup_session_events, event_series, serie_name, with_epoch,
)
from clicklens.operators.relational import filter_epoch_range, filter_values
from clicklens.plans.common import (
    EVENT_COLUMNS, SESSION_COLUMNS, EventSpec, distinct_hit_values, distinct_hits, load,
)
from clicklens.session import scratch_path
from clicklens.sources.delimited import (
    FEED_COLUMN_IDS, parse_delimited, scan_delimited, select_coded_columns, union_shards,
)

# ---------------------------------------------------------------------------------------
# Feed parsing

def event_record_ids(spec: EventSpec) -> list[str]:
    """Feed column ids an event spec reads: time, session, events and filter columns."""
    return list(dict.fromkeys([spec.time, *spec.session, *spec.events, *spec.filters.keys()]))


def feed_records(lines: DataFrame, spec: EventSpec = EventSpec(),
                 file_col: str = "feed_file") -> DataFrame:
    """Coded rows of the feed with a valid time: file, line_no, the spec's columns, epoch."""
    ids = event_record_ids(spec)
    coded = select_coded_columns(
        parse_delimited(lines, file_col=file_col).where(F.col("status").isNull()),
        ids, keep=(file_col, "line_no"))
    return with_epoch(coded, spec.time)


def event_counts(lines: DataFrame, spec: EventSpec = EventSpec()) -> DataFrame:
    """Flat event counts: the spec's event columns, serie, label, bucket and hits."""
    records = feed_records(lines, spec)
    counts = count_events(records, spec.events, spec.session, grain=spec.grain,
                          unique=spec.unique, filters=spec.filters, start=spec.start,
                          end=spec.end, include_end_day=spec.include_end_day)
    return counts.withColumn("serie", serie_name(spec.events))


def run_event_count_job(spark: SparkSession, lines: DataFrame, out: str, run_id: str,
                        spec: EventSpec = EventSpec()) -> DataFrame:
    """Run the event job and write one JSON record per series under ``out``.

    Each record is ``{"serie": ..., "data": [[label, count], ...]}`` with points in time
    order; the output folder name carries ``run_id``. Returns the flat counts.
    """
    counts = event_counts(lines, spec)
    series = event_series(counts, spec.events)
    record = series.select(
        "serie",
        F.transform("points", lambda p: F.array(p["label"], p["hits"].cast("string")))
        .alias("data"))
    record.write.mode("errorifexists").json(f"{out.rstrip('/')}/event_counts-{run_id}")
    return counts


def read_event_series(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    """The records one run of the event job wrote: ``serie`` and its (label, count) points."""
    written = spark.read.schema("serie string, data array<array<string>>").json(
        f"{out.rstrip('/')}/event_counts-{run_id}")
    return written.select("serie", F.transform("data", lambda p: F.struct(
        p[0].alias("label"), p[1].cast("bigint").alias("count"))).alias("data"))


def written_event_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly registration series as the event job writes them, read back."""
    out = scratch_path(spark, "event-series")
    run_event_count_job(spark, load(spark, root, "feed_lines"), out, "all")
    return read_event_series(spark, out, "all")


def feed_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unique-session counts of registration outcomes from the coded feed files."""
    counts = event_counts(load(spark, root, "feed_lines"))
    return counts.select(F.col("369").alias("event_369"), F.col("370").alias("event_370"),
                         "serie", "label", F.col("bucket").alias("month_start"), "hits")


def feed_event_records(spark: SparkSession, root: str) -> DataFrame:
    """One keyed record per valid feed row, with no value or date filter."""
    spec = EventSpec()
    rec = feed_records(load(spark, root, "feed_lines"), spec)
    return rec.select(
        "feed_file", "line_no",
        join_values([*spec.session, *spec.events], "_").alias("record_key"),
        F.col("369").alias("value_369"), F.col("370").alias("value_370"),
        bucket_label(epoch_to_ts(F.col("epoch")), "month").alias("label"), "epoch")


def feed_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line the event job rejects, with reason header, ragged or bad_time."""
    parsed = parse_delimited(load(spark, root, "feed_lines"))
    time_pos = F.array_position(F.col("header"), F.lit("23"))
    epoch = parse_epoch(F.get(F.col("fields"), (time_pos - 1).cast("int")))
    reason = F.coalesce(F.col("status"), F.when(epoch.isNull(), F.lit("bad_time")))
    return parsed.select("feed_file", "line_no", reason.alias("reason"), "line").where(
        F.col("reason").isNotNull())


def run_feed_quarantine(lines: DataFrame, out: str) -> DataFrame:
    """Write every rejected feed line to the quarantine table ``out``; return counts per
    reason, read back from the written table."""
    parsed = parse_delimited(lines)
    time_pos = F.array_position(F.col("header"), F.lit("23"))
    epoch = parse_epoch(F.get(F.col("fields"), (time_pos - 1).cast("int")))
    reason = F.coalesce(F.col("status"), F.when(epoch.isNull(), F.lit("bad_time")))
    rejected = parsed.select("feed_file", "line_no", reason.alias("reason"), "line").where(
        F.col("reason").isNotNull())
    rejected.write.mode("errorifexists").parquet(out)
    written = lines.sparkSession.read.parquet(out)
    return written.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def feed_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed lines per reason, for monitoring the feed's quality."""
    return feed_rejected_lines(spark, root).groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"))


def feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines as all-string rows named by each file's header."""
    return scan_delimited(load(spark, root, "feed_lines"))


def feed_coded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with one column per feed column id, values placed by each file's header."""
    return select_coded_columns(scan_delimited(load(spark, root, "feed_lines")),
                                FEED_COLUMN_IDS)


def feed_shard_rows(spark: SparkSession, root: str) -> DataFrame:
    """Coded rows of the shards event_count/partition0.csv to partition9.csv."""
    return union_shards(load(spark, root, "feed_lines"), "event_count/partition", 0, 10)


# ---------------------------------------------------------------------------------------
# Click table

def write_distinct_hits(hits: DataFrame, out: str) -> None:
    """Write the click table with repeated deliveries removed (one row per hit id)."""
    hits.dropDuplicates(["hit_id"]).write.mode("errorifexists").parquet(out)


def hits_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The click table with one row per hit id, values untouched."""
    return distinct_hits(spark, root)


def hits_with_allowed_events(spark: SparkSession, root: str) -> DataFrame:
    """Hits whose event is a registration that failed or succeeded, rows kept as delivered."""
    hits = load(spark, root, "hits")
    kept = filter_values(hits, {"event_name": ["Registration"],
                                "event_outcome": ["Failed", "Request Success"]})
    return kept.select("hit_id", "event_name", "event_outcome")


def hits_in_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Hits timed from 2016-01-01 to 2017-05-05 (UTC midnights, both included)."""
    hits = with_epoch(load(spark, root, "hits").select("hit_id", "hit_time"), "hit_time")
    return filter_epoch_range(hits, "epoch", "2016-01-01", "2017-05-05").select(
        "hit_id", "epoch")


def hit_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's time labelled with all six calendar bucket kinds."""
    hits = with_epoch(distinct_hit_values(spark, root, "hit_id", "hit_time"), "hit_time")
    ts = epoch_to_ts(F.col("epoch"))
    return hits.select("hit_id", "epoch", *[bucket_label(ts, g).alias(g) for g in GRAINS])


def weekly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits per event name, outcome and %W-style week label."""
    hits = with_epoch(distinct_hit_values(
        spark, root, "hit_id", "hit_time", *EVENT_COLUMNS), "hit_time")
    counts = count_events(hits, EVENT_COLUMNS, SESSION_COLUMNS, grain="week", unique=False)
    return counts.select(F.col("event_name").alias("event_369"),
                         F.col("event_outcome").alias("event_370"), "label", "hits")


def hourly_registration_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly registration counts nested per event pair, in time order."""
    hits = with_epoch(distinct_hit_values(
        spark, root, "hit_id", "hit_time", *EVENT_COLUMNS), "hit_time")
    hits = filter_values(hits, {"event_name": ["Registration"]})
    counts = count_events(hits, EVENT_COLUMNS, SESSION_COLUMNS, grain="hour", unique=False)
    series = event_series(counts, EVENT_COLUMNS)
    points = F.transform("points", lambda p: F.struct(
        p["label"].alias("label"), p["bucket"].alias("hour_start"), p["hits"].alias("hits")))
    return series.select(F.col("event_name").alias("event_369"),
                         F.col("event_outcome").alias("event_370"), "serie",
                         points.alias("points"))


def first_hit_per_session_event(spark: SparkSession, root: str) -> DataFrame:
    """The earliest hit of every session-and-event combination (ties by smaller hit id)."""
    hits = with_epoch(load(spark, root, "hits").select(
        "hit_id", "hit_time", *SESSION_COLUMNS, *EVENT_COLUMNS), "hit_time")
    first = dedup_session_events(hits, SESSION_COLUMNS, EVENT_COLUMNS, tiebreak_col="hit_id")
    return first.select(*SESSION_COLUMNS, *EVENT_COLUMNS, "hit_id", "epoch")


def hit_display_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's record key (session and event values joined by '_') and its series name."""
    hits = distinct_hits(spark, root)
    key = join_values([*SESSION_COLUMNS, *EVENT_COLUMNS], "_")
    return hits.select("hit_id", key.alias("record_key")).withColumn(
        "serie", serie_from_key(F.col("record_key"), len(SESSION_COLUMNS), "_"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over views named after the tables.

_FEED_PARSED_SQL = """
WITH hd AS (
  SELECT feed_file, line AS header_line, string_split(line, ',') AS header
  FROM feed_lines WHERE line_no = 1),
body AS (
  SELECT f.feed_file, f.line_no, f.line, hd.header, hd.header_line,
         string_split(f.line, ',') AS fields
  FROM feed_lines f JOIN hd USING (feed_file) WHERE f.line_no > 1),
parsed AS (
  SELECT *, CASE WHEN line = header_line THEN 'header'
                 WHEN len(fields) <> len(header) THEN 'ragged' END AS status
  FROM body),
coded AS (
  SELECT feed_file, line_no,
         fields[list_position(header, '23')] AS c23,
         fields[list_position(header, '369')] AS c369,
         fields[list_position(header, '370')] AS c370,
         fields[list_position(header, '956')] AS c956,
         fields[list_position(header, '957')] AS c957,
         fields[list_position(header, '962')] AS c962
  FROM parsed WHERE status IS NULL),
rec AS (
  SELECT *, TRY_CAST(trim(c23) AS BIGINT) AS epoch FROM coded
  WHERE regexp_full_match(trim(c23), '[+-]?[0-9]+'))
"""

FEED_EVENT_COUNTS_SQL = _FEED_PARSED_SQL + """
, kept AS (
  SELECT * FROM rec WHERE epoch IS NOT NULL
    AND c369 IN ('Registration') AND c370 IN ('Failed', 'Request Success')
    AND epoch BETWEEN 1451606400 AND 1493942400),
firsts AS (
  SELECT c956, c957, c962, c369, c370, min(epoch) AS epoch FROM kept
  GROUP BY ALL)
SELECT c369 AS event_369, c370 AS event_370, c369 || ' ' || c370 AS serie,
       strftime(make_timestamp(epoch * 1000000), '%b %Y') AS label,
       date_trunc('month', make_timestamp(epoch * 1000000)) AS month_start,
       count(*) AS hits
FROM firsts GROUP BY ALL
"""

FEED_EVENT_RECORDS_SQL = _FEED_PARSED_SQL + """
SELECT feed_file, line_no,
       concat_ws('_', c956, c957, c962, c369, c370) AS record_key,
       c369 AS value_369, c370 AS value_370,
       strftime(make_timestamp(epoch * 1000000), '%b %Y') AS label, epoch
FROM rec WHERE epoch IS NOT NULL
"""

FEED_REJECTED_LINES_SQL = _FEED_PARSED_SQL.replace(
    "rec AS (", "unused AS (") + """
SELECT feed_file, line_no,
       coalesce(status, CASE WHEN NOT coalesce(regexp_full_match(
           trim(fields[list_position(header, '23')]), '[+-]?[0-9]+'), false)
           OR TRY_CAST(trim(fields[list_position(header, '23')]) AS BIGINT) IS NULL
           THEN 'bad_time' END) AS reason,
       line
FROM parsed
WHERE coalesce(status, CASE WHEN NOT coalesce(regexp_full_match(
           trim(fields[list_position(header, '23')]), '[+-]?[0-9]+'), false)
           OR TRY_CAST(trim(fields[list_position(header, '23')]) AS BIGINT) IS NULL
           THEN 'bad_time' END) IS NOT NULL
"""

_VALID_HITS = """
  SELECT *, TRY_CAST(trim(hit_time) AS BIGINT) AS epoch FROM hits
  WHERE regexp_full_match(trim(hit_time), '[+-]?[0-9]+')
"""

HITS_DISTINCT_SQL = "SELECT DISTINCT * FROM hits"

HITS_WITH_ALLOWED_EVENTS_SQL = """
SELECT hit_id, event_name, event_outcome FROM hits
WHERE event_name IN ('Registration') AND event_outcome IN ('Failed', 'Request Success')
"""

HITS_IN_DATE_RANGE_SQL = f"""
SELECT hit_id, epoch FROM ({_VALID_HITS}) v
WHERE epoch IS NOT NULL AND epoch BETWEEN 1451606400 AND 1493942400
"""

HIT_TIME_LABELS_SQL = f"""
WITH v AS (SELECT DISTINCT hit_id, epoch, make_timestamp(epoch * 1000000) AS ts
           FROM ({_VALID_HITS}) x WHERE epoch IS NOT NULL)
SELECT hit_id, epoch, strftime(ts, '%b %Y') AS month, strftime(ts, 'Week %W, %Y') AS week,
       strftime(ts, '%Y-%m-%d') AS day, strftime(ts, '%A') AS weekday,
       strftime(ts, '%Y-%m-%d %I%p') AS hour, strftime(ts, '%I%p') AS hourday
FROM v
"""

WEEKLY_EVENT_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT hit_id, event_name, event_outcome,
                  make_timestamp(epoch * 1000000) AS ts
           FROM ({_VALID_HITS}) x WHERE epoch IS NOT NULL)
SELECT event_name AS event_369, event_outcome AS event_370,
       strftime(ts, 'Week %W, %Y') AS label, count(DISTINCT hit_id) AS hits
FROM v GROUP BY ALL
"""

FIRST_HIT_PER_SESSION_EVENT_SQL = f"""
SELECT visit_high, visit_low, visit_num, event_name, event_outcome,
       arg_min(hit_id, (epoch, hit_id)) AS hit_id, min(epoch) AS epoch
FROM ({_VALID_HITS}) v WHERE epoch IS NOT NULL GROUP BY ALL
"""

HIT_DISPLAY_KEYS_SQL = """
WITH d AS (SELECT DISTINCT hit_id, visit_high, visit_low, visit_num, event_name,
                           event_outcome FROM hits),
k AS (SELECT hit_id, concat_ws('_', visit_high, visit_low, visit_num, event_name,
                               event_outcome) AS record_key FROM d)
SELECT hit_id, record_key,
       array_to_string(string_split(record_key, '_')[4:], ' ') AS serie
FROM k
"""

HITS_EVENT_COUNTS_SQL = f"""
WITH v AS ({_VALID_HITS}),
kept AS (SELECT * FROM v WHERE epoch IS NOT NULL AND event_name IN ('Registration')
         AND event_outcome IN ('Failed', 'Request Success')
         AND epoch BETWEEN 1451606400 AND 1493942400),
firsts AS (SELECT visit_high, visit_low, visit_num, event_name, event_outcome,
                  min(epoch) AS epoch FROM kept GROUP BY ALL)
SELECT event_name AS event_369, event_outcome AS event_370,
       event_name || ' ' || event_outcome AS serie,
       strftime(make_timestamp(epoch * 1000000), '%b %Y') AS label,
       date_trunc('month', make_timestamp(epoch * 1000000)) AS month_start,
       count(*) AS hits
FROM firsts GROUP BY ALL
"""

FEED_REJECTION_COUNTS_SQL = "WITH r AS (" + FEED_REJECTED_LINES_SQL.strip().replace(
    "WITH hd AS", "WITH hd AS", 1) + ") SELECT reason, count(*) AS lines FROM r GROUP BY reason"

HOURLY_REGISTRATION_SERIES_SQL = f"""
WITH v AS (SELECT DISTINCT hit_id, event_name, event_outcome,
                  make_timestamp(epoch * 1000000) AS ts
           FROM ({_VALID_HITS}) x WHERE epoch IS NOT NULL AND event_name = 'Registration'),
h AS (SELECT event_name, event_outcome, date_trunc('hour', ts) AS hour_start,
             strftime(ts, '%Y-%m-%d %I%p') AS label, count(DISTINCT hit_id) AS hits
      FROM v GROUP BY ALL)
SELECT event_name AS event_369, event_outcome AS event_370,
       event_name || ' ' || event_outcome AS serie,
       list({{'label': label, 'hour_start': hour_start, 'hits': hits}} ORDER BY hour_start)
         AS points
FROM h GROUP BY event_name, event_outcome
"""
