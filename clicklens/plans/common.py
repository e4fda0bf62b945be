"""Shared pieces of the jobs: the click table's column ids and the event job spec."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators.relational import dedup_by_key
from clicklens.session import read_table, use_job_settings

#: Feed column id of each named column of the parsed click table (``hits``).
HIT_COLUMN_IDS = {
    "hit_time": "23",
    "browser_language": "39",
    "page_url": "61",
    "channel": "69",
    "body_type": "288",
    "body_colour": "289",
    "visitor_id": "304",
    "platform": "315",
    "event_name": "369",
    "event_outcome": "370",
    "model_line": "376",
    "engine": "377",
    "trim_level": "378",
    "visit_high": "956",
    "visit_low": "957",
    "visit_num": "962",
}

#: Categorical car-choice features of the click clustering, in vector order.
CAR_FEATURES = ("body_type", "body_colour", "model_line", "engine", "trim_level")
#: Columns that identify a session on the click table.
SESSION_COLUMNS = ("visit_high", "visit_low", "visit_num")
#: Columns whose values name an event series on the click table.
EVENT_COLUMNS = ("event_name", "event_outcome")


@dataclass(frozen=True)
class EventSpec:
    """Parameters of the event-count job (the fields of its JSON job specification).

    Column references are feed column ids. ``filters`` maps a column to its allowed values;
    ``start``/``end`` are 'yyyy-MM-dd' dates read as UTC midnights, both included.
    """

    events: tuple[str, ...] = ("369", "370")
    session: tuple[str, ...] = ("956", "957", "962")
    time: str = "23"
    filters: dict = field(default_factory=lambda: {
        "369": ["Registration"], "370": ["Failed", "Request Success"]})
    start: str | None = "2016-01-01"
    end: str | None = "2017-05-05"
    grain: str = "month"
    unique: bool = True
    include_end_day: bool = False


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Apply the job settings and read table ``name`` under ``root``."""
    use_job_settings(spark)
    return read_table(spark, root, name)


def distinct_hits(spark: SparkSession, root: str) -> DataFrame:
    """The click table with repeated deliveries removed: one row per ``hit_id``."""
    return dedup_by_key(load(spark, root, "hits"), ["hit_id"])


def distinct_hit_values(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Some columns of the click table, ``hit_id`` among them, once per hit.

    Repeated deliveries are identical, so comparing the columns used is enough. That hashes
    instead of sorting, and lets filters on them reach the scan.
    """
    return load(spark, root, "hits").select(*columns).distinct()


def spec_on_hits(spec: EventSpec) -> dict:
    """The event spec's columns and filters named by click-table columns instead of ids."""
    by_id = {v: k for k, v in HIT_COLUMN_IDS.items()}
    return {"session": tuple(by_id[c] for c in spec.session),
            "events": tuple(by_id[c] for c in spec.events),
            "time": by_id[spec.time],
            "filters": {by_id[c]: list(v) for c, v in spec.filters.items()},
            "start": spec.start, "end": spec.end}
