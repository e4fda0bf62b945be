"""Calendar column expressions: epoch parsing, bucket labels, month keys.

All expressions assume the session time zone is UTC (see ``clicklens.session``); labels
use English month and day names, which Spark's formatter always uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bucket kinds understood by :func:`bucket_label`; any other kind means ``month``.
GRAINS = ("month", "week", "day", "weekday", "hour", "hourday")

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

#: Epoch seconds of the first and last second of the years 1 to 9999.
_FIRST_EPOCH, _LAST_EPOCH = -62_135_596_800, 253_402_300_799


def parse_epoch(text: Column | str) -> Column:
    """Epoch seconds from text, or null unless the text (blanks trimmed) is an integer.

    Accepts an optional sign and decimal digits only; ``""``, ``"n/a"`` and ``"1.0"`` give
    null, as does a number beyond the years 1 to 9999, such as a time in microseconds.
    """
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text)
    epoch = F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))
    return F.when(epoch.between(_FIRST_EPOCH, _LAST_EPOCH), epoch)


def epoch_to_ts(epoch: Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(epoch)


def week_number(ts: Column) -> Column:
    """Week of the year counting Monday-started weeks; days before the first Monday are 0."""
    return F.floor((F.dayofyear(ts) + F.lit(6) - F.weekday(ts)) / F.lit(7)).cast("int")


def bucket_label(ts: Column, grain: str) -> Column:
    """Display label of the calendar bucket of ``ts``.

    ``month`` 'Jan 2017', ``week`` 'Week 00, 2017' (not the ISO week), ``day`` '2017-01-01',
    ``weekday`` 'Sunday', ``hour`` '2017-01-01 12AM', ``hourday`` '12AM'. Unknown kinds
    mean ``month``.
    """
    if grain == "week":
        return F.format_string("Week %02d, %d", week_number(ts), F.year(ts))
    if grain == "day":
        return F.date_format(ts, "yyyy-MM-dd")
    if grain == "weekday":
        return F.date_format(ts, "EEEE")
    if grain == "hour":
        return F.date_format(ts, "yyyy-MM-dd hha")
    if grain == "hourday":
        return F.date_format(ts, "hha")
    return F.date_format(ts, "MMM yyyy")


def bucket_start(ts: Column, grain: str) -> Column:
    """A sortable value for the bucket of ``ts``: its first instant, or its cyclic index.

    Labels do not sort by time, so results carry this value alongside the label. Cyclic
    kinds (``weekday``, ``hourday``) merge dates and return the weekday (0 = Monday) or hour.
    """
    if grain == "week":
        return F.greatest(F.date_trunc("week", ts), F.date_trunc("year", ts))
    if grain == "day":
        return F.date_trunc("day", ts)
    if grain == "hour":
        return F.date_trunc("hour", ts)
    if grain == "weekday":
        return F.weekday(ts)
    if grain == "hourday":
        return F.hour(ts)
    return F.date_trunc("month", ts)


def date_text_to_epoch(date_text: Column) -> Column:
    """Epoch seconds of UTC midnight of a 'yyyy-MM-dd' date (month is the month field).

    Text that is no such date gives null.
    """
    day = F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date")
    return F.unix_date(day).cast("bigint") * F.lit(86400)


def utc_midnight_epoch(date_text: str) -> int:
    """Epoch seconds of UTC midnight of a 'yyyy-MM-dd' date, for literal bounds."""
    import datetime as _dt

    day = _dt.date.fromisoformat(date_text)
    return (day - _dt.date(1970, 1, 1)).days * 86400


def month_key(ts: Column) -> Column:
    """'yyyy/MM' month key of a timestamp or date."""
    return F.date_format(ts, "yyyy/MM")


def month_first_day(ts: Column) -> Column:
    """First day (a date) of the month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def months_before(as_of: str, months: int) -> str:
    """'yyyy-MM-dd' of ``as_of`` minus ``months`` calendar months, a missing day clamped to
    the month's end (2017-08-31 minus 6 months is 2017-02-28)."""
    import calendar
    import datetime as _dt

    day = _dt.date.fromisoformat(as_of)
    year, month0 = divmod(day.year * 12 + day.month - 1 - months, 12)
    last = calendar.monthrange(year, month0 + 1)[1]
    return _dt.date(year, month0 + 1, min(day.day, last)).isoformat()


def midnight_of(date_text: str, data_type) -> Column:
    """UTC midnight of a date as a literal of ``data_type`` (timestamp, timestamp_ntz or
    date), so that comparisons with a column of that type reach the scan as pushed filters."""
    return F.lit(date_text).cast(data_type)


def trailing_months_cutoff(as_of: str, months: int, data_type="timestamp") -> Column:
    """Midnight of ``as_of`` minus ``months`` calendar months (a missing day is clamped)."""
    return midnight_of(months_before(as_of, months), data_type)
