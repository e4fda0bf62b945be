"""String column expressions: plain splitting, display keys, CSV escapes, object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_plain(text: Column | str, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty fields.

    No quoting is honoured. ``''`` gives one empty field.
    """
    import re

    return F.split(_col(text), re.escape(sep), -1)


def join_values(cols: list[str] | list[Column], sep: str = "_") -> Column:
    """Join raw values with ``sep``; a null value becomes an empty part so positions hold."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit("")) for c in cols])


def serie_from_key(record_key: Column, drop_parts: int, sep: str = "_") -> Column:
    """Split a joined key at every ``sep``, drop its first parts and join the rest by a blank.

    This is a display name only: a value holding ``sep`` splits into extra parts.
    """
    parts = split_plain(record_key, sep)
    return F.array_join(F.slice(parts, drop_parts + 1, F.size(parts)), " ")


def escape_csv_field(field: Column) -> Column:
    """Prefix every backslash and then every comma with a backslash."""
    return F.replace(F.replace(field, F.lit("\\"), F.lit("\\\\")), F.lit(","), F.lit("\\,"))


def tsv_line_to_csv(line: Column | str) -> Column:
    """Rewrite a tab-separated line as an unquoted, backslash-escaped comma-separated line.

    Escaping the whole line first and then turning tabs into commas equals escaping each
    tab-separated field and joining the fields with commas.
    """
    return F.replace(escape_csv_field(_col(line)), F.lit("\t"), F.lit(","))


def base_name(key: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(key), "/", -1)


def csv_name(key: Column | str) -> Column:
    """Base name with its last '.'-suffix replaced by '.csv' (no '.' gives just '.csv')."""
    name = base_name(key)
    stem = F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1))
    return F.concat(F.coalesce(stem, F.lit("")), F.lit(".csv"))


def drop_first_segment(key: Column | str) -> Column:
    """The key without its first '/'-segment ('' when the key has no '/')."""
    k = _col(key)
    return F.when(k.contains("/"), F.regexp_extract(k, r"^[^/]*/(.*)$", 1)).otherwise(F.lit(""))


def first_segment(key: Column | str) -> Column:
    """The key's first '/'-segment."""
    return F.substring_index(_col(key), "/", 1)


def rebase_key(key: Column | str, folder: str) -> Column:
    """``folder`` + '/' + the key without its first segment."""
    return F.concat(F.lit(folder + "/"), drop_first_segment(key))


def extension(key: Column | str) -> Column:
    """Text after the last '.' of the key (the whole key when it has no '.')."""
    return F.substring_index(_col(key), ".", -1)
