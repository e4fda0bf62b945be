"""Places of pattern matches in texts, with column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separates matches from the text around them; no text that is searched may have it.
MARK = "\x01"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Replace each element by its combination with all elements before it.

    ``combine`` is associative, such as a sum or a maximum. The reach of every element doubles
    in each pass, so an array of n elements takes about log2(n) passes, and no array grows.
    """
    def double(reached: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(reached, lambda x, i: F.when(
            i >= back, combine(F.get(reached, i - back), x)).otherwise(x))

    def steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    return bind(values, lambda values: F.aggregate(steps(values), values, double))


def cut_at_matches(text: Column, pattern: Column | str) -> Column:
    """``text`` cut before and after every match: the parts at odd places are the matches."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.split(F.regexp_replace(text, pattern, F.lit(f"{MARK}$0{MARK}")), MARK, -1)
