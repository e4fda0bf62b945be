"""Numeric column expressions: rounding for storage and vector distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero on the shortest decimal form.

    Spark's ``round`` on a double works on its shortest decimal representation, so 2.675
    gives 2.68 (Python's ``round`` would give 2.67).
    """
    return F.round(x, places)


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long ``array<double>`` columns."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def euclidean_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two equally long ``array<double>`` columns."""
    return F.sqrt(squared_distance(a, b))


def nearest_center(vec: Column, centers: list[list[float]]) -> Column:
    """Index of the nearest of literal ``centers`` (ties to the lower index) as an int.

    ``centers`` is model-sized (a handful of centres), so it is inlined as a literal and the
    assignment stays a JVM expression without a join.
    """
    lit_centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    dists = F.transform(lit_centers, lambda c: squared_distance(vec, c))
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int")


def min_squared_distance(vec: Column, centers: list[list[float]]) -> Column:
    """Squared distance from ``vec`` to the nearest of literal ``centers``."""
    lit_centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    return F.array_min(F.transform(lit_centers, lambda c: squared_distance(vec, c)))
