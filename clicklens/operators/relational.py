"""Relational building blocks: value filters, time ranges, de-duplication, row numbers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.dates import utc_midnight_epoch
from clicklens.session import ensure_checkpoint_dir


def filter_values(df: DataFrame, allow: Mapping[str, Sequence[str]] | None) -> DataFrame:
    """Keep rows whose listed columns each hold one of their allowed values.

    Exact, case-sensitive comparison, ANDed over columns. ``None`` or ``{}`` keeps every
    row; a column with an empty list keeps none. The ``isin`` predicates reach the scan as
    pushed ``In`` filters.
    """
    if not allow:
        return df
    cond: Column | None = None
    for column, values in allow.items():
        values = list(values)
        term = F.col(column).isin(values) if values else F.lit(False)
        cond = term if cond is None else (cond & term)
    return df.where(cond)


def filter_epoch_range(df: DataFrame, epoch_col: str, start: str | None, end: str | None,
                       include_end_day: bool = False) -> DataFrame:
    """Keep rows with ``start <= epoch <= end``, both dates read as UTC midnights.

    The end is an instant, so the rest of the end day is excluded unless
    ``include_end_day`` is set. Bounds are folded to integer literals.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(epoch_col) >= F.lit(utc_midnight_epoch(start)))
    if end is not None:
        hi = utc_midnight_epoch(end)
        cond = cond & ((F.col(epoch_col) < F.lit(hi + 86400)) if include_end_day
                       else (F.col(epoch_col) <= F.lit(hi)))
    return df.where(cond)


def exclude_ids(df: DataFrame, id_col: str, ids: Iterable[int]) -> DataFrame:
    """Drop rows whose id is listed, and rows whose id is null, as SQL ``<>`` would."""
    ids = list(ids)
    cond = F.col(id_col).isNotNull()
    if ids:
        cond = cond & ~F.col(id_col).isin(ids)
    return df.where(cond)


def dedup_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical copies."""
    return df.dropDuplicates(list(key_cols))


def earliest_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
                     keep_cols: Sequence[str] = ()) -> DataFrame:
    """The row with the smallest ``order_cols`` (compared in order) for every key.

    ``min`` over a struct is an algebraic aggregate, so each task pre-aggregates before the
    shuffle and a hot key costs one row per task, not its whole group.
    """
    fields = list(order_cols) + [c for c in keep_cols if c not in order_cols]
    if len(fields) == 1:  # a plain minimum is aggregated by hashing, a struct's by sorting
        return df.groupBy(*key_cols).agg(F.min(fields[0]).alias(fields[0]))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*key_cols).agg(best)
    return out.select(*key_cols, *[F.col(f"_best.{c}").alias(c) for c in fields])


def add_row_number(df: DataFrame, order_cols: Sequence[str | Column],
                   name: str = "row_num") -> DataFrame:
    """Add a gapless zero-based row number in the order of ``order_cols``.

    The table is range-partitioned and sorted once, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, position in the low
    bits) and checkpointed, so counting and numbering see the same partitioning. Per-partition
    counts (one row per partition) become offsets that are broadcast back. No step gathers
    the rows in one task; ties in ``order_cols`` are numbered in an arbitrary fixed order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_rn_id", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_rn_id"), 33)
    counts = tagged.groupBy(part.alias("_rn_part")).agg(F.count(F.lit(1)).alias("_rn_n"))
    before = Window.orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rn_part", F.coalesce(F.sum("_rn_n").over(before), F.lit(0))
                            .alias("_rn_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_rn_part"))
    local = F.col("_rn_id").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(name, (F.col("_rn_offset") + local).cast("bigint")).drop(
        "_rn_id", "_rn_part", "_rn_offset")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                    right_order: Sequence[str], name: str = "row_num") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (inner, by position).

    Each side is numbered in its own key order by :func:`add_row_number`, then the two are
    joined on the number. Callers should prefer a join on real keys when one exists.
    """
    lnum = add_row_number(left, left_order, name)
    rnum = add_row_number(right, right_order, name)
    return lnum.join(rnum, name)


def first_rows(df: DataFrame, order_cols: Sequence[str], n: int,
               position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order, numbered 1..n in ``position``.

    ``orderBy().limit()`` plans as a per-task top-n plus a final merge, so only n rows per
    task cross the shuffle.
    """
    top = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return top.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def count_not_null(df: DataFrame, columns: Sequence[str] | None = None,
                   nan_as_null: bool = False) -> DataFrame:
    """Non-null values per column, as ``(column_name, non_null)`` rows, in one pass.

    With ``nan_as_null`` a NaN in a float or double column also counts as null.
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(columns):
        present = F.col(c).isNotNull()
        if nan_as_null and types[c] in ("float", "double"):
            present = present & ~F.isnan(F.col(c))
        aggs.append(F.count(F.when(present, F.lit(1))).alias(f"_c{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _c{i}" for i, c in enumerate(columns))
    return wide.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, non_null)"))
