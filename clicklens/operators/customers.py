"""Customer measures and segments from delivered orders.

Per customer and calendar month: ``freq`` orders, ``weight`` the month's spend and
``amount = weight / freq`` (a null bill still counts in the divisor, so this is not the mean
bill). A customer's profile is the plain mean of each measure over its active months.
Segments come from k-means on (mean frequency, mean spend), unscaled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.dates import month_key, trailing_months_cutoff
from clicklens.functions.numeric import nearest_center
from clicklens.operators.relational import add_row_number, exclude_ids


def distinct_orders(orders: DataFrame, key: str = "command_id") -> DataFrame:
    """Orders with repeated deliveries of one order id counted once."""
    return orders.dropDuplicates([key])


def filter_trailing_months(orders: DataFrame, as_of: str, months: int,
                           date_col: str = "com_deliverdate") -> DataFrame:
    """Orders on or after midnight of ``as_of`` minus ``months`` calendar months.

    There is no upper bound (later and future dates stay); null dates drop out.
    """
    dtype = orders.schema[date_col].dataType
    return orders.where(F.col(date_col) >= trailing_months_cutoff(as_of, months, dtype))


def customer_monthly(orders: DataFrame, as_of: str, months: int, exclude: Iterable[int],
                     cust_col: str = "cust_id", date_col: str = "com_deliverdate",
                     bill_col: str = "billing_command") -> DataFrame:
    """``cust_id, tmonth, freq, amount, weight`` per customer and month with orders."""
    # Repeated orders are identical, so filters come first and reach the scan.
    kept = filter_trailing_months(orders, as_of, months, date_col)
    kept = distinct_orders(exclude_ids(kept, cust_col, exclude))
    return monthly_measures(kept.withColumn("cust_id", F.col(cust_col)), ["cust_id"], date_col,
                            bill_col)


def monthly_measures(orders: DataFrame, by: Sequence[str], date_col: str = "com_deliverdate",
                     bill_col: str = "billing_command") -> DataFrame:
    """``tmonth, freq, amount, weight`` per month with orders and value of the columns ``by``."""
    monthly = orders.groupBy(*by, month_key(F.col(date_col)).alias("tmonth")).agg(
        F.count(F.lit(1)).alias("freq"), F.sum(bill_col).alias("weight"))
    amount = (F.col("weight") / F.col("freq")).cast("double")
    return monthly.select(*by, "tmonth", "freq", amount.alias("amount"), "weight")


def customer_profile(monthly: DataFrame, by: Sequence[str] = ("cust_id",)) -> DataFrame:
    """Per customer: active months and the plain means of freq, amount and weight.

    Means are taken in decimal arithmetic from the exact monthly spend and only then turned
    into doubles, so they do not depend on the order in which partial sums are combined.
    """
    exact_amount = F.col("weight") / F.col("freq")
    return monthly.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("freq").cast("double").alias("frequency"),
        F.avg(exact_amount).cast("double").alias("amount"),
        F.avg(F.col("weight").cast("decimal(32,12)")).cast("double").alias("weight"))


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Min, max, mean and population deviation of each column (one small aggregate)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.avg(c).alias(f"{c}__avg"), F.stddev_pop(c).alias(f"{c}__std")]
    row = df.agg(*aggs).first().asDict()
    return {c: {s: row[f"{c}__{s}"] for s in ("min", "max", "avg", "std")} for c in cols}


def minmax_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled",
                 stats: dict | None = None) -> DataFrame:
    """Scale each column to [0, 1]; a constant column gives 0 and null stays null.

    ``stats`` takes the columns' :func:`column_stats` where they are known already.
    """
    stats = stats or column_stats(df, cols)
    out = df
    for c in cols:
        lo, hi = stats[c]["min"], stats[c]["max"]
        span = (hi - lo) if lo is not None and hi is not None else None
        scaled = (F.lit(0.0) * F.col(c) if not span
                  else (F.col(c) - F.lit(lo)) / F.lit(span))
        out = out.withColumn(c + suffix, scaled.cast("double"))
    return out


def standard_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Zero mean and unit population variance per column; constant columns give 0."""
    stats = column_stats(df, cols)
    out = df
    for c in cols:
        mu, sd = stats[c]["avg"], stats[c]["std"]
        z = (F.lit(0.0) * F.col(c) if not sd else (F.col(c) - F.lit(mu)) / F.lit(sd))
        out = out.withColumn(c + suffix, z.cast("double"))
    return out


def initial_centers(points: DataFrame, cols: Sequence[str], order: Sequence[str],
                    k: int) -> list[list[float]]:
    """Distinct points sorted by ``order``; centre i is the one at ``floor(i*(n-1)/(k-1))``."""
    distinct = points.select(*cols).distinct()
    numbered = add_row_number(distinct, list(order)).persist()
    n = numbered.count()
    if n < k:
        numbered.unpersist()
        raise ValueError(f"fixed-start k-means needs at least {k} distinct points, got {n}")
    positions = [math.floor(i * (n - 1) / (k - 1)) for i in range(k)]
    rows = {r["row_num"]: [float(r[c]) for c in cols]
            for r in numbered.where(F.col("row_num").isin(positions)).collect()}
    numbered.unpersist()
    return [rows[p] for p in positions]


def lloyd_kmeans(points: DataFrame, cols: Sequence[str], centers: list[list[float]],
                 rounds: int = 20, cluster_col: str = "cluster_group") -> tuple[DataFrame,
                                                                                 list[list[float]]]:
    """Lloyd iterations from given centres; returns the assignment and the final centres.

    Each round assigns every point to its nearest centre (ties to the lower index) and moves
    each centre to its members' mean; an empty centre stays put. Only the k centres reach
    the driver per iteration. The loop stops early once the centres no longer move, which
    leaves the result unchanged because every later round would repeat the same step.
    """
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    pts = points.withColumn("_vec", vec).persist()
    for _ in range(rounds):
        assigned = pts.withColumn(cluster_col, nearest_center(F.col("_vec"), centers))
        means = assigned.groupBy(cluster_col).agg(*[F.avg(c).alias(c) for c in cols]).collect()
        moved = [list(c) for c in centers]
        for row in means:
            moved[row[cluster_col]] = [float(row[c]) for c in cols]
        if moved == centers:
            break
        centers = moved
    result = pts.withColumn(cluster_col, nearest_center(F.col("_vec"), centers)).drop("_vec")
    return result, centers


def center_columns(cluster_col: str, centers: list[list[float]], names: Sequence[str]):
    """Columns holding the coordinates of each row's centre, looked up by cluster number."""
    cols = []
    for j, name in enumerate(names):
        arr = F.array(*[F.lit(float(c[j])) for c in centers])
        cols.append(F.get(arr, F.col(cluster_col)).alias(name))
    return cols


def stored_cluster_ids(clusters: DataFrame, stamp=None, algorithm_id: int = 1) -> DataFrame:
    """``cluster_group -> cluster_id`` of one stored run (default: the latest stamp).

    Several rows of one group take the smallest id.
    """
    if stamp is None:
        stamp_col = clusters.agg(F.max("time_stamp").alias("_t"))
        run = clusters.join(stamp_col, F.col("time_stamp") == F.col("_t"))
    else:
        run = clusters.where(F.col("time_stamp") == F.lit(stamp).cast("timestamp"))
    run = run.where(F.col("algorithm_id") == algorithm_id)
    return run.groupBy("cluster_group").agg(F.min("id").alias("cluster_id"))
