"""Report tables: hierarchy roll-ups, item totals and cluster profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hierarchy_rollup(df: DataFrame, levels: Sequence[str], measure: str,
                     out: str = "quantity") -> DataFrame:
    """One row per node of the tree ``levels[0] > levels[1] > ...``: the root, every prefix.

    ``level`` is the depth (0 for the root); columns below the level are null, and a null
    value in the data stays a separate node because the grouping id tells them apart.
    """
    n = len(levels)
    gid = F.grouping_id(*levels)
    rolled = df.rollup(*levels).agg(F.sum(measure).cast("double").alias(out),
                                    gid.alias("_gid"))
    depth = F.lit(n) - F.bit_count(F.col("_gid"))
    return rolled.select(depth.cast("int").alias("level"), *levels, out)


def signature_shares(rows: DataFrame, cluster_col: str, features: Sequence[str],
                     count_col: str = "clicks") -> DataFrame:
    """Rows per cluster and feature combination with their percent of the cluster.

    The window partitions by cluster over the aggregated combinations, never over raw rows.
    """
    counts = rows.groupBy(cluster_col, *features).agg(F.count(F.lit(1)).alias(count_col))
    total = F.sum(count_col).over(Window.partitionBy(cluster_col))
    return counts.withColumn("percent", F.col(count_col) * F.lit(100.0) / total)


def pivot_totals(pivoted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with the sum of every column other than ``keys``."""
    return pivoted.agg(*[F.sum(c).alias(c) for c in pivoted.columns if c not in keys])
