"""Clustering of categorical codes: k-means (MLlib), its elbow sweep, and dense vectors.

Categorical data repeats heavily, so every clustering first collapses equal vectors into
one weighted point. The weighted table is bounded by the number of distinct vectors, not by
the number of rows; k-means fits on it with MLlib's ``weightCol``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numeric import min_squared_distance
from clicklens.operators.relational import add_row_number

#: Fixed partition count of the weighted-vector table handed to k-means; a fixed hash
#: layout plus a sort makes the fit independent of the input's partitioning.
FIT_PARTITIONS = 8


def weighted_vectors(df: DataFrame, cols: Sequence[str], weight_col: str = "weight") -> DataFrame:
    """Distinct values of ``cols`` with their row count, laid out deterministically."""
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias(weight_col))
    return grouped.repartition(FIT_PARTITIONS, *cols).sortWithinPartitions(*cols)


def fit_weighted_kmeans(weighted: DataFrame, cols: Sequence[str], k: int, seed: int,
                        weight_col: str = "weight", features_col: str = "features",
                        max_iter: int = 20) -> KMeansModel:
    """Fit MLlib k-means on weighted distinct vectors."""
    vectors = VectorAssembler(inputCols=list(cols), outputCol=features_col).transform(weighted)
    km = KMeans(k=k, seed=seed, featuresCol=features_col, weightCol=weight_col,
                maxIter=max_iter)
    return km.fit(vectors)


def kmeans_costs(weighted: DataFrame, vec: F.Column, centers_by_k: dict[int, list[list[float]]],
                 weight_col: str = "weight") -> dict[int, float]:
    """Total squared distance to the nearest centre, for several centre sets in one pass."""
    aggs = [F.sum(F.col(weight_col) * min_squared_distance(vec, centers)).alias(f"k{k}")
            for k, centers in centers_by_k.items()]
    row = weighted.agg(*aggs).first()
    return {k: float(row[f"k{k}"] or 0.0) for k in centers_by_k}


def number_in_order(df: DataFrame, cols: Sequence[str], name: str, start: int = 1) -> DataFrame:
    """Number the rows of a table of distinct keys in ascending order of ``cols``."""
    numbered = add_row_number(df, list(cols), "_n")
    return numbered.withColumn(name, (F.col("_n") + F.lit(start)).cast("int")).drop("_n")


def dense_vector_clusters(df: DataFrame, cols: Sequence[str], min_samples: int,
                          cluster_col: str = "cluster") -> DataFrame:
    """DBSCAN for points on an integer grid with ``eps < 1``.

    Distinct integer vectors are at least 1 apart, so with a radius below 1 a point's only
    neighbours are its own copies: a cluster is exactly a vector held by at least
    ``min_samples`` rows, and every other row is noise (0). Clusters are numbered from 1 in
    ascending lexicographic order of their vectors. Returns ``cols`` and ``cluster_col`` per
    distinct dense vector.
    """
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    dense = counts.where(F.col("_n") >= min_samples).select(*cols)
    return number_in_order(dense, cols, cluster_col)


def label_rows(df: DataFrame, clusters: DataFrame, cols: Sequence[str],
               cluster_col: str = "cluster") -> DataFrame:
    """Attach cluster numbers to rows by their vector; rows of no cluster are noise (0)."""
    joined = df.join(clusters, list(cols), "left")
    return joined.withColumn(cluster_col, F.coalesce(F.col(cluster_col), F.lit(0)).cast("int"))
