"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import scratch_path


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of ``edges`` with the smallest vertex id it is connected to.

    Returns ``(node, component)``, one row per vertex that has an edge to another vertex;
    self-loops, repeated edges and edges with a null end add nothing. Vertices without
    edges are the caller's: their component is themselves.

    Each round first links every vertex's larger neighbours to its smallest neighbour and
    then every vertex and its smaller neighbours to the smallest of them, until the edges
    are stars around the component's smallest id. The number of rounds grows with the
    logarithm of the longest path, whatever the order of the ids, and no round limit
    decides the result. A round is joins and sums over edges, never a list of neighbours,
    so a vertex with very many edges costs one row per edge. Rounds are written to the
    checkpoint folder, so a lost executor costs at most one round.
    """
    spark = edges.sparkSession
    a, b = F.col(src), F.col(dst)
    current, state = _write_round(spark, edges.where(a != b).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while state[0]:
        after, new_state = _write_round(spark, _small_star(_large_star(current)))
        current = after
        if new_state == state:
            break
        state = new_state
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return leaves.unionByName(roots)


def _write_round(spark: SparkSession, edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Store one round's edges; return them with their number and an order-free checksum."""
    path = scratch_path(spark, "components")
    edges.write.parquet(path)
    stored = spark.read.schema(edges.schema).parquet(path)
    count, checksum = stored.agg(
        F.count(F.lit(1)),
        F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.lit(0))).first()
    return stored, (count, int(checksum))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest id among it and its neighbours.

    ``edges`` has ``u > v``; so has the result.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return larger.join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of these neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(moved).distinct()
