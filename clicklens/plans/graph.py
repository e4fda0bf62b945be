"""Friend counts over an undirected edge list (``edge_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.graph import edge_line_errors, friend_counts, parse_edges, symmetrize
from clicklens.operators.relational import add_row_number
from clicklens.plans.common import load


def run_friend_count_job(lines: DataFrame, out: str, on_error: str = "raise",
                         quarantine: str | None = None) -> DataFrame:
    """Count friends and write JSON lines ``{"key": vertex, "value": "<count>"}``.

    Lines are ordered by key as a string ('10' before '2'). By default an invalid line
    aborts the job; ``on_error='drop'`` skips invalid lines and, with ``quarantine``, writes
    them there first.
    """
    if on_error == "drop" and quarantine:
        edge_line_errors(lines).write.mode("errorifexists").parquet(quarantine)
    counts = friend_counts(parse_edges(lines, on_error=on_error))
    (counts.select(F.col("vertex").alias("key"), F.col("friends").cast("string").alias("value"))
           .orderBy("key").write.mode("errorifexists").json(out))
    return counts


def vertex_friend_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct neighbours of every vertex on a valid edge line."""
    return friend_counts(parse_edges(load(spark, root, "edge_lines")))


def ordered_friend_counts(spark: SparkSession, root: str) -> DataFrame:
    """Friend counts numbered in the order the report writes them: by vertex as a string."""
    counts = vertex_friend_counts(spark, root)
    return add_row_number(counts, ["vertex"], "position").select("position", "vertex", "friends")


def directed_edges(spark: SparkSession, root: str) -> DataFrame:
    """Both directions of every valid edge line."""
    edges = parse_edges(load(spark, root, "edge_lines"))
    return symmetrize(edges, keep=("line_no",))


def invalid_edge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Edge lines the friend count cannot use, with their token count."""
    return edge_line_errors(load(spark, root, "edge_lines")).select("line_no", "tokens", "line")


def numbered_edge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every edge line with a gapless zero-based number in line order."""
    return add_row_number(load(spark, root, "edge_lines"), ["line_no"]).select(
        "line_no", "line", "row_num")


_TOKENS = "string_split(line, ' ')"
_VALID = f"len({_TOKENS}) = 2 AND {_TOKENS}[1] <> '' AND {_TOKENS}[2] <> ''"

VERTEX_FRIEND_COUNTS_SQL = f"""
WITH e AS (SELECT {_TOKENS}[1] AS a, {_TOKENS}[2] AS b FROM edge_lines WHERE {_VALID}),
d AS (SELECT a AS v, b AS n FROM e UNION SELECT b, a FROM e)
SELECT v AS vertex, count(DISTINCT n) AS friends FROM d GROUP BY v
"""

DIRECTED_EDGES_SQL = f"""
WITH e AS (SELECT line_no, {_TOKENS}[1] AS a, {_TOKENS}[2] AS b FROM edge_lines
           WHERE {_VALID})
SELECT line_no, a AS src, b AS dst FROM e UNION ALL SELECT line_no, b, a FROM e
"""

INVALID_EDGE_LINES_SQL = f"""
SELECT line_no, CAST(len({_TOKENS}) AS INTEGER) AS tokens, line FROM edge_lines
WHERE NOT ({_VALID})
"""

NUMBERED_EDGE_LINES_SQL = """
SELECT line_no, line, row_number() OVER (ORDER BY line_no) - 1 AS row_num FROM edge_lines
"""

ORDERED_FRIEND_COUNTS_SQL = "WITH c AS (" + VERTEX_FRIEND_COUNTS_SQL.strip() + """)
SELECT row_number() OVER (ORDER BY vertex) - 1 AS position, vertex, friends FROM c
"""
