"""Undirected edge lists: parsing, symmetrising and distinct-neighbour counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import split_plain


def edge_tokens(line_col: str = "line") -> Column:
    """The line split on single spaces, empty parts kept."""
    return split_plain(F.col(line_col), " ")


def is_valid_edge(line_col: str = "line") -> Column:
    """Exactly two non-empty tokens on single spaces."""
    t = edge_tokens(line_col)
    return (F.size(t) == 2) & (F.get(t, 0) != "") & (F.get(t, 1) != "")


def parse_edges(lines: DataFrame, line_col: str = "line", on_error: str = "drop") -> DataFrame:
    """Valid edge lines as ``(src, dst)`` string pairs, other columns kept.

    ``on_error='raise'`` fails the job at the first invalid line instead of skipping it.
    """
    t = edge_tokens(line_col)
    valid = is_valid_edge(line_col)
    if on_error == "raise":
        check = F.when(~valid, F.raise_error(F.concat(F.lit("invalid edge line: "),
                                                      F.col(line_col))))
        lines = lines.withColumn("_check", check).where(F.col("_check").isNull()).drop("_check")
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'raise' or 'drop', not {on_error!r}")
    return lines.where(valid).withColumn("src", F.get(t, 0)).withColumn("dst", F.get(t, 1))


def symmetrize(edges: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both directions of every edge, in one pass over the input (self-loops twice)."""
    pairs = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                    F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    both = edges.select(*keep, F.inline(pairs))
    return both.withColumnRenamed("a", "src").withColumnRenamed("b", "dst")


def friend_counts(edges: DataFrame) -> DataFrame:
    """Distinct neighbours per vertex; repeated and reversed edges count once.

    Spark plans the distinct count as a (vertex, neighbour) de-duplication with map-side
    combining followed by a per-vertex count, so hot vertices do not gather their edge
    lists in one task.
    """
    directed = symmetrize(edges)
    return directed.groupBy(F.col("src").alias("vertex")).agg(
        F.count_distinct("dst").alias("friends"))


def edge_line_errors(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Invalid lines with their number of single-space tokens."""
    return lines.where(~is_valid_edge(line_col)).withColumn(
        "tokens", F.size(edge_tokens(line_col)).cast("int"))
