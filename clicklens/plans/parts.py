"""Shipped-quantity reports over line items and parts (``lineitem``, ``part``).

Line items are aggregated per part key before the join, so the join sees one row per part
instead of one per line item, and a hot part is pre-aggregated inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.dates import midnight_of, months_before
from clicklens.operators.reports import hierarchy_rollup
from clicklens.plans.common import load


def _per_part(lineitem: DataFrame) -> DataFrame:
    return lineitem.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("articles"),
                                             F.sum("l_quantity").alias("quantity"))


def _with_parts(per_part: DataFrame, part: DataFrame) -> DataFrame:
    return per_part.join(part.select("p_partkey", "p_type", "p_brand", "p_name"),
                         F.col("l_partkey") == F.col("p_partkey"))


def part_quantity_tree(spark: SparkSession, root: str) -> DataFrame:
    """Quantity shipped at every node of the part type > brand > name tree."""
    per_part = _per_part(load(spark, root, "lineitem").select("l_partkey", "l_quantity"))
    joined = _with_parts(per_part, load(spark, root, "part"))
    return hierarchy_rollup(joined, ["p_type", "p_brand", "p_name"], "quantity")


def item_totals(lineitem: DataFrame, part: DataFrame, as_of: str, months: int) -> DataFrame:
    """Line items and quantity per brand and part name shipped in the months before ``as_of``."""
    dtype = lineitem.schema["l_shipdate"].dataType
    lo, hi = midnight_of(months_before(as_of, months), dtype), midnight_of(as_of, dtype)
    kept = lineitem.where((F.col("l_shipdate") >= lo) & (F.col("l_shipdate") < hi))
    joined = _with_parts(_per_part(kept.select("l_partkey", "l_quantity")), part)
    return joined.groupBy("p_brand", "p_name").agg(
        F.sum("articles").cast("bigint").alias("articles"),
        F.sum("quantity").cast("double").alias("total"))


def brand_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Line items and quantity per brand and part name, February to July 2001."""
    return item_totals(load(spark, root, "lineitem"), load(spark, root, "part"),
                       "2001-08-01", 6)


PART_QUANTITY_TREE_SQL = """
SELECT CAST(3 - (GROUPING(p_type) + GROUPING(p_brand) + GROUPING(p_name)) AS INTEGER) AS level,
       p_type, p_brand, p_name, CAST(sum(l_quantity) AS DOUBLE) AS quantity
FROM lineitem JOIN part ON l_partkey = p_partkey
GROUP BY ROLLUP (p_type, p_brand, p_name)
"""

BRAND_ITEM_TOTALS_SQL = """
SELECT p_brand, p_name, count(*) AS articles, CAST(sum(l_quantity) AS DOUBLE) AS total
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE l_shipdate >= TIMESTAMP '2001-02-01' AND l_shipdate < TIMESTAMP '2001-08-01'
GROUP BY ALL
"""
