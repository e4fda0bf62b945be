"""Relational tables read into the cluster in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_orders_jdbc(spark: SparkSession, url: str, table: str, key: str = "command_id",
                     lower: int | None = None, upper: int | None = None,
                     partitions: int = 64, since: str | None = None,
                     date_col: str = "com_deliverdate",
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read an order table over JDBC in ``partitions`` ranges of ``key``.

    ``lower``/``upper`` bound the key ranges (the table's min and max key are queried when
    omitted; rows outside still arrive, in the edge partitions). ``since`` adds a
    delivery-date lower bound that Spark pushes into every range query as a WHERE clause.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
                  .options(**props).load().first())
        lower = int(bounds["lo"] if bounds["lo"] is not None else 0)
        upper = int(bounds["hi"] if bounds["hi"] is not None else 0)
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", key).option("lowerBound", str(lower))
          .option("upperBound", str(max(upper, lower + 1)))
          .option("numPartitions", str(partitions)).options(**props).load())
    if since is not None:
        from pyspark.sql import functions as F

        df = df.where(F.col(date_col) >= F.to_timestamp(F.lit(since)))
    return df
