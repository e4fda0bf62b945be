"""Builders for small tables written by the tests themselves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def lines_table(spark: SparkSession, files: dict[str, list[str]], file_col: str = "feed_file",
                line_col: str = "line") -> DataFrame:
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, f"{file_col} string, line_no bigint, {line_col} string")


def write_tables(root: str, **tables: DataFrame) -> str:
    """Write each DataFrame as ``<root>/<name>.parquet`` (a folder, as Spark writes it)."""
    os.makedirs(root, exist_ok=True)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root
