"""Values that no feed should hold have a defined outcome. All values are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.functions.dates import bucket_label, date_text_to_epoch, epoch_to_ts, parse_epoch


def test_odd_times_are_null_and_do_not_stop_a_job(spark):
    values = ["123", " 123 ", "123\r", "1467324000000000", "n/a", "", None, "-5"]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(
        "t", parse_epoch("t").alias("e")).withColumn(
        "label", bucket_label(epoch_to_ts(F.col("e")), "day")).collect()
    assert [r.e for r in rows] == [123, 123, None, None, None, None, None, -5]
    assert rows[3].label is None


def test_a_log_file_without_a_date_has_no_epoch(spark):
    rows = spark.createDataFrame([("2017-01-02",), ("srv",), ("2017-13-01",)], "d string").select(
        date_text_to_epoch(F.col("d")).alias("e")).collect()
    assert [r.e for r in rows] == [1483315200, None, None]
