"""Session helpers: shared checkpoint folder, scratch paths and table streams."""

from __future__ import annotations

from clicklens.session import ensure_checkpoint_dir, read_table, read_table_stream, scratch_path
from tests.conftest import data_root


def test_checkpoint_folder_comes_from_the_session_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    folder = ensure_checkpoint_dir(spark)
    assert folder.replace("file:", "").startswith(configured)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/") + "/clicklens/x-")


def test_tables_read_as_batch_and_stream(spark):
    root = data_root("sf0.001")
    batch = read_table(spark, root, "edge_lines")
    stream = read_table_stream(spark, root, "edge_lines")
    assert not batch.isStreaming and stream.isStreaming
    assert stream.schema == batch.schema
