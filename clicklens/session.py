"""Session settings, table loading and shared storage for intermediate results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: SQL settings every job relies on: one time zone (UTC) for labels and bounds, and
#: adaptive execution so that joins against small sides become broadcasts only after
#: their runtime size has been measured, and skewed shuffle partitions are split.
JOB_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Largest Arrow batch, in bytes, passed to Python functions on the executors.
ARROW_BATCH_BYTES = 256 * 1024 * 1024


def build_session(app_name: str = "clicklens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` should be sized so that one shuffle partition stays well
    inside executor memory at the target data volume; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SQL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    # Streaming state (seen visitor ids, earliest hit per session and event) is kept for all
    # time; RocksDB keeps it off the JVM heap. Set at start: a checkpoint keeps its provider.
    builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                             "org.apache.spark.sql.execution.streaming.state."
                             "RocksDBStateStoreProvider")
    builder = builder.config("spark.sql.execution.arrow.pyspark.enabled", "true")
    # Bound Arrow batches handed to Python by bytes too, so a batch of zip archives (binary
    # cells) stays small however many archives fit the record limit.
    builder = builder.config("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def use_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings of :data:`JOB_SQL_CONF` to an existing session."""
    for key, value in JOB_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring it from ``spark.checkpoint.dir``.

    Where ``spark.checkpoint.dir`` is unset, checkpoints go beside the session's tables,
    under ``spark.sql.warehouse.dir``, which every executor can reach as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for intermediate output."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/clicklens/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int = 256) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` as a file stream.

    The table may be one file ``<name>.parquet`` or a folder of that name with any number of
    part files. Files are picked up as they land, at most ``max_files_per_trigger`` in a
    batch, and each is processed once per checkpoint.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger",
                                                    str(max_files_per_trigger))
    path = os.path.join(root, f"{name}.parquet")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
