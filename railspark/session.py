"""Spark session settings used by the command line, tests and benchmarks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time, skew-join splits hot keys (one customer or
# route may hold a large share of the rows), timestamps are zone-free and
# the web UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (one entry per customer or line) lives in RocksDB on
    # local disk with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "railspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` applied.

    On a cluster, leave ``master`` to ``spark-submit`` and set
    ``spark.sql.shuffle.partitions`` there to suit the data (roughly input
    bytes / 128 MB); it is only overridden when ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is None and not _master_configured():
        master = "local[*]"
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _master_configured() -> bool:
    """True when ``spark-submit`` (or the environment) already names a master."""
    return bool(os.environ.get("PYSPARK_GATEWAY_PORT") or os.environ.get("MASTER")
                or os.environ.get("PYSPARK_SUBMIT_ARGS") or os.environ.get("SPARK_MASTER"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Jobs that cut lineage or keep
    streaming progress write below it, so it must be on storage every
    executor sees.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors "
                           "share (any local folder for a single machine), for example with "
                           "--conf spark.checkpoint.dir=/shared/railspark")
    return path


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return :func:`shared_dir` and make it the session's checkpoint folder."""
    path = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(base: str, name: str) -> str:
    """A new, unused folder path below ``base`` for one run of a job.

    Only the name is chosen here; Spark writers create the folder.
    """
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
