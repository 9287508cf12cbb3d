"""Session helpers: the shared work folder and a configured session for command-line runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints, stream state and written tables.

    It is read from ``spark.checkpoint.dir``. On a cluster that setting must name
    shared storage. Only a local-mode session without the setting gets a fresh
    folder of its own, which is then recorded in the session.
    """
    sc = spark.sparkContext
    found = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at storage that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="carelake-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def build_session(app_name: str = "carelake", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE with skew handling, RocksDB stream state.

    ``shuffle_partitions`` is the upper bound AQE coalesces down from; for very
    large inputs use about (largest shuffle in bytes) / 128 MiB, for example
    20000 for a few TB of shuffled data.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.caseSensitive", "false")
        # Streaming aggregation state (per-patient and per-claim summaries) kept off-heap in RocksDB.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
