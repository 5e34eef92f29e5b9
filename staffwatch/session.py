"""Session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for date parts, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for one job's input on a cluster.

    Scan splits of ``partition_bytes``; an initial shuffle width of one partition per
    ``partition_bytes`` of input, kept between two and sixteen waves of all cores (more
    partitions only add map-output bookkeeping), which adaptive execution then coalesces
    towards the advisory size and splits where a key is skewed. For 100 TB on 1,000
    executors of 8 cores this gives 128,000 partitions before coalescing.
    """
    cores = executor_cores * executors
    width = min(max(2 * cores, input_bytes // partition_bytes), 16 * cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "staffwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, staged tables and report outputs go below it, so they survive the
    loss of any executor; ``DataFrame.checkpoint`` writes there too. Only a local-mode
    session without the setting gets a fresh folder of its own; a cluster session without
    it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="staffwatch-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/staffwatch/{purpose}/{uuid.uuid4().hex}"
