"""Spark session settings and shared folders for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution for join
# strategy, partition coalescing and skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (e.g. Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    sc = _context(spark)
    return sc.getConf().get(key, None) if sc is not None else None


def default_parallelism(spark: SparkSession) -> int | None:
    sc = _context(spark)
    return sc.defaultParallelism if sc is not None else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own; a cluster session must name one.
    """
    sc = _context(spark)
    root = _conf(spark, "spark.checkpoint.dir") or (sc.getCheckpointDir() if sc is not None else None)
    if root:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local") or sc is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def share_library(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where it lies; clusters install it on their workers."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def scale_conf(input_bytes: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Shuffle and scan settings for jobs reading about ``input_bytes``.

    Enough shuffle partitions that each holds about ``partition_bytes`` (AQE
    coalesces the ones that end up small), scan splits of the same size, and
    partitions four times that size treated as skewed and split.
    """
    partitions = max(200, -(-int(input_bytes) // int(partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
