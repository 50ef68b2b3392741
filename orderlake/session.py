"""Session settings the engine expects.

The engine relies on adaptive query execution: joins against per-file or
per-key side tables start as sort-merge joins and are switched to broadcast
at run time only when the measured side is below
``spark.sql.autoBroadcastJoinThreshold``, and skewed partitions (one hot
file or customer) are split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Target sizes for input splits and shuffle partitions: large enough to keep
# per-task overhead small, small enough that a task's sort and aggregation
# buffers fit in executor memory without heavy spilling.
SPLIT_BYTES = 256 * 1024 * 1024
SHUFFLE_PARTITION_BYTES = 200 * 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for one job's input on a cluster of ``total_cores``.

    The initial shuffle partition count covers the input at about 200 MB per
    partition (at least two waves of tasks); adaptive execution then merges
    small partitions and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    }


def build_session(master: str | None = None, app_name: str = "orderlake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the engine's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs that stage data or keep streaming progress write beneath it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")
