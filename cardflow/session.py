"""Session settings the library relies on, and the shared work folder.

``tune`` applies the runtime SQL settings that matter at scale (adaptive
execution, skew-join splitting, UTC session zone). ``shared_dir`` returns
the cluster-wide folder named by ``spark.checkpoint.dir``: every job that
must persist intermediate tables, checkpoints or stream state writes below
it, never to a machine-local temporary folder.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (seen feed lines, running totals) kept in RocksDB on local
    # disk with checkpointed snapshots, rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Input that one shuffle partition should start with.
TARGET_BYTES = 256 * 1024 * 1024


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def size_for_input(spark: SparkSession, input_bytes: int, target_bytes: int = TARGET_BYTES) -> int:
    """Size shuffles for a job reading ``input_bytes``.

    Sets the initial shuffle partition count so each partition starts near
    ``target_bytes`` (adaptive execution then merges small ones and splits
    skewed ones), and the advisory size adaptive execution aims for.
    Returns the partition count.
    """
    partitions = max(200, math.ceil(input_bytes / target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", str(4 * target_bytes))
    return partitions


# Stored bytes of a table of narrow rows that one task should take: compressed, a row has
# about 15 bytes, but 100 to 200 in the hash table or sort buffer of a task that groups it.
TASK_BYTES = 32 * 1024 * 1024
# Beyond this many tasks, a task takes more rather than the job more tasks, up to TARGET_BYTES.
MANY_TASKS = 20_000


def prepare(spark: SparkSession, largest_table: str, task_bytes: int = TASK_BYTES) -> None:
    """Make a session ready for a job over ``largest_table``, a file or folder.

    Applies :func:`tune`, keeps what a task scans or takes from a shuffle
    within about ``task_bytes``, so that a task's memory does not grow with
    the table, and applies :func:`size_for_input` if the table needs more
    shuffle partitions than the session has.
    """
    tune(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(largest_table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = files.getContentSummary(path).getLength() if files.exists(path) else 0
    target = min(TARGET_BYTES, max(task_bytes, size // MANY_TASKS))
    if size > int(spark.conf.get("spark.sql.shuffle.partitions")) * target:
        size_for_input(spark, size, target)
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if as_bytes(spark.conf.get(key)) > target:
            spark.conf.set(key, str(target))


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    Raises if the session names no checkpoint folder: a cluster job must
    not fall back to local disk.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder")
    leaf = "/".join([p.strip("/") for p in parts] + [uuid.uuid4().hex])
    return root.rstrip("/") + "/" + leaf
