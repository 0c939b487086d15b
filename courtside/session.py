"""Session conventions shared by every job.

Jobs run with the session time zone set to UTC so that instants parsed
from text with an offset land on the same calendar day on every cluster.
Working tables go under the checkpoint folder the cluster names in
``spark.checkpoint.dir``; processed outputs and published tables go under
the SQL warehouse folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Run the session in UTC; time-zone aware expressions capture it at analysis."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    Read from ``spark.checkpoint.dir``; a session that has none set gets one
    under the warehouse folder.  On a cluster that folder must be shared
    storage: a path on the driver's own disk is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def processed_root(spark: SparkSession) -> str:
    """Where the season jobs write their processed Parquet outputs."""
    return warehouse_root(spark) + "/processed"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's working table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


TASK_INPUT_BYTES = 16 << 20
LARGEST_PARTS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def setting_bytes(text: str) -> int:
    """A size as Spark settings state it: 4096, 64m or 128MB."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def size_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Let scans and shuffles deal out at least one part for every TASK_INPUT_BYTES of Parquet.

    Sorted or grouped rows take over ten times the room of their file, so what
    a task holds should stay the same size as the tables grow.  Settings that are finer
    already stay.
    """
    parts = -(-input_bytes // TASK_INPUT_BYTES)
    if parts > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    for key in LARGEST_PARTS:
        if setting_bytes(spark.conf.get(key)) > TASK_INPUT_BYTES:
            spark.conf.set(key, str(TASK_INPUT_BYTES))


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Write partitioned tables with a file open for each partition value of a task.

    Otherwise each task sorts all its rows by partition first, in memory or
    through the disk.  Tasks with more than ``open_files`` values still sort the rest.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


ADAPTIVE = "spark.sql.adaptive.enabled"


@contextmanager
def planned_partitions(spark: SparkSession) -> Iterator[None]:
    """Run jobs as planned, not adapted on the way.

    A checkpoint made meanwhile still tells how its rows are dealt out and
    sorted, so later joins and groupings on the same keys need not shuffle them.
    """
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "false")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, executor_cores: int = 1000 * 4) -> dict[str, str]:
    """Spark settings sized for reading ``input_bytes`` of raw Parquet.

    Shuffle partitions start at about one per 256 MB of input (at least two
    waves of the cluster's cores); adaptive execution then coalesces small
    ones, splits skewed join partitions and converts joins to broadcasts only
    when the runtime size is under the threshold.  File splits of 256 MB keep
    scan tasks large enough to amortise their start-up on object stores.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # checkpoints cut lineage in merges and sequence operators; let the
        # context cleaner delete them once unreferenced (read at start-up)
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


STARTUP_ONLY = ("spark.cleaner.",)


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set the runtime SQL settings on a running session.

    Context settings (the checkpoint cleaner) only take effect when passed to
    the session builder, so they are skipped here.
    """
    for key, value in settings.items():
        if not key.startswith(STARTUP_ONLY):
            spark.conf.set(key, value)
