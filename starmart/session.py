"""Session settings and shared working folders.

Every job in this package computes calendar values in UTC and keeps its
intermediate and output datasets under the shared folder the cluster names in
``spark.checkpoint.dir``.  Nothing is written to a machine-local temporary
folder: on a cluster every executor must see the same path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starmart.sinks.storage import made_here

# Settings a job relies on.  Adaptive execution re-plans joins at run time: a
# join side whose measured shuffle output is below the adaptive broadcast
# threshold becomes a broadcast, every other side stays a sort-merge join, and
# skewed partitions (a hot listener or a hit song) are split.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # checkpoints cut lineage (serial keys); remove their files once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_SIZES = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
TASK_BYTES = 16 << 20
BROADCAST_LIMITS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
BYTES_PER_PARTITION = 2 << 20  # of compressed files, whose rows take several times that in a shuffle


def build_session(master: str = "local[*]", app: str = "starmart",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs of this package."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: hours, days and text renderings are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Let larger inputs have more tasks instead of larger ones, for what a task holds in memory.

    Shuffles start with a partition for each ``BYTES_PER_PARTITION`` of input files, and
    adaptive execution merges them up to ``TASK_BYTES``.  Sizes that are already set stay.
    """
    for key in TASK_SIZES:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(TASK_BYTES))
    partitions = -(-input_bytes // BYTES_PER_PARTITION)
    if partitions > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(partitions))


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Inside, joins shuffle both sides and broadcast neither.

    For joins that are made again for every batch of a stream: each broadcast passes
    through the driver, whose load would grow with the number of batches.
    """
    before = {key: spark.conf.get(key, None) for key in BROADCAST_LIMITS}
    for key in BROADCAST_LIMITS:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set, rather than falling back to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and outputs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder, unique to this run."""
    return made_here(f"{shared_dir(spark)}/starmart-{purpose}-{uuid.uuid4().hex[:12]}")
