"""Session helpers: UTC time zone and the shared work folder for written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app: str = "eventlake", **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoint files go once no DataFrame uses them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


@lru_cache
def _ship(context) -> None:
    package = Path(__file__).parent
    folder = os.path.realpath(tempfile.mkdtemp(prefix="eventlake-"))
    context.addPyFile(shutil.make_archive(f"{folder}/eventlake", "zip", package.parent, package.name))


def share_library(spark: SparkSession) -> None:
    """Send this package to the executors, where it need not be installed, before Python
    functions of it run there."""
    _ship(spark.sparkContext)


def use_utc(spark: SparkSession) -> None:
    """Event days and hours are UTC; render and truncate timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from the session. Only a local-mode session without one gets a fresh
    folder of its own; on a cluster the setting must be present, since a folder on one
    machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="eventlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root, for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None = None) -> Iterator[int]:
    """Use `n` shuffle partitions (default: the session's own setting) while the block
    runs. A streaming query fixes its state partitions from this setting when it first
    starts and keeps them in its checkpoint, so choose a number that fits the data to come."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    n = n or int(previous)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def materialize(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared checkpoint folder.

    The frame is persisted first, so writing the checkpoint reuses the computed blocks
    instead of computing the plan a second time; the cache is dropped afterwards, as the
    result reads from the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
