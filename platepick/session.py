"""Spark session and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "platepick",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this library.

    UTC session time, adaptive execution (partition coalescing and skew-join
    splitting) and Arrow transfer for the few pandas steps. On a cluster leave
    ``master`` unset, set ``spark.checkpoint.dir`` to a shared folder, and size
    ``shuffle_partitions`` to the data (about one per 128-256 MB of the largest
    shuffle; adaptive execution coalesces small ones). The distributed ranking
    uses one range bucket per shuffle partition.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoint files of DataFrames no longer referenced are removed.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one
    already set on the context). Only a session that runs in one local process
    may do without: it gets a fresh local folder. On a cluster that would lose
    data, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="platepick-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Where jobs write named tables and files if not told otherwise; the same on every run of a cluster."""
    checkpoint_root(spark)
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_root(spark)).rstrip('/')}/outputs"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a file or folder given as a path or a URI."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlsplit(path).path
    return fs.FileSystem.from_uri(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between the stages of a long pipeline, so later stages plan and
    recompute from the written rows instead of the whole history; a lost
    executor then rereads the checkpoint rather than rerunning the stages.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
