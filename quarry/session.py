"""Session-level helpers: where durable intermediate output goes.

Jobs that cut lineage or keep state (snapshots, stream checkpoints, clean
tables) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local folder:
if the setting is missing the caller must provide one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for durable output"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's output below the shared folder.

    With ``run_id`` the folder is stable, so a rerun finds its earlier
    progress; without it each call gets a fresh folder.
    """
    return f"{shared_dir(spark)}/quarry/{job}/{run_id or uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for tables that one job needs only while it runs; it goes when the job ends."""
    folder = job_dir(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scale_conf(input_bytes: int, total_cores: int, partition_mb: int = 128) -> dict[str, str]:
    """Settings that size tasks for an input of ``input_bytes`` on ``total_cores``.

    Scan splits of ``partition_mb`` keep each task's input well inside an
    executor core's share of memory; the shuffle starts with enough
    partitions for every core to get several (or one per scan split, when
    that is more), and adaptive execution then coalesces small ones and
    splits skewed join partitions at run time.  Apply with
    ``SparkSession.builder.config(map=scale_conf(...))`` or ``spark.conf.set``.
    """
    splits = max(1, input_bytes // (partition_mb << 20))
    shuffle = max(3 * total_cores, splits)
    return {
        "spark.sql.files.maxPartitionBytes": f"{partition_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }
