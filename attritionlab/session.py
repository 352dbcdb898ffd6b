"""Spark session helpers.

Jobs never create their own session; callers own it. These helpers give a session with the
settings the library is tuned for, and resolve the shared checkpoint folder used to cut lineage
in iterative jobs (model fitting, streaming state).
"""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "attritionlab",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings. Without ``shuffle_partitions``
    the cluster's own setting holds."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage, and an unset value is an error: a
    folder on one machine would not survive the loss of that machine. In local mode (a
    laptop or a test run) a fresh folder is created for this session when it is unset, so
    iterative jobs can still cut their lineage with ``DataFrame.checkpoint``.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on "
                               "HDFS or object storage) before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="attritionlab-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def materialize(df: DataFrame, rows_per_partition: int | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    Used before a table is scanned many times (model fitting, global ranking), so every
    scan sees the same rows and a lost executor does not recompute the whole lineage. With
    ``rows_per_partition`` the table is first spread evenly over
    ceil(rows / rows_per_partition) partitions, so repeated scans run as many tasks as the
    size calls for (one for a small table, thousands for a large one).
    """
    checkpoint_dir(df.sparkSession)
    if not rows_per_partition:
        return df.checkpoint(eager=True)
    # Counting and writing are two jobs with different plans; keeping the rows cached between
    # them computes the lineage once. The cache is only a shortcut: if an executor is lost its
    # blocks are recomputed, and the checkpoint written next is what cuts the lineage.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        return cached.repartition(max(1, -(-rows // rows_per_partition))).checkpoint(eager=True)
    finally:
        cached.unpersist()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for tables a job writes itself."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{name}-{os.urandom(6).hex()}")
    return path
