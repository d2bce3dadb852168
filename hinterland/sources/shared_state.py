"""The folder for state that outlives a task: one that every executor shares."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder for durable job state: the session's checkpoint folder.

    A cluster must name one (spark.checkpoint.dir) that every executor
    shares. Only a local-mode session without one gets a private temporary
    folder, since there the driver's disk is the executors' disk.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "no checkpoint folder is set; configure spark.checkpoint.dir "
            "with a folder all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hinterland-state-"))
    return sc.getCheckpointDir()


def durable_root(spark: SparkSession) -> str:
    """The shared folder for state that later sessions continue.

    Spark gives every session a new folder of its own inside the one that is
    configured; this is the configured one.
    """
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_root(spark))
    return own.getParent().toString()


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to `path` to the end.

    A stopped write can leave a folder that reads as an empty or partial table.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
