"""Steps that several text operators share."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.sources.shared_state import state_root

BROADCAST_ROWS = 100_000


def saved(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the session's shared checkpoint folder."""
    state_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `saved`, but as a compressed table: smaller on disk, slower to write."""
    path = f"{state_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df`, computed once and marked for broadcast if it has at most `max_rows` rows."""
    df = saved(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def ship_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write `content` to the shared folder and have every executor fetch a local copy.

    Returns the name by which tasks find their copy with SparkFiles.get.
    """
    sc = spark.sparkContext
    name = f"{hashlib.sha256(content).hexdigest()[:16]}-{name}"
    # One path for each content: Spark refuses a second file of the same name.
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{state_root(spark)}/shipped/{name}")
    files = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not files.exists(target):
        part = sc._jvm.org.apache.hadoop.fs.Path(f"{state_root(spark)}/shipped/{uuid.uuid4().hex}.part")
        out = files.create(part)
        try:
            out.write(bytearray(content))
        finally:
            out.close()
        files.rename(part, target)
    sc.addFile(target.toString())
    return name
