"""Identify a set of input files by their paths, sizes and modification times.

Used to name the state folder of a long job so that a rerun on the same
files finds (and resumes) its own state, while changed inputs get a new one.
The listing is aggregated by Spark; only one row reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hex digest of the files under `paths` (content is not read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", "modificationTime")
    )
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("newest"),
        F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 40)).alias("h"),
    ).collect()[0]
    text = "|".join(str(v) for v in (sorted(paths), row["n"], row["bytes"], row["newest"], row["h"]))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
