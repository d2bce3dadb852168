"""Token counts of the documents in flat token files that have no index.

A file is a row of little-endian token ids in which one id ends every document.
Blocks of a file are searched for that id at once, wherever they lie; running
totals over the blocks then join the documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hinterland.llm.shared import stored

BLOCK_TOKENS = 1 << 22


def document_lengths(
    spark: SparkSession, path: str, end_id: int, token_bytes: int = 4, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """The number of tokens of every document in the token files under `path`.

    Returns file, document (from 0, in file order), start (the first token's
    position) and n_tokens without the end id. Tokens after the last end id
    are a document too. An empty file has none. A file that ends within a token
    is an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select(F.col("path").alias("file"), (F.col("length") / token_bytes).alias("tokens"))
    files = files.where("tokens > 0").withColumn(
        "tokens",
        F.when(F.col("tokens") == F.floor("tokens"), F.floor("tokens")).otherwise(
            F.raise_error(F.concat(F.lit("ends within a token: "), "file"))
        ),
    )
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long")))
    blocks = files.select("file", "tokens", first.alias("first"))
    blocks = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "file", "first")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, tokens, first in batch.itertuples(index=False):
                system, name = fs.FileSystem.from_uri(file)
                with system.open_input_file(name) as source:
                    count = min(block_tokens, tokens - first)
                    ids = np.frombuffer(source.read_at(count * token_bytes, first * token_bytes), f"<u{token_bytes}")
                ends = np.flatnonzero(ids == end_id) + first
                yield pd.DataFrame({"file": [file], "tokens": [tokens], "first": [first], "ends": [ends]})

    found = stored(blocks.mapInPandas(search, "file string, tokens long, first long, ends array<long>"))
    # The running totals need two numbers of each block, not its ends.
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("file", "first", F.size("ends").alias("n"), F.array_max("ends").alias("end")).select(
        "file",
        "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
        F.coalesce(F.max("end").over(before) + 1, F.lit(0)).alias("open"),
    )
    # The last block also closes what no end id closes.
    joined = found.join(totals, ["file", "first"]).withColumn("last", F.col("first") + block_tokens >= F.col("tokens"))
    closed = joined.withColumn(
        "ends", F.when(F.col("last"), F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends"))
    )
    # Start and end come out together, so that no row carries its block's whole list.
    documents = F.transform(
        "ends",
        lambda end, i: F.struct(
            F.when(i == 0, F.col("open")).otherwise(F.get("ends", i - 1) + 1).alias("start"), end.alias("end")
        ),
    )
    each = closed.select("file", "number", "tokens", F.posexplode(documents).alias("i", "found"))
    return each.where("found.start < tokens").select(
        "file",
        (F.col("number") + F.col("i")).alias("document"),
        F.col("found.start").alias("start"),
        (F.col("found.end") - F.col("found.start")).alias("n_tokens"),
    )
