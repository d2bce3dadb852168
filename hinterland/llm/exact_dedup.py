"""Exact duplicate texts, found by progressive refinement.

Rows are grouped by text length, then by a hash of the text's first bytes, and
only texts that still share both with another row get a full SHA-256. Between
the steps, the surviving groups travel as a filter of fixed size (slot numbers
of a hash), so texts are never shuffled and nothing that is broadcast grows
with the data: a fuller filter only lets more texts reach the full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 128
FILTER_SLOTS = 1 << 19


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """Group identical texts and name the row of each group that stays.

    Returns one row per input row: doc_id, keep_id (the largest id of the
    group), group_size, kept. `carry` adds columns computed from `docs`.

    NULL text counts as empty, and empty texts equal each other. Rows that
    repeat an id with the same text share its decision, so all of them stay or
    go. A NULL id is smaller than any other. No other input column is read, so
    further columns may have any name. An empty table gives an empty result.
    """
    extra = carry or {}
    grouped = _grouped(docs, id_col, text_col, extra)
    return grouped.select("doc_id", "keep_id", "group_size", "kept", *extra)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text a row with a larger id repeats.

    Every row is judged by its id and its own text, so rows that share an id, or
    have none, do not share the fate of each other's texts. Rows with a NULL id
    are kept when no other row has their text.
    """
    # Every text that is repeated has its full hash as its key.
    dropped = (
        _grouped(docs, id_col, text_col, {})
        .where(~F.col("kept"))
        .select(F.col("doc_id").alias("__gone"), F.col("k").alias("__gone_text"))
    )
    same_row = F.col(id_col).eqNullSafe(F.col("__gone")) & (F.sha2(_body(text_col), 256) == F.col("__gone_text"))
    return docs.join(dropped.distinct(), same_row, "left_anti")


def _body(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def _grouped(docs: DataFrame, id_col: str, text_col: str, extra: dict[str, Column]) -> DataFrame:
    """The rows of `exact_duplicates` with k, the key of their text."""
    body = _body(text_col)
    length = F.octet_length(body)
    prefix = F.xxhash64(length, F.substring(body, 1, PREFIX_CHARS))

    same_length = _slots_of_repeats(docs.select(F.xxhash64(length).alias("k")))
    long_enough = _flag(docs, same_length, F.xxhash64(length))
    same_prefix = _slots_of_repeats(long_enough.where("__hit").select(prefix.alias("k")))

    hashed = _flag(docs, same_prefix, prefix).select(
        F.col(id_col).alias("doc_id"),
        F.when(F.col("__hit"), F.sha2(body, 256)).otherwise(prefix.cast("string")).alias("k"),
        *[c.alias(name) for name, c in extra.items()],
    )
    groups = hashed.groupBy("k").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return hashed.join(groups, "k").select(
        "k",
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *extra,
    )


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_SLOTS))


def _slots_of_repeats(keys: DataFrame) -> DataFrame:
    """The filter slots of every key that occurs more than once (FILTER_SLOTS rows at most)."""
    repeated = keys.groupBy("k").count().where("count > 1")
    return repeated.select(_slot(F.col("k")).alias("__slot")).distinct()


def _flag(docs: DataFrame, slots: DataFrame, key: Column) -> DataFrame:
    """`docs` with __hit: whether the row's key falls into one of the slots."""
    marked = F.broadcast(slots.withColumn("__found", F.lit(True)))
    return docs.join(marked, _slot(key) == F.col("__slot"), "left").withColumn(
        "__hit", F.col("__found").isNotNull()
    )
