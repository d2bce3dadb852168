"""Near-duplicate texts by MinHash signatures and a multi-index Hamming join.

A text's set of word shingles gives a signature of CHUNKS * CHUNK_SIZE values
of 16 bits. Two signatures that differ in fewer than CHUNKS * (ERRORS + 1)
places have, by the pigeonhole principle, a chunk with at most ERRORS
differences. Each chunk is therefore indexed under every choice of the places
that may differ, and any such pair meets under an equal key. Sets with a
similarity of 0.8 stay within that distance but for about one pair in 50,000 that
the index would miss.

Pairs that meet are confirmed on their full shingle sets. Groups of copies never
become all their pairs: equal sets are joined first. Then each key's texts are
compared with the one that shares most keys with others, which in a group of near
copies is close to all of them. Only texts that are still in different components
are compared with each other, if their signatures are close enough and they share
one of their rarest shingles, as similar sets must.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.operators.components import connected_components
from hinterland.llm.shared import broadcast_if_small, saved, stored
from hinterland.llm.shingles import mix, shingle_set

WIDTH = 5
SIMILARITY = 0.8
CHUNKS = 8
CHUNK_SIZE = 5
ERRORS = 1
#: Signatures of sets with a similarity of 0.8 differ in more places than this once in 200,000 pairs.
MOST_DIFFERENCES = 20
ROWS_AT_ONCE = 512

#: Of each signature value 4 bits are kept, 16 values to a number.
KEPT_BITS = 4
LOWEST_BITS = 0x1111111111111111

_random = np.random.default_rng(11)
FLIPS = _random.integers(0, 1 << 32, (CHUNKS * CHUNK_SIZE, 1), dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 32, (CHUNKS * CHUNK_SIZE, 1), dtype=np.uint32) | np.uint32(1)

Batches = Iterator[pd.DataFrame]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a non-empty shingle set: one 16-bit value per hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 4096):
        part = (short[None, start : start + 4096] ^ FLIPS) * FACTORS
        np.minimum(least, part.min(axis=1), out=least)
    return mix(least.astype(np.uint64)) & np.uint64(0xFFFF)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature (one row each): every chunk without every choice of ERRORS places."""
    chunks = signatures.reshape(len(signatures), CHUNKS, CHUNK_SIZE)
    keys = []
    for number, places in enumerate(combinations(range(CHUNK_SIZE), CHUNK_SIZE - ERRORS)):
        packed = np.zeros((len(signatures), CHUNKS), np.uint64)
        for place in places:
            packed = mix((packed << np.uint64(16)) + chunks[:, :, place])
        keys.append(mix(packed + np.arange(CHUNKS, dtype=np.uint64) + np.uint64(CHUNKS * number + 1)))
    return np.concatenate(keys, axis=1).view(np.int64)


def packed(signatures: np.ndarray) -> np.ndarray:
    """KEPT_BITS of every value of each signature (one row each), in as few 64-bit numbers as hold them."""
    per_number = 64 // KEPT_BITS
    numbers = -(-signatures.shape[1] // per_number)
    values = np.zeros((len(signatures), numbers * per_number), np.uint64)
    values[:, : signatures.shape[1]] = signatures & np.uint64((1 << KEPT_BITS) - 1)
    places = np.arange(per_number, dtype=np.uint64) * np.uint64(KEPT_BITS)
    return (values.reshape(-1, numbers, per_number) << places).sum(axis=2, dtype=np.uint64).view(np.int64)


def _differences(left: str, right: str) -> Column:
    """In how many places two packed signatures differ; a few true differences may go unseen."""
    total = F.lit(0)
    for i in range(-(-CHUNKS * CHUNK_SIZE * KEPT_BITS // 64)):
        x = F.col(left)[i].bitwiseXOR(F.col(right)[i])
        # Gather each place's bits in its lowest one.
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        total = total + F.bit_count(x.bitwiseAND(F.lit(LOWEST_BITS)))
    return total


def near_duplicates(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY) -> DataFrame:
    """Group texts that are linked by similar shingle sets.

    `docs` needs doc_id and text. Two texts are linked if their sets of
    `width`-word shingles have a Jaccard similarity of `similarity` (0.8 or
    more) at least. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to), kept (doc_id is
    component_id).

    Texts without words, NULL included, are linked with nothing. Rows with
    a NULL id are left out. Rows that repeat an id count as one text each and
    end in one component. Other columns are not read.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = saved(_sketches(texts, width))
    # One text stands for all with the same set: the one with the smallest id.
    sets = saved(
        sketches.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("keys", "doc_id").alias("keys"),
            F.min_by("signature", "doc_id").alias("signature"),
            F.min("n_shingles").alias("size"),
        )
    )
    keyed = sets.select("doc_id", "size", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(keyed.join(shared, "key"))
    # Whoever shares most keys is the one that a key's other texts are compared with.
    central = met.groupBy("doc_id").agg(F.sum("n").alias("shares"))
    pivots = (
        met.join(central, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("shares", "doc_id", "size")).alias("pivot"))
        .select("key", F.col("pivot.doc_id").alias("other"), F.col("pivot.size").alias("width"))
    )
    percent = round(similarity * 100)
    first = stored(_pairs(met.join(pivots, "key").where(_sizes_fit("size", "width", percent))))
    needed = first.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    links = saved(_similar(_shingle_sets(texts, needed, width), first, percent))
    components = saved(connected_components(links))

    named = met.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")
    )
    split = named.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    still = stored(named.join(split.where("lo < hi"), "key").select("key", "doc_id", "component"))
    open_sets = _shingle_sets(texts, still.select("doc_id").distinct(), width)
    known = still.select("doc_id", "component").distinct().join(sets.select("doc_id", "signature"), "doc_id")
    rare = stored(_rarest_shingles(open_sets, percent).join(known, "doc_id"))
    other = rare.select(
        "shingle",
        F.col("doc_id").alias("other"),
        F.col("component").alias("theirs"),
        F.col("size").alias("width"),
        F.col("place").alias("their_place"),
        F.col("signature").alias("their_signature"),
    )
    # So many shingles must be in both; the rarest of them leaves room for the others in either set.
    common = F.ceil((F.col("size") + F.col("width")) * percent / (100 + percent) - 1e-6)
    across = rare.join(other, "shingle").where(
        (F.col("component") < F.col("theirs"))
        & (F.col("place") <= F.col("size") - common + 1)
        & (F.col("their_place") <= F.col("width") - common + 1)
        & (_differences("signature", "their_signature") <= MOST_DIFFERENCES)
    )
    rest = stored(_pairs(across).join(first, ["a", "b"], "left_anti"))
    more = saved(_similar(open_sets, rest, percent))
    joined = connected_components(
        more.union(components.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")))
    )

    leaders = sets.select("set_id", F.col("doc_id").alias("leader")).join(
        joined, F.col("leader") == F.col("node"), "left"
    )
    found = leaders.select("set_id", F.coalesce("component", "leader").alias("component"))
    return (
        sketches.join(found, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with one text of each group of near-duplicates, the one with the smallest id.

    Rows with a NULL id are kept.
    """
    dropped = near_duplicates(docs, width, similarity).where("NOT kept").select("doc_id").distinct()
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


def _sketches(texts: DataFrame, width: int) -> DataFrame:
    """Per text: how many shingles it has, a 128-bit name of its set, and its index keys."""

    def sketch(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start : start + ROWS_AT_ONCE]
                sizes, names = np.zeros(len(rows), np.int64), []
                signatures = np.zeros((len(rows), CHUNKS * CHUNK_SIZE), np.uint64)
                for i, text in enumerate(rows["text"]):
                    found = shingle_set(text, width)
                    sizes[i] = len(found)
                    # Texts without words get no name, so that nothing is joined by it.
                    names.append(_set_name(found) if len(found) else f"-{rows['doc_id'].iloc[i]}".encode())
                    if len(found):
                        signatures[i] = signature(found)
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].to_numpy(),
                        "n_shingles": sizes,
                        "set_id": names,
                        "keys": list(index_keys(signatures)),
                        "signature": list(packed(signatures)),
                    }
                )

    columns = "doc_id long, n_shingles long, set_id binary, keys array<long>, signature array<long>"
    return texts.mapInPandas(sketch, columns)


def _set_name(shingles: np.ndarray) -> bytes:
    other = mix(shingles + np.uint64(1))
    return np.array([shingles.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes()


def _sizes_fit(left: str, right: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(left, right) * 100 >= F.greatest(left, right) * percent


def _pairs(rows: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of doc_id and other, the smaller id first."""
    return (
        rows.where("doc_id != other")
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .distinct()
    )


def _shingle_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the texts whose doc_id is in `wanted`: doc_id, shingles."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start : start + ROWS_AT_ONCE]
                sets = [shingle_set(text, width).view(np.int64) for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "shingles": pd.Series(sets, dtype=object)})

    found = texts.join(broadcast_if_small(wanted), "doc_id").mapInPandas(cut, "doc_id long, shingles array<long>")
    return stored(found.dropDuplicates(["doc_id"]))


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's rarest shingles with their place in the order: doc_id, size, shingle, place.

    Similar sets have a shingle in common among as many as are returned.
    """
    each = sets.select("doc_id", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle"))
    # A shingle that no other set has takes a place, but leads to no pair.
    return (
        each.join(counts, "shingle")
        .withColumn("place", place)
        .where("n > 1")
        .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100 - 1e-6) + 1)
        .select("doc_id", "size", "shingle", "place")
    )


def _similar(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - both
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= either * percent).select("a", "b")
