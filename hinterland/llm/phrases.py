"""Collocations: phrases whose words stand together more often than their parts would suggest.

Texts are read once for each phrase length, shortest first. Every task counts
its phrases in sorted quotient filters (see `phrase_filter`); equal parts of all
tasks' filters then meet and merge. A phrase can only be frequent if its two
parts one word shorter are, so each pass skips phrases without frequent parts.
Which are frequent travels as a bit map of fixed size: where it errs, it lets a
phrase be counted in vain, never the reverse.

Words are numbered by a 64-bit hash. That two words of the corpus share a number
is unlikely; it is noticed, and then another hash is used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.llm import phrase_filter as Q
from hinterland.llm.shared import stored
from hinterland.llm.shingles import BYTE_CODE, mix

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A phrase in a longer one is dropped if the longer has this percentage of its count.
COVERED_PERCENT = 80
NO_LANGUAGE = "und"

#: Bytes inside a word 0, blanks between words 1, marks that end a piece 2.
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = 1
KIND[[*b".,;:!?", 10, 11, 12, 13]] = 2

MAP_BITS = 26
#: Bits in one value of Spark's bit map functions.
MAP_PART = 8 * 4096
BLOCK_BYTES = 1 << 22
#: Distinct phrases that a task keeps before it hands its filter on.
FILTER_ENTRIES = 1 << 20
#: Word occurrences for each part in which filters merge.
WORDS_PER_PART = 1 << 21
RANK_SALTS = 64
NUMBERINGS = 8

COUNTED = "lang string, part int, total long, filter binary"
FREQUENT = "lang string, ids array<long>, n long, slot long"
SPELLED = "lang string, id long, word string"


class WordNumbers:
    """Numbers the words of a text; another `numbering` gives other numbers."""

    def __init__(self, numbering: int):
        self.base = (0x9E3779B97F4A7C15 + 2 * numbering) % (1 << 64)
        self.powers = np.ones(1, np.uint64)

    def _powers_to(self, length: int) -> np.ndarray:
        if len(self.powers) < length:
            steps = np.full(1 << length.bit_length(), self.base, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
        return self.powers

    def read(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per word of some UTF-8 bytes: its number, its piece, and where it starts and ends."""
        kind = KIND[raw]
        inside = kind == 0
        edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if not len(start):
            return np.zeros(0, np.uint64), start, start, end
        length = end - start
        first = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(first, length)
        codes = BYTE_CODE[raw[inside]] * self._powers_to(int(length.max()))[place]
        return mix(np.add.reduceat(codes, first)), np.cumsum(kind == 2)[start], start, end


def _blocks(raw: np.ndarray) -> Iterator[np.ndarray]:
    """The bytes in blocks that end where a piece ends; only a longer piece makes a longer block."""
    start = 0
    while start < len(raw):
        end = start + BLOCK_BYTES
        while end < len(raw):
            marks = np.flatnonzero(KIND[raw[end : end + BLOCK_BYTES]] == 2)
            if len(marks):
                end += int(marks[0]) + 1
                break
            end += BLOCK_BYTES
        yield raw[start:end]
        start = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Language and joined bytes of texts, a line end between any two."""
    for batch in batches:
        languages, texts = batch.column("lang"), batch.column("text")
        for language in pc.unique(languages):
            own = texts.filter(pc.equal(languages, language))
            joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(own)], own), "\n")[0]
            for block in _blocks(np.frombuffer(joined.as_buffer(), np.uint8)):
                yield language.as_py(), block


def _language_code(language: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))


def _slots(mixed: np.ndarray, language: str) -> np.ndarray:
    """Where permuted phrases stand in the bit map."""
    return (mix(mixed[:, 0] ^ _language_code(language)) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _is_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _count(texts: DataFrame, length: int, numbering: int, parts: int, known) -> DataFrame:
    """Filters with every phrase of `length` words whose shorter parts may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found = WordNumbers(numbering), {}
        bits = np.frombuffer(known.value, np.uint8) if known else None
        for language, raw in _texts(batches):
            ids, piece, _, _ = numbers.read(raw)
            if len(ids) < length:
                continue
            whole = piece[length - 1 :] == piece[: len(piece) - length + 1]
            if bits is not None:
                shorter = np.lib.stride_tricks.sliding_window_view(ids, length - 1)
                frequent = _is_set(bits, _slots(Q.permute(shorter), language))
                whole &= frequent[:-1] & frequent[1:]
            phrases = np.lib.stride_tricks.sliding_window_view(ids, length)[whole]
            if not len(phrases):
                continue
            filters = found.setdefault(language, [])
            filters.append(Q.count_phrases(Q.permute(phrases)))
            if sum(len(f[1]) for f in filters) > FILTER_ENTRIES:
                filters[:] = [Q.merge(filters)]
                if len(filters[0][1]) > FILTER_ENTRIES // 2:
                    yield from packed(language, found.pop(language))
        for language, filters in found.items():
            yield from packed(language, filters)

    def packed(language: str, filters: list[Q.Filter]) -> Iterator[pa.RecordBatch]:
        cut = Q.split(Q.merge(filters), parts)
        columns = [
            pa.array([language] * len(cut)),
            pa.array([part for part, _ in cut], pa.int32()),
            pa.array([int(own[1].sum()) for _, own in cut], pa.int64()),
            pa.array([Q.pack(own, part, parts) for part, own in cut], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "part", "total", "filter"])

    return texts.mapInArrow(count, COUNTED)


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    """The phrases of merged filters that occur `least` times or more."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        mixed, counts = Q.merge([Q.unpack(f) for f in rows["filter"]])
        mixed, counts = mixed[counts >= least], counts[counts >= least]
        language = rows["lang"].iloc[0]
        return pd.DataFrame(
            {
                "lang": language,
                "ids": pd.Series(list(Q.restore(mixed).view(np.int64)), dtype=object),
                "n": counts,
                "slot": _slots(mixed, language),
            }
        )

    return counted.groupBy("lang", "part").applyInPandas(merge, FREQUENT)


def _bit_map(frequent: DataFrame) -> bytes:
    """Which slots hold a frequent phrase, as a bit map of fixed size."""
    place = F.col("slot") + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = bytearray((1 << MAP_BITS) // 8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * MAP_PART // 8
        bits[start : start + MAP_PART // 8] = row["bits"]
    return bytes(bits)


def _spellings(texts: DataFrame, numbering: int, known) -> DataFrame:
    """Number and lower-case spelling of every word that may be frequent."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, bits, seen = WordNumbers(numbering), np.frombuffer(known.value, np.uint8), {}
        for language, raw in _texts(batches):
            ids, _, start, end = numbers.read(raw)
            ids, first = np.unique(ids, return_index=True)
            new = _is_set(bits, _slots(Q.permute(ids[:, None]), language))
            own = seen.setdefault(language, set())
            words = {
                (i, raw[start[at] : end[at]].tobytes().lower())
                for i, at in zip(ids[new].view(np.int64).tolist(), first[new].tolist())
            } - own
            if len(own) > FILTER_ENTRIES // 4:
                own.clear()
            own |= words
            columns = [
                pa.array([language] * len(words), pa.string()),
                pa.array([i for i, _ in words], pa.int64()),
                pa.array([w.decode() for _, w in words], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "id", "word"])

    return texts.mapInArrow(spell, SPELLED).distinct()


def frequent_phrases(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all phrases of 1 to `longest` words that occur `least` times or more in a language.

    Returns three tables: the phrases (lang, ids, n), the spelling of their words
    (lang, id, word), and the number of all words (lang, n).
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    context, parts = docs.sparkSession.sparkContext, _part_bits(texts)
    for numbering in range(NUMBERINGS):
        lengths, known = [], None
        for length in range(1, longest + 1):
            counted = _count(texts, length, numbering, parts, known)
            if length == 1:
                counted = stored(counted)
                totals = stored(counted.groupBy("lang").agg(F.sum("total").alias("n")))
            frequent = stored(_frequent(counted, least))
            lengths.append(frequent.select("lang", "ids", "n"))
            known = context.broadcast(_bit_map(frequent))
            if length == 1:
                words = _spellings(texts, numbering, known)
                single = frequent.select("lang", F.col("ids")[0].alias("id"))
                spelled = stored(words.join(single, ["lang", "id"]))
                if not spelled.groupBy("lang", "id").count().where("count > 1").isEmpty():
                    break
        else:
            return reduce(DataFrame.union, lengths), spelled, totals
    raise ValueError(f"different words share a number in each of {NUMBERINGS} numberings")


def _part_bits(texts: DataFrame) -> int:
    """Bits of the number of parts in which filters merge: each has a bounded number of phrases.

    A text has at most one word for every two bytes.
    """
    most_words = texts.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    return int(most_words / WORDS_PER_PART).bit_length()


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """The strongest phrases of two or more words in each language.

    `docs` needs text and lang. Texts are cut into pieces at . , ; : ! ? and line
    ends, pieces into words at spaces and tabs; A to Z count as lower case. A phrase
    lies within one piece. Candidates occur `least` times at least (a). Cut after
    any of its words, a phrase scores floor(2,000,000 * a / (l + r)), with l and r
    the counts of its two parts; its weakest cut counts, the earliest of equals.
    A phrase within a longer one is dropped if the longer occurs `covered_percent`
    percent as often or more.

    Returns lang, rank (1 to `top`), phrase, a, l, r, n (all words of the language)
    and score, by score, a and phrase. A NULL language is called und and a NULL text
    counts as empty; repeated rows count each. Languages without such phrases, and
    empty tables, have no rows. Other columns are not read.
    """
    counted, spelled, totals = frequent_phrases(docs, longest, least)
    phrases = counted.where(F.size("ids") > 1)
    scored = _scored(phrases, counted)
    covered = _covering(phrases)
    kept = scored.join(covered, ["lang", "ids"], "left").where(
        F.col("longer").isNull() | (_wide("longer") * 100 < _wide("a") * covered_percent)
    )
    ranked = _top(_spelled(kept, spelled), top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _wide(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def _scored(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """The phrases with the counts and the score of their weakest cut."""
    cuts = phrases.select(
        "lang", "ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")
    ).select(
        "*",
        F.slice("ids", F.lit(1), F.col("k")).alias("left"),
        F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")).alias("right"),
    )
    left = counted.select("lang", F.col("ids").alias("left"), F.col("n").alias("l"))
    right = counted.select("lang", F.col("ids").alias("right"), F.col("n").alias("r"))
    score = F.expr("(cast(a AS decimal(20,0)) * 2000000) div (cast(l AS decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    parts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    return parts.groupBy("lang", "ids", "a").agg(weakest).select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")


def _covering(phrases: DataFrame) -> DataFrame:
    """Per phrase that lies within longer ones: the highest count of those."""
    size = F.size("ids")
    lengths = F.when(size > 2, F.sequence(F.lit(2), size - 1))
    inner = phrases.select("lang", "ids", "n", F.explode(lengths).alias("length")).select(
        "lang", "ids", "n", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start")
    )
    return (
        inner.select("lang", F.slice("ids", F.col("start"), F.col("length")).alias("ids"), "n")
        .groupBy("lang", "ids")
        .agg(F.max("n").alias("longer"))
    )


def _spelled(phrases: DataFrame, spelled: DataFrame) -> DataFrame:
    """The phrases with their words, joined by spaces."""
    words = phrases.select("*", F.posexplode("ids").alias("place", "id")).join(spelled, ["lang", "id"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])
    return words.groupBy("lang", "ids", "a", "l", "r", "score").agg(F.array_join(in_order, " ").alias("phrase"))


def _top(phrases: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language, ranked in parts first, so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SALTS))
    within = F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))
    first = phrases.withColumn("salt", salt).withColumn("within", within).where(F.col("within") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.withColumn("rank", rank).where(F.col("rank") <= top)
