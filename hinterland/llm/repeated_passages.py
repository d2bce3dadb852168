"""Passages that occur more than once in a corpus, found with suffix arrays and cut out.

Equal strings of WINDOW bytes must meet in one task, without all suffixes being
sorted together. Every such string is therefore filed under its anchor: the string
of CORE bytes inside it whose hash is smallest. Equal strings have equal anchors at
equal places, and neighbouring strings mostly share one, so a text becomes a short
list of stretches with one anchor each.

Stretches that are equal as a whole are settled by counting. Different stretches
with the same anchor go to one suffix array, in which equal strings are neighbours.
Anchors with more than GROUP_LIMIT different stretches are not gathered at once. Their
strings are filed again under a longer part that each holds around the anchor, until
the groups are small; what a longer part has to itself drops out on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.llm.shared import stored
from hinterland.llm.shingles import mix
from hinterland.llm.suffix_sort import suffix_array

WINDOW = 200
CORE = 50
GROUP_LIMIT = 500
#: Bytes of a text that are hashed at a time; a place in them fits into PLACE_BITS.
PIECE = 1 << 16
PLACE_BITS = np.uint64((1 << 20) - 1)
ROWS_AT_ONCE = 100_000

BYTE_CODE = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15

TEXT_KEY = ["doc", "text_hash"]
STRETCH = "doc long, text_hash long, start int, width int"

Batches = Iterator[pd.DataFrame]


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte that a repeated string of WINDOW bytes covers.

    `docs` needs doc_id and text. A string is repeated if it also starts anywhere
    else, in the same text or another; repeats may overlap. Returns one row per
    input row: doc_id, n_bytes, spans (the removed runs as structs of start and
    stop, in bytes, in order and apart), kept (the other bytes as binary).

    NULL text counts as empty; texts under WINDOW bytes lose nothing. Rows that
    repeat both id and text are copies of each other, so their text goes. NULL
    ids are kept. Other columns are not read. An empty table gives an empty result.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("body"),
    )
    long_texts = texts.where(F.octet_length("body") >= WINDOW).drop("doc_id")
    every = stored(long_texts.mapInPandas(_stretches, f"{STRETCH}, core int, anchor long, content long"))
    # Most anchors occur once, and nothing in their stretches repeats.
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    stretches = stored(every.join(shared, "anchor", "left_semi"))
    different = stored(
        stretches.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(*TEXT_KEY, "start", "width", "core")).alias("first"),
        )
    )
    copied = stretches.join(different.where("n > 1").select("anchor", "content"), ["anchor", "content"])

    sharing = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    compared = stored(_with_strings(different.join(sharing, "anchor").select("anchor", "members", "n", "first.*"), long_texts))
    compared = compared.withColumn("shared", F.lit(CORE))
    columns = [*TEXT_KEY, "start", "width"]
    covered = copied.select(columns).union(_repeats_in_small_groups(compared, "anchor"))
    large = _large_groups(compared)
    while not large.isEmpty():
        halves = stored(_halves(large))
        strings = halves.groupBy("string").agg(
            F.sum("n").alias("n"), F.min(F.struct(*TEXT_KEY, "start", "core", "shared", "part")).alias("first")
        )
        strings = stored(strings.select("string", "n", "first.*"))
        # A string with copies elsewhere was covered as a whole before.
        equal = halves.where("n = 1").join(strings.where("n > 1").select("string"), "string")
        covered = covered.union(equal.withColumn("width", F.octet_length("string").cast("int")).select(columns))
        sharing = strings.groupBy("part").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        compared = stored(strings.join(sharing, "part"))
        covered = covered.union(_repeats_in_small_groups(compared, "part"))
        large = _large_groups(compared)
    per_text = covered.groupBy(TEXT_KEY).agg(F.collect_list(F.struct("start", "width")).alias("covered"))
    return (
        texts.join(per_text, TEXT_KEY, "left")
        .select("doc_id", "body", "covered.start", "covered.width")
        .mapInPandas(_cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    )


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(PIECE + WINDOW, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def stretches_of(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, width, place of the anchor, anchor and content of every stretch, piece by piece.

    The strings of WINDOW bytes within a stretch are those with one anchor at one place.
    """
    for base in range(0, len(text) - WINDOW + 1, PIECE):
        raw = np.frombuffer(text, np.uint8, min(PIECE + WINDOW - 1, len(text) - base), base)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_CODE[raw] * _powers(BASE)[: len(raw)], out=sums[1:])
        inverse = _powers(pow(BASE, -1, 1 << 64))
        cores = mix((sums[CORE:] - sums[:-CORE]) * inverse[: len(raw) - CORE + 1])
        # The place in the low bits lets the first of equal hashes win.
        least = (cores & ~PLACE_BITS) | np.arange(len(cores), dtype=np.uint64)
        span, wanted = 1, WINDOW - CORE + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & PLACE_BITS).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        width = np.diff(start, append=len(place)) + WINDOW - 1
        content = mix((sums[start + width] - sums[start]) * inverse[start] + width.astype(np.uint64))
        core = place[start]
        yield start + base, width, core - start, cores[core].view(np.int64), content.view(np.int64)


def _stretches(batches: Batches) -> Batches:
    for batch in batches:
        owners, parts, rows = [], [], 0
        for owner, body in enumerate(batch["body"]):
            for part in stretches_of(body):
                owners.append(np.full(len(part[0]), owner))
                parts.append(part)
                rows += len(part[0])
                if rows > ROWS_AT_ONCE:
                    yield _table(batch, owners, parts)
                    owners, parts, rows = [], [], 0
        if parts:
            yield _table(batch, owners, parts)


def _table(batch: pd.DataFrame, owners: list[np.ndarray], parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """The stretches of several texts of `batch`, each with its text's key."""
    table = batch[TEXT_KEY].take(np.concatenate(owners))
    for name, values in zip(["start", "width", "core", "anchor", "content"], zip(*parts)):
        table[name] = np.concatenate(values)
    return table


def _with_strings(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """`stretches` with the bytes of each, cut from its text in one pass over the text."""
    fields = ["anchor", "members", "n", "start", "width", "core"]
    wanted = stretches.groupBy(TEXT_KEY).agg(F.collect_list(F.struct(*fields)).alias("wanted"))

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            found = batch[TEXT_KEY].take(np.repeat(np.arange(len(batch)), batch["start"].map(len)))
            for name in fields:
                found[name] = np.concatenate(batch[name].to_list())
            found["string"] = [
                body[s : s + w]
                for body, starts, widths in zip(batch["body"], batch["start"], batch["width"])
                for s, w in zip(starts.tolist(), widths.tolist())
            ]
            yield found

    # Rows that repeat both id and text would bring the same stretch twice.
    joined = wanted.join(texts, TEXT_KEY).select(*TEXT_KEY, "body", *[f"wanted.{name}" for name in fields])
    return joined.mapInPandas(
        cut, f"{STRETCH}, anchor long, members long, n long, core int, string binary"
    ).drop("width")


def _large_groups(stretches: DataFrame) -> DataFrame:
    return stretches.where(F.col("members") > GROUP_LIMIT).select(*TEXT_KEY, "start", "core", "shared", "n", "string")


def _halves(stretches: DataFrame) -> DataFrame:
    """Every stretch as one or two shorter ones with a longer part in common.

    A string of WINDOW bytes goes on beyond its `shared` bytes for half of the rest at
    least, on the left or on the right. That side's half joins the shared bytes to make
    `part`. The string alone decides this, so equal strings stay together. After
    eight steps at most the part is the whole string.
    """
    rest = WINDOW - F.col("shared")
    right_half = F.floor(rest / 2).cast("int")
    left_half = rest - right_half
    last = F.octet_length("string") - WINDOW
    left_last = F.least(F.col("core") - left_half, last)
    right_first = F.greatest(F.col("core") - left_half + 1, F.lit(0))

    def half(first: Column, stop: Column, core: Column, shared: Column) -> Column:
        return F.struct(
            (F.col("start") + first).cast("int").alias("start"),
            (core - first).cast("int").alias("core"),
            shared.cast("int").alias("shared"),
            F.substring("string", first + 1, stop - first).alias("string"),
            F.substring("string", core + 1, shared).alias("part"),
        )

    left = half(F.lit(0), left_last + WINDOW, F.col("core") - left_half, F.col("shared") + left_half)
    right = half(right_first, F.octet_length("string"), F.col("core"), F.col("shared") + right_half + 1)
    both = F.array(F.when(left_last >= 0, left), F.when(right_first <= last, right))
    return stretches.select(*TEXT_KEY, "n", F.explode(F.array_compact(both)).alias("half")).select(*TEXT_KEY, "n", "half.*")


def _repeats_in_small_groups(stretches: DataFrame, key: str) -> DataFrame:
    """What repeats among the stretches with one `key`, by a suffix array for each group."""
    groups = (
        stretches.where(F.col("members") <= GROUP_LIMIT)
        .groupBy(key)
        .agg(F.collect_list(F.struct(*TEXT_KEY, "start", "core", "shared", "n", "string")).alias("members"))
    )
    return groups.select("members").mapInPandas(_repeats_in_groups, STRETCH)


def repeated_windows(strings: list[bytes], cores: list[int], shared: int = CORE) -> list[np.ndarray]:
    """Per string: where the windows start that also occur elsewhere in `strings`.

    Every string holds the same `shared` bytes, from its place in `cores` on, and all its
    windows contain them. One symbol stands for them in the suffix array. What no other
    string shares, to the left or the right of them, is left out beforehand.
    """
    text: list[int] = []
    owner: list[tuple[int, int] | None] = []
    width = WINDOW - shared + 1
    lefts = _shared_lengths([string[:core][::-1] for string, core in zip(strings, cores)])
    rights = _shared_lengths([string[core + shared :] for string, core in zip(strings, cores)])
    for number, (string, core, left, right) in enumerate(zip(strings, cores, lefts, rights)):
        whole = left + shared + right - WINDOW + 1
        if whole < 1:
            continue
        first, after = core - left, core + shared
        text += [*(b + 2 for b in string[first:core]), 258, *(b + 2 for b in string[after : after + right]), 1]
        owner += [(number, first + i) for i in range(whole)] + [None] * width
    text.append(0)
    owner.append(None)
    found: list[list[int]] = [[] for _ in strings]
    starts = [i for i in suffix_array(text) if owner[i]]
    for left, right in zip(starts, starts[1:]):
        if text[left : left + width] == text[right : right + width]:
            for number, start in (owner[left], owner[right]):
                found[number].append(start)
    return [np.unique(np.array(places, np.int64)) for places in found]


def _shared_lengths(parts: list[bytes]) -> list[int]:
    """Per part: the longest beginning that another part has too."""
    lengths = [0] * len(parts)
    order = sorted(range(len(parts)), key=parts.__getitem__)
    for a, b in zip(order, order[1:]):
        shared = len(commonprefix([parts[a], parts[b]]))
        lengths[a], lengths[b] = max(lengths[a], shared), max(lengths[b], shared)
    return lengths


def _repeats_in_groups(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for members in batch["members"]:
            repeats = repeated_windows(
                [m["string"] for m in members], [m["core"] for m in members], members[0]["shared"]
            )
            for member, places in zip(members, repeats):
                # Copied stretches are covered as a whole already.
                if member["n"] > 1 or not len(places):
                    continue
                for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                    rows.append(
                        (member["doc"], member["text_hash"], member["start"] + run[0], run[-1] - run[0] + WINDOW)
                    )
        yield pd.DataFrame(rows, columns=[*TEXT_KEY, "start", "width"])


def _cut(batches: Batches) -> Batches:
    for batch in batches:
        spans, kept = [], []
        for body, start, width in zip(batch["body"], batch["start"], batch["width"]):
            runs = []
            if start is not None:
                order = np.argsort(start)
                start, stop = start[order], np.maximum.accumulate((start + width)[order])
                opens = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]]))
                runs = list(zip(start[opens].tolist(), stop[np.append(opens[1:], len(start)) - 1].tolist()))
            spans.append([{"start": a, "stop": b} for a, b in runs])
            edges = [0, *(edge for run in runs for edge in run), len(body)]
            kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"].astype("Int64"),
                "n_bytes": batch["body"].map(len).astype("int64"),
                "spans": spans,
                "kept": kept,
            }
        )
