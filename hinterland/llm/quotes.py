"""Conversations rebuilt from messages that quote each other.

Quoted lines carry one '>' per level. A run of lines of one level is a passage.
Passages are hashed whole and in parts, so a reply may quote a paragraph or some
lines of a longer message. Each part is also hashed together with the deeper quote
next to it, which tells apart messages that share a common text. A hash names the
message that is answered only if a single earlier message wrote it; of those
hashes, the one of the longest text decides.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.operators.components import connected_components
from hinterland.llm.shared import saved

QUOTE = re.compile(r"^((?:\s?>)*)[ \t]?(.*)$", re.DOTALL)


def passages(text: str | None) -> list[tuple[int, str]]:
    """(quote level, text) of every run of lines with one level; blank runs are left out."""
    runs: list[tuple[int, list[str]]] = []
    for line in (text or "").split("\n"):
        marks, rest = QUOTE.match(line).groups()
        level = marks.count(">")
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
        runs[-1][1].append(rest)
    return [(level, "\n".join(lines).strip()) for level, lines in runs if any(x.strip() for x in lines)]


def passage_parts(text: str) -> set[str]:
    """A passage whole, its paragraphs, its lines and its pairs of following lines, without case and extra space."""
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = [f"{a} {b}" for a, b in zip(lines, lines[1:])]
    parts = [text, *re.split(r"\n\s*\n", text), *lines, *pairs]
    return {" ".join(part.lower().split()) for part in parts}


def passage_keys(parts: list[tuple[int, str]], level: int) -> dict[bytes, int]:
    """Hash and length of every part of the passages of `level`, alone and with the deeper quote before or after."""
    keys = {}
    for i, (own, passage) in enumerate(parts):
        if own == level:
            beside = [("", "")]
            for side, j in (("before", i - 1), ("after", i + 1)):
                if 0 <= j < len(parts) and parts[j][0] == level + 1:
                    beside.append((side, " ".join(parts[j][1].lower().split())))
            for part in passage_parts(passage):
                for side, quote in beside:
                    key = hashlib.sha256("\n".join((part, side, quote)).encode()).digest()[:16]
                    keys[key] = len(part) + len(quote)
    return keys


def link_quotes(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations without quotes.

    `messages` needs message_id (later messages have larger ids) and text.
    Returns message_id, conversation_id (its first message), reply_to (NULL for
    a message that answers none, or whose quotes fit several), position (from 1, answers after what they
    answer) and text without quotes. NULL text is a message without words. Rows
    with a NULL id are left out; of rows that repeat an id, one stays. Other
    columns are not read.
    """
    found = "message_id long, level int, hash binary, length long, own string"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for message_id, text in zip(batch["message_id"], batch["text"]):
                parts = passages(text)
                own = "\n".join(t for level, t in parts if level == 0)
                rows.append((message_id, -1, None, len(own), own))
                for level in (0, 1):
                    rows += [(message_id, level, key, n, None) for key, n in passage_keys(parts, level).items()]
            yield pd.DataFrame(rows, columns=["message_id", "level", "hash", "length", "own"])

    unique = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min("text").alias("text"))
    parts = saved(unique.mapInPandas(cut, found))
    # Two writers of a hash are enough to see whether a reply has one earlier message to choose from or several.
    in_order = Window.partitionBy("hash").orderBy("message_id")
    writers = (
        parts.where("level = 0")
        .select("hash", "message_id", F.row_number().over(in_order).alias("n"))
        .where("n <= 2")
        .groupBy("hash")
        .agg(F.min("message_id").alias("writer"), F.max(F.when(F.col("n") == 2, F.col("message_id"))).alias("second"))
    )
    answers = (
        parts.where("level = 1")
        .join(writers, "hash")
        .where("writer < message_id AND (second IS NULL OR second >= message_id)")
        .groupBy("message_id")
        .agg(F.max_by("writer", F.struct("length", "writer")).alias("reply_to"))
    )
    answers = saved(answers)
    threads = connected_components(answers.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))
    return (
        parts.where("level = -1")
        .join(answers, "message_id", "left")
        .join(threads, F.col("message_id") == F.col("node"), "left")
        .withColumn("conversation_id", F.coalesce("component", "message_id"))
        # Answers have larger ids than what they answer.
        .withColumn("position", F.row_number().over(Window.partitionBy("conversation_id").orderBy("message_id")))
        .select("message_id", "conversation_id", "reply_to", "position", F.col("own").alias("text"))
    )
