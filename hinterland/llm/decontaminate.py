"""Passages of benchmark items inside documents, by a prefix-filtered set join.

An item is cut into windows of ten words. A document can only contain a window if
it has all of its shingles (three words in a row), the rarest of them included.
So only that one is joined, and its place in the window tells where the window
would have to begin. The words that stand there are then compared with the
window's. Everything runs as DataFrame operations in the JVM.

What reaches every executor for sure is a filter of FILTER_SLOTS numbers; other
joins leave the choice to Spark, by size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.llm.shared import stored

WINDOW = 10
SHINGLE = 3
FILTER_SLOTS = 1 << 20

#: Everything in ASCII but letters and digits stands between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in benchmark items too.

    `docs` needs doc_id and text, `items` item_id and text. Words are runs of ASCII
    letters and digits and of characters beyond ASCII; A to Z count as lower case.
    A document's word is hit if it is in a run of `window` words that also stand in
    an item in this order. An item with fewer words counts as one window.

    Returns one row per document: doc_id, n_words, n_hit, n_items (items with such a
    window), items (their ids as sorted strings, joined by commas) and contaminated
    (n_hit > 0). NULL and empty texts have no words. Rows that repeat an id are judged
    each by its own text; a NULL id is an id like others. Items that repeat an id
    count once; those without an id hit words but are not listed. Other columns are
    not read, and without items no word is hit.
    """
    texts = docs.select(_key().alias("key"), F.explode(F.array(words("text"))).alias("words"))
    windows = stored(_windows(items, window))
    shingles = windows.select("window").distinct().select("window", _window_shingles())
    widths = [row["width"] for row in shingles.select("width").distinct().collect()]
    slots = shingles.select(_slot("code").alias("slot")).distinct()
    met = stored(_text_shingles(texts, widths).join(F.broadcast(slots), _slot("code") == F.col("slot"), "left_semi"))

    starts = (
        met.join(_rarest(shingles, met), "code")
        .select("key", "n_words", (F.col("place") - F.col("offset")).alias("start"), "length")
        .where("start >= 0 AND start + length <= n_words")
        .select("key", F.struct("start", "length").alias("at"))
        .distinct()
    )
    places = texts.join(starts.groupBy("key").agg(F.collect_list("at").alias("starts")), "key")
    run = F.transform(
        "starts", lambda at: F.struct(at["start"], at["length"], F.slice("words", at["start"] + 1, at["length"]))
    )
    runs = places.select("key", F.inline(run).alias("start", "length", "window"))
    hits = stored(runs.join(windows.select("window").distinct(), "window", "left_semi"))

    listed = hits.select("key", "window").distinct().join(windows.where("item_id IS NOT NULL"), "window")
    found = listed.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", _key().alias("key"), F.size(words("text")).cast("long").alias("n_words"))
        .join(_words_hit(hits), "key", "left")
        .join(found, "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.array_join(ids, ",").alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def words(text: str) -> Column:
    """The words of a text column, in order."""
    body = F.coalesce(F.col(text), F.lit(""))
    # Lower-casing is much faster than replacing letters, but right for ASCII only.
    lower = F.when(F.length(body) == F.octet_length(body), F.lower(body)).otherwise(
        F.translate(body, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _key() -> Column:
    """Tells rows apart: the id, which may be NULL or repeat, with a hash of the text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_code"))


def _windows(items: DataFrame, length: int) -> DataFrame:
    """The distinct windows (arrays of words) of each item."""
    split = items.select("item_id", F.explode(F.array(words("text"))).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    cut = F.transform(starts, lambda start: F.slice("words", start, F.lit(length)))
    return split.select("item_id", F.explode(cut).alias("window")).distinct()


def _code(of: str, start: Column, width: Column | int, most: int = SHINGLE) -> Column:
    """A hash of the shingle of `width` words that begins at `start`; words beyond the end change nothing."""
    width = F.lit(width) if isinstance(width, int) else width
    return F.xxhash64(width, *[F.get(F.col(of), start + i) for i in range(most)])


def _slot(code: str) -> Column:
    return F.pmod(F.col(code), F.lit(FILTER_SLOTS))


def _window_shingles() -> Column:
    """Width, offset and code of every shingle of `window`; a shorter window is one shingle."""
    width = F.least(F.size("window"), F.lit(SHINGLE))
    offsets = F.sequence(F.lit(0), F.size("window") - width)
    shingles = F.transform(
        offsets, lambda i: F.struct(width.alias("width"), i.alias("offset"), _code("window", i, width).alias("code"))
    )
    return F.inline(shingles)


def _text_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Place and code of every shingle of `widths` words: key, n_words, place, code."""
    none = texts.select("key", F.lit(0).alias("n_words"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("code"))
    found = none.limit(0)
    for width in widths:
        found = found.union(texts.select("key", F.size("words"), F.posexplode(_codes(width)).alias("place", "code")))
    return found


def _codes(width: int) -> Column:
    """The code of the shingle that begins at each of the words."""
    return F.transform("words", lambda _, i: _code("words", i, width, width))


def _rarest(shingles: DataFrame, met: DataFrame) -> DataFrame:
    """The code and offset of each window's rarest shingle; windows with a shingle that no text has are left out."""
    counts = met.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    return (
        shingles.join(counts, "code", "left")
        .groupBy("window")
        .agg(F.min(F.struct("n", "offset", "code")).alias("least"))
        # A NULL count sorts first.
        .where("least.n IS NOT NULL")
        .select("least.code", "least.offset", F.size("window").alias("length"))
        .distinct()
    )


def _words_hit(hits: DataFrame) -> DataFrame:
    """Per text, how many of its words lie in a run; words in several runs count once."""
    spans = hits.select("key", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    earlier = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("end").over(earlier), F.lit(0))
    new = F.greatest(F.col("end") - F.greatest("start", "covered_to"), F.lit(0))
    return spans.withColumn("covered_to", covered_to).groupBy("key").agg(F.sum(new).alias("n_hit"))
