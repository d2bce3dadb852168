"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over the source (epochs) are
taken first; the fraction that is left is filled by Efraimidis-Spirakis
sampling: each document draws an exponential key divided by its quality weight,
and documents are taken in key order until their running total reaches the
budget.

The running total is found without sorting a source in one task. Keys are cut
into ordered bins; bin totals locate the one bin in which the budget ends, only
that bin's documents are ordered, and the result is a cutoff per source. Whether
a document is taken then depends on its own row and the cutoff alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.llm.shared import broadcast_if_small, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2
KEY_BINS = 4096
USUAL_WORD_BYTES = 6.5


def quality_weight(text: Column, size: Column) -> Column:
    """A document's chance weight: 1 for words of usual length, down to 0.05 for far shorter or longer ones.

    Tables of single symbols, digits and unbroken junk have unusual lengths.
    """
    bytes_per_word = F.octet_length(text) / F.greatest(size, F.lit(1))
    ratio = F.greatest(bytes_per_word, F.lit(0.1)) / USUAL_WORD_BYTES
    return F.greatest(F.lit(0.05), F.exp(-F.abs(F.log(ratio))))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Word targets from (source, source_size), one row per source.

    Sources in code-point order, NULL last, take the weights in turn. Together
    the targets are `share` times all words; none exceeds `max_epochs` times
    its source, and what a full source cannot take goes to the others by
    weight.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = reduce(
        lambda rest, i: F.when(turn == i, F.lit(float(weights[i]))).otherwise(rest),
        range(1, len(weights)),
        F.lit(float(weights[0])),
    )
    everyone = Window.partitionBy()
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everyone) * F.lit(float(share)))
        .withColumn("cap_before", F.sum("cap").over(by_fill) - F.col("cap"))
        .withColumn(
            "weight_left", F.sum("weight").over(everyone) - F.sum("weight").over(by_fill) + F.col("weight")
        )
        # Full if raising every other source to this one's fill level stays within the budget.
        .withColumn("full", F.col("cap_before") + F.col("fill") * F.col("weight_left") <= F.col("budget"))
    )
    spent = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everyone)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    level = F.when(open_weight > 0, (F.col("budget") - spent) / open_weight)
    return ranked.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("cap"))
        .otherwise(F.least(F.col("cap"), level * F.col("weight")))
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
    quality: Column | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    `docs` needs doc_id, text and source. Returns one row per input row:
    doc_id, source, size (words of the text), source_size, target (words asked
    of the source) and copies (0 to `max_epochs`). A source's taken words
    differ from its target by half a document at most. `quality` is a positive
    weight per row; by default it comes from the text.

    NULL text has size 0. NULL is a source of its own, the last. Keys hash the
    id, so reruns and repeated rows agree; ties go to the smaller id. Other
    columns are not read. An empty table gives an empty result.
    """
    rows = _keyed_rows(docs, seed, quality)
    cutoffs = _cutoffs(rows, weights, share, max_epochs)
    return _with_copies(rows, cutoffs).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def take_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
    quality: Column | None = None,
) -> DataFrame:
    """The rows of `docs` that the mix takes, each as often as `mix_sources` says.

    The texts stay where they are read: every row is compared with its
    source's cutoff.
    """
    rows = _keyed_rows(docs, seed, quality)
    cutoffs = _cutoffs(rows, weights, share, max_epochs)
    whole = docs.select(
        F.struct(*docs.columns).alias("__row"), "doc_id", "source", *_measures(seed, quality)
    )
    return (
        _with_copies(whole, cutoffs)
        .where("copies > 0")
        .select("__row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("__row.*")
    )


def _measures(seed: int, quality: Column | None) -> list[Column]:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    # A uniform number in (0, 1) from the id, with 52 random bits.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + 0.5) / float(1 << 52)
    weight = quality if quality is not None else quality_weight(text, size)
    return [size.alias("size"), (-F.log(uniform) / weight).alias("__key")]


def _keyed_rows(docs: DataFrame, seed: int, quality: Column | None) -> DataFrame:
    """One narrow row per document, saved: the texts are measured once."""
    place = F.floor((1 - F.exp(-F.col("__key"))) * KEY_BINS).cast("int")
    return saved(docs.select("doc_id", "source", *_measures(seed, quality)).withColumn("__bin", place))


def _with_copies(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    taken = F.coalesce(
        F.struct("__key", "doc_id")
        <= F.struct(F.col("cut_key").alias("__key"), F.col("cut_id").alias("doc_id")),
        F.lit(False),
    )
    cutoffs = broadcast_if_small(cutoffs)
    return rows.join(cutoffs, rows["source"].eqNullSafe(cutoffs["cut_source"])).withColumn(
        "copies", F.col("epochs") + taken.cast("int")
    )


def _cutoffs(rows: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Per source: size, target, whole epochs, and the last (key, id) that the fraction takes."""
    bins = rows.groupBy("source", "__bin").agg(F.sum("size").alias("bin_size"))
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = (
        source_targets(sizes, weights, share, max_epochs)
        .withColumn(
            "epochs",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .withColumn("part", F.col("target") - F.col("epochs") * F.col("source_size"))
        .select(F.col("source").alias("cut_source"), "source_size", "target", "epochs", "part")
    )
    along = Window.partitionBy("source").orderBy("__bin")
    reached = bins.withColumn("upto", F.sum("bin_size").over(along))
    # The first bin whose running total passes the fraction; a source has KEY_BINS bins at most.
    last_bin = (
        reached.join(targets, reached["source"].eqNullSafe(targets["cut_source"]))
        # Whole epochs leave nothing to take; without a cutoff, empty texts stay out as well.
        .where((F.col("part") > 0) & (F.col("upto") > F.col("part")))
        .groupBy("source")
        .agg(F.min(F.struct("__bin", (F.col("upto") - F.col("bin_size")).alias("before"), "part")).alias("b"))
        .select(F.col("source").alias("bin_source"), "b.*")
        .withColumnRenamed("__bin", "cut_bin")
    )
    inside = rows.join(
        last_bin, rows["source"].eqNullSafe(last_bin["bin_source"]) & (rows["__bin"] == last_bin["cut_bin"])
    )
    in_order = Window.partitionBy("source").orderBy("__key", "doc_id")
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    last_row = (
        inside.withColumn("middle", middle)
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("middle") <= F.col("part"), F.struct("__key", "doc_id"))).alias("cut"),
            F.min("__key").alias("first_key"),
        )
        # With no document of the bin taken, the cutoff lies just below its first key.
        .select(
            F.col("source").alias("row_source"),
            F.coalesce(F.col("cut.__key"), F.col("first_key")).alias("cut_key"),
            F.col("cut.doc_id").alias("cut_id"),
        )
    )
    return targets.join(
        last_row, targets["cut_source"].eqNullSafe(last_row["row_source"]), "left"
    ).select("cut_source", "source_size", "target", "epochs", "cut_key", "cut_id")
