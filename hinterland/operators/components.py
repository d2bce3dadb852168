"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.sources.shared_state import state_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named after its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then its smaller neighbours and itself
    are. Both keep the graph connected and turn each component into a star. Each
    round is saved in the checkpoint folder, so plans stay short.
    """
    state_root(edges.sparkSession)
    edges = _downward(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))).checkpoint()
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _downward(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest)
        edges = _downward(small).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node u to the smaller node v, without loops."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("u"), F.bit_xor(mark), F.sum(F.pmod(mark, F.lit(1 << 30)))).first())
