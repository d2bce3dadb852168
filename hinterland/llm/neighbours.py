"""Approximate nearest neighbours with balanced posting lists.

Centroids come from repeated halving of a bounded sample, so lists have even
sizes. A vector near a boundary goes to several lists. Centroids are searched
through a neighbour graph held in memory; a query then reads the lists whose
centroids are not much farther than its nearest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hinterland.llm.shared import saved

#: The index is fitted on this many vectors at most; every vector is indexed.
SAMPLE_ROWS = 20_000
LIST_SIZE = 100
MAX_LISTS = 4096
#: A vector joins lists up to this many times farther than its nearest centroid, COPIES at most.
BOUNDARY = 1.1
COPIES = 4
#: A query reads lists up to this many times farther than its nearest centroid: PROBES at most,
#: or this share of all lists if that is more. Where vectors spread evenly, a query's neighbours
#: lie in a nearly constant share of the lists, however many there are.
REACH = 1.6
PROBES = 32
PROBE_SHARE = 0.25
#: Links of a centroid, and centroids where every search begins.
DEGREE = 16
STARTS = 32
#: Nearest centroids that a search keeps to follow, at least.
BEAM = 48
BLOCK_ROWS = 2000
#: Vectors that are compared with the centroids at a time.
ROWS_AT_ONCE = 500
#: Numbers that a comparison of queries and vectors holds at a time.
NUMBERS_AT_ONCE = 1 << 20


class CentroidGraph:
    """Centroids, each linked to its nearest others, searched from a few spread starts."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.squares = (centroids**2).sum(axis=1)
        degree = min(DEGREE, len(centroids))
        self.links = np.concatenate(
            [
                np.argsort(self.squares - 2 * centroids[start : start + ROWS_AT_ONCE] @ centroids.T, axis=1)[:, :degree]
                for start in range(0, len(centroids), ROWS_AT_ONCE)
            ]
        )
        self.starts = np.unique(np.linspace(0, len(centroids) - 1, min(STARTS, len(centroids))).astype(int))

    def search(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Per vector, up to `most` nearest centroids found and their distances, nearest first.

        A place that the walk could not fill has an infinite distance.
        """
        width = min(max(most, BEAM), len(self.centroids))
        opened = max(4, width // 4)
        numbers = max(len(self.starts), opened * self.links.shape[1]) * vectors.shape[1]
        step = max(1, NUMBERS_AT_ONCE // numbers)
        found = [self._walk(vectors[i : i + step], width, opened) for i in range(0, len(vectors), step)]
        ids, squares = (np.concatenate(part)[:, :most] for part in zip(*found))
        return ids, np.sqrt(squares)

    def _walk(self, vectors: np.ndarray, width: int, at_once: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links of the nearest centroids found until the best `width` lead to no better one.

        Only centroids that a link leads to are compared with a vector, and each of them once.
        """
        row = np.arange(len(vectors))[:, None]
        reached = np.broadcast_to(self.starts, (len(vectors), len(self.starts)))
        seen = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        ids = np.zeros((len(vectors), width), dtype=int)
        squares, closed = np.full(ids.shape, np.inf), np.ones(ids.shape, dtype=bool)
        while True:
            # One compared before is among the best already or has `width` better ones.
            fresh = ~seen[row, reached]
            fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            seen[row, reached] = True
            compared = np.full(reached.shape, np.inf)
            compared[fresh] = self._distances(vectors[np.nonzero(fresh)[0]], reached[fresh][:, None])[:, 0]
            ids = np.concatenate([ids, reached], axis=1)
            squares = np.concatenate([squares, compared], axis=1)
            closed = np.concatenate([closed, np.zeros(reached.shape, dtype=bool)], axis=1)
            order = np.lexsort((ids, squares), axis=1)[:, :width]
            ids, squares, closed = (np.take_along_axis(part, order, axis=1) for part in (ids, squares, closed))
            waiting = ~closed & np.isfinite(squares)
            if not waiting.any():
                return ids, squares
            nearest = np.argsort(~waiting, axis=1, kind="stable")[:, :at_once]
            reached = np.sort(self.links[np.take_along_axis(ids, nearest, axis=1)].reshape(len(vectors), -1), axis=1)
            np.put_along_axis(closed, nearest, True, axis=1)

    def _distances(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        products = (self.centroids[ids] @ vectors[:, :, None])[:, :, 0]
        return np.maximum((vectors**2).sum(axis=1)[:, None] + self.squares[ids] - 2 * products, 0)


def balanced_centroids(points: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Means of `lists` groups of nearly equal size, by halving along two-means splits."""
    random = np.random.default_rng(seed)
    done, open_groups = [], [(points, lists)]
    while open_groups:
        group, parts = open_groups.pop()
        if parts <= 1 or len(group) < 2:
            done.append(group.mean(axis=0))
            continue
        left, right = group[random.choice(len(group), 2, replace=False)]
        cut = len(group) * (parts // 2) // parts
        for _ in range(8):
            order = np.argsort(group @ (right - left), kind="stable")
            left, right = group[order[:cut]].mean(axis=0), group[order[cut:]].mean(axis=0)
        open_groups += [(group[order[:cut]], parts // 2), (group[order[cut:]], parts - parts // 2)]
    return np.array(done)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors found for each query, by Euclidean distance.

    `vectors` and `queries` need vec_id and embedding, all of one length.
    Returns query_id, rank (from 1), vec_id, score; a query's own id is no
    result, ties go to the smaller id, and a query has fewer rows if there are
    fewer other vectors. Vectors that are NULL, zero, or hold NULL or
    non-finite components take no part. Other columns are not read.
    """
    points = saved(_usable(vectors))
    # Of equal vectors only the k + 1 smallest ids can be results.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points_once = points.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    total = points.count()
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.unique(np.array([r["embedding"] for r in sample], dtype=np.float64), axis=0)
    lists = min(MAX_LISTS, max(1, total // LIST_SIZE), max(1, len(fitted) // 4))
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph(balanced_centroids(fitted, lists)))

    def listed(most: int, ratio: float):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), ROWS_AT_ONCE):
                    rows = batch.iloc[start : start + ROWS_AT_ONCE]
                    ids, distance = graph.value.search(np.stack(rows["embedding"]).astype(np.float64), most)
                    near = np.isfinite(distance) & (distance <= distance[:, :1] * ratio + 1e-9)
                    yield rows.assign(lists=[list(i[n]) for i, n in zip(ids, near)])

        return place

    columns = "vec_id long, embedding array<double>, lists array<int>"
    members = saved(
        points_once.mapInPandas(listed(COPIES, BOUNDARY), columns).withColumn("list", F.explode("lists")).drop("lists")
    )
    probes = max(PROBES, round(lists * PROBE_SHARE))
    asked = saved(_usable(queries).mapInPandas(listed(probes, REACH), columns))
    asked = asked.withColumn("list", F.explode("lists")).drop("lists")
    # A list's vectors and its queries are both dealt into blocks, so that no task holds
    # all of a list that most vectors or most queries go to.
    sizes = _blocks(members, "block").join(_blocks(asked, "turn"), "list")
    sizes = F.broadcast(sizes)  # MAX_LISTS rows at most
    members = _deal(members.join(sizes, "list"), own="block", every="turn")
    asked = _deal(asked.join(sizes, "list"), own="turn", every="block")

    def compare(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(block):
            block = block.sort_values("vec_id")  # a stable order by distance then leaves ties to the smaller id
            ids, matrix = block["vec_id"].to_numpy(), np.stack(block["embedding"])
            queries, vectors = asking["vec_id"].to_numpy(), np.stack(asking["embedding"])
            step = max(1, NUMBERS_AT_ONCE // matrix.size)
            for start in range(0, len(queries), step):
                distance = np.sqrt(((matrix - vectors[start : start + step, None]) ** 2).sum(axis=2))
                order = np.argsort(distance, axis=1, kind="stable")[:, : k + 1]
                near = pd.DataFrame(
                    {
                        "query_id": np.repeat(queries[start : start + step], order.shape[1]),
                        "vec_id": ids[order].ravel(),
                        "score": np.take_along_axis(distance, order, axis=1).ravel(),
                    }
                )
                found.append(near[near["query_id"] != near["vec_id"]])
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ("list", "block", "turn")
    groups = asked.select(*key, "vec_id", "embedding").groupBy(*key)
    near = groups.cogroup(members.select(*key, "vec_id", "embedding").groupBy(*key))
    found = near.applyInPandas(compare, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Per list, how many blocks of about BLOCK_ROWS its rows fill, as `<name>s`."""
    return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("long").alias(f"{name}s"))


def _deal(rows: DataFrame, own: str, every: str) -> DataFrame:
    """Each row in one block of its own side, once for every block of the other side."""
    others = F.sequence(F.lit(0).cast("long"), F.col(f"{every}s") - 1)
    return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s"))).withColumn(every, F.explode(others))


def _usable(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        vectors.select("vec_id", vector.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    )
