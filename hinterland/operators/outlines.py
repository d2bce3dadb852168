"""Outlines of catchments: the convex hull of each metro's places."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A catchment with more positions than this is first reduced in parts of about this size.
PART = 50_000


def _turn(a: tuple, b: tuple, c: tuple) -> float | Fraction:
    """Positive if the way from a over b to c turns left, zero if it is straight."""
    p, q = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(p - q) > 1e-12 * (abs(p) + abs(q)):
        return p - q
    a, b, c = (tuple(map(Fraction, point[:2])) for point in (a, b, c))
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def convex_hull(points: list[tuple]) -> list[tuple]:
    """Corners counter-clockwise from the smallest point; only the first two fields of a point count."""

    def chain(ordered: list[tuple]) -> list[tuple]:
        corners = []
        for point in ordered:
            while len(corners) > 1 and _turn(corners[-2], corners[-1], point) <= 0:
                corners.pop()
            corners.append(point)
        return corners[:-1]

    ordered = sorted({point[:2]: point for point in points}.values())
    return chain(ordered) + chain(ordered[::-1]) if len(ordered) > 1 else ordered


def _corners(group: pd.DataFrame) -> pd.DataFrame:
    hull = convex_hull(list(group[["x", "latitude", "longitude"]].itertuples(index=False, name=None)))
    out = pd.DataFrame(hull, columns=["x", "latitude", "longitude"])
    return out.assign(metro_id=group["metro_id"].iloc[0], corner=range(1, len(out) + 1))


def _whole_turns(degrees):
    """An angle brought into [-180, 180); one that is there already stays exactly as it is."""
    return degrees - 360 * F.floor((degrees + 180) / 360)


def catchment_outlines(edges: DataFrame) -> DataFrame:
    """One row per corner of each metro's outline: metro_id, corner, latitude, longitude.

    edges: captured towns with latitude, longitude, metro_id, target_lat and
    target_lon (the metro's place). The outline is convex on a plane of degrees
    around the metro, so that the date line doesn't cut it. Corners count from 1,
    counter-clockwise from the westernmost, the southernmost of several. Places on
    an edge are no corners; if all lie on one line, its ends are.
    """
    towns = edges.select("metro_id", "latitude", "longitude", F.col("target_lon").alias("middle"))
    metros = edges.select("metro_id", "target_lat", "target_lon", "target_lon").distinct().toDF(*towns.columns)
    points = towns.unionByName(metros).select(
        "metro_id",
        _whole_turns(F.col("longitude") - F.col("middle")).alias("x"),
        F.struct("latitude", _whole_turns(F.col("longitude")).alias("longitude")).alias("place"),
    )
    # Of the places on one meridian only the outer two can be corners.
    outer = points.groupBy("metro_id", "x").agg(F.array(F.min("place"), F.max("place")).alias("ends"))
    parts = outer.groupBy("metro_id").agg(F.ceil(F.count("*") / PART).alias("parts"))
    outer = outer.join(parts, "metro_id").select(
        "metro_id", "x", F.pmod(F.xxhash64("x"), "parts").alias("part"), F.inline("ends")
    )
    schema = "metro_id long, corner int, x double, latitude double, longitude double"
    reduced = outer.groupBy("metro_id", "part").applyInPandas(_corners, schema)
    return reduced.groupBy("metro_id").applyInPandas(_corners, schema).drop("x")
