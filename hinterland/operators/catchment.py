"""Building blocks of the catchment assignment.

Places split at a population threshold into metros and towns. A metro reaches
out to a radius that grows with its population; every town within reach of
some metro is captured by the one with the strongest distance-decay impact.
These operators are lazy; `hinterland.plans.catchment_run` iterates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.geo import impact, influence_radius_km
from hinterland.operators.spatial import pairs_within
from hinterland.params import CatchmentParams, DEFAULT_PARAMS


def split_by_threshold(places: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """(metros, towns): population >= threshold, and population < threshold.

    A place with no population is in neither.
    """
    metros = places.filter(F.col("population") >= F.lit(threshold))
    towns = places.filter(F.col("population") < F.lit(threshold))
    return metros, towns


def initial_metros(places: DataFrame, params: CatchmentParams = DEFAULT_PARAMS) -> DataFrame:
    """Metros with their starting radius: geonameid, name, population, coordinates, radius_km."""
    metros, _ = split_by_threshold(places, params.threshold)
    return metros.select(
        "geonameid",
        "name",
        "population",
        "latitude",
        "longitude",
        influence_radius_km("population", params.min_r, params.max_r).alias("radius_km"),
    )


def candidate_pairs(
    towns: DataFrame, metros: DataFrame, max_km: float, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Every (town, metro) pair within max_km: town_id, metro_id, distance_km.

    Any pair a round can use is here, because no radius reaches max_r.
    """
    pairs = pairs_within(
        towns.select(*keys, "geonameid", "latitude", "longitude"),
        metros.select(*keys, "geonameid", "latitude", "longitude"),
        max_km,
        keys=keys,
    )
    return pairs.select(
        *keys,
        F.col("l_geonameid").alias("town_id"),
        F.col("r_geonameid").alias("metro_id"),
        "distance_km",
    )


def score_in_reach(pairs: DataFrame, radii: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs within the metro's current radius, with their impact.

    `radii` holds (keys..., metro_id, radius_km).
    """
    return (
        pairs.join(radii, [*keys, "metro_id"], "inner")
        .filter(F.col("distance_km") <= F.col("radius_km"))
        .withColumn("impact", impact("distance_km", "radius_km"))
    )


def strongest_metro(scored: DataFrame, keys: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """For each town, the metro with the largest impact, ties to the lowest metro id.

    Returns (keys..., town_id, metro_id, distance_km, impact, carry...). A
    partial aggregation, so a town in reach of many metros is combined
    before the shuffle.
    """
    best = F.min_by(
        F.struct(
            F.col("metro_id").alias("metro_id"),
            F.col("distance_km").alias("distance_km"),
            F.col("impact").alias("impact"),
            *[F.col(c).alias(c) for c in carry],
        ),
        F.struct(-F.col("impact"), F.col("metro_id")),
    )
    return (
        scored.groupBy(*keys, "town_id")
        .agg(best.alias("_w"))
        .select(
            *keys,
            "town_id",
            F.col("_w.metro_id").alias("metro_id"),
            F.col("_w.distance_km").alias("distance_km"),
            F.col("_w.impact").alias("impact"),
            *[F.col(f"_w.{c}").alias(c) for c in carry],
        )
    )


def first_round_scores(places: DataFrame, params: CatchmentParams = DEFAULT_PARAMS) -> DataFrame:
    """Every (town, metro) pair in reach of the metro's starting radius, with impact."""
    metros = initial_metros(places, params)
    _, towns = split_by_threshold(places, params.threshold)
    pairs = candidate_pairs(towns, metros, params.max_r)
    return score_in_reach(pairs, metros.select(F.col("geonameid").alias("metro_id"), "radius_km"))


def round_one_captures(places: DataFrame, params: CatchmentParams = DEFAULT_PARAMS) -> DataFrame:
    """The first round's winner of every town in reach of at least one metro.

    Columns: geonameid (town), metro_id, metro_name, distance_km, impact.
    """
    best = strongest_metro(first_round_scores(places, params))
    names = places.select(F.col("geonameid").alias("metro_id"), F.col("name").alias("metro_name"))
    return best.join(names, "metro_id", "left").select(
        F.col("town_id").alias("geonameid"), "metro_id", "metro_name", "distance_km", "impact"
    )


def round_one_gains(places: DataFrame, params: CatchmentParams = DEFAULT_PARAMS) -> DataFrame:
    """Towns and people each metro captures in the first round."""
    caps = strongest_metro(first_round_scores(places, params))
    pops = places.select(F.col("geonameid").alias("town_id"), "population")
    return (
        caps.join(pops, "town_id", "inner")
        .groupBy("metro_id")
        .agg(F.sum("population").alias("gained_pop"), F.count(F.lit(1)).alias("gained_towns"))
    )


def contested_towns(places: DataFrame, params: CatchmentParams = DEFAULT_PARAMS) -> DataFrame:
    """Towns in first-round reach of two or more metros, with winner and runner-up.

    Metros rank by impact descending, then id. The leader and the runner-up
    each come from a partial aggregation (a minimum over the ranking key), so
    no town's pairs are ever gathered in one place.
    """
    scored = first_round_scores(places, params)
    entry = F.struct(
        (-F.col("impact")).alias("neg"), F.col("metro_id").alias("metro_id"), F.col("impact").alias("imp")
    )
    agg = (
        scored.groupBy("town_id")
        .agg(F.count(F.lit(1)).alias("metros_in_reach"), F.min(entry).alias("_b"))
        .filter(F.col("metros_in_reach") >= 2)
    )
    # Runner-up: best among the pairs that are not the winner.
    others = (
        scored.join(agg.select("town_id", F.col("_b.metro_id").alias("_w")), "town_id")
        .filter(F.col("metro_id") != F.col("_w"))
        .groupBy("town_id")
        .agg(F.min(entry).alias("_s"))
    )
    return agg.join(others, "town_id").select(
        F.col("town_id").alias("geonameid"),
        "metros_in_reach",
        F.col("_b.metro_id").alias("best_metro_id"),
        F.col("_b.imp").alias("best_impact"),
        F.col("_s.metro_id").alias("second_metro_id"),
        F.col("_s.imp").alias("second_impact"),
    )
