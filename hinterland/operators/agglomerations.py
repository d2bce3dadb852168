"""Groups of places that belong together: several records of one place, and continuous urban areas.

Both link places by distance and follow the links. Places at one position are
folded into a single point first, so a position that many records share costs one
comparison instead of the square of their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.text import fold_name
from hinterland.operators.components import connected_components
from hinterland.operators.spatial import materialize, pairs_within

SAME_PLACE_KM = 1.0
AREA_LINK_KM = 5.0
CORE_PEOPLE = 20_000

# Few places share a name, so cubes of several times the distance still hold few of them.
NAMESAKE_CUBES = 4


def duplicate_place_groups(places: DataFrame, max_km: float = SAME_PLACE_KM) -> DataFrame:
    """Places that are one place under several ids.

    places: one row per geonameid with name, population and usable coordinates.
    Two are linked if their names are equal but for case, outer blanks and Unicode
    form and they are at most `max_km` apart; links are followed. Returns the
    places in groups of two or more: geonameid, name, population, group_id (the
    group's lowest id), places (how many) and keep (true for the most populous,
    ties to the lowest id). Places without a name are linked with nothing.
    """
    named, _ = materialize(places.withColumn("folded", fold_name("name")).where("folded != ''"))
    spot = ["folded", "latitude", "longitude"]
    points = named.groupBy(*spot).agg(F.min("geonameid").alias("point"))
    near = pairs_within(points, points, max_km, keys=("folded",), side_km=NAMESAKE_CUBES * max_km)
    near = near.where("l_point < r_point")
    shared = named.join(points, spot).where("geonameid != point")
    links = near.select(F.col("l_point").alias("a"), F.col("r_point").alias("b")).union(
        shared.select("point", "geonameid")
    )
    grouped = named.select("geonameid", "name", "population").join(
        connected_components(links).withColumnRenamed("node", "geonameid"), "geonameid"
    )
    first = F.min_by("geonameid", F.struct(-F.col("population").cast("decimal(20,0)"), "geonameid"))
    groups = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("places"), first.alias("kept"))
    return grouped.join(groups, "component").select(
        "geonameid",
        "name",
        "population",
        F.col("component").alias("group_id"),
        "places",
        (F.col("geonameid") == F.col("kept")).alias("keep"),
    )


def urban_areas(places: DataFrame, link_km: float = AREA_LINK_KM, core_people: int = CORE_PEOPLE) -> DataFrame:
    """Continuous urban areas: dense places linked with each other, and what lies next to them.

    places: one row per geonameid with name, population and usable coordinates. A
    place is core if `core_people` or more live within `link_km` of it. Core places
    within `link_km` of each other are in one area; links are followed. Any other
    place within reach of a core place joins the nearest one's area, ties to the
    lowest id. Returns the places in areas: geonameid, name, population, core,
    area_id (the most populous core place, ties to the lowest id), area_places and
    area_population.
    """
    places, _ = materialize(places.select("geonameid", "name", "population", "latitude", "longitude"))
    spot = ["latitude", "longitude"]
    points, _ = materialize(places.groupBy(*spot).agg(F.min("geonameid").alias("point"), F.sum("population").alias("people")))
    # Every pair comes in both directions, and each point with itself.
    near, _ = materialize(
        pairs_within(points, points, link_km).select(
            F.col("l_point").alias("point"), F.col("r_point").alias("other"), F.col("r_people").alias("people"), "distance_km"
        )
    )
    core, _ = materialize(near.groupBy("point").agg(F.sum("people").alias("around")).where(F.col("around") >= core_people))
    core = core.select("point")
    next_to_core = near.join(core.withColumnRenamed("point", "other"), "other", "left_semi")
    links = next_to_core.join(core, "point", "left_semi").where("point <= other")
    joined = connected_components(links.select(F.col("point").alias("a"), F.col("other").alias("b")))
    area = F.coalesce("component", "point").alias("area")
    areas = core.join(joined, F.col("point") == F.col("node"), "left").select("point", area, F.lit(True).alias("core"))
    nearest = (
        next_to_core.join(core, "point", "left_anti")
        .groupBy("point")
        .agg(F.min_by("other", F.struct("distance_km", "other")).alias("other"))
        .join(areas.select(F.col("point").alias("other"), "area"), "other")
        .select("point", "area", F.lit(False).alias("core"))
    )
    members = places.join(points.select(*spot, "point"), spot).join(areas.union(nearest), "point")
    members, _ = materialize(members.select("geonameid", "name", "population", "core", "area"))
    people = -F.col("population").cast("decimal(20,0)")
    totals = members.groupBy("area").agg(
        F.min_by("geonameid", F.struct(~F.col("core"), people, "geonameid")).alias("area_id"),
        F.count(F.lit(1)).alias("area_places"),
        F.sum("population").cast("bigint").alias("area_population"),
    )
    return members.join(totals, "area").drop("area")
