"""Totals of clean places at every level of the administrative hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.operators.cleaning import WHOLE_DISTRICT

LEVELS = ("all", "country", "province", "district")


def largest_row_per_place(places: DataFrame) -> DataFrame:
    """One row per geonameid: the largest population, ties to the smallest codes (NULL first)."""
    first = F.min(F.struct((-F.col("population").cast("decimal(20,0)")).alias("order"), *WHOLE_DISTRICT, "population"))
    return places.groupBy("geonameid").agg(first.alias("r")).select("geonameid", "r.population", *[f"r.{c}" for c in WHOLE_DISTRICT])


def region_totals(places: DataFrame, metro_threshold: int) -> DataFrame:
    """Places, people, metros and the largest place of the whole table and of every region.

    places: one row per geonameid with population and the district's three codes.
    Returns one row per region: level ('all', 'country', 'province' or
    'district'), the codes, places, population, metros and largest_id (ties to
    the lowest id). A code below the row's level is NULL; at its level or above, a
    NULL code is a region of its own. One pass with grouping sets does all levels,
    and each region is combined before the shuffle.
    """
    people = F.col("population").cast("decimal(20,0)")
    rolled = places.rollup(*WHOLE_DISTRICT).agg(
        F.grouping_id().alias("below"),
        F.count(F.lit(1)).alias("places"),
        F.sum("population").cast("bigint").alias("population"),
        F.count_if(F.col("population") >= metro_threshold).alias("metros"),
        F.min_by("geonameid", F.struct(-people, "geonameid")).alias("largest_id"),
    )
    # The grouping id has one bit for each code that is left out, the lowest level first.
    level = F.element_at(F.array(*[F.lit(name) for name in reversed(LEVELS)]), F.bit_count("below") + 1)
    # An empty table still has a grand total, of nothing.
    return rolled.where("places > 0").select(
        level.alias("level"), *WHOLE_DISTRICT, "places", "population", "metros", "largest_id"
    )
