"""Find the district of places that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.operators.cleaning import CharterList, charter_matches, district_shields, inhabited
from hinterland.operators.profiles import coordinate_problem
from hinterland.operators.spatial import nearest_by_position

PROVINCE = ("country_code", "admin1_code")


def fill_missing_districts(gazetteer: DataFrame, charter: CharterList) -> DataFrame:
    """Inhabited places without a district, with that of the nearest place that has one.

    The nearest place (the donor) is looked for in the same country and province,
    however far; ties go to the lowest id, then to the smallest code. Places that
    can't be put on the map, that lack a country or province, or whose province has
    no donor keep NULL. `escaped` tells whether the charter-city shield would remove
    the place if it had the code found, so that it only survives by lacking one.
    Repeated rows stay repeated.
    """
    places = charter_matches(inhabited(gazetteer), charter)
    shields = district_shields(places.where("matched_by IS NOT NULL"))
    on_map = places.where(coordinate_problem().isNull())
    donors = on_map.where("admin2_code IS NOT NULL").withColumn("donor", F.struct("geonameid", "admin2_code"))
    lacking = places.where("admin2_code IS NULL").drop("admin2_code")
    # Donors are as dense as places are, so the search ends in cubes of 2 km.
    near = nearest_by_position(on_map.where("admin2_code IS NULL"), donors, "donor", PROVINCE, levels=6)
    found = lacking.join(near, [*PROVINCE, "latitude", "longitude"], "left").withColumn(
        "admin2_code", F.col("r_donor.admin2_code")
    )
    population, shield = F.col("population"), F.col("shield_population")
    takes_over = F.col("matched_by").isNotNull() & (
        (population > shield) | ((population == shield) & (F.col("geonameid") < F.col("shield_id")))
    )
    return found.join(shields, "admin2_code", "left").select(
        "geonameid",
        "name",
        "population",
        "admin2_code",
        F.col("r_donor.geonameid").alias("donor_id"),
        "distance_km",
        F.coalesce((F.col("geonameid") != F.col("shield_id")) & ~takes_over, F.lit(False)).alias("escaped"),
    )
