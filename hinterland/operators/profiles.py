"""Profiles and lookups over the gazetteer dump: per-country and per-code
summaries, duplicate ids, unusable coordinates, name matching reports and
small derived tables for maps and search.

All are single aggregations or joins; none gathers a group in one task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.functions.geo import usable_point
from hinterland.functions.text import fold_name
from hinterland.operators.cleaning import (
    CharterList,
    district_shields,
    inhabited,
    inhabited_predicate,
    shield_candidates,
)
from hinterland.schema import GAZETTEER_COLUMNS


def country_summary(gazetteer: DataFrame) -> DataFrame:
    """Per country_code (NULL its own group): row_count, inhabited, population, max_population."""
    ok = F.coalesce(inhabited_predicate(), F.lit(False))
    return gazetteer.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(ok).alias("inhabited"),
        F.coalesce(F.sum(F.when(ok, F.col("population"))), F.lit(0)).cast("bigint").alias("population"),
        F.max(F.when(ok, F.col("population"))).alias("max_population"),
    )


def feature_code_profile(gazetteer: DataFrame) -> DataFrame:
    """Per (feature_class, feature_code): row_count, populated, population_sum."""
    populated = F.coalesce(F.col("population") > 0, F.lit(False))
    return gazetteer.groupBy("feature_class", "feature_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(populated).alias("populated"),
        F.coalesce(F.sum(F.when(populated, F.col("population"))), F.lit(0)).cast("bigint").alias("population_sum"),
    )


def duplicate_ids(gazetteer: DataFrame) -> DataFrame:
    """Ids with more than one row: row_count and distinct_rows (NULL equals NULL, NaN equals NaN).

    Grouping by all 19 columns treats NULLs and NaNs as equal values, and its
    partial aggregation folds exact repeats map-side before the shuffle.
    """
    per_row = gazetteer.groupBy(*GAZETTEER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("geonameid")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select("geonameid", F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def coordinate_problem():
    """Why a row's coordinates cannot place it on the map, or NULL: the first of
    'null', 'nan', 'out_of_range' and 'null_island'."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("null"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("nan"))
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("out_of_range"))
        .when((lat == 0) & (lon == 0), F.lit("null_island"))
    )


def coordinate_anomalies(gazetteer: DataFrame) -> DataFrame:
    """Rows whose coordinates cannot place them, with the problem."""
    found = gazetteer.select("geonameid", "latitude", "longitude", coordinate_problem().alias("problem"))
    return found.filter(F.col("problem").isNotNull())


def name_collisions(gazetteer: DataFrame, charter: CharterList) -> DataFrame:
    """Charter names carried by inhabited places in two or more districts."""
    places = inhabited(gazetteer).filter(F.col("admin2_code").isNotNull())
    names = F.array_distinct(F.array("name", "asciiname"))
    carried = places.select(F.explode(names).alias("charter_name"), "admin2_code", "population")
    hits = charter.only_listed(carried, "charter_name")
    return (
        hits.groupBy("charter_name")
        .agg(
            F.count_distinct("admin2_code").alias("districts"),
            F.max("population").alias("max_population"),
            F.min("population").alias("min_population"),
        )
        .filter(F.col("districts") >= 2)
        .select(F.col("charter_name").alias("name"), "districts", "max_population", "min_population")
    )


def listed_name_matches(gazetteer: DataFrame, charter_table: DataFrame, charter: CharterList) -> DataFrame:
    """Per charter entry: row_count, districts and the districts where it became the shield."""
    base = inhabited(gazetteer)
    shields = district_shields(shield_candidates(base, charter)).select("admin2_code", "shield_id")

    def entries(names, kind: str):
        return F.transform(names, lambda n: F.struct(n.alias("name"), F.lit(kind).alias("match_kind")))

    carried = F.array_union(
        entries(F.array_distinct(F.array("name", "asciiname")), "name"),
        entries(charter.aliases_in("alternatenames"), "alias"),
    )
    hits = (
        base.select("geonameid", "admin2_code", F.explode(carried).alias("m"))
        .select("geonameid", "admin2_code", "m.name", "m.match_kind")
        .join(charter_table, ["name", "match_kind"], "left_semi")
    )
    matched_ids = hits.select("name", "match_kind", F.col("geonameid").alias("shield_id")).distinct()
    shield_hits = (
        matched_ids.join(shields, "shield_id")
        .groupBy("name", "match_kind")
        .agg(F.count_distinct("admin2_code").alias("shields"))
    )
    per_name = hits.groupBy("name", "match_kind").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("admin2_code").alias("districts")
    )
    return (
        charter_table.select("name", "match_kind")
        .join(per_name, ["name", "match_kind"], "left")
        .join(shield_hits, ["name", "match_kind"], "left")
        .select(
            "name",
            "match_kind",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("districts", F.lit(0)).cast("bigint").alias("districts"),
            F.coalesce("shields", F.lit(0)).cast("bigint").alias("shields"),
        )
    )


def folded_name_matches(gazetteer: DataFrame, charter: CharterList) -> DataFrame:
    """Inhabited rows whose name misses every charter name exactly but matches
    one after folding case, outer blanks and Unicode form."""
    folded = (
        charter.names(gazetteer)
        .groupBy(fold_name("listed").alias("folded"))
        .agg(F.min("listed").alias("charter_name"))
    )
    rows = inhabited(gazetteer).join(charter.names(gazetteer), F.col("name") == F.col("listed"), "left_anti")
    return (
        rows.withColumn("folded", fold_name("name"))
        .join(folded, "folded")
        .select("geonameid", "name", "charter_name", "admin2_code", "population")
    )


def alternate_name_index(gazetteer: DataFrame) -> DataFrame:
    """(geonameid, alt_name): every distinct trimmed alternate name of an inhabited place."""
    pieces = F.explode(F.split(F.col("alternatenames"), ",", -1)).alias("piece")
    return (
        inhabited(gazetteer)
        .select("geonameid", pieces)
        .select("geonameid", F.trim("piece").alias("alt_name"))
        .filter(F.col("alt_name") != "")
        .distinct()
    )


def places_with_district(gazetteer: DataFrame, districts: DataFrame) -> DataFrame:
    """Every inhabited row with its district code (country.admin1.admin2) and name."""
    code = F.concat_ws(".", "country_code", "admin1_code", "admin2_code")
    code = F.when(
        F.col("country_code").isNotNull() & F.col("admin1_code").isNotNull() & F.col("admin2_code").isNotNull(),
        code,
    )
    rows = inhabited(gazetteer).select("geonameid", "name", code.alias("district_code"))
    names = districts.select(F.col("code").alias("district_code"), F.col("name").alias("district_name"))
    return rows.join(names, "district_code", "left").select("geonameid", "name", "district_code", "district_name")


def distinct_names_approx(gazetteer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country, a HyperLogLog++ estimate of distinct inhabited place names."""
    return (
        inhabited(gazetteer)
        .filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.approx_count_distinct("name", rsd).alias("distinct_names"))
    )


def population_quantiles_approx(gazetteer: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: row_count and approximate p50, p90, p99 of inhabited population."""
    q = F.percentile_approx("population", [0.5, 0.9, 0.99], accuracy)
    return (
        inhabited(gazetteer)
        .filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select(
            "country_code",
            "row_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def district_population(places: DataFrame) -> DataFrame:
    """Per district: places, population, and the largest place (ties to the lowest id)."""
    largest = F.min_by(
        F.struct(F.col("geonameid").alias("id"), F.col("population").alias("pop")),
        F.struct(-F.col("population").cast("decimal(20,0)"), F.col("geonameid")),
    )
    return (
        places.filter(F.col("admin2_code").isNotNull())
        .groupBy("admin2_code")
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.sum("population").alias("population"),
            largest.alias("_l"),
        )
        .select(
            "admin2_code",
            "places",
            F.col("population").cast("bigint"),
            F.col("_l.id").alias("largest_id"),
            F.col("_l.pop").alias("largest_population"),
        )
    )


def grid_density(places: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Places and people per grid cell: cell = floor(coordinate * cells_per_degree)."""
    scale = F.lit(cells_per_degree)
    return (
        places.filter(usable_point("latitude", "longitude"))
        .select(
            F.floor(F.col("latitude") * scale).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * scale).cast("int").alias("cell_lon"),
            "population",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("places"), F.sum("population").cast("bigint").alias("population"))
    )
