"""Data-quality checks of a place table, returned as report DataFrames.

Expectations count, in one aggregation pass, how many non-NULL values a
column has (evaluated) and how many break the rule (unexpected). NULLs are
ignored and a column with no values passes. The impostor audit counts the
rows that share a district with a charter city but carry another id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hinterland.operators.cleaning import CharterList


@dataclass(frozen=True)
class Expectation:
    """A rule on one column.

    unexpected: predicate true for a value that breaks the rule.
    mostly: the share of values that must pass; 1.0 means every value.
    """

    check_name: str
    column_name: str
    unexpected: Column
    mostly: float = 1.0


def expect_at_least(name: str, column: str, min_value) -> Expectation:
    return Expectation(name, column, F.col(column) < F.lit(min_value))


def expect_not_in_set(name: str, column: str, values) -> Expectation:
    return Expectation(name, column, F.col(column).isin(list(values)))


def expect_in_set(name: str, column: str, values, mostly: float = 1.0) -> Expectation:
    return Expectation(name, column, ~F.col(column).isin(list(values)), mostly)


def standard_report(places: DataFrame, charter: CharterList) -> DataFrame:
    """The report on the four checks that a cleaned place table must pass."""
    checks = [
        expect_at_least("population_at_least_1", "population", 1),
        expect_not_in_set("no_sections", "feature_code", ["PPLX"]),
        Expectation("listed_name_share", "name", ~F.col("_is_listed"), mostly=0.01),
        expect_in_set("class_is_p", "feature_class", ["P"]),
    ]
    return expectation_report(charter.flagged(places, "name", "_is_listed"), checks)


def expectation_report(df: DataFrame, checks: list[Expectation]) -> DataFrame:
    """check_name, column_name, evaluated, unexpected, success; one scan for all checks."""
    aggs = []
    for i, chk in enumerate(checks):
        present = F.col(chk.column_name).isNotNull()
        aggs.append(F.count(chk.column_name).alias(f"e{i}"))
        aggs.append(F.count_if(present & F.coalesce(chk.unexpected, F.lit(False))).alias(f"u{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(chk.check_name).alias("check_name"),
                F.lit(chk.column_name).alias("column_name"),
                F.col(f"e{i}").alias("evaluated"),
                F.col(f"u{i}").alias("unexpected"),
                F.lit(chk.mostly).alias("mostly"),
            )
            for i, chk in enumerate(checks)
        ]
    )
    out = counts.select(F.explode(rows).alias("r")).select("r.*")
    success = F.when(
        F.col("mostly") >= 1.0, F.col("unexpected") == 0
    ).otherwise(
        (F.col("evaluated") - F.col("unexpected")).cast("double") >= F.col("mostly") * F.col("evaluated")
    )
    return out.withColumn("success", (F.col("evaluated") == 0) | success).drop("mostly")


def top_listed(places: DataFrame, charter: CharterList, k: int = 10) -> DataFrame:
    """The k most populous rows whose name is a charter name: rank, name, admin2_code, geonameid, population.

    Ordered by population descending (NULL last), then geonameid; repeated
    rows keep separate ranks. The limit is taken per partition first, so
    at most k rows per partition reach the final ranking.
    """
    listed = charter.only_listed(places)
    top = listed.orderBy(F.col("population").desc_nulls_last(), F.col("geonameid").asc()).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col("population").desc_nulls_last(), F.col("geonameid").asc())
    )
    return top.select(
        rank.cast("int").alias("rank"), "name", "admin2_code", "geonameid", "population"
    )


def impostors(places: DataFrame, cities: DataFrame) -> DataFrame:
    """`cities` (with admin2_code, geonameid) plus `impostors`: rows of `places`
    in the same district with another id. A NULL district counts 0.

    Counting per (district, id) and per district replaces a pairwise match,
    so a crowded district is aggregated map-side, never gathered. Other
    districts are left out before the counting.
    """
    per_id = (
        places.join(cities.select("admin2_code").distinct(), "admin2_code", "left_semi")
        .groupBy("admin2_code", "geonameid")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_district = per_id.groupBy("admin2_code").agg(F.sum("rows").alias("district_rows"))
    out = (
        cities.join(per_district, "admin2_code", "left")
        .join(per_id, ["admin2_code", "geonameid"], "left")
        .withColumn(
            "impostors",
            (F.coalesce("district_rows", F.lit(0)) - F.coalesce("rows", F.lit(0))).cast("bigint"),
        )
    )
    return out.drop("district_rows", "rows")


def impostor_audit(places: DataFrame, charter: CharterList, k: int = 10) -> DataFrame:
    """For each of the k largest charter-named places: rank, name, admin2_code, geonameid, impostors."""
    top = top_listed(places, charter, k)
    return impostors(places, top).select("rank", "name", "admin2_code", "geonameid", "impostors")


def impostor_audit_full(places: DataFrame, charter: CharterList) -> DataFrame:
    """Impostors around every charter-named place with a district, one row per id.

    For an id with several such rows the row with the largest population,
    then the smallest name, gives its name and district.
    """
    named = charter.only_listed(places.filter(F.col("admin2_code").isNotNull()))
    pop = F.col("population").cast("decimal(20,0)")
    one = (
        named.groupBy("geonameid")
        .agg(
            F.min_by(
                F.struct(F.col("name").alias("name"), F.col("admin2_code").alias("admin2_code")),
                F.struct(pop.isNull(), -pop, F.col("name")),
            ).alias("_r")
        )
        .select("geonameid", "_r.name", "_r.admin2_code")
    )
    return impostors(places, one).select("geonameid", "name", "admin2_code", "impostors")
