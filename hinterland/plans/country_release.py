"""The periodic release: hand-off and catchments of every country after the daily files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.operators.cleaning import WHOLE_DISTRICT, CharterList, clean_places, exportable
from hinterland.params import DEFAULT_PARAMS, CatchmentParams
from hinterland.plans.catchment_run import CatchmentRun, single_scenario
from hinterland.schema import COUNTRY_PLACE_COLUMNS
from hinterland.sources.place_export import write_places_csv
from hinterland.sources.tables import as_dumped

COUNTS = ("places_before", "places_after", "captured_before", "captured_after", "moved_towns")


def publish_release(
    spark: SparkSession,
    before: DataFrame,
    after: DataFrame,
    quarantined: DataFrame,
    charter: CharterList,
    out_dir: str,
    state_dir: str,
    params: CatchmentParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish the places and catchments of `after`, and report per country what changed since `before`.

    Both tables are gazetteers with one record per id. Each country's places are
    assigned by themselves; those without a country form one of their own. Writes
    into out_dir, replacing the last release: `handoff` (a folder of clean places
    per country), `town_metros` (every town with its metro, or NULL) and
    `quarantine` (change lines that could not be applied). Every report goes to
    a new folder below `reports`. state_dir belongs to this pair of tables: a stopped
    release continues there.

    Returns the report: country_code and COUNTS. A moved town is one both times
    and has another metro, or has one only once.
    """
    runs = {}
    for name, table in (("before", before), ("after", after)):
        places = exportable(clean_places(as_dumped(table), charter, WHOLE_DISTRICT, COUNTRY_PLACE_COLUMNS))
        if name == "after":
            write_places_csv(places, os.path.join(out_dir, "handoff"), COUNTRY_PLACE_COLUMNS, by=["country_code"])
        by_country = places.withColumnRenamed("country_code", "region")
        runs[name] = CatchmentRun(spark, by_country, single_scenario(params), os.path.join(state_dir, name)).run()
    country = F.nullif("region", F.lit("")).alias("country_code")
    town_metros = runs["after"].towns().select(country, "geonameid", "name", "population", "metro_id", "distance_km")
    town_metros.write.mode("overwrite").parquet(os.path.join(out_dir, "town_metros"))
    quarantined.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    report = os.path.join(out_dir, "reports", uuid.uuid4().hex)
    _changes_by_country(runs["before"], runs["after"]).select(country, *COUNTS).write.parquet(report)
    return spark.read.parquet(report)


def _changes_by_country(before: CatchmentRun, after: CatchmentRun) -> DataFrame:
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("region").agg(F.count("*").alias("n")).withColumn("what", F.lit(name))

    old, new = (run.towns().select("region", "geonameid", "metro_id") for run in (before, after))
    both = old.withColumnRenamed("metro_id", "old_metro").join(new, ["region", "geonameid"])
    parts = [
        counted(before.sites(), "places_before"),
        counted(after.sites(), "places_after"),
        counted(old.where("metro_id IS NOT NULL"), "captured_before"),
        counted(new.where("metro_id IS NOT NULL"), "captured_after"),
        counted(both.where("NOT old_metro <=> metro_id"), "moved_towns"),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("region").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == c, F.col("n"))), F.lit(0)).alias(c) for c in COUNTS]
    )
