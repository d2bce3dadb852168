"""Ready-made jobs over a folder of gazetteer tables.

Every function takes a SparkSession and `tables_dir`, a folder holding one
Parquet dataset per table (gazetteer, gazetteer_changes, gazetteer_deletes,
place_exports, admin2_districts, charter_cities, scenarios), and returns a
DataFrame. Jobs that iterate or write (the catchment runs, the export, the
merged gazetteer, the quality gate) keep their state under the configured
checkpoint folder, in a subfolder named after the input files and
parameters; running such a job again on unchanged files reuses or resumes
that state instead of starting over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from hinterland.functions.geo import usable_point
from hinterland.functions.text import parse_iso_date
from hinterland.operators import agglomerations as A
from hinterland.operators import catchment as C
from hinterland.operators import cleaning as K
from hinterland.operators import history as H
from hinterland.operators import profiles as P
from hinterland.operators import quality as Q
from hinterland.operators import snapshots as S
from hinterland.operators.change_sketches import (
    changed_places_each_period,
    read_daily_sketches,
    store_daily_sketches,
)
from hinterland.operators.districts import fill_missing_districts as districts_of_nearest
from hinterland.operators.handoff_drift import handoff_drift as drift_from
from hinterland.operators.outlines import catchment_outlines as outlines_of
from hinterland.operators.regions import largest_row_per_place
from hinterland.operators.regions import region_totals as totals_by_region
from hinterland.operators.spatial import nearest, pairs_within
from hinterland.params import DEFAULT_PARAMS, CatchmentParams
from hinterland.plans.catchment_run import (
    CatchmentRun,
    scenarios_from_table,
    single_scenario,
)
from hinterland.plans.country_release import publish_release
from hinterland.plans.export_job import export_clean_places as write_clean_places
from hinterland.plans.incremental_clean import clean_incrementally
from hinterland.plans.quality_gate import gate_report, write_gate_report
from hinterland.schema import COUNTRY_PLACE_COLUMNS, GAZETTEER_COLUMNS
from hinterland.sources.shared_state import durable_root
from hinterland.sources import change_files as CF
from hinterland.sources import place_export as PE
from hinterland.sources.fingerprint import files_fingerprint
from hinterland.sources.tables import as_dumped, read_charter_cities, read_gazetteer, read_table, table_path

log = logging.getLogger(__name__)

METRO_COLUMNS = [
    "geonameid", "name", "population", "latitude", "longitude",
    "current_pop", "added_pop", "added_towns", "radius_km", "growth_pct",
]

# The day snapshot_as_of rebuilds by default.
SNAPSHOT_DAY = dt.date(2026, 11, 30)


# -- inputs --------------------------------------------------------------
def _gaz(spark, d) -> DataFrame:
    return read_gazetteer(spark, d)


def _charter(spark, d) -> K.CharterList:
    return K.CharterList.from_table(read_charter_cities(spark, d))


def _changes(spark, d) -> DataFrame:
    return read_table(spark, d, "gazetteer_changes").select("file_name", "line_no", "file_date", "line")


def _deletes(spark, d) -> DataFrame:
    return read_table(spark, d, "gazetteer_deletes").select("geonameid", "name", "comment", "file_date")


def _merged(spark, d, as_of: dt.date | None = None) -> DataFrame:
    return S.merge_dump(_gaz(spark, d), CF.applicable_changes(_changes(spark, d)), _deletes(spark, d), as_of)


def _state_dir(spark, d, kind: str, tables: list[str], extra: str = "") -> str:
    fp = files_fingerprint(spark, [table_path(d, t) for t in tables])
    tag = f"{fp}-{hashlib.sha1(extra.encode('utf-8')).hexdigest()[:8]}" if extra else fp
    return os.path.join(durable_root(spark), "hinterland", kind, tag)


# -- cleaning ------------------------------------------------------------
def inhabited_places(spark: SparkSession, d: str) -> DataFrame:
    """Populated places of the allowed kinds with a positive population, all 19 columns."""
    return K.inhabited(_gaz(spark, d))


def shield_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Inhabited rows marked as a charter city by name, ascii name or alias."""
    c = _charter(spark, d)
    return K.shield_candidates(K.inhabited(_gaz(spark, d)), c).select(
        "geonameid", "name", "asciiname", "admin2_code", "population", "matched_by"
    )


def district_shields(spark: SparkSession, d: str) -> DataFrame:
    """Per district with charter candidates, the most populous candidate."""
    c = _charter(spark, d)
    return K.district_shields(K.shield_candidates(K.inhabited(_gaz(spark, d)), c))


def clean_places(spark: SparkSession, d: str) -> DataFrame:
    """Inhabited places after the charter-city shield rule."""
    return K.clean_places(_gaz(spark, d), _charter(spark, d))


def removed_by_shield(spark: SparkSession, d: str) -> DataFrame:
    """Inhabited records removed by their district's shield, with the shield id."""
    c = _charter(spark, d)
    base = K.inhabited(_gaz(spark, d))
    return K.removed_by_shield(base, K.district_shields(K.shield_candidates(base, c)))


def export_clean_places(spark: SparkSession, d: str) -> DataFrame:
    """Batch export: write the exportable clean places as CSV, log both counts, return the rows written."""
    out = os.path.join(_state_dir(spark, d, "export", ["gazetteer", "charter_cities"]), "places_csv")
    counts = write_clean_places(_gaz(spark, d), _charter(spark, d), out)
    log.info("%d clean places, %d written to %s", counts.clean_rows, counts.written_rows, out)
    return K.exportable(K.clean_places(_gaz(spark, d), _charter(spark, d)))


def assignable_places(spark: SparkSession, d: str) -> DataFrame:
    """Exportable clean places, one row per id: the input of a catchment run."""
    return K.assignable_places(_gaz(spark, d), _charter(spark, d))


def _country_places(spark, d) -> DataFrame:
    """The clean places of a dump of several countries, with their country and province."""
    columns = [*COUNTRY_PLACE_COLUMNS, "admin1_code"]
    return K.clean_places(as_dumped(_gaz(spark, d)), _charter(spark, d), K.WHOLE_DISTRICT, columns)


def region_totals(spark: SparkSession, d: str) -> DataFrame:
    """Places, people and metros of the whole gazetteer and of every country, province and district."""
    places = largest_row_per_place(_country_places(spark, d))
    return totals_by_region(places, DEFAULT_PARAMS.threshold)


def duplicate_place_groups(spark: SparkSession, d: str) -> DataFrame:
    """Inhabited places that are one place under several ids."""
    places = K.inhabited(_gaz(spark, d)).where(P.coordinate_problem().isNull())
    return A.duplicate_place_groups(K.one_row_per_place(places))


def fill_missing_districts(spark: SparkSession, d: str) -> DataFrame:
    """Inhabited records without a district, with the nearest place's, and whether they escape the shield."""
    return districts_of_nearest(_gaz(spark, d), _charter(spark, d))


def urban_areas(spark: SparkSession, d: str) -> DataFrame:
    """Continuous urban areas with their places and people."""
    return A.urban_areas(assignable_places(spark, d).where(P.coordinate_problem().isNull()))


# -- catchment: first round and geometry ---------------------------------
def initial_metros(spark: SparkSession, d: str) -> DataFrame:
    """Metros and their starting radius."""
    return C.initial_metros(assignable_places(spark, d))


def candidate_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Every town-metro pair within the largest reach, with its distance."""
    places = assignable_places(spark, d)
    metros, towns = C.split_by_threshold(places, DEFAULT_PARAMS.threshold)
    return C.candidate_pairs(towns, metros, DEFAULT_PARAMS.max_r)


def round_one_captures(spark: SparkSession, d: str) -> DataFrame:
    """The winner of every town in reach in the first round."""
    return C.round_one_captures(assignable_places(spark, d))


def round_one_gains(spark: SparkSession, d: str) -> DataFrame:
    """Towns and people each metro captures in the first round."""
    return C.round_one_gains(assignable_places(spark, d))


def contested_towns(spark: SparkSession, d: str) -> DataFrame:
    """Towns within first-round reach of several metros, with winner and runner-up."""
    return C.contested_towns(assignable_places(spark, d))


def nearest_metro(spark: SparkSession, d: str) -> DataFrame:
    """Every town's nearest metro, however far."""
    places = assignable_places(spark, d)
    metros, towns = C.split_by_threshold(places, DEFAULT_PARAMS.threshold)
    near = nearest(towns, metros)
    found = near.select(F.col("l_geonameid").alias("geonameid"), F.col("r_geonameid").alias("metro_id"), "distance_km")
    # As many rows as towns: not to be sent through the driver.
    return towns.select("geonameid").join(found.hint("merge"), "geonameid", "left")


def _metro_pairs(spark, d, max_km: float) -> DataFrame:
    m = initial_metros(spark, d)
    pairs = pairs_within(m, m, max_km, left_prefix="a_", right_prefix="b_")
    return pairs.filter(F.col("a_geonameid") < F.col("b_geonameid"))


def metro_pair_distances(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of metros within twice the largest reach."""
    return _metro_pairs(spark, d, 2 * DEFAULT_PARAMS.max_r).select(
        F.col("a_geonameid").alias("metro_a"), F.col("b_geonameid").alias("metro_b"), "distance_km"
    )


def overlapping_metros(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of metros whose starting circles overlap."""
    return (
        _metro_pairs(spark, d, 2 * DEFAULT_PARAMS.max_r)
        .filter(F.col("distance_km") < F.col("a_radius_km") + F.col("b_radius_km"))
        .select(
            F.col("a_geonameid").alias("metro_a"),
            F.col("b_geonameid").alias("metro_b"),
            "distance_km",
            F.col("a_radius_km").alias("radius_a"),
            F.col("b_radius_km").alias("radius_b"),
        )
    )


def places_within_radius(spark: SparkSession, d: str, radius_km: float = 50.0) -> DataFrame:
    """Places within radius_km of the most populous place."""
    places = assignable_places(spark, d)
    centre = places.agg(
        F.min_by(
            F.struct("geonameid", "latitude", "longitude"),
            F.struct(-F.col("population").cast("decimal(20,0)"), F.col("geonameid")),
        ).alias("c")
    ).select("c.*")
    pairs = pairs_within(places.select("geonameid", "name", "population", "latitude", "longitude"), centre, radius_km)
    return pairs.select(
        F.col("l_geonameid").alias("geonameid"),
        F.col("l_name").alias("name"),
        F.col("l_population").alias("population"),
        "distance_km",
    )


# -- catchment: the iterative run ----------------------------------------
def catchment_run(
    spark: SparkSession, d: str, source: str = "gazetteer", params: CatchmentParams = DEFAULT_PARAMS
) -> CatchmentRun:
    """The catchment run over places from `source`, run or resumed.

    source: 'gazetteer' (the cleaned dump), 'export' (the reloaded hand-off)
    or 'changes' (the dump merged with the daily files).
    """
    if source == "gazetteer":
        places, tables = assignable_places(spark, d), ["gazetteer", "charter_cities"]
    elif source == "export":
        places, tables = PE.reload_places(read_table(spark, d, "place_exports")), ["place_exports"]
    elif source == "changes":
        places = K.assignable_places(_merged(spark, d), _charter(spark, d))
        tables = ["gazetteer", "gazetteer_changes", "gazetteer_deletes", "charter_cities"]
    else:
        raise ValueError(f"unknown source {source!r}")
    scenarios = single_scenario(params)
    state = _state_dir(spark, d, f"catchment-{source}", tables, repr(scenarios))
    return CatchmentRun(spark, places, scenarios, state).run()


def scenario_run(spark: SparkSession, d: str) -> CatchmentRun:
    """One run per row of the scenarios table, advanced together."""
    scenarios = scenarios_from_table(read_table(spark, d, "scenarios"))
    state = _state_dir(spark, d, "catchment-scenarios", ["gazetteer", "charter_cities", "scenarios"])
    return CatchmentRun(spark, assignable_places(spark, d), scenarios, state).run()


def country_catchments(
    spark: SparkSession, d: str, threshold: int = 200_000, min_r: float = 10.0, max_r: float = 90.0
) -> DataFrame:
    """Every metro's final state when each country's places are assigned by themselves.

    A place without a country belongs to a country of its own.
    """
    params = CatchmentParams(threshold=threshold, min_r=min_r, max_r=max_r)
    places = K.one_row_per_place(K.exportable(_country_places(spark, d)), ["country_code"])
    scenarios = single_scenario(params)
    state = _state_dir(spark, d, "catchment-countries", ["gazetteer", "charter_cities"], repr(scenarios))
    run = CatchmentRun(spark, places.withColumnRenamed("country_code", "region"), scenarios, state).run()
    return run.metros().select(F.nullif("region", F.lit("")).alias("country_code"), *METRO_COLUMNS)


def metro_handover(spark: SparkSession, d: str) -> DataFrame:
    """Towns whose metro differs between two scenarios, with both metros and distances.

    A town that a scenario leaves without a metro has NULL there.
    """
    outcome = F.struct("scenario_id", "metro_id", "distance_km")
    towns = (
        scenario_run(spark, d).towns().groupBy("geonameid", "name", "population").agg(F.collect_list(outcome).alias("runs"))
    )

    def moved(b):
        later = b["scenario_id"] > F.col("a.scenario_id")
        return later & ~b["metro_id"].eqNullSafe(F.col("a.metro_id"))

    pairs = towns.select("*", F.explode("runs").alias("a")).select("*", F.explode(F.filter("runs", moved)).alias("b"))
    return pairs.select(
        F.col("a.scenario_id").alias("scenario_a"), F.col("b.scenario_id").alias("scenario_b"),
        "geonameid", "name", "population",
        F.col("a.metro_id").alias("metro_a"), F.col("a.distance_km").alias("distance_a_km"),
        F.col("b.metro_id").alias("metro_b"), F.col("b.distance_km").alias("distance_b_km"),
    )


def _one(df: DataFrame) -> DataFrame:
    return df.drop("scenario_id", "region")


def catchment_towns(spark: SparkSession, d: str) -> DataFrame:
    """Every town with its final metro after the iterative assignment."""
    return _one(catchment_run(spark, d).towns())


def _metros_out(run: CatchmentRun) -> DataFrame:
    return run.metros().select(*METRO_COLUMNS)


def catchment_metros(spark: SparkSession, d: str) -> DataFrame:
    """Every metro's final population, gains, towns and reach."""
    return _metros_out(catchment_run(spark, d))


def catchment_run_status(spark: SparkSession, d: str) -> DataFrame:
    """How the run ended: metros, towns, captured, orphans, rounds, converged."""
    return _one(catchment_run(spark, d).status())


def catchment_leaderboard(spark: SparkSession, d: str) -> DataFrame:
    """The leading metro by final population, population gained, growth and towns."""
    m = catchment_run(spark, d).metros()
    metrics = ["current_pop", "added_pop", "growth_pct", "added_towns"]
    long = m.select(
        "geonameid",
        "name",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value")) for k in metrics])
        ).alias("kv"),
    ).select("geonameid", "name", "kv.metric", "kv.value")
    best = F.min_by(
        F.struct(F.col("geonameid").alias("metro_id"), F.col("name").alias("metro_name"), F.col("value")),
        F.struct(F.col("value").isNull(), -F.col("value"), F.col("geonameid")),
    )
    return long.groupBy("metric").agg(best.alias("b")).select("metric", "b.metro_id", "b.metro_name", "b.value")


def catchment_edges(spark: SparkSession, d: str) -> DataFrame:
    """Town-to-metro edges of the final assignment with both endpoints' coordinates."""
    run = catchment_run(spark, d)
    towns = _one(run.towns()).filter(F.col("metro_id").isNotNull())
    coords = run.metro_sites().select(
        F.col("geonameid").alias("metro_id"), F.col("latitude").alias("target_lat"), F.col("longitude").alias("target_lon")
    )
    return towns.join(coords, "metro_id", "inner").select(
        "geonameid", "name", "latitude", "longitude", "metro_id", "metro_name", "target_lat", "target_lon",
        "iteration_captured",
    )


def catchment_outlines(spark: SparkSession, d: str) -> DataFrame:
    """The corners of each metro's final catchment, ready to be drawn on a map."""
    return outlines_of(catchment_edges(spark, d))


def captures_by_round(spark: SparkSession, d: str) -> DataFrame:
    """Towns and people captured in each round."""
    caps = catchment_run(spark, d).captures()
    return caps.groupBy("round").agg(
        F.count(F.lit(1)).alias("towns"), F.sum("town_pop").cast("bigint").alias("population")
    )


def metro_radius_history(spark: SparkSession, d: str) -> DataFrame:
    """Each metro's population and radius through the rounds."""
    return _one(catchment_run(spark, d).history())


def catchment_summary(spark: SparkSession, d: str) -> DataFrame:
    """Each metro's final catchment: towns, people, distances, last round of growth."""
    run = catchment_run(spark, d)
    per = run.captures().groupBy("metro_id").agg(
        F.count(F.lit(1)).alias("towns"),
        F.sum("town_pop").alias("town_pop"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
        F.max("round").alias("last_round"),
    )
    metros = run.sites().filter(F.col("role") == "metro").select(
        F.col("geonameid").alias("metro_id"), F.col("name").alias("metro_name")
    )
    return metros.join(per, "metro_id", "left").select(
        "metro_id",
        "metro_name",
        F.coalesce("towns", F.lit(0)).cast("bigint").alias("towns"),
        F.coalesce("town_pop", F.lit(0)).cast("bigint").alias("town_pop"),
        "mean_distance_km",
        "max_distance_km",
        F.col("last_round").cast("int"),
    )


def orphan_towns(spark: SparkSession, d: str) -> DataFrame:
    """Towns never captured, with their nearest metro however far."""
    run = catchment_run(spark, d)
    orphans = _one(run.towns()).filter(F.col("metro_id").isNull())
    metros = run.sites().filter(F.col("role") == "metro")
    near = nearest(orphans, metros).select(
        F.col("l_geonameid").alias("geonameid"),
        F.col("r_geonameid").alias("nearest_metro_id"),
        F.col("distance_km").alias("nearest_distance_km"),
    )
    # As many rows as orphans: not to be sent through the driver.
    return orphans.select("geonameid", "name", "population").join(near.hint("merge"), "geonameid", "left")


def catchment_population_balance(spark: SparkSession, d: str) -> DataFrame:
    """People are conserved: metros plus orphans equal all places."""
    run = catchment_run(spark, d)
    parts = [
        assignable_places(spark, d).select(F.lit("total").alias("k"), F.col("population").alias("v")),
        run.metros().select(F.lit("metro").alias("k"), F.col("current_pop").alias("v")),
        run.towns().filter(F.col("metro_id").isNull()).select(F.lit("orphan").alias("k"), F.col("population").alias("v")),
    ]
    allv = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def total(k):
        return F.coalesce(F.sum(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("bigint")

    return allv.agg(
        total("total").alias("total_pop"), total("metro").alias("metro_pop"), total("orphan").alias("orphan_pop")
    ).withColumn("balanced", F.col("total_pop") == F.col("metro_pop") + F.col("orphan_pop"))


def catchment_by_district(spark: SparkSession, d: str) -> DataFrame:
    """Per district: towns, captured, and the metro holding most of its towns."""
    towns = _one(catchment_run(spark, d).towns()).filter(F.col("admin2_code").isNotNull())
    totals = towns.groupBy("admin2_code").agg(
        F.count(F.lit(1)).alias("towns"), F.count("metro_id").alias("captured")
    )
    per_metro = (
        towns.filter(F.col("metro_id").isNotNull())
        .groupBy("admin2_code", "metro_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_metro.groupBy("admin2_code").agg(
        F.min_by(F.struct("metro_id", "n"), F.struct(-F.col("n"), F.col("metro_id"))).alias("t")
    )
    return totals.join(top, "admin2_code", "left").select(
        "admin2_code",
        "towns",
        "captured",
        F.col("t.metro_id").alias("top_metro_id"),
        F.coalesce(F.col("t.n"), F.lit(0)).cast("bigint").alias("top_metro_towns"),
    )


def scenario_sweep(spark: SparkSession, d: str) -> DataFrame:
    """How the run ends under every parameter scenario."""
    return scenario_run(spark, d).status().select(
        "scenario_id", "metros", "captured", "orphans", "rounds", "converged"
    )


def scenario_metros(spark: SparkSession, d: str) -> DataFrame:
    """Every metro's final state under every scenario."""
    return scenario_run(spark, d).metros().select(
        "scenario_id", F.col("geonameid").alias("metro_id"), "current_pop", "added_towns", "radius_km"
    )


def catchment_towns_by_scenario(spark: SparkSession, d: str) -> DataFrame:
    """Every town's final metro under every scenario (NULL metro for an orphan)."""
    return scenario_run(spark, d).towns().select(
        "scenario_id", "geonameid", "name", "population", "admin2_code",
        "metro_id", "metro_name", "distance_km", "iteration_captured",
    )


def metro_growth_curve(spark: SparkSession, d: str) -> DataFrame:
    """Per metro and round of the default run: people captured so far and the share of its final gain.

    The running total is a window over each metro's rounds, so a partition
    holds at most one row per round of one metro.
    """
    hist = _one(catchment_run(spark, d).history())
    upto = Window.partitionBy("metro_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("metro_id")
    return (
        hist.withColumn("cumulative_pop", F.sum("captured_pop").over(upto))
        .withColumn("cumulative_towns", F.sum("captured_towns").over(upto))
        .withColumn("final_gain", F.sum("captured_pop").over(whole))
        .select(
            "metro_id",
            "round",
            "captured_towns",
            "captured_pop",
            F.col("cumulative_towns").cast("bigint").alias("cumulative_towns"),
            F.col("cumulative_pop").cast("bigint").alias("cumulative_pop"),
            F.try_divide(F.col("cumulative_pop"), F.col("final_gain")).cast("double").alias("share_of_final_gain"),
        )
    )


def district_catchment_shares(spark: SparkSession, d: str) -> DataFrame:
    """Per district and metro: the share of the district's town population the metro captured.

    Orphans appear as a NULL metro, so a district's shares add up to 1 when
    its towns have people.
    """
    towns = _one(catchment_run(spark, d).towns()).filter(F.col("admin2_code").isNotNull())
    per = towns.groupBy("admin2_code", "metro_id").agg(
        F.count(F.lit(1)).alias("towns"), F.sum("population").alias("town_pop")
    )
    totals = towns.groupBy("admin2_code").agg(F.sum("population").alias("district_pop"))
    return per.join(totals, "admin2_code").select(
        "admin2_code",
        "metro_id",
        "towns",
        "town_pop",
        F.try_divide(F.col("town_pop"), F.col("district_pop")).cast("double").alias("share"),
    )


def assign_from_export(spark: SparkSession, d: str) -> DataFrame:
    """The catchment run over the reloaded hand-off file: final metros."""
    return _metros_out(catchment_run(spark, d, source="export"))


def catchment_after_changes(spark: SparkSession, d: str) -> DataFrame:
    """The catchment run over the gazetteer after all daily files: final metros."""
    return _metros_out(catchment_run(spark, d, source="changes"))


# -- daily files ---------------------------------------------------------
def parse_change_lines(spark: SparkSession, d: str) -> DataFrame:
    """Typed rows of the daily modification lines that carry a usable id.

    Lines without one are written, with the reason, to a new folder under the state folder.
    """
    state = _state_dir(spark, d, "change-lines", ["gazetteer_changes"])
    unusable = CF.quarantine(_changes(spark, d)).where("reason = 'bad_id'")
    unusable.write.parquet(os.path.join(state, uuid.uuid4().hex, "quarantine"))
    return CF.parse_change_lines(_changes(spark, d))


def change_line_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Modification lines that cannot be applied, with the reason."""
    return CF.quarantine(_changes(spark, d))


def latest_snapshot_rows(spark: SparkSession, d: str) -> DataFrame:
    """The dump reduced to its newest record per id."""
    return S.latest_rows(_gaz(spark, d))


def apply_daily_changes(spark: SparkSession, d: str) -> DataFrame:
    """The current gazetteer: the dump merged with every daily file, one record per id.

    The merged table and the quarantined lines are written to a new folder under
    the state folder, so tables that earlier runs returned stay readable, and the
    merged table is returned as read back.
    """
    state = _state_dir(spark, d, "merged", ["gazetteer", "gazetteer_changes", "gazetteer_deletes"])
    state = os.path.join(state, uuid.uuid4().hex)
    merged_path = os.path.join(state, "gazetteer")
    CF.quarantine(_changes(spark, d)).write.parquet(os.path.join(state, "quarantine"))
    _merged(spark, d).write.parquet(merged_path)
    return spark.read.parquet(merged_path).select(*GAZETTEER_COLUMNS)


def country_release(spark: SparkSession, d: str) -> DataFrame:
    """Publish each country's hand-off and catchments after the daily files; report what changed since the dump."""
    tables = ["gazetteer", "gazetteer_changes", "gazetteer_deletes", "charter_cities"]
    return publish_release(
        spark,
        S.latest_rows(_gaz(spark, d)),
        apply_daily_changes(spark, d),
        CF.quarantine(_changes(spark, d)),
        _charter(spark, d),
        out_dir=_state_dir(spark, d, "release", tables),
        state_dir=_state_dir(spark, d, "release-runs", tables),
    )


def snapshot_as_of(spark: SparkSession, d: str, as_of: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """The gazetteer as it stood at the end of day `as_of`."""
    return _merged(spark, d, as_of)


def late_changes(spark: SparkSession, d: str) -> DataFrame:
    """Change lines dated well before their file: days_late past the day before the file."""
    rows = CF.parse_change_lines(_changes(spark, d)).withColumn(
        "mod_date", parse_iso_date("modification_date")
    )
    return (
        rows.filter(F.col("mod_date") < F.date_sub("file_date", 1))
        .select(
            "file_name",
            "line_no",
            "geonameid",
            "file_date",
            F.col("mod_date").alias("modification_date"),
            (F.datediff("file_date", "mod_date") - 1).cast("int").alias("days_late"),
        )
    )


def deletes_report(spark: SparkSession, d: str) -> DataFrame:
    """Every deleted id: first delete, deletes, in the dump, in changes, survives."""
    dels = _deletes(spark, d).groupBy("geonameid").agg(
        F.min("file_date").alias("first_delete"), F.count(F.lit(1)).alias("deletes")
    )

    def flag(ids: DataFrame, name: str) -> DataFrame:
        return ids.select("geonameid").distinct().withColumn(name, F.lit(True))

    out = (
        dels.join(flag(_gaz(spark, d), "in_dump"), "geonameid", "left")
        .join(flag(CF.parse_change_lines(_changes(spark, d)), "in_changes"), "geonameid", "left")
        .join(flag(_merged(spark, d), "survives"), "geonameid", "left")
    )
    return out.select(
        "geonameid",
        "first_delete",
        "deletes",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_dump", "in_changes", "survives")],
    )


def population_changes(spark: SparkSession, d: str) -> DataFrame:
    """Ids whose population differs between the dump and the merged gazetteer."""
    old = S.latest_rows(_gaz(spark, d)).select("geonameid", F.col("population").alias("old_population"))
    new = _merged(spark, d).select("geonameid", F.col("population").alias("new_population"))
    return (
        old.join(new, "geonameid", "inner")
        .filter(~F.col("old_population").eqNullSafe(F.col("new_population")))
        .withColumn("change", F.col("new_population") - F.col("old_population"))
    )


def daily_change_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per delivery day: lines, quarantined, applied, new ids and deletes."""
    ch = CF.split_lines(_changes(spark, d)).withColumn("_reason", CF._reason())
    per_day = ch.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_reason").alias("quarantined")
    )
    applied = CF.applicable_changes(_changes(spark, d)).select("file_date", "geonameid")
    known = _gaz(spark, d).select("geonameid").distinct()
    new_ids = (
        applied.join(known, "geonameid", "left_anti")
        .groupBy("file_date")
        .agg(F.count_distinct("geonameid").alias("new_ids"))
    )
    dels = _deletes(spark, d).groupBy("file_date").agg(F.count(F.lit(1)).alias("deletes"))
    days = per_day.select("file_date").unionByName(dels.select("file_date")).distinct()
    return (
        days.join(per_day, "file_date", "left")
        .join(new_ids, "file_date", "left")
        .join(dels, "file_date", "left")
        .select(
            "file_date",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
            (F.coalesce("lines", F.lit(0)) - F.coalesce("quarantined", F.lit(0))).cast("bigint").alias("applied"),
            F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
            F.coalesce("deletes", F.lit(0)).cast("bigint").alias("deletes"),
        )
    )


def clean_places_incremental(spark: SparkSession, d: str) -> DataFrame:
    """The stored clean-places table after applying every daily file.

    The table lives under the state folder; running again after new files only
    applies the days that are new or were delivered again with other lines.
    """
    # The daily files are no part of the name: new days continue the same table.
    state = _state_dir(spark, d, "clean-history", ["gazetteer", "charter_cities"])
    table = clean_incrementally(
        spark, state, S.latest_rows(_gaz(spark, d)), _changes(spark, d), _deletes(spark, d), _charter(spark, d)
    )
    return table.current()


def gazetteer_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of every record with the days on which it was valid.

    The table is written to a new folder under the state folder and returned as
    read back; `hinterland.operators.history.holding` reads any day from it.
    """
    state = _state_dir(spark, d, "history", ["gazetteer", "gazetteer_changes", "gazetteer_deletes"])
    path = os.path.join(state, uuid.uuid4().hex)
    events = H.last_event_per_day(CF.applicable_changes(_changes(spark, d)), _deletes(spark, d))
    H.record_versions(S.latest_rows(_gaz(spark, d)), events).write.parquet(path)
    return spark.read.parquet(path)


def changed_places_weekly(spark: SparkSession, d: str, days: int = 7) -> DataFrame:
    """For every seven days and country: about how many different places the change files name.

    Daily summaries are stored under the state folder and answer for any period.
    """
    path = os.path.join(_state_dir(spark, d, "change-sketches", ["gazetteer_changes"]), "daily")
    store_daily_sketches(CF.applicable_changes(_changes(spark, d)), path)
    first, last = _changes(spark, d).agg(F.min("file_date"), F.max("file_date")).first()
    return changed_places_each_period(read_daily_sketches(spark, path), first, last, days)


def shield_changes(spark: SparkSession, d: str) -> DataFrame:
    """Districts whose charter-city shield differs between the dump and the merged gazetteer."""
    c = _charter(spark, d)

    def shields(g: DataFrame) -> DataFrame:
        return K.district_shields(K.shield_candidates(K.inhabited(g), c)).select("admin2_code", "shield_id")

    old = shields(_gaz(spark, d)).withColumnRenamed("shield_id", "old_shield_id")
    new = shields(_merged(spark, d)).withColumnRenamed("shield_id", "new_shield_id")
    return (
        old.join(new, "admin2_code", "full_outer")
        .filter(~F.col("old_shield_id").eqNullSafe(F.col("new_shield_id")))
        .select("admin2_code", "old_shield_id", "new_shield_id")
    )


# -- hand-off file -------------------------------------------------------
def reload_place_export(spark: SparkSession, d: str) -> DataFrame:
    """Typed places, one per id, from the text hand-off."""
    return PE.reload_places(read_table(spark, d, "place_exports"))


def place_export_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Hand-off lines the reload discards, with the reason."""
    return PE.reload_rejects(read_table(spark, d, "place_exports"))


def handoff_drift(spark: SparkSession, d: str) -> DataFrame:
    """Places that the hand-off in use lacks, still holds, or shows with old values."""
    return drift_from(reload_place_export(spark, d), assignable_places(spark, d))


# -- quality -------------------------------------------------------------
def top_listed_cities(spark: SparkSession, d: str) -> DataFrame:
    """The ten most populous clean places with a charter name."""
    return Q.top_listed(clean_places(spark, d), _charter(spark, d))


def impostor_audit(spark: SparkSession, d: str) -> DataFrame:
    """Leftover records in the districts of the ten largest charter cities."""
    return Q.impostor_audit(clean_places(spark, d), _charter(spark, d))


def impostor_audit_full(spark: SparkSession, d: str) -> DataFrame:
    """Leftover records in the district of every clean charter-named place."""
    return Q.impostor_audit_full(clean_places(spark, d), _charter(spark, d))


def expectation_report(spark: SparkSession, d: str) -> DataFrame:
    """The four expectations on the cleaned places."""
    c = _charter(spark, d)
    return Q.standard_report(K.clean_places(_gaz(spark, d), c), c)


def raw_expectation_report(spark: SparkSession, d: str) -> DataFrame:
    """The four expectations on the raw dump."""
    c = _charter(spark, d)
    return Q.standard_report(_gaz(spark, d), c)


def quality_gate(spark: SparkSession, d: str) -> DataFrame:
    """The full quality test of the cleaned places, written under the state folder.

    Returns the report; `hinterland.plans.quality_gate.run_quality_gate`
    is the variant that fails when a check fails.
    """
    c = _charter(spark, d)
    report = gate_report(K.clean_places(_gaz(spark, d), c), c)
    out = os.path.join(_state_dir(spark, d, "quality", ["gazetteer", "charter_cities"]), uuid.uuid4().hex)
    write_gate_report(report, out)
    return spark.read.parquet(out)


# -- profiles ------------------------------------------------------------
def duplicate_ids(spark: SparkSession, d: str) -> DataFrame:
    """Ids with several dump rows and whether they agree."""
    return P.duplicate_ids(_gaz(spark, d))


def coordinate_anomalies(spark: SparkSession, d: str) -> DataFrame:
    """Dump records whose coordinates cannot place them on the map."""
    return P.coordinate_anomalies(_gaz(spark, d))


def feature_code_profile(spark: SparkSession, d: str) -> DataFrame:
    """Records, populated records and people per feature class and code."""
    return P.feature_code_profile(_gaz(spark, d))


def country_summary(spark: SparkSession, d: str) -> DataFrame:
    """Records, populated places and people per country."""
    return P.country_summary(_gaz(spark, d))


def name_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Charter names carried by inhabited places in several districts."""
    return P.name_collisions(_gaz(spark, d), _charter(spark, d))


def listed_name_matches(spark: SparkSession, d: str) -> DataFrame:
    """Per charter entry: matching records, districts and shields."""
    table = read_charter_cities(spark, d)
    return P.listed_name_matches(_gaz(spark, d), table, K.CharterList.from_table(table))


def folded_name_matches(spark: SparkSession, d: str) -> DataFrame:
    """Records that match a charter name only after folding case, blanks and Unicode form."""
    return P.folded_name_matches(_gaz(spark, d), _charter(spark, d))


def alternate_name_index(spark: SparkSession, d: str) -> DataFrame:
    """Lookup from alternate names to the inhabited places carrying them."""
    return P.alternate_name_index(_gaz(spark, d))


def places_with_district(spark: SparkSession, d: str) -> DataFrame:
    """Inhabited records with their district's name."""
    return P.places_with_district(_gaz(spark, d), read_table(spark, d, "admin2_districts"))


def distinct_names_approx(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct place names per country."""
    return P.distinct_names_approx(_gaz(spark, d))


def population_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    """Approximate population quantiles per country."""
    return P.population_quantiles_approx(_gaz(spark, d))


def district_population(spark: SparkSession, d: str) -> DataFrame:
    """Places and people per district with its largest place."""
    return P.district_population(assignable_places(spark, d))


def grid_density(spark: SparkSession, d: str) -> DataFrame:
    """Places and people per tenth-of-a-degree cell."""
    return P.grid_density(assignable_places(spark, d).filter(usable_point("latitude", "longitude")))
