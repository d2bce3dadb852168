"""Dumps of several countries: text round trip, shields within a country, separate catchment runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hinterland.operators.change_sketches import changed_places, read_daily_sketches, store_daily_sketches
from hinterland.operators.cleaning import CharterList, clean_places, shield_candidates
from hinterland.params import CatchmentParams
from hinterland.plans.catchment_run import CatchmentRun, single_scenario
from hinterland.plans.export_job import dump_to_handoff
from hinterland.schema import COUNTRY_PLACE_COLUMNS, GAZETTEER_COLUMNS, GAZETTEER_SCHEMA
from hinterland.sources.place_export import read_written_places
from hinterland.sources.shared_state import durable_root, state_root
from hinterland.sources.tables import read_gazetteer_tsv, write_gazetteer_tsv


def _dump(spark, rows):
    full = []
    for gid, name, country, province, district, pop, lat, *more in rows:
        vals = dict.fromkeys(GAZETTEER_COLUMNS)
        vals.update(geonameid=gid, name=name, country_code=country, admin1_code=province, admin2_code=district,
                    population=pop, latitude=lat, longitude=20.123456789012345, feature_class="P", feature_code="PPL")
        vals.update(*more)
        full.append(tuple(vals[c] for c in GAZETTEER_COLUMNS))
    return spark.createDataFrame(full, GAZETTEER_SCHEMA)


ROWS = [
    (1, "Kraków", "PL", "01", "007", 900, 50.1),
    (2, ' "Wola", \\ x ', "PL", "01", "007", 950, 50.0),
    (3, "Same code", "SK", "01", "007", 10, 49.0),
    (4, ' "Quoted" ', "PL", "02", "007", 10, 1e-7),
    (5, "No district", "PL", "01", None, 10, 48.0),
    (5, "No district", "PL", "01", None, 10, 48.0),
    (6, "tab\there", None, "01", "007", 10, float("nan")),
    (7, "Kraków", "PL", "01", "", 5, None),
]


def test_a_dump_survives_writing_and_reading(spark, scratch):
    gaz = _dump(spark, ROWS)
    write_gazetteer_tsv(gaz, scratch)
    back = read_gazetteer_tsv(spark, scratch)
    want = [tuple(r) for r in gaz.withColumns({
        "name": F.translate("name", "\t", " "), "admin2_code": F.nullif("admin2_code", F.lit(""))}).collect()]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in back.collect())


def test_a_charter_city_only_clears_its_own_countrys_district(spark, scratch):
    dump, out = os.path.join(scratch, "dump"), os.path.join(scratch, "out")
    write_gazetteer_tsv(_dump(spark, ROWS), dump)
    for _ in range(2):  # the second run replaces the first one's output
        counts = dump_to_handoff(spark, dump, CharterList(["Kraków"]), out)
    assert (counts.clean_rows, counts.written_rows) == (7, 5)
    got = read_written_places(spark, out, COUNTRY_PLACE_COLUMNS)
    assert sorted((r.geonameid, r.name, r.country_code, r.admin2_code, r.latitude) for r in got.collect()) == [
        (1, "Kraków", "PL", "007", 50.1), (3, "Same code", "SK", "007", 49.0), (4, ' "Quoted" ', "PL", "007", 1e-7),
        (5, "No district", "PL", None, 48.0), (5, "No district", "PL", None, 48.0)]


def test_each_country_is_assigned_as_if_it_were_alone(spark, scratch):
    rows = []
    for country, shift in (("A", 0.0), ("B", 0.01), (None, 0.02)):
        rows += [(country, 1, "big", 900_000, 50 + shift, 20.0, None), (country, 2, "second", 300_000, 50.4 + shift, 20.0, None)]
        rows += [(country, 10 + i, "town", 1000 * i + 1, 50 + shift + i * 0.05, 20.0, None) for i in range(12)]
    places = spark.createDataFrame(
        rows + [("C", 99, "no metro", 5, 50.0, 20.0, None)],
        "region string, geonameid long, name string, population long, latitude double, longitude double, admin2_code string")
    scenarios = single_scenario(CatchmentParams(min_r=5, max_r=60))
    together = CatchmentRun(spark, places, scenarios, os.path.join(scratch, "all")).run()
    for at, region in enumerate(("A", "B", None)):
        own = places.where(F.col("region").eqNullSafe(F.lit(region))).drop("region")
        alone = CatchmentRun(spark, own, scenarios, os.path.join(scratch, str(at))).run()
        for table in ("metros", "towns"):
            got = getattr(together, table)().where(F.col("region") == (region or "")).drop("region")
            want = getattr(alone, table)().drop("region")
            assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert {r.region for r in together.metros().collect()} == {"A", "B", ""}


def test_charter_lists_may_have_any_size(spark):
    names = spark.range(120_000).select(F.concat(F.lit("city"), "id").alias("name"), F.lit("name").alias("match_kind"))
    aliases = spark.range(3000).select(F.concat(F.lit("<"), "id", F.lit(">")), F.lit("alias"))
    charter = CharterList.from_table(names.union(aliases).union(names.limit(5)))
    gaz = _dump(spark, [
        (1, "city119999", "PL", "1", "A", 9, 1.0),
        (2, "city120000", "PL", "1", "A", 99, 1.0),
        (3, "x", "PL", "1", "B", 9, 1.0, {"alternatenames": "a,b<2999>c"}),
        (4, "x", "PL", "1", "B", 99, 1.0, {"alternatenames": "<3000>"}),
        (5, "x", "PL", "1", "C", 9, 1.0, {"asciiname": "city7"}),
        (6, None, "PL", "1", "D", 9, 1.0),
    ])
    assert {r.geonameid: r.matched_by for r in shield_candidates(gaz, charter).collect()} == {
        1: "name", 3: "alias", 5: "asciiname"}
    assert sorted(r.geonameid for r in clean_places(gaz, charter).collect()) == [1, 3, 5, 6]


def test_periods_are_counted_from_stored_summaries(spark, scratch):
    day = [dt.date(2026, 11, d) for d in (1, 2, 3)]

    def records(ids, on, country="PL"):
        return ids.select(F.col("id").alias("geonameid"), F.lit(country).alias("country_code"), F.lit(on).alias("file_date"))

    first = records(spark.range(20_000), day[0]).union(records(spark.range(3), day[0], None))
    store_daily_sketches(first.union(first), scratch)
    store_daily_sketches(records(spark.range(10_000, 30_000), day[1]), scratch)
    stored = sorted(map(repr, read_daily_sketches(spark, scratch).where(F.col("file_date") < day[2]).collect()))
    store_daily_sketches(records(spark.range(5), day[2]), scratch)
    sketches = read_daily_sketches(spark, scratch)
    assert sorted(map(repr, sketches.where(F.col("file_date") < day[2]).collect())) == stored
    got = {r.country_code: r.changed_places for r in changed_places(sketches, day[0], day[1]).collect()}
    assert abs(got["PL"] - 30_000) < 1500 and got[None] == 3
    assert [tuple(r) for r in changed_places(sketches, day[2], day[2]).collect()] == [("PL", 5)]


def test_state_outlives_the_session_that_wrote_it(spark):
    first, durable = state_root(spark), durable_root(spark)
    # A new session gets a new folder of its own inside the configured one.
    spark.sparkContext.setCheckpointDir(durable)
    assert state_root(spark) != first and durable_root(spark) == durable
