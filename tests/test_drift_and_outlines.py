"""Missing districts, hand-off drift, catchment outlines and the country release on small made-up tables."""

import os

import pytest
from pyspark.sql import functions as F

from hinterland.operators.cleaning import CharterList, assignable_places, clean_places
from hinterland.operators.districts import fill_missing_districts
from hinterland.operators.handoff_drift import handoff_drift
from hinterland.operators.outlines import catchment_outlines, convex_hull
from hinterland.params import CatchmentParams
from hinterland.plans.country_release import publish_release
from hinterland.schema import GAZETTEER_COLUMNS, GAZETTEER_SCHEMA
from hinterland.sources.place_export import read_places_csv, reload_places, write_places_csv


def _dump(spark, rows):
    full = []
    for gid, name, country, district, pop, lat, lon in rows:
        vals = dict.fromkeys(GAZETTEER_COLUMNS)
        vals.update(geonameid=gid, name=name, country_code=country, admin1_code="01", admin2_code=district,
                    population=pop, latitude=lat, longitude=lon, feature_class="P", feature_code="PPL")
        full.append(tuple(vals[c] for c in GAZETTEER_COLUMNS))
    return spark.createDataFrame(full, GAZETTEER_SCHEMA)


LACKING = [
    (10, "Near the city", "PL", None, 50, 50.1, 20.1),
    (11, "Kraków", "PL", None, 5000, 50.1, 20.1),
    (12, "Near a village", "PL", None, 50, 52.1, 20.1),
    (13, "Abroad", "SK", None, 50, 50.1, 20.1),
    (14, "No country", None, None, 50, 50.1, 20.1),
    (15, "Nowhere", "PL", None, 50, 0.0, 0.0),
    (16, "No position", "PL", None, 50, None, 20.1),
]
SETTLED = [
    (1, "Kraków", "PL", "007", 900, 50.0, 20.0),
    (2, "Village", "PL", "008", 10, 52.0, 20.0),
    (3, "Twin", "PL", "008", 10, 52.0, 20.0),
    (4, "Lost", "PL", "009", 10, float("nan"), 20.0),
]


def test_missing_districts_come_from_the_nearest_place_of_the_province(spark):
    charter = CharterList(["Kraków"])
    rows = fill_missing_districts(_dump(spark, SETTLED + LACKING + LACKING[:1]), charter).collect()
    assert sorted((r.geonameid, r.admin2_code, r.donor_id, r.escaped) for r in rows if r.geonameid < 13) == [
        (10, "007", 1, True), (10, "007", 1, True), (11, "007", 1, False), (12, "008", 2, False)]
    assert all((r.admin2_code, r.donor_id, r.distance_km, r.escaped) == (None, None, None, False)
               for r in rows if r.geonameid >= 13)
    assert len(rows) == 8
    for row in LACKING[:3]:  # cleaning drops exactly those that escape, once they have the code
        code = next(r for r in rows if r.geonameid == row[0])
        others = [r for r in SETTLED + LACKING if r[0] != row[0]]
        filled = _dump(spark, others + [(*row[:3], code.admin2_code, *row[4:])])
        assert clean_places(filled, charter).where(F.col("geonameid") == row[0]).isEmpty() == code.escaped


def test_a_hand_off_just_written_has_not_drifted(spark, scratch):
    fresh = assignable_places(_dump(spark, SETTLED + LACKING), CharterList(["Kraków"]))
    write_places_csv(fresh.withColumns({"feature_code": F.lit("PPL"), "feature_class": F.lit("P")}), scratch)
    assert handoff_drift(reload_places(read_places_csv(spark, scratch)), fresh).isEmpty()


def test_drift_names_what_differs(spark):
    schema = "geonameid long, name string, population long, latitude double, longitude double, admin2_code string"
    old = [(1, "a", 5, 1.0, 2.0, "07"), (2, "b", 5, 1.0, None, ""), (3, "c", 5, 1.0, 2.0, "7")]
    new = [(1, "a ", 6, 1.0, 2.0, "7"), (2, "b", 5, 1.0, None, None), (4, "d", 8, 1.0, 2.0, "7")]
    got = handoff_drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert sorted(map(tuple, got)) == [
        (1, "changed", "name,population,admin2_code", 5, 6), (3, "left_over", None, 5, None), (4, "missing", None, None, 8)]


def test_outlines_across_the_date_line_and_on_a_line(spark):
    schema = "metro_id long, latitude double, longitude double, target_lat double, target_lon double"
    square = [(1, a, b, 0.0, 180.0) for a, b in [(1.0, 179.0), (1.0, -179.0), (-1.0, 179.0), (-1.0, -179.0), (1.0, 180.0)]]
    line = [(2, 0.1 * i, 0.1 * i, 0.0, 0.0) for i in (1, 2, 2, 4)] + [(3, 5.0, 5.0, 5.0, 5.0)]
    got = sorted(map(tuple, catchment_outlines(spark.createDataFrame(square + line, schema)).collect()))
    assert got == [(1, 1, -1.0, 179.0), (1, 2, -1.0, -179.0), (1, 3, 1.0, -179.0), (1, 4, 1.0, 179.0),
                   (2, 1, 0.0, 0.0), (2, 2, 0.4, 0.4), (3, 1, 5.0, 5.0)]


def test_hull_keeps_only_outer_grid_corners():
    grid = [(x / 10, y / 10) for x in range(8) for y in range(5)]
    assert convex_hull(grid + grid) == [(0.0, 0.0), (0.7, 0.0), (0.7, 0.4), (0.0, 0.4)]


@pytest.mark.parametrize("changed", [False, True])
def test_release_reports_each_country(spark, scratch, changed):
    before = [(1, "A", "PL", "1", 1000, 50.0, 20.0), (2, "b", "PL", "2", 10, 50.01, 20.0),
              (3, "C", "SK", "1", 1000, 50.0, 20.0), (4, "d", "SK", "2", 10, 50.01, 20.0), (5, "e", None, "3", 10, 50.0, 20.0)]
    after = [before[0], before[1], before[3], (6, "f", "CZ", "1", 10, 50.0, 20.0)] if changed else before
    lines = spark.createDataFrame([("broken", "bad_id")], "line string, reason string")
    out, state = os.path.join(scratch, "out"), os.path.join(scratch, "state")
    params = CatchmentParams(threshold=500, min_r=10.0, max_r=90.0)
    for _ in range(2):  # a second run publishes the same again
        report = publish_release(spark, _dump(spark, before), _dump(spark, after), lines, CharterList([]), out, state, params)
        got = {r.country_code: tuple(r)[1:] for r in report.collect()}
        assert got == ({"PL": (2, 2, 1, 1, 0), "SK": (2, 1, 1, 0, 1), None: (1, 0, 0, 0, 0), "CZ": (0, 1, 0, 0, 0)}
                       if changed else {"PL": (2, 2, 1, 1, 0), "SK": (2, 2, 1, 1, 0), None: (1, 1, 0, 0, 0)})
    assert spark.read.parquet(os.path.join(out, "town_metros")).count() == (4 if changed else 3) - changed
    assert spark.read.option("header", True).csv(os.path.join(out, "handoff")).count() == len(after)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1
