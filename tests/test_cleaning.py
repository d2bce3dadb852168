"""Cleaning rules, the raw dump reader, the hand-off round trip and the expectations."""

import os

import pytest
from pyspark.sql import functions as F

from hinterland.operators.cleaning import CharterList, clean_places, one_row_per_place
from hinterland.operators.quality import expect_in_set, expectation_report
from hinterland.plans.export_job import export_clean_places
from hinterland.plans.quality_gate import QualityGateFailed, run_quality_gate
from hinterland.schema import GAZETTEER_COLUMNS, GAZETTEER_SCHEMA
from hinterland.sources.place_export import read_places, read_places_csv, reload_places, reload_rejects
from hinterland.sources.tables import read_gazetteer_tsv

CHARTER = CharterList(["Warszawa", "Kraków"], ["Warszawa"])


def _row(gid, name, lat, lon, fclass, fcode, admin2, pop, alt=""):
    vals = {c: "" for c in GAZETTEER_COLUMNS}
    vals.update(geonameid=str(gid), name=name, asciiname=name, alternatenames=alt, latitude=str(lat),
                longitude=str(lon), feature_class=fclass, feature_code=fcode, country_code="PL",
                admin2_code=admin2, population=str(pop), elevation="0")
    return "\t".join(vals[c] for c in GAZETTEER_COLUMNS)


def _tsv(spark, scratch, lines):
    path = os.path.join(scratch, "dump.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return read_gazetteer_tsv(spark, path)


def test_each_district_keeps_its_largest_candidate_or_everything(spark, scratch):
    raw = _tsv(spark, scratch, [
        _row(11, "Kraków", 48.2, 17.1, "P", "PPLA", "031", 5400),
        _row(12, "Kraków", 48.9, 17.4, "P", "PPLL", "031", 5399),
        _row(13, "Dolna", 48.3, 17.2, "P", "PPL", "031", 9000),
        _row(14, "Warszawa", 47.0, 16.0, "P", "PPLX", "032", 7000),
        _row(15, "Horna", 47.1, 16.1, "P", "PPLF", "032", 12),
        _row(16, "Pusta", 47.2, 16.2, "P", "PPL", "032", 0),
    ])
    assert sorted(r.geonameid for r in clean_places(raw, CHARTER).collect()) == [11, 15]


def test_a_village_with_a_listed_name_becomes_the_shield(spark, scratch):
    raw = _tsv(spark, scratch, [
        _row(1, "Kraków", 50.0, 20.0, "P", "PPL", "D", 300),
        _row(2, "Bigtown", 50.1, 20.1, "P", "PPL", "D", 40000),
    ])
    assert [r.geonameid for r in clean_places(raw, CHARTER).collect()] == [1]


def test_null_district_keeps_everything(spark, scratch):
    raw = _tsv(spark, scratch, [
        _row(1, "Kraków", 50.0, 20.0, "P", "PPL", "", 300),
        _row(2, "Warszawa", 50.1, 20.1, "P", "PPL", "", 500),
        _row(3, "Town", 50.1, 20.1, "P", "PPL", "", 50),
    ])
    assert sorted(r.geonameid for r in clean_places(raw, CHARTER).collect()) == [1, 2, 3]


def test_alias_substring_marks_a_shield(spark, scratch):
    raw = _tsv(spark, scratch, [
        _row(1, "Capital", 52.2, 21.0, "P", "PPLC", "W", 9000, alt="Varsovie,Warszawa"),
        _row(2, "Suburb", 52.3, 21.1, "P", "PPL", "W", 100),
    ])
    assert [r.geonameid for r in clean_places(raw, CHARTER).collect()] == [1]


def test_dirty_tsv_fields(spark, scratch):
    # Made-up malformed lines: an open quote, a huge population, a short row, a non-numeric population.
    lines = [
        _row(1, '"Open', 50.0, 20.0, "P", "PPL", "0264", 3000000000),
        "2\tShort\tShort",
        _row(3, "Abc", 50.0, 20.0, "P", "PPL", "0264", "abc"),
    ]
    rows = {r.geonameid: r for r in _tsv(spark, scratch, lines).collect()}
    assert rows[1].name == '"Open' and rows[1].admin2_code == "0264" and rows[1].population == 3000000000
    assert rows[2].population is None and rows[2].latitude is None
    assert rows[3].population is None


def test_one_row_per_place_prefers_population_then_codes(spark):
    df = spark.createDataFrame(
        [(7, "B", 10, 1.0, 1.0, "PPL", "P", None), (7, "A", 10, 1.0, 1.0, "PPL", "P", "X"), (7, "Z", 5, 1.0, 1.0, "PPL", "P", None)],
        "geonameid long, name string, population long, latitude double, longitude double, "
        "feature_code string, feature_class string, admin2_code string",
    )
    assert one_row_per_place(df).first().name == "A"


def test_hand_off_round_trip(spark, scratch):
    raw = _tsv(spark, scratch, [
        _row(1, "Warszawa", 52.123456789012345, 21.0, "P", "PPLC", "000264", 2000),
        _row(2, 'Quote "x", comma', 52.3, 21.1, "P", "PPL", "0009", 1000),
        _row(3, "NoCoords", "", "", "P", "PPL", "0009", 1000),
    ])
    out = os.path.join(scratch, "handoff")
    counts = export_clean_places(raw, CHARTER, out)
    assert (counts.clean_rows, counts.written_rows) == (3, 2)
    back = {r.geonameid: r for r in reload_places(read_places_csv(spark, out)).collect()}
    assert set(back) == {1, 2}
    assert back[1].admin2_code == "000264" and back[1].latitude == 52.123456789012345
    assert back[2].name == 'Quote "x", comma'
    # The first folder that exists is read; with none, the reader raises.
    missing = os.path.join(scratch, "not-written")
    again = {r.geonameid: r for r in read_places(spark, [missing, out]).collect()}
    assert again == back
    with pytest.raises(FileNotFoundError):
        read_places(spark, [missing])


def test_reload_keeps_first_line_per_id(spark):
    # Made-up hand-off lines with the number formats the reload must accept or refuse.
    lines = [
        ("7", "A", "", "1.0", "2.0", 1), ("7", "A", "500", "1.0", "2.0", 2),
        ("8", "B", "1.5e5", " 3 ", "abc", 3), ("9", "C", "12.5", "1", "1", 4),
        ("x", "D", "10", "1", "1", 5), ("10", "E", " 2300 ", "", "", 6), ("11", "F", "1234.0", "1", "1", 7),
    ]
    df = spark.createDataFrame(
        [(g, n, p, la, lo, "PPL", "P", "01", ln) for g, n, p, la, lo, ln in lines],
        "geonameid string, name string, population string, latitude string, longitude string, "
        "feature_code string, feature_class string, admin2_code string, line_no long",
    )
    got = {r.geonameid: r for r in reload_places(df).collect()}
    assert set(got) == {8, 10, 11}
    assert got[8].population == 150000 and got[8].latitude == 3.0 and got[8].longitude is None
    assert got[10].population == 2300 and got[11].population == 1234
    rejects = {r.line_no: r.reason for r in reload_rejects(df).collect()}
    assert rejects == {1: "missing_population", 2: "repeated_id", 4: "missing_population", 5: "bad_id"}


@pytest.mark.parametrize("listed,total,ok", [(1, 100, True), (1, 101, False)])
def test_mostly_threshold(spark, listed, total, ok):
    rows = [("Warszawa",)] * listed + [("Other",)] * (total - listed)
    df = spark.createDataFrame(rows, "name string")
    r = expectation_report(df, [expect_in_set("share", "name", ["Warszawa"], mostly=0.01)]).first()
    assert r.success is ok


def test_all_null_column_passes(spark):
    df = spark.createDataFrame([(None,), (None,)], "name string")
    r = expectation_report(df, [expect_in_set("share", "name", ["Warszawa"])]).first()
    assert (r.evaluated, r.unexpected, r.success) == (0, 0, True)


def test_schema_is_nineteen_columns():
    assert len(GAZETTEER_SCHEMA.fields) == 19
    assert F is not None


def test_a_failing_gate_raises_after_its_report_is_written(spark, scratch):
    # A section in the charter city's district is an impostor.
    clean = _tsv(spark, scratch, [
        _row(1, "Kraków", 50.0, 20.0, "P", "PPLA", "D", 9000),
        _row(2, "Podgórze", 50.1, 20.1, "P", "PPLX", "D", 40),
    ])
    out = os.path.join(scratch, "report")
    with pytest.raises(QualityGateFailed, match="impostors, no_sections"):
        run_quality_gate(spark, clean, CHARTER, out)
    failures = {r.check_name: r.failures for r in spark.read.parquet(out).where("NOT success").collect()}
    assert failures == {"impostors": 1, "no_sections": 1}
    good = clean.where("geonameid = 1")
    assert run_quality_gate(spark, good, CHARTER, out).where("NOT success").count() == 0
