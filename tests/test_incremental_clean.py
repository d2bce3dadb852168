"""The incremental clean-places table against cleaning each day's gazetteer from scratch."""

import datetime as dt
import glob
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.operators.cleaning import CharterList, clean_places
from hinterland.operators.snapshots import apply_events, latest_rows
from hinterland.plans import incremental_clean
from hinterland.plans.incremental_clean import clean_incrementally
from hinterland.schema import GAZETTEER_COLUMNS, GAZETTEER_SCHEMA, PLACE_COLUMNS
from hinterland.sources.change_files import applicable_changes

D1, D2, D3, D4 = dt.date(2026, 11, 1), dt.date(2026, 11, 2), dt.date(2026, 11, 3), dt.date(2026, 11, 4)
CHARTER = CharterList(["Warszawa", "Kraków"], [])


def _line(gid, name, pop, admin2, code="PPL"):
    f = [str(gid), name, name, "", "50.0", "20.0", "P", code, "PL", "", "01", admin2, "", "", str(pop), "", "100",
         "UTC", "2026-11-01"]
    return "\t".join(f)


def _base(spark, rows):
    full = []
    for gid, name, pop, admin2, code in rows:
        vals = dict.fromkeys(GAZETTEER_COLUMNS)
        vals.update(geonameid=gid, name=name, asciiname=name, population=pop, admin2_code=admin2,
                    feature_class="P", feature_code=code, latitude=50.0, longitude=20.0)
        full.append(tuple(vals[c] for c in GAZETTEER_COLUMNS))
    return spark.createDataFrame(full, GAZETTEER_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*PLACE_COLUMNS).collect())


def test_each_day_equals_a_full_recompute(spark, scratch):
    base = latest_rows(_base(spark, [
        (1, "Warszawa", 1000, "A", "PPLC"),
        (2, "Wola", 50, "A", "PPL"),
        (3, "Kraków", 800, "B", "PPLA"),
        (4, "Nowa Huta", 100, "B", "PPL"),
        (5, "Loose", 10, None, "PPL"),
        (6, "Other", 20, "C", "PPL"),
        (7, "Ruins", 30, "C", "PPLX"),
    ]))
    changes = spark.createDataFrame([
        # Day 1: a district section moves out, a loose place joins a shielded
        # district, and a bigger charter record takes over district B.
        ("m1", 1, D1, _line(4, "Nowa Huta", 100, "C")),
        ("m1", 2, D1, _line(5, "Loose", 10, "B")),
        ("m1", 3, D1, _line(8, "Kraków", 2000, "B")),
        # Day 2: the newcomer shrinks (the old shield returns), Warszawa comes
        # back, a place loses its district, and an id changes twice in a day.
        ("m2", 1, D2, _line(8, "Kraków", 10, "B")),
        ("m2", 2, D2, _line(1, "Warszawa", 1000, "A", "PPLC")),
        ("m2", 3, D2, _line(6, "Other", 20, "")),
        ("m2", 4, D2, _line(2, "Wola", 60, "A")),
        ("m2", 5, D2, _line(2, "Wola", 70, "A")),
        # Day 3: only a non-inhabited record changes.
        ("m3", 1, D3, _line(7, "Ruins", 31, "C", "PPLX")),
        # Day 4: the only line has no usable id (made up for the test), so the day changes nothing.
        ("m4", 1, D4, "12x\tBroken"),
    ], "file_name string, line_no long, file_date date, line string")
    # Day 1 deletes the shield of district A (its section reappears) and an unknown id.
    deletes = spark.createDataFrame([(1, D1), (99, D1), (4, D2)], "geonameid long, file_date date")

    table = clean_incrementally(spark, scratch, base, changes, deletes, CHARTER)
    for day in (D1, D2, D3, D4):
        want = clean_places(apply_events(base, applicable_changes(changes), deletes, day), CHARTER)
        assert _rows(table.current(day)) == _rows(want), day
    final = _rows(table.current())
    assert final == _rows(clean_places(apply_events(base, applicable_changes(changes), deletes), CHARTER))
    assert {r[0] for r in final} == {1, 3, 6}

    # Applying again finds nothing new and leaves the table as it was.
    files = _files(scratch)
    again = clean_incrementally(spark, scratch, base, changes, deletes, CHARTER)
    assert _rows(again.current()) == final and _files(scratch) == files


def _files(folder):
    return sorted(glob.glob(f"{folder}/**/part-*", recursive=True))


def _expected(base, changes, deletes, day=None):
    return _rows(clean_places(apply_events(base, applicable_changes(changes), deletes, day), CHARTER))


@pytest.mark.parametrize("rebuild_every", [30, 2])
def test_days_that_arrive_later_or_again_are_applied(spark, scratch, monkeypatch, rebuild_every):
    monkeypatch.setattr(incremental_clean, "REBUILD_EVERY", rebuild_every)
    rng = random.Random(4)
    base = latest_rows(_base(spark, [
        (i, rng.choice(["Warszawa", "Kraków", "Wola"]), rng.randint(1, 99), rng.choice(["A", "B", "C", None]), "PPL")
        for i in range(40)
    ]))

    def lines(day, count):
        rows = [
            (f"m{day.day}", n, day, _line(rng.randrange(50), rng.choice(["Warszawa", "Wola", "Kraków"]), rng.randint(0, 99),
                                          rng.choice(["A", "B", "C", ""]), rng.choice(["PPL", "PPL", "PPLX"])))
            for n in range(count)
        ]
        return spark.createDataFrame(rows, "file_name string, line_no long, file_date date, line string")

    days = {day: lines(day, 9) for day in (D1, D2, D3, D4)}
    deletes = spark.createDataFrame([(rng.randrange(50), day) for day in (D1, D2, D3, D4) for _ in range(4)],
                                    "geonameid long, file_date date")
    table = clean_incrementally(spark, scratch, base, days[D1], deletes.where(F.col("file_date") == D1), CHARTER)
    assert _rows(table.current()) == _expected(base, days[D1], deletes, D1)
    # Two new days at once, given without the first one.
    table.update(days[D2].union(days[D4]), deletes.where(F.col("file_date").isin(D2, D4)))
    # A day between them comes late, and the first day comes again with more lines.
    table.update(days[D3], deletes.where(F.col("file_date") == D3))
    days[D1] = days[D1].union(lines(D1, 12).where("line_no > 8"))
    table.update(days[D1], deletes.where(F.col("file_date") == D1))
    everything = reduce(DataFrame.union, days.values())
    for day in (D1, D2, D3, D4):
        assert _rows(table.current(day)) == _expected(base, everything, deletes, day), day
    assert _rows(table.current()) == _expected(base, everything, deletes)


def test_a_table_without_daily_files_is_the_cleaned_start(spark, scratch):
    base = latest_rows(_base(spark, [(1, "Warszawa", 10, "A", "PPL"), (2, "Wola", 50, "A", "PPL")]))
    changes = spark.createDataFrame([], "file_name string, line_no long, file_date date, line string")
    deletes = spark.createDataFrame([], "geonameid long, file_date date")
    table = clean_incrementally(spark, scratch, base, changes, deletes, CHARTER)
    assert [r[0] for r in _rows(table.current())] == [1]
