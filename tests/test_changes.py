"""Change-file parsing, quarantine and last-writer-wins merging."""

import datetime as dt

from hinterland.operators.snapshots import apply_events, latest_rows, merge_dump
from hinterland.schema import GAZETTEER_COLUMNS, GAZETTEER_SCHEMA
from hinterland.sources.change_files import applicable_changes, parse_change_lines, quarantine

D1, D2 = dt.date(2026, 11, 1), dt.date(2026, 11, 2)


def _line(gid, name="N", pop="10", lat="1.5", mod="2026-11-01", extra=None):
    f = [str(gid), name, name, "", lat, "2.5", "P", "PPL", "PL", "", "01", "0001", "", "", pop, "", "100", "UTC", mod]
    if extra is not None:
        f = f[:extra] if extra < 19 else f + ["x"] * (extra - 19)
    return "\t".join(f)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, file_date date, line string")


def test_parse_and_quarantine_reasons(spark):
    # Made-up broken lines, one per quarantine reason.
    rows = [
        ("m1", 1, D1, _line(1) + "\r"),
        ("m1", 2, D1, _line("12x")),
        ("m1", 3, D1, _line(3, extra=10)),
        ("m1", 4, D1, _line(4, extra=21)),
        ("m1", 5, D1, _line(5, pop="abc")),
        ("m1", 6, D1, _line(6, lat="48,5")),
        ("m1", 7, D1, _line(7, lat="NaN")),
    ]
    ch = _changes(spark, rows)
    q = {r.line_no: r.reason for r in quarantine(ch).collect()}
    assert q == {2: "bad_id", 3: "too_few_fields", 4: "too_many_fields", 5: "bad_number", 6: "bad_number"}
    parsed = {r.line_no: r for r in parse_change_lines(ch).collect()}
    assert set(parsed) == {1, 3, 4, 5, 6, 7}
    assert parsed[1].modification_date == "2026-11-01" and parsed[1].field_count == 19
    assert parsed[3].field_count == 10 and parsed[3].population is None
    assert parsed[7].latitude != parsed[7].latitude
    assert {r.line_no for r in applicable_changes(ch).collect()} == {1, 7}


def _base(spark, rows):
    full = []
    for gid, name, pop, mod in rows:
        vals = dict.fromkeys(GAZETTEER_COLUMNS)
        vals.update(geonameid=gid, name=name, population=pop, modification_date=mod)
        full.append(tuple(vals[c] for c in GAZETTEER_COLUMNS))
    return spark.createDataFrame(full, GAZETTEER_SCHEMA)


def test_latest_rows_prefers_valid_newest_date(spark):
    base = _base(spark, [(1, "old", 5, "2020-01-01"), (1, "new", 3, "2021-02-03"), (1, "bad", 9, "2021-13-40"),
                         (2, "a", None, None), (2, "b", 7, None)])
    got = {r.geonameid: r.name for r in latest_rows(base).collect()}
    assert got == {1: "new", 2: "b"}


def test_events_apply_in_day_order(spark):
    base = latest_rows(_base(spark, [(1, "one", 1, None), (2, "two", 2, None), (3, "three", 3, None)]))
    ch = _changes(spark, [
        ("d2", 1, D2, _line(2, name="two-b")),
        ("d1", 1, D1, _line(2, name="two-a")),
        ("d1", 2, D1, _line(4, name="four")),
        ("d2", 2, D2, _line(3, name="three-back")),
        ("d1", 3, D1, _line(1, name="first")),
        ("d1", 4, D1, _line(1, name="second")),
    ])
    dels = spark.createDataFrame([(3, D1), (1, D2), (99, D1)], "geonameid long, file_date date")
    out = {r.geonameid: r.name for r in apply_events(base, applicable_changes(ch), dels).collect()}
    # 1: changed twice on day 1 (line order), deleted on day 2. 3: deleted on day 1, re-added on day 2.
    assert out == {2: "two-b", 3: "three-back", 4: "four"}
    as_of = {r.geonameid: r.name for r in apply_events(base, applicable_changes(ch), dels, D1).collect()}
    assert as_of == {1: "second", 2: "two-a", 4: "four"}
    again = {r.geonameid: r.name for r in apply_events(base, applicable_changes(ch), dels).collect()}
    assert again == out


def test_a_dump_is_merged_in_a_single_grouping(spark):
    dump = _base(spark, [(1, "old", 5, "2020-01-01"), (1, "new", 3, "2021-02-03"), (2, "two", 2, None),
                         (3, "three", 9, None), (3, "tres", 9, None), (4, "four", 4, None), (5, "five", 5, None)])
    ch = applicable_changes(_changes(spark, [("m1", 1, D1, _line(2, "two a")), ("m2", 1, D2, _line(2, "two b")),
                                             ("m1", 2, D1, _line(4, "four a")), ("m2", 2, D2, _line(5, "five a")),
                                             ("m2", 3, D2, _line(6, "six"))]))
    dels = spark.createDataFrame([(4, D1), (5, D1), (7, D1)], "geonameid long, file_date date")
    merged = merge_dump(dump, ch, dels)
    assert {r.geonameid: r.name for r in merged.collect()} == {
        1: "new", 2: "two b", 3: "three", 5: "five a", 6: "six"
    }
    for day in (None, D1):
        want = apply_events(latest_rows(dump), ch, dels, day).collect()
        assert sorted(map(str, merge_dump(dump, ch, dels, day).collect())) == sorted(map(str, want))
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
