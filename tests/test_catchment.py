"""The iterative catchment assignment on small hand-made scenarios."""

import contextlib
import io
import math
import os

import pytest
from pyspark.sql import functions as F

from hinterland import jobs
from hinterland.operators.catchment import contested_towns, round_one_captures, split_by_threshold
from hinterland.params import CatchmentParams
from hinterland.plans.catchment_run import CatchmentRun, Scenario, single_scenario

SCHEMA = "geonameid long, name string, population long, latitude double, longitude double, admin2_code string"


def _places(spark, rows):
    return spark.createDataFrame([(*r, "D1") for r in rows], SCHEMA)


def _run(spark, scratch, rows, **params):
    p = CatchmentParams(**params)
    return CatchmentRun(spark, _places(spark, rows), single_scenario(p), os.path.join(scratch, "run")).run()


def _pull(km: float, people: int) -> float:
    """The pull of a metro of so many people on a town so far away, from the stated formulas."""
    radius = 10 + 80 * (1 - math.exp(-people / 1_443_000))
    return math.exp(-1.4 * km / radius)


DEGREE_KM = math.radians(1) * 6371  # along the equator


def test_split_and_first_round(spark):
    places = _places(spark, [
        (5, "Aldra", 900_000, 0.0, 10.0),
        (6, "Brim", 199_999, 0.0, 10.25),
        (7, "Cove", 200_000, 0.0, 14.0),
        (8, "Dell", 40, 0.0, 12.0),
    ])
    metros, towns = split_by_threshold(places, 200_000)
    assert {r.geonameid for r in metros.collect()} == {5, 7}
    assert {r.geonameid for r in towns.collect()} == {6, 8}
    (only,) = round_one_captures(places).collect()
    assert (only.geonameid, only.metro_id) == (6, 5)
    assert only.distance_km == pytest.approx(0.25 * DEGREE_KM)
    assert only.impact == pytest.approx(_pull(0.25 * DEGREE_KM, 900_000))


def test_the_stronger_pull_wins_whatever_the_size(spark):
    places = _places(spark, [
        (3, "Large", 3_000_000, 0.0, 30.0),
        (4, "Small", 300_000, 0.0, 30.52),
        (9, "Between", 70, 0.0, 30.5),
    ])
    (row,) = contested_towns(places).collect()
    assert (row.best_metro_id, row.second_metro_id) == (4, 3)
    assert row.second_impact == pytest.approx(_pull(0.5 * DEGREE_KM, 3_000_000))


def test_farther_metro_can_win(spark):
    rows = [(1, "Big", 1_700_000, 0.0, 0.3), (2, "Small", 200_000, 0.0, -0.15), (9, "Town", 10, 0.0, 0.0)]
    cap = round_one_captures(_places(spark, rows)).collect()[0]
    assert cap.metro_id == 1
    assert cap.impact == pytest.approx(0.489479, abs=1e-6)


@pytest.mark.parametrize("order", [[1, 2], [2, 1]])
def test_tie_goes_to_lowest_id(spark, order):
    base = {1: (1, "A", 500_000, 0.0, 0.1), 2: (2, "B", 500_000, 0.0, -0.1)}
    rows = [base[i] for i in order] + [(9, "Town", 10, 0.0, 0.0)]
    assert round_one_captures(_places(spark, rows)).collect()[0].metro_id == 1


SNOWBALL = [
    (1, "Metro", 200_000, 0.0, 0.0),
    (2, "T2", 150_000, 0.0, 0.1),
    (3, "T3", 100_000, 0.0, 0.2),
    (4, "T4", 1_000, 0.0, 0.25),
    (5, "T5", 1_000, 0.0, 0.3),
]


def test_snowball_converges(spark, scratch):
    run = _run(spark, scratch, SNOWBALL)
    st = run.status().first()
    assert (st.rounds, st.converged, st.captured, st.orphans) == (3, True, 3, 1)
    m = run.metros().first()
    assert (m.current_pop, m.added_towns) == (451_000, 3)
    assert m.growth_pct == pytest.approx(125.5)
    rounds = {r.geonameid: r.iteration_captured for r in run.towns().collect()}
    assert rounds == {2: 1, 3: 2, 4: 3, 5: None}
    hist = sorted((r.round, r.radius_km) for r in run.history().collect())
    assert [h[0] for h in hist] == [1, 2, 3, 4]
    assert all(a[1] <= b[1] for a, b in zip(hist, hist[1:]))


def test_round_cap_stops_without_converging(spark, scratch):
    run = _run(spark, scratch, SNOWBALL, max_rounds=2)
    st = run.status().first()
    assert (st.rounds, st.converged) == (2, False)
    m = run.metros().first()
    assert m.current_pop == 450_000
    assert m.radius_km == pytest.approx(27.230054, abs=1e-6)


def test_round_cap_of_three_is_not_converged(spark, scratch):
    st = _run(spark, scratch, SNOWBALL, max_rounds=3).status().first()
    assert (st.rounds, st.converged) == (3, False)


def test_missing_coordinates_stay_orphans(spark, scratch):
    rows = [(1, "M", 500_000, 0.0, 0.0), (2, "N", 10, None, 0.0), (3, "X", 10, float("nan"), 0.0), (4, "Y", 10, 0.0, 0.05)]
    towns = {r.geonameid: r.metro_id for r in _run(spark, scratch, rows).towns().collect()}
    assert towns == {2: None, 3: None, 4: 1}


def test_no_metros_converges_after_zero_rounds(spark, scratch):
    st = _run(spark, scratch, [(1, "T", 10, 0.0, 0.0)]).status().first()
    assert (st.metros, st.towns, st.captured, st.rounds, st.converged) == (0, 1, 0, 0, True)


def test_invalid_radius_bounds():
    with pytest.raises(ValueError):
        CatchmentParams(min_r=0)
    with pytest.raises(ValueError):
        CatchmentParams(min_r=50, max_r=10)


def test_population_is_conserved(spark, scratch):
    run = _run(spark, scratch, SNOWBALL)
    metro_pop = run.metros().agg(F.sum("current_pop")).first()[0]
    orphan_pop = run.towns().filter(F.col("metro_id").isNull()).agg(F.sum("population")).first()[0]
    assert metro_pop + orphan_pop == sum(r[2] for r in SNOWBALL)


def test_resume_after_a_stop_gives_the_same_result(spark, scratch, monkeypatch):
    places = _places(spark, SNOWBALL)
    scen = single_scenario(CatchmentParams())
    full = CatchmentRun(spark, places, scen, os.path.join(scratch, "full")).run()
    want = sorted(map(tuple, full.towns().collect()))

    original = CatchmentRun._round

    def stop_at_three(self, r, active, pairs):
        if r == 3:
            raise RuntimeError("stopped")  # made up for the test: a job killed mid-run
        return original(self, r, active, pairs)

    monkeypatch.setattr(CatchmentRun, "_round", stop_at_three)
    broken = CatchmentRun(spark, places, scen, os.path.join(scratch, "resumed"))
    with pytest.raises(RuntimeError):
        broken.run()
    monkeypatch.setattr(CatchmentRun, "_round", original)
    calls = []

    def counting(self, r, active, pairs):
        calls.append(r)
        return original(self, r, active, pairs)

    monkeypatch.setattr(CatchmentRun, "_round", counting)
    resumed = CatchmentRun(spark, places, scen, os.path.join(scratch, "resumed")).run()
    assert calls[0] == 3
    assert sorted(map(tuple, resumed.towns().collect())) == want


def _plan(df):
    """The physical plan, as Spark prints it."""
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


CHAIN = [
    (1, "Aldra", 200_000, 0.0, 0.0),
    (2, "Brim", 150_000, 0.0, 0.1),
    (3, "Cove", 100_000, 0.0, 0.2),
    (4, "Dell", 1_000, 0.0, 0.25),
]


def test_a_round_takes_only_metros_besides_the_pairs(spark, scratch):
    run = _run(spark, scratch, CHAIN)
    state = run._metro_state(2, [1]).withColumn("radius_km", run._radius())
    pairs = run._pairs()
    winners = run._winners(2, [1], state, pairs)
    plan = _plan(winners)
    assert [(r.town_id, r.metro_id) for r in winners.collect()] == [(3, 1)]
    pairs.unpersist()
    assert "LeftAnti" not in plan


def test_captures_are_not_sent_through_the_driver(spark, scratch):
    towns = _run(spark, scratch, CHAIN).towns()
    assert _plan(towns).count("SortMergeJoin") == 1
    assert {r.geonameid: r.iteration_captured for r in towns.collect()} == {2: 1, 3: 2, 4: 3}


def test_scenarios_capture_a_town_each_in_its_own_round(spark, scratch):
    scenarios = [Scenario(1, 200_000, 10.0, 90.0, 19), Scenario(2, 200_000, 25.0, 90.0, 19)]
    run = CatchmentRun(spark, _places(spark, CHAIN), scenarios, os.path.join(scratch, "run")).run()
    rounds = {(r.scenario_id, r.town_id): r.round for r in run.captures().collect()}
    assert rounds == {(1, 2): 1, (1, 3): 2, (1, 4): 3, (2, 2): 1, (2, 3): 1, (2, 4): 1}


def test_towns_and_pairs_stay_in_place_when_metros_join_them(spark, scratch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        run = _run(spark, scratch, CHAIN)
        assert _plan(run.towns()).count("SortMergeJoin") == 1
        state, pairs = run._metro_state(1, [1]).withColumn("radius_km", run._radius()), run._pairs()
        assert "SortMergeJoin" not in _plan(run._winners(1, [1], state, pairs)).split("InMemoryRelation")[0]
        pairs.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_handover_compares_scenarios_without_joining_the_towns_again(spark, scratch, monkeypatch):
    scenarios = [Scenario(i, 200_000, 10.0, 90.0, rounds) for i, rounds in ((1, 1), (2, 2), (3, 19))]
    run = CatchmentRun(spark, _places(spark, CHAIN), scenarios, os.path.join(scratch, "run")).run()
    monkeypatch.setattr(jobs, "scenario_run", lambda spark, d: run)
    moved = jobs.metro_handover(spark, "")
    assert _plan(moved).count("SortMergeJoin") == 1
    found = sorted((r.scenario_a, r.scenario_b, r.geonameid, r.metro_a, r.metro_b) for r in moved.collect())
    assert found == [(1, 2, 3, None, 1), (1, 3, 3, None, 1), (1, 3, 4, None, 1), (2, 3, 4, None, 1)]
