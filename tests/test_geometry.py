"""Distance, radius and impact formulas, and the distance join against brute force."""

import contextlib
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from hinterland.functions.geo import haversine_km, impact, influence_radius_km
from hinterland.operators.spatial import _neighbour_cells, nearest, pairs_within


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    a = min(1.0, max(0.0, a))
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_formulas(spark):
    df = spark.createDataFrame(
        [(52.2297, 21.0122, 52.16, 20.8, 1_700_000, 200_000, 400_000)],
        "lat1 double, lon1 double, lat2 double, lon2 double, p1 long, p2 long, p3 long",
    )
    r = df.select(
        haversine_km("lat1", "lon1", "lat2", "lon2").alias("d"),
        influence_radius_km("p1", 10, 90).alias("r1"),
        influence_radius_km("p2", 10, 90).alias("r2"),
        influence_radius_km("p3", 10, 90).alias("r3"),
    ).first()
    assert r.d == pytest.approx(16.409183, abs=1e-6)
    assert r.r1 == pytest.approx(65.370979, abs=1e-6)
    # Snowball: doubling 200,000 people widens the reach by more than 5 km.
    assert r.r2 == pytest.approx(20.353915, abs=1e-6)
    assert r.r3 == pytest.approx(29.367785, abs=1e-6)
    imp = df.select(impact(F.lit(16.409183), F.lit(65.370979)).alias("i"), impact(F.lit(70.0), F.lit(65.0)).alias("o")).first()
    assert imp.i == pytest.approx(0.703686, abs=1e-6)
    assert imp.o == 0.0


def test_null_coordinates_never_at_distance_zero(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d").alias("x")).first().x is None


def _points(n, seed):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.3:  # near the poles
            lat = rng.choice([-1, 1]) * rng.uniform(88.5, 90.0)
            lon = rng.uniform(-180, 180)
        elif kind < 0.6:  # across the date line
            lat = rng.uniform(-5, 5)
            lon = rng.choice([rng.uniform(178.5, 180.0), rng.uniform(-180.0, -178.5)])
        else:
            lat, lon = rng.uniform(49, 51), rng.uniform(14, 16)
        pts.append((i, lat, lon))
    pts.append((n, None, 1.0))
    pts.append((n + 1, float("nan"), 1.0))
    return pts


def test_pairs_within_equals_brute_force(spark):
    left = _points(400, 1)
    right = [(i + 10_000, a, b) for i, a, b in _points(150, 2)]
    # Exact pairs at the edge: the date line and a pole.
    left += [(90_001, 0.0, 179.95), (90_002, 89.95, 0.0)]
    right += [(99_001, 0.0, -179.95), (99_002, 89.95, 180.0)]
    schema = "geonameid long, latitude double, longitude double"
    got = {
        (r.l_geonameid, r.r_geonameid)
        for r in pairs_within(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), 90.0).collect()
    }
    want = set()
    for i, a, b in left:
        for j, c, d in right:
            if None in (a, b, c, d) or any(math.isnan(x) for x in (a, b, c, d)):
                continue
            if _hav(a, b, c, d) <= 90.0:
                want.add((i, j))
    assert (90_001, 99_001) in want and (90_002, 99_002) in want
    assert got == want


def test_nearest_equals_brute_force(spark):
    rng = random.Random(3)
    left = [(i, rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(120)] + [(500, None, 0.0)]
    # Records without a true position share one point, far from every target.
    left += [(10_000 + i, 0.0, 0.0) for i in range(2000)]
    right = [(1000 + j, rng.uniform(40, 60), rng.uniform(0, 30)) for j in range(7)]
    schema = "geonameid long, latitude double, longitude double"
    res = nearest(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    got = {r.l_geonameid: (r.r_geonameid, r.distance_km) for r in res}
    for i, a, b in left:
        if a is None:
            assert i not in got
            continue
        best = min((_hav(a, b, c, d), j) for j, c, d in right)
        assert got[i][0] == best[1]
        assert got[i][1] == pytest.approx(best[0], abs=1e-6)


def test_distance_join_plan_has_no_cartesian_product(spark):
    schema = "geonameid long, latitude double, longitude double"
    df = spark.createDataFrame([(1, 50.0, 15.0)], schema)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pairs_within(df, df, 90.0).explain()
    plan = out.getvalue()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_larger_cubes_give_the_same_pairs_from_fewer_copies(spark):
    rng = random.Random(3)
    rows = [(i, 50 + rng.random() / 10, 20 + rng.random() / 10) for i in range(400)]
    points = spark.createDataFrame(rows, "geonameid long, latitude double, longitude double")
    ids = ("l_geonameid", "r_geonameid")
    exact = {(a[0], b[0]) for a in rows for b in rows if _hav(*a[1:], *b[1:]) <= 1}
    for side in (None, 4.0):
        assert {tuple(r) for r in pairs_within(points, points, 1.0, side_km=side).select(*ids).collect()} == exact
    assert _neighbour_cells(points, "latitude", "longitude", 4.0, 1.0).count() < 6 * len(rows)


def test_the_nearest_search_sends_no_points_through_the_driver(spark):
    points = spark.createDataFrame([(i, i / 10, 0.0) for i in range(50)], "geonameid long, latitude double, longitude double")
    with contextlib.redirect_stdout(io.StringIO()) as out:
        nearest(points, points.where("geonameid % 10 = 0")).explain()
    assert out.getvalue().count("SortMergeJoin") >= 2
