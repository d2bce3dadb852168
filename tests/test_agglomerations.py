"""Duplicate places and urban areas against a comparison of all pairs."""

import math
import random

from hinterland.operators.agglomerations import duplicate_place_groups, urban_areas

PLACES = "geonameid long, name string, population long, latitude double, longitude double"


def _km(a, b):
    p1, p2 = math.radians(a[3]), math.radians(b[3])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


def _groups(rows, linked):
    """Each row's group, by following the links between all pairs."""
    group = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if group[b[0]] < group[a[0]] and linked(a, b):
                    group[a[0]], changed = group[b[0]], True
    return group


def _largest(members):
    return min(members, key=lambda r: (-r[2], r[0]))[0]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    names = ["Wola", "wola ", "WOLA", "Łódź", "Łódź", None, "  ", "Other"]
    rows = [
        (i, rng.choice(names), rng.randint(1, 9), 50 + rng.randrange(12) * 0.006, 20 + rng.randrange(12) * 0.006)
        for i in range(150)
    ]
    # One name and position that many records share, next to the date line.
    rows += [(1000 + i, "Hub", 5, 10.0, 180.0 if i % 2 else -179.9999) for i in range(80)]

    def folded(row):
        return {"Łódź": "łódź"}.get(row[1], (row[1] or "").strip(" ").lower())

    group = _groups(rows, lambda a, b: folded(a) and folded(a) == folded(b) and _km(a, b) <= 1)
    want = []
    for r in rows:
        members = [m for m in rows if group[m[0]] == group[r[0]]]
        if len(members) > 1:
            want.append((r[0], r[1], r[2], group[r[0]], len(members), r[0] == _largest(members)))
    assert len(want) > 150
    assert _rows(duplicate_place_groups(spark.createDataFrame(rows, PLACES))) == sorted(want, key=lambda r: r[0])
    assert duplicate_place_groups(spark.createDataFrame([], PLACES)).count() == 0


def test_urban_areas_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    rows = [
        (i, f"p{i}", rng.choice([50, 900, 6000, 21000]), 50 + rng.randrange(30) * 0.03, 20 + rng.randrange(30) * 0.05)
        for i in range(170)
    ]
    core = {a[0] for a in rows if sum(b[2] for b in rows if _km(a, b) <= 5) >= 20_000}
    dense = [r for r in rows if r[0] in core]
    group = _groups(dense, lambda a, b: _km(a, b) <= 5)
    for r in rows:
        near = [(_km(r, c), c[0]) for c in dense if _km(r, c) <= 5]
        if r[0] not in core and near:
            group[r[0]] = group[min(near)[1]]
    want = []
    for r in rows:
        if r[0] in group:
            members = [m for m in rows if m[0] in group and group[m[0]] == group[r[0]]]
            area = _largest([m for m in members if m[0] in core])
            want.append((r[0], r[1], r[2], r[0] in core, area, len(members), sum(m[2] for m in members)))
    assert len({w[4] for w in want}) > 3 and 0 < len(core) < len(want) < len(rows)
    assert _rows(urban_areas(spark.createDataFrame(rows, PLACES))) == want
    assert urban_areas(spark.createDataFrame([], PLACES)).count() == 0
