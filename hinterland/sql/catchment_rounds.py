"""Reference SQL for the iterative catchment run, with its rounds unrolled.

SQL has no loop with a changing state, so the statement spells out every
round as materialized steps: the metros' state at the start of the round,
the round's captures, and the captured towns so far. Rounds after the one
that captured nothing repeat an unchanged state and capture nothing, so
unrolling all 19 rounds states the run exactly. Default parameters:
threshold 200,000, radius 10 to 90 km, 19 rounds.
"""

from __future__ import annotations

MAX_ROUNDS = 19


def _radius(pop: str) -> str:
    return f"(10.0 + 80.0 * (1.0 - exp(-({pop}) / 1443000.0)))"


def _rounds_sql(places_cte: str) -> str:
    steps = [
        places_cte,
        """pairs AS MATERIALIZED (
  SELECT t.geonameid AS town_id, m.geonameid AS metro_id, t.population AS town_pop,
    2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km
  FROM (
    SELECT t.geonameid AS tid, m.geonameid AS mid,
      least(1.0, greatest(0.0,
        sin(radians(m.latitude - t.latitude) / 2) * sin(radians(m.latitude - t.latitude) / 2)
        + cos(radians(t.latitude)) * cos(radians(m.latitude))
          * sin(radians(m.longitude - t.longitude) / 2) * sin(radians(m.longitude - t.longitude) / 2))) AS h
    FROM towns t, metros m
    WHERE t.latitude IS NOT NULL AND t.longitude IS NOT NULL AND NOT isnan(t.latitude) AND NOT isnan(t.longitude)
      AND m.latitude IS NOT NULL AND m.longitude IS NOT NULL AND NOT isnan(m.latitude) AND NOT isnan(m.longitude)
  ) x JOIN towns t ON t.geonameid = x.tid JOIN metros m ON m.geonameid = x.mid
  WHERE 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) <= 90
)""",
        """state_0 AS MATERIALIZED (SELECT geonameid AS metro_id, population AS current_pop FROM metros)""",
        """taken_0 AS MATERIALIZED (
  SELECT CAST(NULL AS BIGINT) AS town_id, CAST(NULL AS BIGINT) AS metro_id, CAST(NULL AS DOUBLE) AS distance_km,
         CAST(NULL AS DOUBLE) AS impact, CAST(NULL AS BIGINT) AS town_pop, CAST(NULL AS INTEGER) AS round
  WHERE false
)""",
    ]
    for r in range(1, MAX_ROUNDS + 1):
        p = r - 1
        steps.append(
            f"""caps_{r} AS MATERIALIZED (
  SELECT p.town_id,
    arg_min(p.metro_id, (-exp(-1.4 * p.distance_km / {_radius('s.current_pop')}), p.metro_id)) AS metro_id,
    arg_min(p.distance_km, (-exp(-1.4 * p.distance_km / {_radius('s.current_pop')}), p.metro_id)) AS distance_km,
    max(exp(-1.4 * p.distance_km / {_radius('s.current_pop')})) AS impact,
    any_value(p.town_pop) AS town_pop, {r} AS round
  FROM pairs p JOIN state_{p} s ON s.metro_id = p.metro_id
  WHERE p.distance_km <= {_radius('s.current_pop')}
    AND p.town_id NOT IN (SELECT town_id FROM taken_{p})
  GROUP BY p.town_id
)"""
        )
        steps.append(f"""taken_{r} AS MATERIALIZED (SELECT * FROM taken_{p} UNION ALL SELECT * FROM caps_{r})""")
        steps.append(
            f"""state_{r} AS MATERIALIZED (
  SELECT s.metro_id, s.current_pop + coalesce(g.pop, 0) AS current_pop
  FROM state_{p} s LEFT JOIN (SELECT metro_id, sum(town_pop) AS pop FROM caps_{r} GROUP BY metro_id) g
    ON g.metro_id = s.metro_id
)"""
        )
    history = " UNION ALL ".join(
        f"""SELECT s.metro_id, {r} AS round, s.current_pop, {_radius('s.current_pop')} AS radius_km,
  (SELECT count(*) FROM caps_{r} c WHERE c.metro_id = s.metro_id) AS captured_towns,
  (SELECT coalesce(sum(town_pop), 0) FROM caps_{r} c WHERE c.metro_id = s.metro_id) AS captured_pop
FROM state_{r - 1} s"""
        for r in range(1, MAX_ROUNDS + 1)
    )
    steps.append(
        f"""run AS (
  SELECT coalesce(max(round), 0) AS rounds, coalesce(max(round), 0) < {MAX_ROUNDS} AS converged
  FROM taken_{MAX_ROUNDS}
)"""
    )
    steps.append(
        f"""history AS (
  SELECT h.* FROM ({history}) h, run
  WHERE h.round <= least(run.rounds + 1, {MAX_ROUNDS})
)"""
    )
    steps.append(
        f"""final_metros AS (
  SELECT m.geonameid, m.name, m.population, m.latitude, m.longitude,
    f.current_pop, f.current_pop - m.population AS added_pop,
    (SELECT count(*) FROM taken_{MAX_ROUNDS} t WHERE t.metro_id = m.geonameid) AS added_towns,
    (SELECT h.radius_km FROM history h WHERE h.metro_id = m.geonameid ORDER BY h.round DESC LIMIT 1) AS radius_km,
    100.0 * (f.current_pop - m.population) / m.population AS growth_pct
  FROM metros m JOIN state_{MAX_ROUNDS} f ON f.metro_id = m.geonameid
)"""
    )
    steps.append(
        f"""final_towns AS (
  SELECT t.geonameid, t.name, t.population, t.latitude, t.longitude, t.admin2_code,
    c.metro_id, m.name AS metro_name, c.distance_km, c.impact, c.round AS iteration_captured
  FROM towns t LEFT JOIN taken_{MAX_ROUNDS} c ON c.town_id = t.geonameid
  LEFT JOIN metros m ON m.geonameid = c.metro_id
)"""
    )
    return "WITH " + ",\n".join(steps)


def _with_places(fragment: str) -> str:
    return "{{" + fragment + "}}"


_RUN = _rounds_sql(_with_places("assignable"))

# Final town assignment of the default run.
CATCHMENT_TOWNS = _RUN + "\nSELECT * FROM final_towns"

# Final metro state of the default run.
CATCHMENT_METROS = _RUN + "\nSELECT * FROM final_metros"

# How the default run ended.
CATCHMENT_RUN_STATUS = (
    _RUN
    + """
SELECT (SELECT count(*) FROM metros) AS metros, (SELECT count(*) FROM towns) AS towns,
  (SELECT count(*) FROM final_towns WHERE metro_id IS NOT NULL) AS captured,
  (SELECT count(*) FROM final_towns WHERE metro_id IS NULL) AS orphans,
  CAST(rounds AS INTEGER) AS rounds, converged
FROM run"""
)

# Towns and people captured per round.
CAPTURES_BY_ROUND = (
    _RUN
    + f"""
SELECT CAST(round AS INTEGER) AS round, count(*) AS towns, CAST(sum(town_pop) AS BIGINT) AS population
FROM taken_{MAX_ROUNDS} GROUP BY round"""
)

# Each metro's population and radius through the rounds run.
METRO_RADIUS_HISTORY = (
    _RUN
    + """
SELECT metro_id, CAST(round AS INTEGER) AS round, current_pop, radius_km, captured_towns,
  CAST(captured_pop AS BIGINT) AS captured_pop
FROM history"""
)

# Town-to-metro edges of the final assignment.
CATCHMENT_EDGES = (
    _RUN
    + """
SELECT t.geonameid, t.name, t.latitude, t.longitude, t.metro_id, t.metro_name,
  m.latitude AS target_lat, m.longitude AS target_lon, t.iteration_captured
FROM final_towns t JOIN metros m ON m.geonameid = t.metro_id"""
)

# Leading metro per final metric.
CATCHMENT_LEADERBOARD = (
    _RUN
    + """,
long AS (
  SELECT 'current_pop' AS metric, geonameid, name, CAST(current_pop AS DOUBLE) AS value FROM final_metros
  UNION ALL SELECT 'added_pop', geonameid, name, CAST(added_pop AS DOUBLE) FROM final_metros
  UNION ALL SELECT 'growth_pct', geonameid, name, growth_pct FROM final_metros
  UNION ALL SELECT 'added_towns', geonameid, name, CAST(added_towns AS DOUBLE) FROM final_metros
)
SELECT metric, w.id AS metro_id, w.name AS metro_name, w.value AS value FROM (
  SELECT metric, arg_min({'id': geonameid, 'name': name, 'value': value}, (-value, geonameid)) AS w
  FROM long GROUP BY metric)"""
)

# Each metro's final catchment.
CATCHMENT_SUMMARY = (
    _RUN
    + f"""
SELECT m.geonameid AS metro_id, m.name AS metro_name, count(c.town_id) AS towns,
  CAST(coalesce(sum(c.town_pop), 0) AS BIGINT) AS town_pop, avg(c.distance_km) AS mean_distance_km,
  max(c.distance_km) AS max_distance_km, CAST(max(c.round) AS INTEGER) AS last_round
FROM metros m LEFT JOIN taken_{MAX_ROUNDS} c ON c.metro_id = m.geonameid
GROUP BY m.geonameid, m.name"""
)

# People are conserved by the run.
CATCHMENT_POPULATION_BALANCE = (
    _RUN
    + """
SELECT t.total_pop, m.metro_pop, o.orphan_pop, t.total_pop = m.metro_pop + o.orphan_pop AS balanced
FROM (SELECT CAST(coalesce(sum(population), 0) AS BIGINT) AS total_pop FROM assignable) t,
     (SELECT CAST(coalesce(sum(current_pop), 0) AS BIGINT) AS metro_pop FROM final_metros) m,
     (SELECT CAST(coalesce(sum(population), 0) AS BIGINT) AS orphan_pop FROM final_towns WHERE metro_id IS NULL) o"""
)

# Per district, how towns split between metros and orphans.
CATCHMENT_BY_DISTRICT = (
    _RUN
    + """,
per AS (
  SELECT admin2_code, metro_id, count(*) AS n FROM final_towns
  WHERE admin2_code IS NOT NULL AND metro_id IS NOT NULL GROUP BY admin2_code, metro_id
),
top AS (SELECT admin2_code, arg_min(metro_id, (-n, metro_id)) AS metro_id, max(n) AS n FROM per GROUP BY admin2_code)
SELECT t.admin2_code, count(*) AS towns, count(t.metro_id) AS captured, top.metro_id AS top_metro_id,
  coalesce(top.n, 0) AS top_metro_towns
FROM final_towns t LEFT JOIN top ON top.admin2_code = t.admin2_code
WHERE t.admin2_code IS NOT NULL
GROUP BY t.admin2_code, top.metro_id, top.n"""
)

# Towns never captured, each with its nearest metro by comparing it with every metro.
ORPHAN_TOWNS = (
    _RUN
    + """,
usable_metros AS (
  SELECT geonameid, latitude, longitude FROM metros
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
orphans AS (SELECT geonameid, name, population, latitude, longitude FROM final_towns WHERE metro_id IS NULL),
dist AS (
  SELECT o.geonameid AS town_id, m.geonameid AS metro_id,
    2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km
  FROM (
    SELECT o.geonameid AS oid, m.geonameid AS mid,
      least(1.0, greatest(0.0,
        sin(radians(m.latitude - o.latitude) / 2) * sin(radians(m.latitude - o.latitude) / 2)
        + cos(radians(o.latitude)) * cos(radians(m.latitude))
          * sin(radians(m.longitude - o.longitude) / 2) * sin(radians(m.longitude - o.longitude) / 2))) AS h
    FROM orphans o, usable_metros m
    WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND NOT isnan(o.latitude) AND NOT isnan(o.longitude)
  ) x JOIN orphans o ON o.geonameid = x.oid JOIN usable_metros m ON m.geonameid = x.mid
),
best AS (
  SELECT town_id, arg_min(metro_id, (distance_km, metro_id)) AS metro_id, min(distance_km) AS distance_km
  FROM dist GROUP BY town_id
)
SELECT o.geonameid, o.name, o.population, b.metro_id AS nearest_metro_id, b.distance_km AS nearest_distance_km
FROM orphans o LEFT JOIN best b ON b.town_id = o.geonameid"""
)

# The scenario statements unroll this many rounds; for a scenarios table that
# allows more they return no rows, so a comparison fails instead of passing.
SCENARIO_ROUND_CAP = 19


def _scenario_radius(pop: str) -> str:
    return f"(sc.min_r + (sc.max_r - sc.min_r) * (1.0 - exp(-({pop}) / 1443000.0)))"


def _scenario_rounds_sql() -> str:
    cap = SCENARIO_ROUND_CAP
    steps = [
        _with_places("assignable"),
        """s_sites AS (
  SELECT sc.scenario_id, a.geonameid, a.name, a.population, a.latitude, a.longitude, a.admin2_code,
    CASE WHEN a.population >= sc.threshold THEN 'metro' WHEN a.population < sc.threshold THEN 'town' END AS role
  FROM scenarios sc, assignable a
)""",
        """s_pairs AS MATERIALIZED (
  SELECT x.scenario_id, x.town_id, x.metro_id, x.town_pop, 2 * 6371.0 * atan2(sqrt(x.h), sqrt(1 - x.h)) AS distance_km
  FROM (
    SELECT t.scenario_id, t.geonameid AS town_id, m.geonameid AS metro_id, t.population AS town_pop,
      least(1.0, greatest(0.0,
        sin(radians(m.latitude - t.latitude) / 2) * sin(radians(m.latitude - t.latitude) / 2)
        + cos(radians(t.latitude)) * cos(radians(m.latitude))
          * sin(radians(m.longitude - t.longitude) / 2) * sin(radians(m.longitude - t.longitude) / 2))) AS h
    FROM s_sites t JOIN s_sites m ON m.scenario_id = t.scenario_id
    WHERE t.role = 'town' AND m.role = 'metro'
      AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL AND NOT isnan(t.latitude) AND NOT isnan(t.longitude)
      AND m.latitude IS NOT NULL AND m.longitude IS NOT NULL AND NOT isnan(m.latitude) AND NOT isnan(m.longitude)
  ) x JOIN scenarios sc ON sc.scenario_id = x.scenario_id
  WHERE 2 * 6371.0 * atan2(sqrt(x.h), sqrt(1 - x.h)) <= sc.max_r
)""",
        """s_state_0 AS MATERIALIZED (
  SELECT scenario_id, geonameid AS metro_id, CAST(population AS BIGINT) AS current_pop FROM s_sites WHERE role = 'metro'
)""",
        """s_taken_0 AS MATERIALIZED (
  SELECT CAST(NULL AS INTEGER) AS scenario_id, CAST(NULL AS BIGINT) AS town_id, CAST(NULL AS BIGINT) AS metro_id,
         CAST(NULL AS DOUBLE) AS distance_km, CAST(NULL AS BIGINT) AS town_pop, CAST(NULL AS INTEGER) AS round
  WHERE false
)""",
    ]
    for r in range(1, cap + 1):
        p = r - 1
        imp = f"exp(-1.4 * p.distance_km / {_scenario_radius('s.current_pop')})"
        steps.append(
            f"""s_caps_{r} AS MATERIALIZED (
  SELECT p.scenario_id, p.town_id, arg_min(p.metro_id, (-{imp}, p.metro_id)) AS metro_id,
    arg_min(p.distance_km, (-{imp}, p.metro_id)) AS distance_km, any_value(p.town_pop) AS town_pop, {r} AS round
  FROM s_pairs p
  JOIN s_state_{p} s ON s.scenario_id = p.scenario_id AND s.metro_id = p.metro_id
  JOIN scenarios sc ON sc.scenario_id = p.scenario_id
  WHERE sc.max_rounds >= {r} AND p.distance_km <= {_scenario_radius('s.current_pop')}
    AND NOT EXISTS (SELECT 1 FROM s_taken_{p} t WHERE t.scenario_id = p.scenario_id AND t.town_id = p.town_id)
  GROUP BY p.scenario_id, p.town_id
)"""
        )
        steps.append(f"s_taken_{r} AS MATERIALIZED (SELECT * FROM s_taken_{p} UNION ALL SELECT * FROM s_caps_{r})")
        steps.append(
            f"""s_state_{r} AS MATERIALIZED (
  SELECT s.scenario_id, s.metro_id, CAST(s.current_pop + coalesce(g.pop, 0) AS BIGINT) AS current_pop
  FROM s_state_{p} s LEFT JOIN (
    SELECT scenario_id, metro_id, sum(town_pop) AS pop FROM s_caps_{r} GROUP BY scenario_id, metro_id) g
    ON g.scenario_id = s.scenario_id AND g.metro_id = s.metro_id
)"""
        )
    states = " UNION ALL ".join(f"SELECT {r} AS round, * FROM s_state_{r}" for r in range(cap + 1))
    steps.append(f"s_states AS ({states})")
    steps.append(
        f"""s_run AS (
  SELECT sc.scenario_id, sc.max_rounds, CAST(coalesce(max(t.round), 0) AS INTEGER) AS rounds,
    coalesce(max(t.round), 0) < sc.max_rounds AS converged
  FROM scenarios sc LEFT JOIN s_taken_{cap} t ON t.scenario_id = sc.scenario_id
  WHERE (SELECT max(max_rounds) FROM scenarios) <= {cap}
  GROUP BY sc.scenario_id, sc.max_rounds
)"""
    )
    return "WITH " + ",\n".join(steps)


_SCENARIO_RUN = _scenario_rounds_sql()

# How the run ends under every scenario.
SCENARIO_SWEEP = (
    _SCENARIO_RUN
    + f"""
SELECT r.scenario_id,
  (SELECT count(*) FROM s_sites x WHERE x.scenario_id = r.scenario_id AND x.role = 'metro') AS metros,
  (SELECT count(*) FROM s_taken_{SCENARIO_ROUND_CAP} t WHERE t.scenario_id = r.scenario_id) AS captured,
  (SELECT count(*) FROM s_sites x WHERE x.scenario_id = r.scenario_id AND x.role = 'town')
    - (SELECT count(*) FROM s_taken_{SCENARIO_ROUND_CAP} t WHERE t.scenario_id = r.scenario_id) AS orphans,
  r.rounds, r.converged
FROM s_run r"""
)

# Every metro's final state under every scenario; the radius is the one used in the last round run.
SCENARIO_METROS = (
    _SCENARIO_RUN
    + f"""
SELECT f.scenario_id, f.metro_id, f.current_pop,
  (SELECT count(*) FROM s_taken_{SCENARIO_ROUND_CAP} t
   WHERE t.scenario_id = f.scenario_id AND t.metro_id = f.metro_id) AS added_towns,
  {_scenario_radius('u.current_pop')} AS radius_km
FROM s_state_{SCENARIO_ROUND_CAP} f
JOIN s_run r ON r.scenario_id = f.scenario_id
JOIN scenarios sc ON sc.scenario_id = f.scenario_id
JOIN s_states u ON u.scenario_id = f.scenario_id AND u.metro_id = f.metro_id
  AND u.round = least(r.rounds + 1, r.max_rounds) - 1"""
)

# Final metros of the default run over the reloaded hand-off.
ASSIGN_FROM_EXPORT = _rounds_sql(_with_places("export_places")) + "\nSELECT * FROM final_metros"

# Every town's final metro under every scenario.
CATCHMENT_TOWNS_BY_SCENARIO = (
    _SCENARIO_RUN
    + f"""
SELECT x.scenario_id, x.geonameid, x.name, x.population, x.admin2_code, t.metro_id, m.name AS metro_name,
  t.distance_km, t.round AS iteration_captured
FROM s_sites x
LEFT JOIN s_taken_{SCENARIO_ROUND_CAP} t ON t.scenario_id = x.scenario_id AND t.town_id = x.geonameid
LEFT JOIN s_sites m ON m.scenario_id = x.scenario_id AND m.geonameid = t.metro_id AND m.role = 'metro'
WHERE x.role = 'town' AND (SELECT max(max_rounds) FROM scenarios) <= {SCENARIO_ROUND_CAP}"""
)

# Running totals of each metro's captures through the rounds of the default run.
METRO_GROWTH_CURVE = (
    _RUN
    + """
SELECT metro_id, round, captured_towns, captured_pop,
  CAST(sum(captured_towns) OVER w AS BIGINT) AS cumulative_towns,
  CAST(sum(captured_pop) OVER w AS BIGINT) AS cumulative_pop,
  CAST(sum(captured_pop) OVER w AS DOUBLE) / nullif(sum(captured_pop) OVER (PARTITION BY metro_id), 0)
    AS share_of_final_gain
FROM history
WINDOW w AS (PARTITION BY metro_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

# Per district and metro (NULL for orphans), the share of the district's town population.
DISTRICT_CATCHMENT_SHARES = (
    _RUN
    + """
SELECT t.admin2_code, t.metro_id, count(*) AS towns, sum(t.population) AS town_pop,
  CAST(sum(t.population) AS DOUBLE) / nullif(any_value(d.district_pop), 0) AS share
FROM final_towns t
JOIN (SELECT admin2_code, sum(population) AS district_pop FROM final_towns
      WHERE admin2_code IS NOT NULL GROUP BY admin2_code) d ON d.admin2_code = t.admin2_code
GROUP BY t.admin2_code, t.metro_id"""
)

# Final metros of the default run over the gazetteer after every daily file:
# a CTE named gazetteer (the merged table) stands in for the dump upstream.
CATCHMENT_AFTER_CHANGES = (
    _rounds_sql("{{merged_full}},\ngazetteer AS (SELECT * FROM merged_full),\n" + _with_places("assignable"))
    + "\nSELECT * FROM final_metros"
)

STATEMENTS = {
    "catchment_towns": CATCHMENT_TOWNS,
    "catchment_metros": CATCHMENT_METROS,
    "catchment_run_status": CATCHMENT_RUN_STATUS,
    "captures_by_round": CAPTURES_BY_ROUND,
    "metro_radius_history": METRO_RADIUS_HISTORY,
    "catchment_edges": CATCHMENT_EDGES,
    "catchment_leaderboard": CATCHMENT_LEADERBOARD,
    "catchment_summary": CATCHMENT_SUMMARY,
    "catchment_population_balance": CATCHMENT_POPULATION_BALANCE,
    "catchment_by_district": CATCHMENT_BY_DISTRICT,
    "orphan_towns": ORPHAN_TOWNS,
    "scenario_sweep": SCENARIO_SWEEP,
    "scenario_metros": SCENARIO_METROS,
    "assign_from_export": ASSIGN_FROM_EXPORT,
    "catchment_towns_by_scenario": CATCHMENT_TOWNS_BY_SCENARIO,
    "metro_growth_curve": METRO_GROWTH_CURVE,
    "district_catchment_shares": DISTRICT_CATCHMENT_SHARES,
    "catchment_after_changes": CATCHMENT_AFTER_CHANGES,
}
