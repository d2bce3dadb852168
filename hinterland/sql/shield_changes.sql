WITH {{merged_full}},
sources AS (
  SELECT 'old' AS side, * FROM gazetteer
  UNION ALL
  SELECT 'new' AS side, * FROM merged_full
),
cand AS (
  SELECT * FROM sources i
  WHERE i.feature_class = 'P' AND i.population > 0
    AND i.feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLA4', 'PPLC', 'PPLL', 'PPLF')
    AND (i.name IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
      OR i.asciiname IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
      OR EXISTS (SELECT 1 FROM charter_cities a WHERE a.match_kind = 'alias' AND contains(i.alternatenames, a.name)))
),
shields AS (
  SELECT side, admin2_code, arg_min(geonameid, (-population, geonameid)) AS shield_id
  FROM cand WHERE admin2_code IS NOT NULL GROUP BY side, admin2_code
),
old AS (SELECT admin2_code, shield_id FROM shields WHERE side = 'old'),
new AS (SELECT admin2_code, shield_id FROM shields WHERE side = 'new')
SELECT coalesce(o.admin2_code, n.admin2_code) AS admin2_code, o.shield_id AS old_shield_id, n.shield_id AS new_shield_id
FROM old o FULL OUTER JOIN new n ON o.admin2_code = n.admin2_code
WHERE o.shield_id IS DISTINCT FROM n.shield_id
