{{inhabited}},
cand AS (
  SELECT * FROM inhabited i
  WHERE i.name IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
     OR i.asciiname IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
     OR EXISTS (SELECT 1 FROM charter_cities a WHERE a.match_kind = 'alias' AND contains(i.alternatenames, a.name))
),
shields AS (
  SELECT admin2_code, arg_min(geonameid, (-population, geonameid)) AS shield_id
  FROM cand WHERE admin2_code IS NOT NULL GROUP BY admin2_code
),
clean AS (
  SELECT i.geonameid, i.name, i.population, i.latitude, i.longitude, i.feature_code, i.feature_class, i.admin2_code
  FROM inhabited i LEFT JOIN shields s ON i.admin2_code = s.admin2_code
  WHERE s.shield_id IS NULL OR i.geonameid = s.shield_id
)
