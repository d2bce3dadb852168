dumped AS (
  SELECT geonameid, population, latitude, longitude, feature_code, feature_class,
    nullif(translate(name, chr(9) || chr(10) || chr(13), '   '), '') AS name,
    nullif(translate(asciiname, chr(9) || chr(10) || chr(13), '   '), '') AS asciiname,
    nullif(translate(alternatenames, chr(9) || chr(10) || chr(13), '   '), '') AS alternatenames,
    nullif(country_code, '') AS country_code, nullif(admin1_code, '') AS admin1_code,
    nullif(admin2_code, '') AS admin2_code
  FROM gazetteer
),
country_inhabited AS (
  SELECT * FROM dumped
  WHERE feature_class = 'P' AND population > 0
    AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLA4', 'PPLC', 'PPLL', 'PPLF')
),
country_shields AS (
  SELECT country_code, admin1_code, admin2_code, arg_min(geonameid, (-population, geonameid)) AS shield_id
  FROM country_inhabited i
  WHERE country_code IS NOT NULL AND admin1_code IS NOT NULL AND admin2_code IS NOT NULL
    AND (i.name IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
      OR i.asciiname IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
      OR EXISTS (SELECT 1 FROM charter_cities a WHERE a.match_kind = 'alias' AND contains(i.alternatenames, a.name)))
  GROUP BY ALL
),
country_places AS (
  SELECT i.* FROM country_inhabited i LEFT JOIN country_shields s
    ON s.country_code = i.country_code AND s.admin1_code = i.admin1_code AND s.admin2_code = i.admin2_code
  WHERE s.shield_id IS NULL OR i.geonameid = s.shield_id
)
