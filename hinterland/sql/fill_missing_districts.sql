WITH {{clean}},
placed AS (
  SELECT i.*, row_number() OVER () AS row_no,
    coalesce(i.name IN (SELECT name FROM charter_cities WHERE match_kind = 'name'), false)
      OR coalesce(i.asciiname IN (SELECT name FROM charter_cities WHERE match_kind = 'name'), false)
      OR EXISTS (SELECT 1 FROM charter_cities a WHERE a.match_kind = 'alias' AND contains(i.alternatenames, a.name)) AS charter,
    NOT isnan(latitude) AND NOT isnan(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND NOT (latitude = 0 AND longitude = 0) AS on_map,
    radians(latitude) AS p, radians(longitude) AS l
  FROM inhabited i
),
pairs AS (
  SELECT r.row_no, d.geonameid AS donor_id, d.admin2_code,
    pow(sin((d.p - r.p) / 2), 2) + cos(r.p) * cos(d.p) * pow(sin((d.l - r.l) / 2), 2) AS a
  FROM placed r JOIN placed d ON r.country_code = d.country_code AND r.admin1_code = d.admin1_code
  WHERE r.admin2_code IS NULL AND d.admin2_code IS NOT NULL AND r.on_map AND d.on_map
),
best AS (
  SELECT row_no, donor_id, admin2_code, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM pairs QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY a, donor_id, admin2_code) = 1
),
heads AS (
  SELECT admin2_code, max(population) AS population FROM cand WHERE admin2_code IS NOT NULL GROUP BY admin2_code
)
SELECT r.geonameid, r.name, r.population, b.admin2_code, b.donor_id, b.distance_km,
  coalesce(r.geonameid <> s.shield_id AND NOT (r.charter AND (r.population > h.population
    OR (r.population = h.population AND r.geonameid < s.shield_id))), false) AS escaped
FROM placed r LEFT JOIN best b ON b.row_no = r.row_no
LEFT JOIN shields s ON s.admin2_code = b.admin2_code LEFT JOIN heads h ON h.admin2_code = b.admin2_code
WHERE r.admin2_code IS NULL
