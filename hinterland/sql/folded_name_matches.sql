WITH {{inhabited}},
folded AS (
  SELECT lower(trim(nfc_normalize(name))) AS k, min(name) AS charter_name
  FROM charter_cities WHERE match_kind = 'name' GROUP BY 1
)
SELECT i.geonameid, i.name, f.charter_name, i.admin2_code, i.population
FROM inhabited i JOIN folded f ON lower(trim(nfc_normalize(i.name))) = f.k
WHERE i.name NOT IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
